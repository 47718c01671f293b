"""Removed word passages, vector codes and hard negatives against plain versions, on small invented rows with odd cases."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightline.llm import hard_negatives, repeated_words, vector_codes
from freightline.llm.storage import share_code

WORD = r"[^\x20\x09-\x0D]+"


def without_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """(doc_id, words, removed words, kept text), from a table of every window's smallest document."""
    texts, first = [(d, re.findall(WORD, t or "")) for d, t, *_ in rows], {}
    for doc, words in texts:
        for i in range(len(words) - window + 1 if doc is not None else 0):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - window + 1 if doc is not None else 0):
            if first[tuple(words[i : i + window])] < doc:
                gone |= {*range(i, i + window)}
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is None, r))


def passages(docs, window: int) -> list[tuple]:
    found = repeated_words.remove_repeated_words(docs, window, pack_bytes=1000)
    return in_order((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r.kept) for r in found.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_word_passages_match_a_plain_search(spark, seed):
    """Made-up texts of two words only, so that runs repeat at every offset; ids are null or repeated at times."""
    share_code(spark)
    draw, rows = random.Random(seed), [(None, "a b " * 30, 1), (0, None, 1), (1, "", 1), (2, " \n\t", 1), (3, "ä b c", 1)]
    for i in range(200):
        words = draw.choices("ab", k=draw.choice([1, 11, 12, 13, 40]))
        earlier = (draw.choice(rows)[1] or "").split()
        at = draw.randrange(len(earlier) + 1)
        rows.append((draw.choice([i, i, i, i // 2, None]), " ".join(words[:5] + earlier[at : at + draw.randrange(30)] + words[5:]), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, pack int").repartition(3)
    assert passages(docs, 12) == in_order(without_repeats(rows, 12))


def test_repeated_word_passages_in_a_long_text_and_an_empty_table(spark):
    share_code(spark)
    draw = random.Random(5)
    long = " ".join(str(draw.randrange(10**6)) for _ in range(60_000))
    rows = [(1, long), (2, "before " + long[5000:9000] + " after"), (3, long)]
    # The text is longer than a pack.
    assert passages(spark.createDataFrame(rows, "doc_id long, text string"), 50) == in_order(without_repeats(rows, 50))
    assert passages(spark.createDataFrame([], "doc_id long, text string"), 50) == []


def vectors(n: int, size: int, seed: int) -> list[tuple]:
    """Made-up rows with nulls, infinities, repeated vectors and a null label."""
    draw = random.Random(seed)
    rows = [(i, draw.choice([0, 1, 2, None]), [draw.gauss(0, 0.3) for _ in range(size)]) for i in range(n)]
    rows[3], rows[4], rows[5], rows[6] = (3, 1, None), (4, 1, [math.nan] * size), (5, 1, [None] + [0.5] * (size - 1)), (6, 1, [-math.inf] * size)
    return rows + [(n + i, i % 3, rows[10][2]) for i in range(20)] + [(n + 50, 1, [0.0] * size)]


def whole(rows: list[tuple], scale: int) -> list[tuple]:
    return [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]


def test_vector_codes_match_full_distance_tables(spark):
    share_code(spark)
    rows = vectors(300, 8, 1)
    kept = sorted(whole(rows, 1024), key=lambda r: r[0])
    parts = np.array([v for *_, v in kept]).reshape(len(kept), 4, 2)
    books = parts[:32].transpose(1, 0, 2).copy()
    for turn in range(4):
        distance = ((parts[:, :, None, :] - books) ** 2).sum(axis=3)
        code, error = distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)
        if turn < 3:
            for p in range(4):
                for e in set(code[:, p].tolist()):
                    mine = parts[code[:, p] == e, p]
                    books[p, e] = mine.sum(axis=0) // len(mine)
    by_label = {label: int(sum(e for (_, other, _), e in zip(kept, error) if other == label)) for _, label, _ in kept}
    codes, found = vector_codes.vector_codes(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3), entries=32, rounds=3)
    assert (found == books).all()
    got = sorted((r.vec_id, r.codes, r.error, r.label_error) for r in vector_codes.with_group_error(codes).collect())
    assert got == [(i, c.tolist(), int(e), by_label[label]) for (i, label, _), c, e in zip(kept, code, error)]


def test_vector_codes_of_no_rows_and_of_unequal_lengths(spark):
    share_code(spark)
    codes, books = vector_codes.vector_codes(spark.createDataFrame([(1, 1, None), (2, 1, [])], "vec_id long, label int, embedding array<float>"))
    assert codes.collect() == [] and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.vector_codes(spark.createDataFrame([(1, 1, [1.0] * 6)], "vec_id long, label int, embedding array<float>"))


def test_hard_negatives_match_full_score_tables(spark):
    share_code(spark)
    rows = vectors(300, 8, 2)
    kept, want = [r for r in whole(rows, 256) if r[1] is not None], []
    for anchor, label, v in kept:
        if anchor % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, other)), i, its) for i, its, other in kept if i != anchor)
            for top, positive, _ in [s for s in scored if s[2] == label][:3]:
                near = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:4]
                want += [(anchor, positive, k, i, -top, -s) for k, (s, i, _) in enumerate(near, 1)]
    table = spark.createDataFrame([(*r, 7) for r in [*rows, (None, 1, [0.1] * 8), rows[20]]], "vec_id long, label int, embedding array<double>, block int").repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_sorted_lists_stop_early_and_miss_nothing():
    draw = np.random.default_rng(1)
    spread = draw.integers(-3, 4, (5000, 3)) * np.array([1000, 30, 1])
    lists, anchor = hard_negatives.SortedLists(spread), np.array([5, -2, 1])
    ids, scores = hard_negatives.best_positives(lists, np.arange(5000), np.ones(5000, bool), anchor, 5)
    exact = spread @ anchor
    assert ids.tolist() == np.lexsort((np.arange(5000), -exact))[:5].tolist() and (scores == exact[ids]).all()
    read = 0
    for rows, _, threshold in lists.read(anchor):
        read += len(rows)
        if threshold < np.sort(exact)[-5]:
            break
    assert read < 5000
