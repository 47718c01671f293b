"""Corpus operators on rows that are easy to get wrong: long texts without spaces, borders between texts, large and repeated ids, clashing columns. All texts are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from freightline.llm import language_id, mixing, near_duplicates, passage_quality, quality_rules, repeated_lines, token_counts, token_files
from freightline.llm.arrays import slices, text_bytes
from freightline.llm.queries import tokenizer_path
from freightline.llm.storage import share_code

WORD = r"[^\x20\x09-\x0D]+"


def two_words_of_a_regular_pattern() -> list[str]:
    """Different words of 2048 letters that plain polynomial hashes modulo a power of two can't tell apart."""
    signs = [bin(k).count("1") % 2 for k in range(2048)]
    return ["".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)]


def test_tokens_of_long_texts_without_spaces():
    tokenizer, draw = Tokenizer.from_file(tokenizer_path()), random.Random(1)
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(100_000))
    texts = [chinese, "abc" * 20_000, *two_words_of_a_regular_pattern(), "x"]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    packed = text_bytes(pa.array(texts))
    assert token_counts.counter(tokenizer_path()).totals(*packed).tolist() == [*map(len, want)]
    ids, sizes = token_files.encoder(tokenizer_path()).encode(*packed)
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [*map(len, want)]


def test_forgotten_stretches_are_worked_out_again(monkeypatch):
    tokenizer, draw = Tokenizer.from_file(tokenizer_path()), random.Random(2)
    monkeypatch.setattr("freightline.llm.bpe.PLACE_BITS", 4)
    monkeypatch.setattr("freightline.llm.token_files.REMEMBERED_IDS", 50)
    encoder, counter = token_files.Encoder(tokenizer_path()), token_counts.PrefixCounter(tokenizer_path())
    for _ in range(5):
        texts = [" ".join(str(draw.randrange(300)) for _ in range(60)) for _ in range(3)]
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert encoder.encode(*text_bytes(pa.array(texts)))[0].tolist() == sum(want, [])
        assert counter.totals(*text_bytes(pa.array(texts))).tolist() == [*map(len, want)]


def plain_counts(text: str | None) -> tuple:
    found = re.findall(WORD, text or "")
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
    again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_rule_counts_match_plain_python():
    draw = random.Random(3)
    texts = [None, "", "\nabc def\nabc def", "\n", "x\n\nx", "x", " \n ", "é" * 300 + "\n" + "é" * 300]
    texts += ["".join(draw.choice(["a ", "b ", "ü", "\n", "#", "c d e f g h i j "]) for _ in range(draw.randrange(60))) for _ in range(300)]
    found = quality_rules.rule_counts(*text_bytes(pa.array(texts)))
    assert list(zip(*(found[c].tolist() for c in quality_rules.COUNTS))) == [plain_counts(t) for t in texts]


def test_a_score_does_not_depend_on_neighbouring_texts():
    model = passage_quality.PassageModel()
    score = lambda *texts: model.score(*passage_quality.passages(*text_bytes(pa.array(texts))))
    assert len({float(score(before, "Hi", after)[1]) for before in ("a", "!", "5", "") for after in ("a", "\n")}) == 1
    assert score("Hi")[0] == pytest.approx(score("!", "Hi")[1])


def test_lines_of_documents_with_any_id(spark):
    share_code(spark)
    line = "one and the same line of words"
    rows = [(1, line), (2**39 + 5, f"new\n{line}"), (2**62, f"{line}\n{line}\nother"), (-7, "before all\n\n"), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines.repeated_lines(docs).collect()} == {(2**39 + 5, 1), (2**62, 0), (2**62, 1)}
    kept = {r.doc_id: (r.n_removed, r.text) for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert kept == {1: (0, line), 2**39 + 5: (1, "new"), 2**62: (2, "other"), -7: (0, "before all\n\n"), None: (0, line)}


def test_mixing_leaves_a_documents_own_columns_alone(spark):
    rows = [(k, "some words here", "a" if k % 3 else None, 777, "mine", 5) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, plan string, copies int")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and {(r.size, r.plan, r.copies) for r in mixed.collect()} == {(777, "mine", 5)}
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_empty_tables_and_repeated_rows(spark):
    share_code(spark)
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert repeated_lines.without_repeated_lines(empty).collect() == []
    assert passage_quality.score_quality(empty, passage_quality.train_quality_model(empty.select("doc_id", "text"), empty)).collect() == []
    assert quality_rules.apply_rules(empty, quality_rules.likelihood_ratios(empty, empty)).collect() == []
    assert language_id.predict_language(empty, language_id.train_language_model(empty)).collect() == []
    twice = spark.createDataFrame([(1, "the same text in every row", "en", 1)] * 4, empty.schema)
    assert [tuple(r) for r in near_duplicates.near_duplicates(twice).collect()] == [(1, 2, 1)] * 4
    assert passage_quality.score_quality(twice, passage_quality.PassageModel()).count() == 4
    assert quality_rules.apply_rules(twice, np.zeros(quality_rules.BINS, np.float32)).count() == 4


@pytest.mark.parametrize("few", [8, 512])
def test_pairs_connect_all_lines_that_may_match(monkeypatch, few):
    monkeypatch.setattr(repeated_lines, "FEW", few)
    draw = np.random.default_rng(3)
    key = np.sort(draw.integers(0, 12, 400)).astype(np.uint64)
    base = draw.integers(0, 2**62, 9)
    kind, flips = draw.integers(0, 9, 400), 1 << draw.integers(0, 62, (400, 2))
    size, place = draw.integers(15, 30, 400), draw.integers(0, 3, 400)
    order = np.lexsort((size, key))
    rows = repeated_lines.Postings(*(x[order] for x in (key, np.arange(400), size, place, base[kind] ^ flips[:, 0] ^ flips[:, 1], base[kind])))

    def groups(pairs) -> list[int]:
        label = list(range(400))
        for a, b in pairs:
            one, two = label[a], label[b]
            label = [min(one, two) if x in (one, two) else x for x in label]
        return label

    every = [(a, b) for a in range(400) for b in range(a + 1, 400) if rows.key[a] == rows.key[b] and rows.may_match(a, np.array([b]), 80)[0]]
    found = repeated_lines.connecting_pairs(rows, 80)
    assert len(every) > 100 and groups(every) == groups(found.tolist())
    assert {tuple(p) for p in found.tolist()} <= set(every)


def test_sketches_never_differ_in_more_bits_than_sets_in_words():
    draw = np.random.default_rng(4)
    hashes = draw.integers(0, 2**64, 60, dtype=np.uint64)
    sets = repeated_lines.LineSets(np.zeros(2), np.arange(2), np.concatenate([hashes[:55], hashes[5:]]), np.array([0, 55, 110]))
    for _ in range(20):
        sets.hashes[:] = repeated_lines.mix(sets.hashes)
        rows = repeated_lines.Postings(np.zeros(2, np.uint64), np.arange(2), np.diff(sets.first), np.zeros(2, np.int64), *repeated_lines.sketches(sets))
        assert rows.may_match(0, np.array([1]), 80).all()


def test_workers_forget_tokens_in_other_stages(spark, tmp_path):
    share_code(spark)
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(40)], "doc_id long, text string").repartition(4)
    token_files.write_tokens(docs, str(tmp_path / "tokens"), tokenizer_path())

    def remembered(batches):
        for rows in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([token_files.encoder.cache_info().currsize])], ["n"])

    assert {r.n for r in docs.mapInArrow(remembered, "n long").collect()} == {0}


def test_a_text_is_split_into_lines_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c\nd e f\na b c")], "doc_id long, text string")
    cut = repeated_lines.without_repeated_lines(docs)
    assert [tuple(r) for r in cut.collect()] == [(1, 3, 1, "a b c\nd e f")]
    cut.explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("split(text") == 1


def test_linked_lines_have_the_same_words_by_themselves():
    texts = ["one two\n\nthree é one\n", None, "", "\n", "four", "five\tsix\nfive"]
    data, offsets = text_bytes(pa.array(texts))
    text, line, first = repeated_lines.line_places(data, offsets)
    lines = [data[a:b].tobytes().decode().removesuffix("\n") for a, b in zip(first[:-1], first[1:])]
    assert list(zip(text, line, lines)) == [(k, j, x) for k, t in enumerate(texts) for j, x in enumerate((t or "").split("\n"))]
    ranks = np.zeros(repeated_lines.COUNTERS, np.uint8)
    whole, alone = (repeated_lines.line_sets(data, begins, ranks) for begins in (offsets, first))
    assert alone.hashes.tolist() == whole.hashes.tolist() and alone.first.tolist() == whole.first.tolist()
    assert list(zip(text[alone.text], line[alone.text])) == list(zip(whole.text, whole.line))
