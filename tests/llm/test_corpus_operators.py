"""Corpus operators against plain Python, on small invented rows with odd cases."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from freightline.llm import decontamination, language_id, mixing, near_duplicates, passage_quality, quality_rules, repeated_lines, repeated_text, token_counts, token_files
from freightline.llm.queries import tokenizer_path
from freightline.llm.storage import share_code, work_folder

SCHEMA = "doc_id long, text string, lang string, source string, id long, keys string, copies int"
WORD = r"[^\x20\x09-\x0D]+"


def invented(n: int = 60, seed: int = 1) -> list[tuple]:
    """Made-up documents: null, empty and blank texts, copies, near copies, a long one, and extra columns with clashing names."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghéßñ", k=draw.randint(1, 8))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t", "one", "one two", "42 7", "漢字 🙂 <|endoftext|> it's", "x" * 3000]
    while len(texts) < n:
        words = draw.choices(vocabulary, k=draw.randint(3, 120))
        text = " ".join(w + draw.choice(["", "", ".", "\n"]) for w in words)
        changed = text.split(" ")
        changed[len(changed) // 2] = "changed"
        texts += [text, *draw.choice([[], [text], [" ".join(changed)], [text[:200] + " other end"]])]
    return [(i * 3, t, draw.choice(["en", "de", None]), draw.choice(["b", "a", "ä", None]), 5, "k", 9) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    share_code(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    share_code(spark)
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_token_counts_match_the_library(docs, rows, empty, tokenizer):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, tokenizer_path(), 50).collect()}
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[doc_id] == (len((text or "").encode()), n, n > 50)
    assert token_counts.token_counts(empty, tokenizer_path()).count() == 0


def test_prefix_counts_match_the_library(tokenizer):
    counter = token_counts.counter(tokenizer_path())
    for text in ["it's  we'll\n\n go", "a <|endoftext|> b<|endo", "é漢字🙂  　x\x1c y", "12,5 !!  "]:
        assert counter.prefixes(text).tolist() == [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]


def test_token_files_round_trip(spark, docs, rows, empty, tokenizer):
    path = work_folder(spark, "tokens")
    token_files.write_tokens(docs, path, tokenizer_path())
    got, start = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}, 0
    checks = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(spark, path).collect()}
    for doc_id, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, got[doc_id].ids) == (start, ids)
        assert checks[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_tokens(empty, path + "-empty", tokenizer_path())
    assert token_files.read_tokens(spark, path + "-empty").count() == 0


def test_damaged_block_is_noticed():
    row = token_files._segment(0, 0, [1], np.array([3]), np.array([7, 7, 9]))
    assert token_files.decode_segment(row).tolist() == [7, 7, 9]
    row["payload"] = bytes([row["payload"][0] ^ 1]) + row["payload"][1:]
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(row)


def test_mix_follows_capped_targets(docs, rows, empty):
    got = mixing.with_copies(docs).collect()
    size = {s: sum(len(re.findall(WORD, t or "")) for _, t, _, x, *_ in rows if x == s) for s in ("a", "b", "ä", None)}
    weight, total = {"a": 1, "b": 2, "ä": 3, None: 1}, sum(size.values())
    target, capped = {}, set()
    while True:
        level = (total - sum(3 * size[s] for s in capped)) / sum(weight[s] for s in size if s not in capped)
        target = {s: 3 * size[s] if s in capped else level * weight[s] for s in size}
        if not (over := {s for s in size if target[s] > 3 * size[s]}):
            break
        capped |= over
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == size[r.source]
        assert 0 <= r.copies - int(target[r.source] / size[r.source]) <= 1 and r.copies <= 3
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(empty).count() == 0


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    found = {d: d for d in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and found[a] != found[b]:
            low, high = sorted((found[a], found[b]))
            found = {d: low if c == high else c for d, c in found.items()}
    return found


@pytest.mark.parametrize("shingle, percent", [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates_match_all_pairs(docs, rows, shingle, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + shingle]) for k in range(max(len(words) - shingle + 1, 1))} if words else set()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, shingle, percent).collect()}
    assert got == {d: (len(sets[d]), c) for d, c in components(sets, percent).items()}


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.one_of_each_group(empty).count() == 0


def test_repeated_text_matches_byte_by_byte_search(docs, rows, empty):
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        assert bytes(got[doc_id].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert sum(s.end - s.start for s in got[doc_id].spans) == len(gone)
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_stretches_of_one_document_are_not_sorted():
    markers, ids = np.array([7, 5, 7, 5, 9, 5], np.uint64), np.array([1, 2, 1, 3, 4, 2])
    assert [g.tolist() for g in repeated_text.groups_to_sort(markers, ids)] == [[1, 3, 5]]
    assert repeated_text.groups_to_sort(markers[:0], ids[:0]) == []


def test_repeated_lines_match_all_pairs(docs, rows):
    earlier, wanted = [], set()
    for doc_id, text, *_ in sorted(rows):
        for k, line in enumerate((text or "").split("\n")):
            words = set(re.findall(WORD, line))
            if words:
                if any(10 * len(words & e) >= 8 * len(words | e) for e in earlier):
                    wanted.add((doc_id, k))
                earlier.append(words)
    assert {tuple(r) for r in repeated_lines.repeated_lines(docs).collect()} == wanted


def test_leaks_with_exchanged_values(spark, docs):
    items = spark.createDataFrame([(9, "Yesterday Maria bought 3 km of rope and Maria gave 7 ropes to Peter near the bridge."), (10, None), (11, "")], "item_id long, text string")
    texts = [
        (1, "Intro. Yesterday Anna bought 5 kg of rope and Anna gave 2 ropes to Omar near the bridge. More"),
        (2, "Yesterday Anna bought 5 kg of rope and Tom gave 2 ropes to Omar near the bridge"),
        (3, None),
        (4, "Yesterday Maria bought nothing near the bridge."),
    ]
    leaking = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_leaks(leaking, items).collect()
    assert [(r.doc_id, r.item_id, r.exchanged) for r in found] == [(1, 9, True)]
    assert decontamination.decontaminate(leaking, items).count() == 3
    assert decontamination.decontaminate(docs, items.limit(0)).count() == docs.count()


def test_leaks_whatever_words_open_sentences_or_have_capitals(spark):
    # Made-up questions and copies of them.
    apples = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have now?"
    rope = "Yesterday Maria bought 3 km of rope and Maria gave 7 ropes to Peter near the bridge."
    items = spark.createDataFrame([(1, apples), (2, rope), (3, rope.lower().replace("rope", "cord"))], "item_id long, text string")
    texts = {
        1: "Bob has 8 apples. Bob buys 4 more. How many apples does Bob have now?",
        2: "Bob has 8 apples. Tim buys 4 more. How many apples does Ron have now?",
        3: rope.lower(),
        4: rope.upper(),
        5: rope.title(),
        6: rope.replace("rope", "cord"),
        7: "We know that yesterday Anna bought 5 kg of rope and Anna gave 2 ropes to Omar near the bridge.",
        8: rope.lower().replace("7", "9"),
    }
    found = decontamination.find_leaks(spark.createDataFrame([*texts.items()], "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id): (r.share, r.exchanged) for r in found} == {
        (1, 1): (1, True), (3, 2): (1, False), (4, 2): (1, False), (5, 2): (1, False), (6, 3): (1, False), (7, 2): (1, True), (8, 2): (1, True),
    }


def test_long_part_of_an_item_is_a_leak(spark):
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("ab", "eb", "ib", "ob", "ub", "ac", "ec", "ic", "oc", "uc")][:59]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = [(1, " ".join(["so", *words[5:50], "on"])), (2, " ".join(words[7:27])), (3, " ".join(words[7:26])), (4, " ".join([*words[:15], "and", *words[30:45]]))]
    leaking = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: round(r.share * 59) for r in decontamination.find_leaks(leaking, items).collect()} == {1: 45, 2: 20}
    assert decontamination.decontaminate(leaking, items).count() == 2


def test_many_items_leave_the_query_plan_small(spark, capsys):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(2000)]  # made up for the test
    items = spark.createDataFrame([(k, " ".join(draw.choices(words, k=40))) for k in range(300)], "item_id long, text string")
    leaks = decontamination.find_leaks(items.withColumnRenamed("item_id", "doc_id"), items)
    capsys.readouterr()
    leaks.explain()
    assert len(capsys.readouterr().out) < 1_000_000
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(k, k) for k in range(300)}


def test_models_learn_what_labels_mark(spark):
    """Made-up languages of different syllables, and made-up junk among good passages."""
    draw, made = random.Random(4), []
    for k in range(400):
        syllables = (["th", "er", "ing", "on"], ["sch", "ung", "keit", "ü"])[k % 2]
        words = ["".join(draw.choices(syllables, k=3)) for _ in range(150)]
        made.append((k, " ".join(w.upper() + "!!" if k % 5 == 0 and i > 90 else w for i, w in enumerate(words)), ("en", "de")[k % 2], int(k % 5 > 0)))
    made += [(1000, None, "en", 1), (1001, "", None, None), (1002, "12 34", "de", None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, quality int")
    share_code(spark)
    found = {r.doc_id: r for r in language_id.predict_language(table, language_id.train_language_model(table, 100)).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang, _ in made[:400]]) > 0.98
    assert {found[k].lang_pred for k in (1000, 1001, 1002)} == {"und"}
    scores = {r.doc_id: r for r in passage_quality.score_quality(table, passage_quality.train_quality_model(table.select("doc_id", "text"), table)).collect()}
    assert np.mean([scores[k].predicted == quality for k, _, _, quality in made[:400]]) > 0.97
    assert len(scores) == 403 and all(0 <= r.score <= 1 for r in scores.values())
    ratios = quality_rules.likelihood_ratios(table, table.where("quality = 1"))
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(table, ratios).collect()}
    assert all(kept[k] for k in range(400) if k % 5) and not kept[1000]


def test_attention_gradient():
    model = passage_quality.PassageModel()
    draw = np.random.default_rng(0)
    features, first, label = draw.random((9, passage_quality.FEATURES)), np.array([0, 2, 3, 9]), np.array([1, 0, 1])
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    loss = lambda: -np.mean(np.log(np.abs(1 - label - model.score(features, first))))
    for name, gradient in model.gradients(features, first, label).items():
        weights, at = model.weights[name], (0,) * model.weights[name].ndim
        before = weights[at]
        weights[at] = before + 1e-5
        up = loss()
        weights[at] = before - 1e-5
        down = loss()
        weights[at] = before
        assert gradient[at] == pytest.approx((up - down) / 2e-5, abs=1e-6), name


def test_kept_text_digest_is_of_the_remaining_bytes(spark):
    share_code(spark)
    passage = "é" * 30 + "0123456789" * 4
    table = spark.createDataFrame([(2, "b" + passage), (1, "a" + passage)], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeated_text(table).collect()}
    assert hashlib.sha256(got[2]).hexdigest() == hashlib.sha256(b"b").hexdigest() and got[1] == ("a" + passage).encode()


def test_long_texts_with_a_shared_passage_are_not_compared_in_full(spark):
    """Long texts that differ in most n-grams must not meet as candidates: comparing them all is quadratic."""
    rng = np.random.default_rng(5)
    passage = [f"p{i}" for i in range(1200)]
    long = [" ".join(passage + [f"w{x}" for x in rng.integers(0, 10**9, 2400)]) for _ in range(30)]
    texts = [*long, long[3] + " and one word more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, _, compared = near_duplicates.compared_sets(
        docs, lambda data, offsets: near_duplicates.shingle_sets(data, offsets, 5), lambda hashes, first: near_duplicates.band_keys(hashes, first, 80), 80)
    assert {r.doc_id for r in compared.select("doc_id").collect()} == {3, 30}
    assert {r.doc_id for r in near_duplicates.near_duplicates(docs).where("component_id != doc_id").collect()} == {30}


def test_similar_sets_of_any_size_share_a_band():
    """Pairs at the least similarity, of all sizes, have a key in common."""
    rng = np.random.default_rng(6)
    for size in (5, 9, 20, 60, 110, 130, 250, 700, 3000):
        for _ in range(40):
            own = int(size * 0.2 / 1.8)  # n-grams that only one of the two sets has
            one = rng.integers(0, 2**63, size + own, dtype=np.uint64)
            sets = [np.sort(one[:size]), np.sort(one[own:])]
            assert 100 * (size - own) >= 80 * (size + own)
            keys, owners = near_duplicates.band_keys(np.concatenate(sets), np.array([0, size, 2 * size]), 80)
            assert np.intersect1d(keys[owners == 0], keys[owners == 1]).size
