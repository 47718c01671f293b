"""Quality rules: plain counts on every text, and how much likelier trusted text is to hold its n-grams.

Byte n-grams are hashed into a fixed number of bins. The bins' shares in trusted
documents and in the whole corpus are two multinomial models; a text's score is the
mean log-likelihood ratio of its n-grams, and a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.arrays import Hasher, mix, runs, slices, text_bytes, words
from freightline.llm.learning import sample_per_label

BINS = 1 << 14
GRAM = 3
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[*b"#*$%&|<>"]] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every n-gram of GRAM bytes within a text, and the index of each text's first n-gram."""
    n = max(len(data) - GRAM + 1, 0)
    code = np.zeros(n, np.uint64)
    for k in range(GRAM):
        code = code << np.uint64(8) | data[k : k + n]
    whole = np.ones(n, bool)
    for k in range(1, GRAM):
        ends = offsets[1:-1] - k
        whole[ends[(ends >= 0) & (ends < n)]] = False
    first = np.searchsorted(np.flatnonzero(whole), offsets)
    return (mix(code[whole]) >> np.uint64(50)).astype(np.int64), first


def _grouped(ids: np.ndarray, texts: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(ids, weights, texts).astype(np.int64)


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an earlier one is equal, and whether any other is."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return earlier, any_


def rule_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words; code points in words; symbols; lines that repeat an earlier line and have a word; words in 8-word windows that occur twice or more."""
    n = len(offsets) - 1
    out = dict.fromkeys(COUNTS, np.zeros(n, np.int64))
    if not len(data):
        return out
    found, hasher = words(data, offsets), Hasher(data)
    out["n_words"] = np.diff(found.first)
    # Bytes 10xxxxxx continue a code point.
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owner = np.repeat(np.arange(n), out["n_words"])
    out["word_chars"] = _grouped(owner, n, points[found.end] - points[found.start])
    out["n_symbols"] = np.diff(np.searchsorted(np.flatnonzero(SYMBOLS[data]), offsets))

    # Lines begin where texts do and after every line feed.
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 0x0A
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(data))
    ends -= data[ends - 1] == 0x0A
    full = np.searchsorted(found.start, ends) > np.searchsorted(found.start, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(offsets, starts, side="right") - 1
    own = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    out["n_dup_lines"] = _grouped(text, n, _again(hasher.spans(starts, ends) ^ own[text])[0])

    windows, first_word = runs(hasher.spans(found.start, found.end), found.first, 8)
    repeated = first_word[_again(windows ^ own[owner[first_word]])[1]]
    covered = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + 8, -1)
    out["n_repeat_words"] = _grouped(owner, n, np.cumsum(covered)[:-1] > 0)
    return out


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bin."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for rows in slices(batches):
            total += np.bincount(grams(*text_bytes(rows.column("text")))[0], minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS, dtype=np.int32)), pa.array(total)], ["bin", "grams"])

    table = docs.select("text").mapInArrow(count, "bin int, grams long").groupBy("bin").agg(F.sum("grams").alias("grams")).toArrow()
    out = np.zeros(BINS, np.int64)
    out[table["bin"].to_numpy()] = table["grams"].to_numpy()
    return out


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, smoothing: float = 1.0, trusted_documents: int = 10_000) -> np.ndarray:
    """Log ratio of each bin's share in trusted documents (by doc_id) to its share in all ``docs``.

    Corpus shares count every text whole. Trusted text is that of about
    ``trusted_documents`` of the trusted ids, drawn by hash, or of all if there are fewer.
    """
    sample = sample_per_label(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)), "trusted", trusted_documents)
    # The sample's size doesn't grow with the tables, so it is broadcast.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    shares = np.stack([gram_counts(docs), gram_counts(chosen)]) + smoothing
    shares /= shares.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0]).astype(np.float32)


def apply_rules(docs: DataFrame, ratios: np.ndarray, threshold: float = -0.5) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the counts of ``rule_counts``, base_failed, ratio and kept.

    base_failed: under 20 words, or over 30 % of the words in repeated windows. kept:
    not base_failed, and the mean log ratio of the text's n-grams is ``threshold`` or
    more. Null counts as an empty text, which fails. Rows with null or repeated ids keep a
    row each. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            data, offsets = text_bytes(rows.column("text"))
            counts = rule_counts(data, offsets)
            bins, first = grams(data, offsets)
            total = np.concatenate([[0.0], np.cumsum(ratios[bins], dtype=np.float64)])
            ratio = np.diff(total[first]) / np.maximum(np.diff(first), 1)
            failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(counts[c]) for c in COUNTS), pa.array(failed), pa.array(~failed & (ratio >= threshold)), pa.array(ratio)], ["doc_id", *COUNTS, "base_failed", "kept", "ratio"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, ratio double")
