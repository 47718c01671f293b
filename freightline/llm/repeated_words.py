"""Remove passages of words that an earlier document holds, found by anchors at fixed blocks.

A document is indexed by its blocks: words 0 to 24, 25 to 49 and so on. Any passage of
50 words that it shares with another text covers one of these blocks whole, wherever
the passage lies there. So the other text is probed with every run of 25 words.

Documents are dealt out in packs, and packs exchange hashes:

1. Each pack sends the hashes of its blocks and of all runs of 25 words, and learns
   which blocks another document holds too. These are the anchors.
2. Anchors are extended to both sides: each pack sends the hashes of the 50-word windows
   around its anchors, with the smallest document that has them, and learns which ones
   an earlier pack's document has. Windows found next to each other form the maximal
   repeats.

A hash leaves a pack once, however many documents there hold it, and the answer to it
is one bit, in the order in which the pack sent them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.arrays import Hasher, Words, mix, rolling, text_bytes, words
from freightline.llm.exchange import from_planes, planes, split

WINDOW = 50
#: Bytes of text in a pack. Hashes are dealt to half as many parts.
PACK_BYTES = 4 << 20
MESSAGE = "part int, pack int, step int, hashes binary, notes binary"
ANSWER = "pack int, step int, part int, marks binary"
ANCHORS, WINDOWS = 0, 1
IS_BLOCK, IS_SHARED = np.uint8(1), np.uint8(2)


class Pack:
    """The words of some documents; ``ids`` are the documents' ids."""

    def __init__(self, table: pa.Table, window: int):
        rows = table.combine_chunks()
        self.window, self.block = window, window // 2
        self.ids = rows["doc_id"].to_numpy()
        self.data, self.offsets = text_bytes(rows["text"].combine_chunks())
        self.words: Words = words(self.data, self.offsets)
        self.hashes = Hasher(self.data).spans(self.words.start, self.words.end)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct runs of one block's length, what is known of each, and (second last) which one begins at each word, or -1."""
        runs, first = rolling(self.hashes, self.words.first, self.block)
        keys, which = np.unique(runs, return_inverse=True)
        text = np.searchsorted(self.words.first, first, side="right") - 1
        notes = np.zeros(len(keys), np.uint8)
        notes[which[(first - self.words.first[text]) % self.block == 0]] |= IS_BLOCK
        least, most = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(least, which, self.ids[text])
        np.maximum.at(most, which, self.ids[text])
        notes[least < most] |= IS_SHARED
        at = np.full(len(self.hashes) + 1, -1)
        at[first] = which
        return keys, notes, at

    def windows(self, anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct windows that hold an anchor and the smallest document with each; where these windows begin, and which one it is there."""
        runs, first = rolling(self.hashes, self.words.first, self.window)
        before = np.concatenate([[0], np.cumsum(anchored)])
        chosen = before[first + self.window - self.block + 1] > before[first]
        first = first[chosen]
        keys, which = np.unique(runs[chosen], return_inverse=True)
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, which, self.ids[np.searchsorted(self.words.first, first, side="right") - 1])
        return keys, least, first, which


def _messages(pack: int, step: int, keys: np.ndarray, notes: np.ndarray, parts: int) -> pa.Table:
    """One row for each part that gets hashes; within a part they keep their order."""
    rows = [(p, chosen) for p, chosen in enumerate(split(mix(keys), parts)) if len(chosen)]
    short = (lambda k: (k >> np.uint64(32)).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()) if step == ANCHORS else planes
    return pa.table({
        "part": pa.array([p for p, _ in rows], pa.int32()), "pack": pa.array([pack] * len(rows), pa.int32()), "step": pa.array([step] * len(rows), pa.int32()),
        "hashes": pa.array([short(keys[c]) for _, c in rows], pa.binary()), "notes": pa.array([notes[c].tobytes() if step == ANCHORS else planes(notes[c]) for _, c in rows], pa.binary()),
    })


def _marks(answers: pa.Table, step: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """The answers to a pack's hashes."""
    found = np.zeros(len(keys), bool)
    sent = split(mix(keys), parts)
    for part, kind, marks in zip(*(answers[c].to_pylist() for c in ("part", "step", "marks"))):
        if kind == step:
            found[sent[part]] = np.unpackbits(np.frombuffer(marks, np.uint8), count=len(sent[part]))
    return found


def _meet(table: pa.Table) -> pa.Table:
    """Answer all hashes of one part. An anchor is a block that two documents hold; a window is marked if another pack has a smaller document with it."""
    step, packs = table["step"][0].as_py(), table["pack"].to_numpy()
    if step == ANCHORS:  # the other half of these hashes would tell apart few more
        hashes = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view(np.uint32).ravel() for x in table["hashes"].to_pylist()]
        notes = np.concatenate([np.frombuffer(x, np.uint8) for x in table["notes"].to_pylist()])
    else:
        hashes, notes = [from_planes(x, np.uint64) for x in table["hashes"].to_pylist()], np.concatenate([from_planes(x, np.int64) for x in table["notes"].to_pylist()])
    every, ends = np.concatenate(hashes), np.cumsum([*map(len, hashes)])
    order = np.argsort(every, kind="stable")
    head = np.flatnonzero(np.append(True, np.diff(every[order]) != 0))
    size = np.diff(np.append(head, len(every)))
    if step == ANCHORS:
        known = np.bitwise_or.reduceat(notes[order], head)
        answer = np.repeat((known & IS_BLOCK > 0) & ((known & IS_SHARED > 0) | (size > 1)), size)
    else:
        answer = np.repeat(np.minimum.reduceat(notes[order], head), size) < notes[order]
    marks = np.empty(len(every), bool)
    marks[order] = answer
    return pa.table({"pack": pa.array(packs, pa.int32()), "step": table["step"], "part": table["part"], "marks": pa.array([np.packbits(m).tobytes() for m in np.split(marks, ends[:-1])], pa.binary())})


def _joined_words(pack: Pack, kept: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one space."""
    start, end = pack.words.start[kept], pack.words.end[kept]
    size = end - start + 1
    total = np.cumsum(size)
    data = np.append(pack.data, 0x20).astype(np.uint8)
    at = np.repeat(start - (total - size), size) + np.arange(total[-1] if len(total) else 0)
    at[total - 1] = len(data) - 1
    joined = data[at].tobytes()
    edges = np.append(0, total)[np.append(0, np.cumsum(kept))[pack.words.first]].tolist()
    return [joined[a : max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:])]


def remove_repeated_words(docs: DataFrame, window: int = WINDOW, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id integer, text): doc_id, n_words, spans, kept.

    A word is removed if a run of ``window`` words (an even number) that covers it also
    starts in a document with a smaller doc_id; runs are those of the input, and words
    are compared as they are. ``spans`` lists the removed runs as (start, end) in words,
    ``kept`` is what is left, joined by single spaces. Null, empty and blank texts have
    no words. Rows that share an id are never held against each other; rows with a null
    id keep all their words. Packs hold about ``pack_bytes`` of text; that changes how
    much a task holds, never the result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs, parts = size // pack_bytes + 1, size // (2 * pack_bytes) + 1
    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    dealt = named.withColumn("pack", F.pmod(F.xxhash64("doc_id"), F.lit(packs)).cast("int")).groupBy("pack")

    def send_anchors(table: pa.Table) -> pa.Table:
        keys, notes, _ = Pack(table, window).anchors()
        return _messages(table["pack"][0].as_py(), ANCHORS, keys, notes, parts)

    def anchored_words(pack: Pack, answers: pa.Table) -> np.ndarray:
        keys, _, at = pack.anchors()
        return np.append(_marks(answers, ANCHORS, keys, parts), False)[at]

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not (table.num_rows and answers.num_rows):
            return _messages(0, WINDOWS, np.zeros(0, np.uint64), np.zeros(0, np.int64), parts)
        pack = Pack(table, window)
        keys, least, _, _ = pack.windows(anchored_words(pack, answers))
        return _messages(table["pack"][0].as_py(), WINDOWS, keys, least, parts)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        pack = Pack(table, window)
        keys, least, first, which = pack.windows(anchored_words(pack, answers))
        text = np.searchsorted(pack.words.first, first, side="right") - 1
        repeated = first[_marks(answers, WINDOWS, keys, parts)[which] | (least[which] < pack.ids[text])]
        covered = np.zeros(len(pack.hashes) + 1, np.int64)
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + window, -1)
        gone = np.cumsum(covered)[:-1] > 0
        # A run of removed words ends where its text does.
        owner = np.repeat(np.arange(len(pack.ids)), np.diff(pack.words.first))
        begins = np.flatnonzero(gone & np.append(True, ~gone[:-1] | (np.diff(owner) > 0))[: len(gone)])
        ends = np.flatnonzero(gone & np.append(~gone[1:] | (np.diff(owner) > 0), True)[: len(gone)]) + 1
        shift = pack.words.first[owner[begins]]
        spans = pa.StructArray.from_arrays([pa.array(begins - shift), pa.array(ends - shift)], ["start", "end"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, pack.words.first), pa.int32()), spans)
        return pa.table({"doc_id": pa.array(pack.ids), "n_words": pa.array(np.diff(pack.words.first)), "spans": lists, "kept": pa.array(_joined_words(pack, ~gone), pa.binary()).cast(pa.string())})

    anchors = dealt.applyInArrow(send_anchors, MESSAGE).groupBy("part").applyInArrow(_meet, ANSWER)
    windows = dealt.cogroup(anchors.groupBy("pack")).applyInArrow(send_windows, MESSAGE).groupBy("part").applyInArrow(_meet, ANSWER)
    result = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept string"
    found = dealt.cogroup(anchors.unionByName(windows).groupBy("pack")).applyInArrow(cut, result)

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).set_column(0, "doc_id", pa.array(np.zeros(batch.num_rows, np.int64)))
            pack = Pack(rows, window)
            kept = pa.array(_joined_words(pack, np.ones(len(pack.hashes), bool)), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), pa.array(np.diff(pack.words.first)), pa.array([[]] * batch.num_rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), kept], ["doc_id", "n_words", "spans", "kept"])

    return found.unionByName(docs.where("doc_id IS NULL").select("doc_id", "text").mapInArrow(untouched, result))
