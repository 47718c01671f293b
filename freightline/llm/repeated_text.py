"""Remove passages that an earlier document holds, by sorting suffixes of many texts at once.

Only stretches of text that two documents may share need sorting. A text's windows
of LENGTH bytes are grouped by their marker, the smallest hash among the short
strings inside a window; equal windows have equal markers.

1. Markers are dealt out by value, which tells each document which of its markers
   another document has too.
2. Stretches of text around shared markers are dealt out by marker. Each group of
   stretches gets a Burrows-Wheeler transform and common prefix lengths, built
   column by column: each round puts one more byte in front of every stretch and
   merges the new suffixes into the sorted sequence, front to back.
3. Neighbours that share LENGTH bytes are equal windows; all but those of the
   smallest document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from freightline.llm.arrays import Hasher, mix, slices, text_bytes
from freightline.llm.exchange import by_document, buckets, from_planes, planes, shared_keys, split

LENGTH = 50
MARKER = 24
#: Markers are hashes of so many bits. Unlike strings with one marker are told apart when they are sorted.
MARKER_BITS = 48
#: Windows that a stretch covers at most.
COVERED = 24
#: Bytes of stretches that a task holds before it passes them on.
HELD_BYTES = 8 << 20
#: Longer than any text.
FAR = 1 << 40
#: Stretches sorted at once, but for more that share one marker.
SORTED = 4_000


def marked_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one marker: marker, text, start of the first window and of the last."""
    n = len(data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none.astype(np.uint64), none, none, none
    at = np.arange(len(data) - MARKER + 1)
    least = Hasher(data).spans(at, at + MARKER) >> np.uint64(64 - MARKER_BITS)
    width, reach = 1, LENGTH - MARKER + 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[reach - width : reach - width + n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:n] == text[LENGTH - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text[1:n] != text[: n - 1])
    first = np.flatnonzero(new)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    parts = (last - first) // COVERED + 1
    if (parts > 1).any():
        begin = np.repeat(first, parts) + COVERED * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        first, last = begin, np.minimum(begin + COVERED - 1, np.repeat(last, parts))
    return least[first], text[first], first, last


def sort_suffixes(data: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all suffixes of the strings data[start:end], column by column.

    Returns string, begin (in data) and common prefix with the suffix before (up to
    ``depth``) for each suffix in order. Strings follow each other in data. The sequence ``before`` is the collection's
    Burrows-Wheeler transform: the byte in front of each suffix, or 0 at a string's
    begin. Sorting it stably gives the order of all suffixes one byte longer.
    """
    count = len(start)
    first = np.zeros(len(data) + 1, bool)
    first[start[end > start]] = True
    start, end = start.astype(np.int32), end.astype(np.int32)
    begin, common, fresh = end.copy(), np.zeros(count, np.uint8), np.ones(count, bool)
    follow = np.append(data, 0).astype(np.uint8) + np.uint8(1)  # no byte of UTF-8 text is 255
    before = np.where(end > start, follow[end - 1], 0).astype(np.uint8)
    last_column = before.copy()
    while fresh.any():
        order = np.argsort(before, kind="stable")[np.count_nonzero(before == 0) :]
        symbol, new = before[order], fresh[order]
        size = count + len(order)
        old, put = count + np.flatnonzero(~new), count + np.flatnonzero(new)
        longer_common = np.zeros(size, np.uint8)
        longer_common[old] = common[count:]
        # Common prefixes change where a new suffix comes in: at itself and right after.
        joint = np.flatnonzero(new | np.append(False, new[:-1]))
        longer_common[count + joint] = 0
        same = joint[(joint > 0) & (symbol[joint] == symbol[joint - 1])]
        if len(same):
            left, right = order[same - 1] + 1, order[same] + 1
            down = np.argsort(-left, kind="stable")  # so that reduceat reads each range only
            shared = np.minimum.reduceat(np.append(common, 0), np.stack([left[down], right[down]], axis=1).ravel())[::2]
            longer_common[count + same[down]] = np.minimum(shared + 1, depth)
        at = begin[order[put - count]] - 1
        longer_begin, longer_before = np.empty(size, np.int32), np.empty(size, np.uint8)
        longer_begin[:count], longer_begin[old], longer_begin[put] = end, begin[count:], at
        longer_before[:count], longer_before[old] = last_column, before[count:]
        longer_before[put] = np.where(first[at], 0, follow[at - 1])
        begin, before, common = longer_begin, longer_before, longer_common
        fresh = np.zeros(size, bool)
        fresh[put] = before[put] > 0
    string = np.searchsorted(end, begin, side="right")
    string[:count] = np.arange(count)
    return string, begin, common


def earliest_holders(data: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the strings that a smaller document has too: string, and begin in data."""
    string, begin, common = sort_suffixes(data, start, end)
    group = np.flatnonzero(common < LENGTH)
    smallest = np.repeat(np.minimum.reduceat(doc[string], group), np.diff(np.append(group, len(string))))
    found = smallest < doc[string]
    return string[found], begin[found]


def groups_to_sort(markers: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """The stretches with each marker that more than one document has; long runs are cut, so one may have several alone."""
    order = np.argsort(markers, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(markers[order])) + 1)
    return [g for g in groups if (ids[g] != ids[g[:1]]).any()]


class _Stretches:
    """Stretches of text with their marker, document and place; equal ones are kept for the smallest document only."""

    def __init__(self, markers, ids, starts, sizes, data):
        self.markers, self.ids, self.starts, self.sizes, self.data = markers, ids, starts, sizes, data

    def settle(self) -> tuple[_Stretches, np.ndarray]:
        """The stretches left, and rows (document, start, end) for those that a smaller document has as a whole."""
        end = np.cumsum(self.sizes)
        content = Hasher(self.data).spans(end - self.sizes, end)
        order = np.lexsort((self.ids, content))
        head = np.append(True, content[order][1:] != content[order][:-1])[: len(order)]
        least = self.ids[order][np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
        later = np.sort(order[self.ids[order] > least])
        left = np.ones(len(order), bool)
        left[later] = False
        removed = np.stack([self.ids[later], self.starts[later], self.starts[later] + self.sizes[later]])
        return self.take(np.flatnonzero(left)), removed

    def take(self, rows: np.ndarray) -> _Stretches:
        begin, sizes = (np.cumsum(self.sizes) - self.sizes)[rows], self.sizes[rows]
        at = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return _Stretches(self.markers[rows], self.ids[rows], self.starts[rows], sizes, self.data[at])


def _repeated_spans(marked: DataFrame, parts: int) -> DataFrame:
    """Rows (id, spans): parts of a document, as pairs of start and end, that a smaller document has too."""
    columns = ("markers", "ids", "starts", "sizes")
    schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in (*columns, "data", "removed"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[_Stretches] = []

        def flush() -> pa.RecordBatch:
            every = _Stretches(*(np.concatenate([getattr(h, c) for h in held]) for c in (*columns, "data")))
            left, removed = every.settle()
            far, out, press = np.array_split(np.arange(removed.shape[1]), parts), [], zstandard.ZstdCompressor(level=1)
            for p, rows in enumerate(split(mix(left.markers), parts)):
                one = left.take(rows)
                out.append({"part": p, **{c: planes(getattr(one, c)) for c in columns}, "data": press.compress(one.data.tobytes()), "removed": planes(removed[:, far[p]].ravel())})
            return pa.RecordBatch.from_pylist(out, schema)

        for rows in slices(batches):
            data, offsets = text_bytes(rows.column("text"))
            markers, text, first, last = marked_runs(data, offsets)
            asked = [np.frombuffer(b"".join(m), np.uint64) for m in rows.column("markers").to_pylist()]
            own = mix(np.arange(len(asked), dtype=np.uint64) + np.uint64(1))
            wanted = np.flatnonzero(np.isin(markers ^ own[text], np.concatenate(asked) ^ np.repeat(own, [*map(len, asked)])))
            first, sizes, text = first[wanted], last[wanted] - first[wanted] + LENGTH, text[wanted]
            at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            held.append(_Stretches(markers[wanted], rows.column("doc_id").to_numpy()[text], first - offsets[text], sizes, data[at]))
            if sum(len(h.data) for h in held) >= HELD_BYTES:
                yield flush()
                held.clear()
        if sum(len(h.data) for h in held):
            yield flush()

    def compare(table: pa.Table) -> pa.Table:
        unpress = zstandard.ZstdDecompressor()
        data = np.frombuffer(b"".join(unpress.decompress(x) for x in table["data"].to_pylist()), np.uint8)
        every, removed = _Stretches(*(np.concatenate([from_planes(x, np.uint64 if c == "markers" else np.int64) for x in table[c].to_pylist()]) for c in columns), data).settle()
        spans = [*(from_planes(x, np.int64).reshape(3, -1) for x in table["removed"].to_pylist()), removed]
        batch: list[np.ndarray] = []
        held = 0
        for group in [*groups_to_sort(every.markers, every.ids), None]:
            if group is not None:
                batch.append(group)
                held += len(group)
            if batch and (group is None or held >= SORTED):
                some = every.take(np.concatenate(batch))
                end = np.cumsum(some.sizes)
                string, begin = earliest_holders(some.data, end - some.sizes, end, some.ids)
                start = some.starts[string] + begin - (end - some.sizes)[string]
                spans.append(np.stack([some.ids[string], start, start + LENGTH]))
                batch, held = [], 0
        ids, start, end = np.concatenate(spans, axis=1)
        order = np.lexsort((start, ids))
        ids = ids[order]
        # Each document's places get a range of their own, so that all are joined at once.
        shift = np.cumsum(np.append(False, np.diff(ids) != 0)[: len(ids)]) * FAR
        start, end = _joined(start[order] + shift, end[order] + shift)
        spans = np.stack([start % FAR, end % FAR], axis=1)
        found = [(d, s) for d, (s,) in by_document(ids[np.searchsorted(shift, start // FAR * FAR)], spans)]
        return pa.table({"id": pa.array([d for d, _ in found], pa.int64()), "spans": pa.array([s.tobytes() for _, s in found], pa.binary())})

    packed = marked.mapInArrow(pack, "part int, markers binary, ids binary, starts binary, sizes binary, data binary, removed binary")
    return packed.groupBy("part").applyInArrow(compare, "id long, spans binary").groupBy("id").agg(F.collect_list("spans").alias("spans"))


def _joined(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order of start, with those that touch or overlap made one."""
    reach = np.maximum.accumulate(end)
    new = np.append(True, start[1:] > reach[:-1])[: len(start)]
    return start[new], reach[np.append(new[1:], True)[: len(start)]]


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id integer, text): doc_id, n_bytes, spans, kept.

    A byte is removed if a string of LENGTH bytes that covers it also starts in a
    document with a smaller doc_id; strings are those of the input. ``spans`` lists the
    removed runs as (start, end) in bytes, ``kept`` is what is left of the UTF-8 text,
    which may begin or end within a character. Null counts as empty. doc_id is unique;
    rows with a null id keep all their text.
    """
    parts = buckets(docs.sparkSession)
    docs = docs.select("doc_id" if docs.schema["doc_id"].dataType == LongType() else F.col("doc_id").cast("long"), "text")
    named = docs.where("doc_id IS NOT NULL")
    marked = named.join(shared_keys(named, lambda data, offsets: marked_runs(data, offsets)[:2]), F.col("doc_id") == F.col("id"))
    spans = _repeated_spans(marked.select("doc_id", "text", F.col("keys").alias("markers")), parts)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            out = []
            data, offsets = text_bytes(rows.column("text"))
            for k, (doc, found) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("spans").to_pylist())):
                text, runs = data[offsets[k] : offsets[k + 1]].tobytes(), []
                if found:
                    both = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
                    both = both[np.argsort(both[:, 0], kind="stable")]
                    runs = np.stack(_joined(*both.T), axis=1).tolist()
                edges = [0, *(x for run in runs for x in run), len(text)]
                out.append({"doc_id": doc, "n_bytes": len(text), "spans": [{"start": a, "end": b} for a, b in runs], "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            yield pa.RecordBatch.from_pylist(out, schema)

    nameless = docs.where("doc_id IS NULL").withColumn("spans", F.lit(None).cast("array<binary>"))
    # The texts are dealt out by doc_id as before, so Spark uses that exchange again.
    return named.join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans").unionByName(nameless).mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
