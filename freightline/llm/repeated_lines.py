"""Lines that are like an earlier line: an exact similarity join of word sets.

A line's words are ordered by how rare they are. Two sets with a similarity of t share a
word among the first n - ceil(t n) + 1 of each, so only such prefix words are joined.

1. Equal sets are one from here on: that of the earliest line.
2. Lines that meet in a prefix word are linked if their lengths, the word's places and
   small sketches of both sets allow enough words in common.
3. Linked lines meet with their whole sets, and each is compared with those before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.arrays import Hasher, mix, slices, text_bytes, words
from freightline.llm.exchange import HELD, buckets, from_planes, numbers, planes, split
from freightline.llm.storage import stored
from freightline.operators.components import component_stars

#: Counters of word frequencies. Words may share one; that costs speed, never a match.
COUNTERS = 1 << 20
#: 64-bit words of the filter for linked lines. Where it is full, more sets are sent than needed.
FILTER_WORDS = 1 << 20
#: Parts in which tasks hand on an array that they fill together.
ARRAY_PARTS = 1024
#: Words of the lines that one task compares; larger groups are done in pieces, each against each.
PIECE = 4_000_000
#: Up to this size, all lines that share a word are compared side by side.
FEW = 512
KEY_BYTES = 5


class LineSets(NamedTuple):
    """Distinct words (hashes) of every line that has any, the rarest first."""

    text: np.ndarray
    line: np.ndarray
    hashes: np.ndarray
    #: Where each line's words begin, and one more entry for the end.
    first: np.ndarray


def filled_together(rows: DataFrame, size: int, fill: Callable[[pa.RecordBatch, np.ndarray], None], join: np.ufunc) -> np.ndarray:
    """An array of ``size`` 64-bit numbers that every task fills for its rows, joined over all tasks."""
    kinds, schema = "part int, data binary", pa.schema([("part", pa.int32()), ("data", pa.binary())])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            fill(batch, total)
        yield pa.RecordBatch.from_pylist([{"part": p, "data": planes(x)} for p, x in enumerate(np.split(total, ARRAY_PARTS)) if x.any()], schema)

    def meet(table: pa.Table) -> pa.Table:
        total = np.zeros(size // ARRAY_PARTS, np.int64)
        for data in table["data"]:
            join(total, from_planes(data.as_py(), np.int64), out=total)
        return pa.table({"part": table["part"][:1], "data": pa.array([planes(total)], pa.binary())}, schema)

    out = np.zeros((ARRAY_PARTS, size // ARRAY_PARTS), np.int64)
    for row in rows.mapInArrow(make, kinds).groupBy("part").applyInArrow(meet, kinds).toArrow().to_pylist():
        out[row["part"]] = from_planes(row["data"], np.int64)
    return out.ravel()


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def word_ranks(docs: DataFrame) -> np.ndarray:
    """For each counter, how often its words occur in all texts, as a power of two; 0 means at most once."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for rows in slices([batch]):
            data, offsets = text_bytes(rows.column("text"))
            found = words(data, offsets)
            total += np.bincount(_slots(Hasher(data, fold=True).spans(found.start, found.end)), minlength=COUNTERS)

    return np.maximum(np.frexp(filled_together(docs.select("text"), COUNTERS, count, np.add))[1] - 1, 0).astype(np.uint8)


def rare_first(owner: np.ndarray, hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Order words by owner (ascending already), rank and hash."""
    rank = ranks[_slots(hashes)].astype(np.uint64)
    short = owner.astype(np.uint64) << np.uint64(44) | rank << np.uint64(38) | hashes >> np.uint64(26)
    order = np.argsort(short)
    short, its = short[order], hashes[order]
    tied = (short[1:] == short[:-1]) & (its[1:] != its[:-1])
    return np.lexsort((hashes, rank, owner)) if tied.any() or (len(owner) and owner[-1] >= 1 << 20) else order


def line_sets(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> LineSets:
    found = words(data, offsets)
    hashes = Hasher(data, fold=True).spans(found.start, found.end)
    text, feeds = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first)), np.flatnonzero(data == 10)
    line = np.searchsorted(feeds, found.start) - np.searchsorted(feeds, offsets[:-1])[text]
    new = np.append(True, (text[1:] != text[:-1]) | (line[1:] != line[:-1]))[: len(text)]
    owner = np.cumsum(new) - 1
    hashes = hashes[rare_first(owner, hashes, ranks)]
    once = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(text)]
    return LineSets(text[new], line[new], hashes[once], np.searchsorted(owner[once], np.arange(new.sum() + 1)))


def line_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every line: its text, its place there, and where it begins (one more entry for the end). A line feed belongs to the line that it ends."""
    feeds = np.flatnonzero(data == 10)
    before = np.searchsorted(feeds, offsets)
    lines = np.diff(before) + 1
    text = np.repeat(np.arange(len(lines)), lines)
    line = np.arange(len(text)) - np.repeat(np.cumsum(lines) - lines, lines)
    first = np.full(len(text) + 1, len(data))
    first[:-1][line == 0] = offsets[:-1]
    first[:-1][line > 0] = feeds + 1
    return text, line, first


def line_numbers(doc_ids: np.ndarray, line: np.ndarray) -> np.ndarray:
    """A number for each line. Two lines may share one; they are then compared more than needed."""
    return mix(mix(doc_ids.astype(np.int64).view(np.uint64)) + line.astype(np.uint64)).view(np.int64)


def sketches(sets: LineSets) -> list[np.ndarray]:
    """128 bits for each set, in two halves. A word flips one bit, so sets differ in at least as many words as bits."""
    bit = np.uint64(1) << (sets.hashes >> np.uint64(1) & np.uint64(63))
    return [np.bitwise_xor.reduceat(np.where(sets.hashes & np.uint64(1) == half, bit, np.uint64(0)), sets.first[:-1]).view(np.int64) for half in (0, 1)]


def prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes - -(-sizes * percent // 100) + 1


def _signed_lines(docs: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """Per line with words: its place, a digest of its set in two numbers, and what the join of prefix words needs.

    ``keys`` are the prefix words that occur more than once, shortened; ``skipped`` words come before them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("number", pa.int64()), ("digest", pa.int64()), ("check", pa.int64()), ("size", pa.int32()), ("skipped", pa.int32()), ("even", pa.int64()), ("odd", pa.int64()), ("keys", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            sets = line_sets(*text_bytes(rows.column("text")), shared.value)
            if len(sets.line):
                first, size = sets.first, np.diff(sets.first)
                doc_id = rows.column("doc_id").to_numpy()[sets.text]
                digest, check = (np.add.reduceat(mix(sets.hashes ^ np.uint64(salt)), first[:-1]).view(np.int64) for salt in (0, 0x5851F42D4C957F2D))
                place = np.arange(len(sets.hashes)) - np.repeat(first[:-1], size)
                prefix = place < np.repeat(prefix_sizes(size, percent), size)
                single = prefix & (shared.value[_slots(sets.hashes)] == 0)
                skipped = np.add.reduceat(single.astype(np.int32), first[:-1])
                short = np.ascontiguousarray(sets.hashes[prefix & ~single] >> np.uint64(64 - 8 * KEY_BYTES)).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()
                ends = np.append(0, np.cumsum(prefix_sizes(size, percent) - skipped)) * KEY_BYTES
                keys = [short[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                columns = [doc_id, sets.line.astype(np.int32), line_numbers(doc_id, sets.line), digest, check, size.astype(np.int32), skipped.astype(np.int32), *sketches(sets)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(keys, pa.binary())], schema=schema)

    return docs.mapInArrow(run, "doc_id long, line int, number long, digest long, check long, size int, skipped int, even long, odd long, keys binary")


class Postings(NamedTuple):
    """Prefix words of lines, sorted by word and the line's size."""

    key: np.ndarray
    number: np.ndarray
    size: np.ndarray
    place: np.ndarray
    even: np.ndarray
    odd: np.ndarray

    def may_match(self, a: np.ndarray | int, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether lengths, places of the common word and sketches allow the similarity."""
        n, m = self.size[a], self.size[b]
        # Of signed numbers, numpy counts the bits of the absolute value.
        differ = sum(np.bitwise_count((half[a] ^ half[b]).view(np.uint64)).astype(np.int64) for half in (self.even, self.odd))
        shared = np.minimum(n - self.place[a], m - self.place[b]) + np.minimum(self.place[a], self.place[b])
        return (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & ((100 + percent) * shared >= percent * (n + m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def connecting_pairs(rows: Postings, percent: int) -> np.ndarray:
    """Pairs of postings that connect all lines which may match, word by word."""
    begin = np.flatnonzero(np.append(True, rows.key[1:] != rows.key[:-1])[: len(rows.key)])
    size = np.diff(np.append(begin, len(rows.key)))
    pairs = [np.zeros((0, 2), np.int64)]
    at = np.flatnonzero(np.repeat((size > 1) & (size <= FEW), size))
    end = np.repeat(begin + size, size)
    known = np.arange(len(rows.key))  # a posting that this one is connected with
    for step in range(1, FEW):
        at = at[at + step < end[at]]
        # Sizes ascend, so what is too long now stays so.
        at = at[100 * rows.size[at] >= percent * rows.size[at + step]]
        if not len(at):
            break
        good = at[known[at] != known[at + step]]
        good = good[rows.may_match(good, good + step, percent)]
        pairs.append(np.stack([good, good + step], axis=1))
        known[good + step] = known[good]
        known[at] = known[known[at]]
    for start, n in zip(begin[size > FEW].tolist(), size[size > FEW].tolist()):
        # Near copies are soon connected, and then need no more comparing.
        labels, sizes = np.arange(n), rows.size[start : start + n]
        fits = np.searchsorted(sizes * percent, 100 * sizes, side="right")
        for k in range(n - 1):
            rest = k + 1 + np.flatnonzero(labels[k + 1 : fits[k]] != labels[k])
            near = start + rest[rows.may_match(start + k, start + rest, percent)] if len(rest) else rest
            if len(near):
                near = near[np.unique(labels[near - start], return_index=True)[1]]
                pairs.append(np.stack([np.full(len(near), start + k), near], axis=1))
                labels[np.isin(labels, labels[near - start])] = labels[k]
    return np.concatenate(pairs)


def _links(firsts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between numbers of lines that may match, with their sizes."""
    parts = buckets(firsts.sparkSession)
    kinds = dict(zip(Postings._fields, (np.uint64, np.int64, np.int32, np.int32, np.int64, np.int64)))
    schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in kinds)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Postings] = []

        def flush() -> pa.RecordBatch:
            rows = Postings(*map(np.concatenate, zip(*held)))
            rows = Postings(*(x[np.argsort(rows.key)] for x in rows))
            return pa.RecordBatch.from_pylist([{"part": p, **{c: planes(x[chosen]) for c, x in rows._asdict().items()}} for p, chosen in enumerate(split(mix(rows.key), parts)) if len(chosen)], schema)

        for batch in batches:
            keys = batch.column("keys").to_pylist()
            n = np.array([len(k) // KEY_BYTES for k in keys], np.int64)
            whole = np.zeros((int(n.sum()), 8), np.uint8)
            whole[:, :KEY_BYTES] = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, KEY_BYTES)
            number, size, skipped, even, odd = (np.repeat(batch.column(c).to_numpy(), n) for c in ("number", "size", "skipped", "even", "odd"))
            place = np.arange(len(whole)) - np.repeat(np.cumsum(n) - n, n) + skipped
            held.append(Postings(whole.view(np.uint64).ravel(), number, size, place.astype(np.int32), even, odd))
            if sum(len(x.key) for x in held) >= HELD:
                yield flush()
                held.clear()
        if held:
            yield flush()

    def link(table: pa.Table) -> pa.Table:
        rows = Postings(*(numbers(table, c, kind) for c, kind in kinds.items()))
        order = np.lexsort((rows.size, rows.key))
        rows = Postings(*(x[order] for x in rows))
        rows = rows._replace(size=rows.size.astype(np.int64), place=rows.place.astype(np.int64))
        a, b = connecting_pairs(rows, percent).T
        once = np.unique(np.stack([rows.number[a], rows.number[b]], axis=1), axis=0, return_index=True)[1]
        a, b = a[once], b[once]
        return pa.table({"a": rows.number[a], "b": rows.number[b], "size_a": rows.size[a], "size_b": rows.size[b]})

    packed = firsts.mapInArrow(pack, ", ".join(["part int", *(f"{c} binary" for c in kinds)]))
    return packed.groupBy("part").applyInArrow(link, "a long, b long, size_a long, size_b long")


def with_earlier_match(sets: list[np.ndarray], percent: int) -> list[int]:
    """Which sets are similar to one before them; each has its rarest words first."""
    seen: dict[int, list[tuple[int, int]]] = defaultdict(list)
    found = []
    for k, tokens in enumerate(sets):
        n, tried = len(tokens), set()
        prefix = tokens[: int(prefix_sizes(np.array(n), percent))].tolist()
        for place, token in enumerate(prefix):
            for other, its_place in seen[token]:
                m = len(sets[other])
                if other not in tried and 100 * min(n, m) >= percent * max(n, m) and (100 + percent) * (min(n - place, m - its_place) + min(place, its_place)) >= percent * (n + m):
                    tried.add(other)
                    shared = len(np.intersect1d(tokens, sets[other], assume_unique=True))
                    if 100 * shared >= percent * (n + m - shared):
                        found.append(k)
                        break
            else:
                continue
            break
        for place, token in enumerate(prefix):
            seen[token].append((k, place))
    return found


def _tasks(links: DataFrame) -> DataFrame:
    """Per linked line: its number, the group ``rough`` that links connect it with, and the tasks (large, work, pair) it takes part in."""
    ends = F.array(F.struct(F.col("a").alias("number"), F.col("size_a").alias("size")), F.struct(F.col("b").alias("number"), F.col("size_b").alias("size")))
    lines = links.select(F.explode(ends).alias("end")).select("end.*").groupBy("number").agg(F.max("size").alias("size"))
    located = lines.join(component_stars(links), F.col("number") == F.col("node"), "left").select("number", "size", F.coalesce("component", "number").alias("rough"))
    groups = located.groupBy("rough").agg(F.ceil(F.sum("size") / PIECE).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("number"), F.col("pieces")).cast("int")
    each = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.struct(F.least(piece, other).alias("one"), F.greatest(piece, other).alias("two")))
    # Small groups go to tasks many at a time.
    work = F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("rough"), F.lit(16 * buckets(links.sparkSession)))).otherwise(F.col("rough"))
    return located.join(groups, "rough").select("number", "rough", (F.col("pieces") > 1).alias("large"), work.alias("work"), each.alias("each"))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Rows (doc_id, line) for lines of ``docs`` (doc_id integer, text) that are like an earlier one.

    Lines count from 0 and end with a line feed; documents follow by doc_id, which is
    unique. Two lines are alike when their sets of words, lower-cased in A-Z, have a Jaccard
    similarity of ``percent`` / 100 or more. Lines without words, null texts and rows with a
    null id match nothing.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    ranks = word_ranks(docs)
    signed = stored(_signed_lines(docs, ranks, percent), "lines")
    of_set, place = signed.groupBy("digest", "check"), ["doc_id", "line"]
    firsts = of_set.agg(F.min(F.struct(*place, "number", "size", "skipped", "even", "odd", "keys")).alias("first")).select("first.*")
    equal = signed.select(*place).join(of_set.agg(F.min(F.struct(*place)).alias("first")).select("first.*"), place, "left_anti")

    tasks = stored(_tasks(stored(_links(firsts, percent), "links")), "tasks")

    def mark(batch: pa.RecordBatch, total: np.ndarray) -> None:
        number = batch.column("number").to_numpy().view(np.uint64)
        np.bitwise_or.at(total.view(np.uint64), (number >> np.uint64(6)) % np.uint64(FILTER_WORDS), np.uint64(1) << (number & np.uint64(63)))

    context = docs.sparkSession.sparkContext
    linked, shared = context.broadcast(filled_together(tasks.select("number"), FILTER_WORDS, mark, np.bitwise_or).view(np.uint64)), context.broadcast(ranks)

    def linked_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            data, offsets = text_bytes(rows.column("text"))
            text, line, first = line_places(data, offsets)
            doc_id = rows.column("doc_id").to_numpy()[text]
            number = line_numbers(doc_id, line)
            bits = number.view(np.uint64)
            chosen = (linked.value[(bits >> np.uint64(6)) % np.uint64(FILTER_WORDS)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)
            # Few lines are linked, and only their words are looked up again.
            length = np.diff(first)
            sets = line_sets(data[np.repeat(chosen, length)], np.append(0, np.cumsum(length[chosen])), shared.value)
            its = np.flatnonzero(chosen)[sets.text]
            hashes = [sets.hashes[a:b].tobytes() for a, b in zip(sets.first[:-1], sets.first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[its]), pa.array(line[its].astype(np.int32)), pa.array(number[its]), pa.array(hashes, pa.binary())], ["doc_id", "line", "number", "hashes"])

    def match(table: pa.Table) -> pa.Table:
        ids, line, rough, out = *(table[c].to_numpy() for c in ("doc_id", "line", "rough")), []
        order = np.lexsort((line, ids, rough))
        for rows in np.split(order, np.flatnonzero(np.diff(rough[order])) + 1):
            out.append(rows[with_earlier_match([np.frombuffer(table["hashes"][int(r)].as_py(), np.uint64) for r in rows], percent)])
        found = np.concatenate(out).astype(np.int64)
        return pa.table({"doc_id": ids[found], "line": line[found]})

    met = docs.mapInArrow(linked_sets, "doc_id long, line int, number long, hashes binary").join(tasks, "number")
    alike = met.select("doc_id", "line", "rough", "large", "work", F.explode("each").alias("pair"), "hashes").groupBy("large", "work", "pair").applyInArrow(match, "doc_id long, line int")
    return alike.unionByName(equal).distinct()


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines, n_removed, and the text without the lines that ``repeated_lines`` lists."""
    gone = repeated_lines(docs, percent).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("gone"))
    joined = docs.select("doc_id", "text").join(gone, F.col("doc_id") == F.col("id"), "left")
    # Lines are a column of their own, so that a text is split once and not again for each line.
    cut = joined.select("doc_id", "text", F.split("text", "\n").alias("lines"), F.coalesce("gone", F.array().cast("array<int>")).alias("found"))
    kept = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "found"), lambda i: F.get("lines", i)), "\n")
    return cut.select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.size("found").alias("n_removed"), F.when(F.size("found") > 0, kept).otherwise(F.col("text")).alias("text"))
