"""Token ids of a corpus in compressed files: a static range asymmetric numeral system.

A file's rows are segments of whole documents. A segment has one frequency table
and blocks of ids coded with it. Within a block, ids take turns over many coder
states (lanes), so a block is coded and decoded a lane-wide step at a time. A
segment lists where each block begins (its checkpoint) and the block's checksum, so
blocks can be decoded apart from each other. The files are Parquet, which any store
that Spark reaches can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightline.llm.arrays import forget, slices, text_bytes
from freightline.llm.bpe import Memory, load_tokenizer, stretches

SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MASK = np.uint64((1 << SCALE) - 1)
BLOCK_TOKENS = 1 << 19
SEGMENT_TOKENS = 1 << 21
LANES = 4096
#: Ids that a worker remembers before it starts anew.
REMEMBERED_IDS = 1 << 23


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and shares of 2**SCALE for each in proportion to how often it occurs, at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    exact = counts[symbols] * ((1 << SCALE) - len(symbols)) / max(len(ids), 1)
    shares = exact.astype(np.int64) + 1
    if len(shares):
        shares[np.argmax(shares)] += (1 << SCALE) - shares.sum()
    return symbols, shares


def lanes(n: int) -> int:
    """Coder states for a block of n ids: enough to work in wide steps, few beside the ids."""
    return int(min(LANES, max(1, n // 64)))


def encode_block(ranks: np.ndarray, shares: np.ndarray) -> bytes:
    """Code places in the frequency table. The result begins with the states that decoding starts from."""
    n, width = len(ranks), lanes(len(ranks))
    below = np.cumsum(shares) - shares
    share, below, state, words = shares.astype(np.uint64)[ranks], below.astype(np.uint64)[ranks], np.full(width, LOW), []
    for at in range((n - 1) // width * width, -1, -width):
        f, c = share[at : at + width], below[at : at + width]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        q = x // f
        state[: len(f)] = (q << np.uint64(SCALE)) + (x - q * f) + c
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, n: int, shares: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The places that ``encode_block`` coded; ``place`` has the place of each of the 2**SCALE slots."""
    width = lanes(n)
    state = np.frombuffer(data, "<u8", width).astype(np.uint64)
    words, read = np.frombuffer(data, "<u4", offset=8 * width).astype(np.uint64), 0
    share, below = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
    out = np.empty(n, np.int64)
    for at in range(0, n, width):
        x = state[: min(width, n - at)]
        slot = x & MASK
        out[at : at + len(x)] = r = place[slot]
        x = share[r] * (x >> np.uint64(SCALE)) + slot - below[r]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << WORD | words[read : read + len(low)]
        read += len(low)
        state[: len(x)] = x
    return out


class Encoder:
    """Token ids of whole texts; a remembered stretch doesn't go through the tokenizers library again."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self._forget()

    def _forget(self) -> None:
        self.memory, self.ids, self.used = Memory(), np.empty(1 << 20, np.int32), 0

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        if self.used > REMEMBERED_IDS:
            self._forget()
        start, end, hashes, first = stretches(data, offsets)

        def learn(rows: np.ndarray) -> np.ndarray:
            texts = [data[a:b].tobytes().decode() for a, b in zip(start[rows].tolist(), end[rows].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            begin, total = self.used + np.cumsum(sizes) - sizes, int(sizes.sum())
            if self.used + total > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.empty(self.used + 2 * total, np.int32)])
            self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(found), np.int32, total)
            self.used += total
            return begin << 32 | sizes

        place = self.memory.recall(hashes, learn)
        begin, sizes = place >> 32, place & 0xFFFFFFFF
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[first])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


forget.append(encoder.cache_clear)


SEGMENT = "part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbols binary, shares binary, block_starts array<long>, block_crc32s array<long>, payload binary"

ARROW_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("symbols", pa.binary()), ("shares", pa.binary()), ("block_starts", pa.list_(pa.int64())), ("block_crc32s", pa.list_(pa.int64())), ("payload", pa.binary()),
])


def _segment(part: int, number: int, doc_ids: list, sizes: np.ndarray, ids: np.ndarray) -> dict:
    symbols, shares = frequencies(ids)
    rank = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 1, np.int64)
    rank[symbols] = np.arange(len(symbols))
    blocks = [encode_block(rank[ids[at : at + BLOCK_TOKENS]], shares) for at in range(0, len(ids), BLOCK_TOKENS)]
    return {
        "part": part, "segment": number, "n_tokens": len(ids), "doc_ids": doc_ids, "doc_tokens": sizes.tolist(),
        "symbols": symbols.astype("<u4").tobytes(), "shares": shares.astype("<u4").tobytes(),
        "block_starts": np.cumsum([0, *map(len, blocks)]).tolist(), "block_crc32s": [*map(zlib.crc32, blocks)], "payload": b"".join(blocks),
    }


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (doc_id integer, text) below ``path`` in ascending order of doc_id, ``end_id`` after each document.

    Null and empty texts give the end id only. Null ids come first; rows with equal
    ids follow each other, ordered by text. The folder must not exist yet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, doc_ids, sizes, count = TaskContext.get().partitionId(), 0, [], [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_segment(part, number, doc_ids, np.concatenate(sizes), np.concatenate(held))], ARROW_SEGMENT)

        for rows in slices(batches, max_bytes=1 << 19):
            ids, n = encoder(tokenizer_path).encode(*text_bytes(rows.column("text")))
            held.append(np.insert(ids, np.cumsum(n), end_id))
            doc_ids += rows.column("doc_id").to_pylist()
            sizes.append(n + 1)
            count += len(held[-1])
            if count >= SEGMENT_TOKENS:
                yield close()
                number, held, doc_ids, sizes, count = number + 1, [], [], [], 0
        if doc_ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").sort("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, SEGMENT).write.option("compression", "none").parquet(path)


def decode_segment(row: dict) -> np.ndarray:
    """All ids of a segment. A block whose checksum is wrong raises ValueError."""
    symbols, shares = np.frombuffer(row["symbols"], "<u4").astype(np.int64), np.frombuffer(row["shares"], "<u4").astype(np.int64)
    place, payload, out = np.repeat(np.arange(len(shares), dtype=np.int32), shares), row["payload"], []
    for k, crc in enumerate(row["block_crc32s"]):
        block = payload[row["block_starts"][k] : row["block_starts"][k + 1]]
        if zlib.crc32(block) != crc:
            raise ValueError(f"part {row['part']}, segment {row['segment']}: block {k} is damaged")
        out.append(symbols[decode_block(block, min(BLOCK_TOKENS, row["n_tokens"] - k * BLOCK_TOKENS), shares, place)])
    return np.concatenate(out)


def _map_segments(spark: SparkSession, path: str, columns: dict[str, tuple[str, pa.DataType]], per_document) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_id", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()), *((k, v[1]) for k, v in columns.items())])
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, ends = decode_segment(row).astype("<u4"), np.cumsum(row["doc_tokens"])
                before = ends - row["doc_tokens"]
                n = len(ends)
                made = [per_document(ids[a:b]) for a, b in zip(before, ends)]
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(before), pa.array(row["doc_tokens"], pa.int64()), pa.array(made, *[v[1] for v in columns.values()])], schema=schema)

    kinds = ", ".join(f"{k} {v[0]}" for k, v in columns.items())
    decoded = spark.read.schema(SEGMENT).parquet(path).mapInArrow(run, f"part int, segment int, doc_id long, before long, n_tokens long, {kinds}")
    # Where each segment begins: by part first, so that no task sees a row for every segment.
    index = spark.read.schema(SEGMENT).parquet(path).select("part", "segment", F.col("n_tokens").alias("size"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(earlier().orderBy("part")), F.lit(0)).alias("part_start"))
    starts = index.select("part", "segment", F.coalesce(F.sum("size").over(earlier("part").orderBy("segment")), F.lit(0)).alias("segment_start")).join(parts, "part")
    return decoded.join(starts, ["part", "segment"]).select("doc_id", (F.col("part_start") + F.col("segment_start") + F.col("before")).alias("start"), "n_tokens", *columns)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens, ids."""
    return _map_segments(spark, path, {"ids": ("array<int>", pa.list_(pa.int32()))}, lambda ids: ids.astype(np.int32))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens, and ids_crc32 over its ids as little-endian 32-bit integers."""
    return _map_segments(spark, path, {"ids_crc32": ("long", pa.int64())}, lambda ids: zlib.crc32(ids.tobytes()))
