"""Numpy arrays of 64-bit keys, dealt out by key in packed rows.

A packed row holds thousands of (key, document) pairs, so that tasks exchange few
rows. Each task first settles what it can by itself: a key that occurs in many
documents of one task leaves it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.arrays import mix, slices, text_bytes

#: Pairs that a task holds before it passes them on.
HELD = 1_000_000


def buckets(spark: SparkSession) -> int:
    """Groups that keys are dealt to: a few for each shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def heads(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort pairs by key and document. Returns keys, documents, and for each pair where its key's first pair is."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys, docs, np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def split(keys: np.ndarray, parts: int) -> list[np.ndarray]:
    """Indices of the keys that each part gets."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


def numbers(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """All values of a column of ``planes``."""
    return np.concatenate([np.zeros(0, kind), *(from_planes(x, kind) for x in table[column].to_pylist() if x)])


def planes(values: np.ndarray) -> bytes:
    """Numbers with all first bytes first, then all second ones, and so on, compressed: small or sorted ones take little space."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def by_document(ids: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Each document with its part of the values."""
    order = np.argsort(ids, kind="stable")
    cuts = np.flatnonzero(np.diff(ids[order])) + 1
    if len(ids):
        yield from zip(ids[order][np.append(0, cuts)].tolist(), zip(*(np.split(v[order], cuts) for v in values)))


def shared_keys(docs: DataFrame, find: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], parts: int | None = None) -> DataFrame:
    """Rows (id, keys) for documents of ``docs`` (doc_id, text) with keys that another document has too.

    ``find`` gives the keys of a byte array's texts and the text of each. ``keys`` is a
    list of packed arrays. Where documents of one task share a key, they know it
    already, and one of them goes on to meet other tasks' documents. Keys are dealt to
    ``parts`` groups, a few for each shuffle partition unless given.
    """
    parts = parts or buckets(docs.sparkSession)
    schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "ids", "many", "known", "owners"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            keys, ids, _ = heads(np.concatenate([k for k, _ in held]), np.concatenate([i for _, i in held]))
            once = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
            keys, ids = keys[once], ids[once]
            head = np.append(True, keys[1:] != keys[:-1])
            size = np.diff(np.append(np.flatnonzero(head), len(head)))
            known = np.array_split(np.flatnonzero(np.repeat(size > 1, size)), parts)
            one, its, many = keys[head], ids[head], (size > 1).astype(np.uint8)
            return pa.RecordBatch.from_pylist([{"part": p, "keys": planes(one[c]), "ids": planes(its[c]), "many": planes(many[c]), "known": planes(keys[known[p]]), "owners": planes(ids[known[p]])} for p, c in enumerate(split(mix(one), parts))], schema)

        for rows in slices(batches):
            keys, text = find(*text_bytes(rows.column("text")))
            held.append((keys, rows.column("doc_id").to_numpy(zero_copy_only=False)[text]))
            if sum(len(k) for k, _ in held) >= HELD:
                yield flush()
                held.clear()
        if sum(len(k) for k, _ in held):
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        keys, ids, known, owners = (np.concatenate([from_planes(x, kind) for x in table[c].to_pylist()]) for c, kind in (("keys", np.uint64), ("ids", np.int64), ("known", np.uint64), ("owners", np.int64)))
        order = np.argsort(keys, kind="stable")
        many, keys, ids = numbers(table, "many", np.uint8)[order], keys[order], ids[order]
        head = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        size = np.diff(np.append(head, len(keys)))
        shared = np.repeat((size > 1) | (np.maximum.reduceat(many, head) > 0), size) if len(head) else np.zeros(0, bool)
        found = list(by_document(np.concatenate([ids[shared], owners]), np.concatenate([keys[shared], known])))
        return pa.table({"id": pa.array([d for d, _ in found], pa.int64()), "keys": pa.array([k.tobytes() for _, (k,) in found], pa.binary())})

    packed = docs.mapInArrow(pack, "part int, keys binary, ids binary, many binary, known binary, owners binary")
    return packed.groupBy("part").applyInArrow(meet, "id long, keys binary").groupBy("id").agg(F.collect_list("keys").alias("keys"))
