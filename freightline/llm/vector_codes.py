"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by rounds of assigning parts to entries and averaging them, over
all vectors. Most distances are never worked out: each part's distances to a few fixed
pivots are stored once, and in each round an entry's distances to the same pivots bound
how near it can be. A part tries entries from the lowest bound on and stops at the first
bound above the nearest distance found.

The driver only holds the codebooks, whose size doesn't depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.storage import stored
from freightline.llm.vectors import matrix, whole_vectors

PIVOTS = 12
#: Parts that are assigned side by side.
ROWS = 2048


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: each next one has the greatest sum of distances to those before."""
    chosen, total = [0], np.zeros(len(entries))
    while len(chosen) < min(count, len(entries)):
        total += pivot_distances(entries, entries[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((parts[:, None, :] - pivots) ** 2).sum(axis=2, dtype=np.float64)).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (the first of equally near ones) and its squared distance."""
    entry_to_pivots = pivot_distances(entries, pivots)
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), ROWS):
        mine, near = parts[at : at + ROWS], to_pivots[at : at + ROWS]
        bound = np.zeros((len(mine), len(entries)), np.float32)
        for p in range(len(pivots)):
            np.maximum(bound, np.abs(near[:, p, None] - entry_to_pivots[:, p]), out=bound)
        # Stored distances are rounded, so bounds give way a little.
        bound -= (near.max(axis=1, keepdims=True) + entry_to_pivots.max()) * np.float32(1e-6)
        order = np.argsort(bound, axis=1, kind="stable")
        bound = np.square(np.maximum(np.take_along_axis(bound, order, axis=1), 0), dtype=np.float64)
        left = np.arange(len(mine))
        for turn in range(len(entries)):
            left = left[bound[left, turn] <= best[at + left]]
            if not len(left):
                break
            tried = order[left, turn]
            distance = ((mine[left] - entries[tried]) ** 2).sum(axis=1)
            rows = at + left
            better = (distance < best[rows]) | (distance == best[rows]) & (tried < code[rows])
            best[rows[better]], code[rows[better]] = distance[better], tried[better]
    return code, best


def vector_codes(rows: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of vectors, and the codebooks, from rows (vec_id, label, embedding).

    Components become floor(scale * x). Vectors have one length, which ``parts`` divides,
    and components up to 2**28 after scaling. A part's codebook starts as that part of the
    vectors with the ``entries`` smallest vec_ids. Each of ``rounds`` rounds assigns all
    parts and replaces each entry by the floored mean of its parts; entries without parts
    stay. The table has vec_id, label, codes (an entry number for each part) and error
    (squared distances summed over parts). The codebooks have the shape (parts, entries, length).

    Rows with a null vector or null or non-finite components are left out. Of no rows, the
    codebooks are empty. Rows that share an id count each; a null id counts as the smallest.
    """
    whole = whole_vectors(rows, scale)
    first = whole.select("vec_id", "v").orderBy("vec_id", "v").limit(entries).toArrow()
    size = len(first["v"][0]) if len(first) else parts
    if size % parts:
        raise ValueError(f"{parts} equal parts don't fit vectors of {size} components")
    books = np.ascontiguousarray(matrix(first["v"]).reshape(-1, parts, size // parts).transpose(1, 0, 2)) if len(first) else np.zeros((parts, 0, 1), np.int64)
    pivots = [choose_pivots(book) if len(book) else book for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = matrix(batch.column("v")).reshape(batch.num_rows, parts, -1)
            near = [pivot_distances(cut[:, p], pivots[p]).tobytes() for p in range(parts)] if batch.num_rows else [b""] * parts
            width = len(near[0]) // max(batch.num_rows, 1)
            each = [b"".join(x[k * width : (k + 1) * width] for x in near) for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), batch.column("v"), pa.array(each, pa.binary())], ["vec_id", "label", "v", "to_pivots"])

    kind = whole.schema["label"].dataType.simpleString()
    measured = stored(whole.mapInArrow(measure, f"vec_id long, label {kind}, v array<long>, to_pivots binary"), "vectors")

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        cut = matrix(batch.column("v")).reshape(batch.num_rows, parts, -1)
        near = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), np.float32).reshape(batch.num_rows, parts, -1)
        for p in range(parts):
            yield cut[:, p], *nearest_entries(cut[:, p], near[:, p], books[p], pivots[p])

    for _ in range(rounds if len(first) else 0):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for p, (cut, code, _) in enumerate(assigned(batch, books) if batch.num_rows else ()):
                    np.add.at(sums[p], code, cut)
                    counts[p] += np.bincount(code, minlength=len(counts[p]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "count", "sums"])

        added = measured.mapInArrow(add_up, "part long, entry long, count long, sums array<long>")
        total = added.groupBy("part", "entry").agg(F.sum("count").alias("count"), F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(size // parts))).alias("sums")).toArrow()
        books = books.copy()
        books[total["part"].to_numpy(), total["entry"].to_numpy()] = matrix(total["sums"]) // total["count"].to_numpy()[:, None]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [(code, error) for _, code, error in assigned(batch, books)]
                codes = pa.array(list(np.stack([c for c, _ in found], axis=1)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, pa.array(sum(e for _, e in found))], ["vec_id", "label", "codes", "error"])

    return measured.mapInArrow(encode, f"vec_id long, label {kind}, codes array<long>, error long"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_group_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the errors of all rows with the same label, nulls together."""
    codes = stored(codes, "codes")
    total = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(total, F.col("label").eqNullSafe(F.col("same")), "left").drop("same")
