"""Vectors as whole numbers, so that distances and products are exact whatever the order of work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int, vector: str = "embedding") -> DataFrame:
    """The rows of (vec_id, label, vector) whose vector has only finite components: vec_id, label, and v with floor(scale * x) for each x.

    Rows with a null or empty vector are left out too.
    """
    x = F.col(vector)
    finite = (F.size(x) > 0) & F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    return rows.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("long"), "label", F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix. Other lengths raise ValueError."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vectors must have one length")
    return column.flatten().to_numpy().reshape(len(sizes), -1)
