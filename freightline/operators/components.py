"""Connected components of an edge list by alternating star contraction.

Each round links every node's larger neighbours to its smallest one, then does the
same among smaller neighbours, until all edges of a component meet in its smallest
node. The rounds needed grow with the logarithm of a component's size, not with its
diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.session import ensure_checkpoint_dir


def component_stars(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every node that has a link to a smaller node in its component.

    ``component`` is the component's smallest node, which has no row of its own. Edges
    have no direction; nulls and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((F.col(a) != F.col(b))).distinct().checkpoint()
    before = None
    while True:
        now = stars.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or now[0] == 0:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
