"""Mix sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.llm.storage import stored
from freightline.sources.bronze import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the rows of ``sources`` the weights of ``cycle`` in turn, by code point of the source, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share the total size by weight, but none exceeds ``max_repeats`` times
    its source; what that cuts off is shared again by weight among the others. The
    result has one level L with target = min(cap, weight * L): in ascending order of
    cap / weight, the first sources are capped, and L is what is left for the rest
    over their weight. Empty sources get 0.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_first())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("weight") * F.col("level"))))
        .drop("cap", "total", "level")
    )


def _with_plan(docs: DataFrame, plan: str, cycle: tuple[float, ...], max_repeats: float, seed: int) -> DataFrame:
    """Add one column ``plan`` with the fields size, source_size, target and copies."""
    size = word_count(F.col("text"))
    sources = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    # Worked out once, and written, so that it can be counted: texts needn't move to meet a small table.
    targets = stored(source_targets(cycled_weights(sources, cycle), max_repeats).select(F.struct("source", "source_size", "target").alias("its")), "targets")
    rate = F.when(F.col("its.source_size") > 0, F.col("its.target") / F.col("its.source_size")).otherwise(F.lit(0.0))
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", size.alias("size"))
    planned = whole.join(bounded_broadcast(targets), F.col("source").eqNullSafe(F.col("its.source")))
    return planned.select("row.*", F.struct("size", "its.source_size", "its.target", copies.alias("copies")).alias(plan))


def _free_name(docs: DataFrame) -> str:
    name = "plan"
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def with_copies(docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents with ``doc_id``, ``text`` and ``source``.

    A source's rate is its target over its size. Each document gets floor(rate)
    copies, and one more with the probability of the fraction, drawn from a hash of
    the seed, the id and the text, so that reruns agree. Columns of those four names
    are replaced, and others kept. Rows that share id and text get equal draws; a null
    id is like any other. An empty table gives an empty table.
    """
    kept = docs.drop("size", "source_size", "target", "copies")
    plan = _free_name(kept)
    return _with_plan(kept, plan, cycle, max_repeats, seed).select(*[F.col(f"`{c}`") for c in kept.columns], f"{plan}.*")


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as ``with_copies`` says, with its own columns unchanged."""
    plan = _free_name(docs)
    planned = _with_plan(docs, plan, cycle, max_repeats, seed).where(F.col(f"{plan}.copies") > 0)
    return planned.withColumn(plan, F.explode(F.sequence(F.lit(1), f"{plan}.copies"))).drop(plan)
