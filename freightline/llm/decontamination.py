"""Find benchmark items in documents, also where numbers, names or units were exchanged.

Texts become templates: numbers, names and units turn into typed placeholders, and
case and punctuation go. Windows of template words are joined by hash. Where a
document's window lines up with an item's, each exchanged value must stand for one
and the same value throughout the item; otherwise only windows with equal words count.

Capitals tell names from other words, but copies may have other capitals. So a second
template keeps names as words, and copies match by that one whatever their case.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
NUMBER, NAME, UNIT = "0", "1", "2"
#: Units of measurement that follow a number.
UNITS = "mm|cm|dm|km|m|mg|g|kg|t|ml|cl|l|s|ms|min|h|usd|eur|dollars?|euros?|cents?|miles?|feet|foot|inch|inches|yards?|pounds?|ounces?|gallons?|meters?|metres?|kilometers?|kilometres?|grams?|kilograms?|liters?|litres?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent"
TOKEN = r"[\p{L}\p{M}\p{N}]++"
#: A word with a capital first and a small letter. At the start of a sentence it may be any word.
CAPITALISED = r"\p{Lu}(?<![\p{L}\p{M}\p{N}]\p{Lu})\p{Lu}*+[\p{Ll}\p{M}][\p{L}\p{M}]*+(?!\p{N})"
WITHIN_SENTENCE = rf"(?<=[\p{{L}}\p{{N}},;] ){CAPITALISED}"
#: So many consecutive words of an item are a leak, however long the item is.
LONG_RUN = 20
#: Bits of the window filter: so many for each benchmark window, between these bounds. The filter is part of the query plan, several times over, so it has to be small.
FILTER_SHARE, LEAST_FILTER, MOST_FILTER = 40, 1 << 10, 1 << 23
#: More benchmark windows than this are joined by shuffling instead of broadcasting.
BROADCAST_WINDOWS = 500_000


def raw_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def template_tokens(text: Column, names: str | None = CAPITALISED) -> Column:
    """One template word for each of ``raw_tokens``. Names are what the pattern ``names`` matches; without it they stay words."""
    numbers = F.regexp_replace(text, r"\p{N}++", NUMBER)
    units = F.regexp_replace(numbers, rf"({NUMBER} ?)(?i:{UNITS})(?![\p{{L}}\p{{M}}\p{{N}}])", f"$1{UNIT}")
    named = F.regexp_replace(units, names, NAME) if names else units
    return F.regexp_extract_all(F.lower(named), F.lit(TOKEN), F.lit(0))


def _windows(template: Column) -> Column:
    """Hashes of all windows; none for texts shorter than a window."""
    places = F.when(F.size(template) >= WINDOW, F.sequence(F.lit(1), F.size(template) - (WINDOW - 1)))
    return F.coalesce(F.transform(places, lambda i: F.xxhash64(*[F.get(template, i + k) for k in range(-1, WINDOW - 1)])), F.array().cast("array<bigint>"))


def _slots(hash_: Column, size: int) -> list[Column]:
    """The bits of the window filter that a window sets."""
    return [F.pmod(F.shiftright(hash_, shift), F.lit(size)).cast("int") for shift in (0, 21, 42)]


def _words_at(places: Column) -> Column:
    """Positions of all words in the windows that start at ``places``."""
    return F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + (WINDOW - 1)))))


def _has_run(places: Column, length: int) -> Column:
    """Whether the windows that start at ``places`` cover so many consecutive words."""
    words = F.array_sort(_words_at(places))
    return F.exists(F.transform(words, lambda w, i: F.get(words, i + (length - 1)) == w + (length - 1)), lambda long: F.coalesce(long, F.lit(False)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, least_run: int = LONG_RUN) -> DataFrame:
    """Rows (doc_id, item_id, share, exchanged) for each document that holds a benchmark item or a long part of one.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. share: the part of
    the item's words that lie in five-word windows found in the document. It is at least
    ``least_share``, or ``least_run`` consecutive words of the item are in the document.
    exchanged: whether numbers, names or units differ. Null and short
    texts (under five words) match nothing, rows with a null id are left out, and rows
    that share an id count as one document or item.
    """
    # A document may continue a sentence where the item begins one, so items have a template for that, too.
    templates = F.array(*[template_tokens(F.col("text"), names) for names in (None, WITHIN_SENTENCE, CAPITALISED)])
    items = (
        benchmark.where("item_id IS NOT NULL")
        .select("item_id", raw_tokens(F.col("text")).alias("item_raw"), F.explode(templates).alias("item_template"))
        .select("item_id", "item_raw", "item_template", F.size("item_template").alias("n_words"), F.posexplode(_windows(F.col("item_template"))).alias("item_at", "window"))
        .select("item_id", "n_words", "item_at", "window", F.slice("item_raw", F.col("item_at") + 1, WINDOW).alias("item_raw"), F.slice("item_template", F.col("item_at") + 1, WINDOW).alias("item_template"))
        .distinct()
    )
    n = items.count()
    size = min(max(n * FILTER_SHARE // 64 * 64, LEAST_FILTER), MOST_FILTER)
    marks = np.zeros(size, np.uint8)
    marks[[slot for (slot,) in items.select(F.explode(F.array(*_slots(F.col("window"), size)))).distinct().collect()]] = 1
    seen = F.split(F.lit(",".join(map(str, np.packbits(marks, bitorder="little").view("<i8")))), ",").cast("array<bigint>")

    def maybe(hash_: Column) -> Column:
        return reduce(Column.__and__, [F.getbit(F.get(seen, F.shiftright(slot, 6)), slot % 64) == 1 for slot in _slots(hash_, size)])

    def found(windows: str) -> Column:
        return F.filter(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at"))), lambda w: maybe(w["window"]))

    hits = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", "text", template_tokens(F.col("text"), None).alias("plain"), template_tokens(F.col("text")).alias("template"))
        .select("doc_id", "text", _windows(F.col("plain")).alias("plain"), _windows(F.col("template")).alias("template"))
        .select("doc_id", "text", F.array_union(found("plain"), found("template")).alias("hits"))
        # Few texts get here with a hit, so only theirs are cut into words again.
        .select("doc_id", "hits", F.when(F.size("hits") > 0, raw_tokens(F.col("text"))).alias("raw"))
        .select("doc_id", F.explode_outer(F.transform("hits", lambda h: F.struct(h["window"].alias("window"), h["at"].alias("at"), F.slice("raw", h["at"] + 1, WINDOW).alias("raw")))).alias("hit"))
        .where("hit IS NOT NULL")
        .select("doc_id", "hit.*")
    )
    pairs = F.filter(F.arrays_zip(F.col("item_template").alias("kind"), F.col("item_raw").alias("theirs"), F.col("raw").alias("ours")), lambda p: p["kind"].isin(NUMBER, NAME, UNIT))
    lined_up = (
        hits.join(F.broadcast(items) if n <= BROADCAST_WINDOWS else items, "window")
        .groupBy("doc_id", "item_id", "n_words", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set("item_at").alias("at"),
            F.collect_set(F.when(F.col("raw") == F.col("item_raw"), F.col("item_at"))).alias("equal_at"),
            F.array_distinct(F.flatten(F.collect_list(pairs))).alias("pairs"),
        )
        .withColumn("at", F.when(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: F.struct(p["kind"], p["theirs"])))), F.col("at")).otherwise(F.col("equal_at")))
        .where(F.size("at") > 0)
        .withColumn("long", _has_run(F.col("at"), least_run))
    )
    covered = F.size(_words_at(F.flatten(F.collect_list("at"))))
    return (
        lined_up.groupBy("doc_id", "item_id", "n_words")
        .agg(covered.alias("covered"), F.max(F.exists("pairs", lambda p: p["theirs"] != p["ours"])).alias("exchanged"), F.max("long").alias("long"))
        .where(F.col("long") | (F.col("covered") / F.col("n_words") >= least_share))
        .select("doc_id", "item_id", (F.col("covered") / F.col("n_words")).alias("share"), "exchanged")
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, least_run: int = LONG_RUN) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark item or long part of one; those with a null id stay."""
    return docs.join(find_leaks(docs, benchmark, least_share, least_run).select("doc_id").distinct(), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
