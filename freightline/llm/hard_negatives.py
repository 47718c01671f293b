"""Hard negatives for contrastive training, by threshold search over sorted lists.

For an anchor and a positive (a row of its label that scores high with it), hard
negatives are rows of other labels that score nearly as high as the positive.

Rows are dealt out in blocks, and every anchor searches each block. A block keeps one
list per dimension, sorted by component. An anchor reads each list from the end that
raises its score most, works out the exact scores of rows it meets, and knows a
threshold that no unread row can exceed. It stops once the threshold is strictly below
the last score that each of its windows needs. The blocks' best rows then meet by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.llm.exchange import buckets
from freightline.llm.storage import stored
from freightline.llm.vectors import matrix, whole_vectors

#: Most rows of a block, and most anchors that search it in one task.
BLOCK, TILE = 1 << 16, 1 << 14


class SortedLists:
    """Vectors with a sorted list for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(vectors.T, axis=1, kind="stable")
        self.values = np.take_along_axis(vectors.T, self.rows, axis=1)

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Rows met for the first time, their scores, and the most that a row not met yet can score."""
        n, up, met = len(self.vectors), anchor > 0, np.zeros(len(self.vectors), bool)
        start, step = 0, 4
        while start < n:
            end = min(start + step, n)
            found = np.concatenate([self.rows[up, n - end : n - start].ravel(), self.rows[~up, start:end].ravel()])
            new = np.unique(found[~met[found]])
            met[new] = True
            yield new, self.vectors[new] @ anchor, int(np.where(up, self.values[:, n - end], self.values[:, end - 1]) @ anchor)
            start, step = end, 2 * step


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The highest scores, and of equal ones the smallest ids."""
    if len(scores) > 4 * count:  # only these can be among the first
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def best_positives(lists: SortedLists, ids: np.ndarray, fits: np.ndarray, anchor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the first ``count`` rows that ``fits`` marks."""
    best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rows, new, threshold in lists.read(anchor):
        chosen = fits[rows]
        best, scores = np.append(best, ids[rows[chosen]]), np.append(scores, new[chosen])
        first = _first(scores, best, count)
        best, scores = best[first], scores[first]
        if len(best) == count and threshold < scores[-1]:
            break
    return best, scores


def best_in_windows(lists: SortedLists, ids: np.ndarray, fits: np.ndarray, anchor: np.ndarray, tops: list[int], count: int, least: int, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive score in ``tops``: ids and scores of the first ``count`` marked rows between ``least`` and ``most`` percent of it."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in tops]
    open_ = {k for k, top in enumerate(tops) if least * top <= most * top}
    for rows, new, threshold in lists.read(anchor) if open_ else ():
        chosen = fits[rows]
        rows, new = rows[chosen], new[chosen]
        for k in list(open_):
            inside = (100 * new >= least * tops[k]) & (100 * new <= most * tops[k])
            best, scores = np.append(found[k][0], ids[rows[inside]]), np.append(found[k][1], new[inside])
            first = _first(scores, best, count)
            found[k] = best[first], scores[first]
            if 100 * threshold < least * tops[k] or (len(first) == count and threshold < scores[first[-1]]):
                open_.remove(k)
        if not open_:
            break
    return found


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, embedding).

    Components become floor(scale * x); a score is the inner product with the anchor.
    Higher scores come first, equal ones by smaller vec_id. An anchor's positives are its
    first ``positives`` other rows of the same label. Its negatives for each are the first
    ``negatives`` rows of other labels that score from ``least`` to ``most`` percent of the
    positive's score, ranked from 1; there are none if that score is negative.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.
    Of rows that share an id, the one with the smallest label and vector counts.
    """
    one = whole_vectors(rows, scale).where("vec_id IS NOT NULL AND label IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
    kept = stored(one.select("vec_id", "row.label", "row.v").withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), "vectors")
    size = kept.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    blocks, tiles = max(buckets(kept.sparkSession), -(-size["rows"] // BLOCK)), -(-size["anchors"] // TILE) or 1

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    hashed = F.xxhash64("vec_id")
    candidates = kept.select("vec_id", "label", "v", F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"), each(tiles).alias("tile")).groupBy("block", "tile")
    # Aliases tell the columns apart from those of the candidates.
    anchors = kept.where("is_anchor").select(*(F.col(c).alias(c) for c in ("vec_id", "label", "v")), F.pmod(hashed, F.lit(tiles)).cast("int").alias("tile"))

    def searched(table: pa.Table, asked: pa.Table) -> Iterator[tuple[dict, SortedLists, np.ndarray, np.ndarray, np.ndarray]]:
        if table.num_rows and asked.num_rows:
            ids, lists, vectors = table["vec_id"].to_numpy(), SortedLists(matrix(table["v"])), matrix(asked["v"])
            labels = table["label"].combine_chunks().dictionary_encode()
            number = {label: k for k, label in enumerate(labels.dictionary.to_pylist())}
            labels = labels.indices.to_numpy()
            for row, anchor in zip(asked.drop_columns(["v"]).to_pylist(), vectors):
                yield row, lists, ids, labels == number.get(row["label"], -1), anchor

    def find_positives(table: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(row["vec_id"], i, s) for row, lists, ids, same, anchor in searched(table, asked) for i, s in zip(*(x.tolist() for x in best_positives(lists, ids, same & (ids != row["vec_id"]), anchor, positives)))]
        return pa.table({c: pa.array([x[k] for x in out], pa.int64()) for k, c in enumerate(("anchor_id", "positive_id", "positive_score"))})

    def find_negatives(table: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        for row, lists, ids, same, anchor in searched(table, asked):
            found = best_in_windows(lists, ids, ~same, anchor, [p["positive_score"] for p in row["positives"]], negatives, least, most)
            out += [(row["vec_id"], p["positive_id"], p["positive_score"], i, s) for p, best in zip(row["positives"], found) for i, s in zip(*(x.tolist() for x in best))]
        return pa.table({c: pa.array([x[k] for x in out], pa.int64()) for k, c in enumerate(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))})

    def ranked(found: DataFrame, by: list[str], score: str, tie: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    met = candidates.cogroup(anchors.select("*", each(blocks).alias("block")).groupBy("block", "tile"))
    near = ranked(met.applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = anchors.join(pairs, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "v", "positives", "tile", each(blocks).alias("block"))
    found = candidates.cogroup(asking.groupBy("block", "tile")).applyInArrow(find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
