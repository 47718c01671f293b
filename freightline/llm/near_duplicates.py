"""Groups of documents whose sets of word n-grams are alike (Jaccard similarity).

A set is a point: its n-grams are hashed into groups and counted. Two sets share at
most the sum of the smaller counts, and similar sets have points close together.

1. The groups are cut into more bands than two similar sets can differ in, so such
   sets have the same counts in one band at least. Long sets need fewer, since their
   differences fall into the same bands again and again. Only documents with an equal
   band are compared.
2. Points with an equal band are indexed in an R-tree. A search leaves out boxes whose
   bound on the shared n-grams is too low, or that hold only documents already
   connected to the one in question. What is left links documents provisionally.
3. Within each provisional component, the same search is verified on the sets
   themselves, and the verified links give the final components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.arrays import Hasher, mix, runs, slices, text_bytes, words
from freightline.llm.exchange import buckets, from_planes, heads, numbers, planes, shared_keys, split
from freightline.llm.storage import stored
from freightline.operators.components import component_stars

#: Set sizes that share one way to cut bands grow by this factor.
CLASS_GROWTH = 1.4
#: Bands for each n-gram that two similar sets may differ in.
SPARE_BANDS = 1.5
#: Bands that two similar sets are expected to have alike, at least, where there are fewer bands than that. All of them differ once in e ** ALIKE such pairs.
ALIKE = 20
#: N-grams of a component that one task indexes; larger components are done in pieces, each against each.
PIECE = 4_000_000
#: N-grams whose keys meet in one task, so that more text makes more tasks, not larger ones.
PART = 2_000_000
#: A point has a count for about every PER_COUNT n-grams of its set. With more n-grams to a count, any two long sets would look alike.
PER_COUNT, LEAST_COUNTS, MOST_COUNTS = 8, 64, 4096
LEAF = 256


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``size`` words, sorted by text and hash, and where each text's begin.

    Words are lower-cased in A-Z. A text with fewer words has one n-gram, its whole
    sequence of words; a text without words has none.
    """
    found = words(data, offsets)
    count, each = np.diff(found.first), Hasher(data, fold=True).spans(found.start, found.end)
    hashes, whole = runs(each, found.first, size)
    text = np.searchsorted(found.first, whole, side="right") - 1
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        only = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = k < count[short]
            only[more] = mix(only[more] + each[found.first[short[more]] + k] + np.uint64(k + 1))
        hashes, text = np.concatenate([hashes, only]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def band_count(differ: int) -> int:
    """Into how many bands to cut sets that differ in up to ``differ`` n-grams.

    n bands, of which that many n-grams each hit one at random, leave n * e ** (-differ / n)
    untouched on average.
    """
    most = int(np.ceil(SPARE_BANDS * differ)) + 1
    n = np.arange(1, most)
    return int(min(n[n * np.exp(-differ / n) >= ALIKE], default=most))


def band_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all bands of all sets, and the set of each key.

    Sets of which one has m n-grams and the other no more differ in at most
    d = 2 m (1 - t) / (1 + t) of them, and each can change one band. The cut depends on
    the class of the larger set's size, so a set also has the bands of a class that only
    its larger partners are in. Bands with less than two n-grams say little: they count
    only between short sets that both have no more than d other bands, since any other
    pair has a fuller band in common.
    """
    size, t = np.diff(first), percent / 100
    keys, owners = [], []
    classes = np.ceil(np.log(np.maximum(size, 1)) / np.log(CLASS_GROWTH) - 1e-9).astype(np.int64)
    partners = np.ceil(np.log(np.maximum(size / t, 1)) / np.log(CLASS_GROWTH) - 1e-9).astype(np.int64)
    for c in np.unique(np.concatenate([classes[size > 0], partners[size > 0]])):
        sets = np.flatnonzero((size > 0) & (classes <= c) & (c <= partners))
        differ = int(2 * CLASS_GROWTH ** float(c) * (1 - t) / (1 + t) + 1e-6)
        bands = band_count(differ)
        n = size[sets]
        at = np.repeat(first[sets] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        owner, h = np.repeat(np.arange(len(sets)), n), hashes[at]
        band = owner * bands + (h % np.uint64(bands)).astype(np.int64)
        order = np.argsort(band, kind="stable")
        edges = np.flatnonzero(np.diff(band[order], prepend=-1))
        # Counts of a band's groups, as a sum with a random weight for each group.
        sums = np.zeros(len(sets) * bands, np.uint64)
        sums[band[order][edges]] = np.add.reduceat(mix(h[order] >> np.uint64(24)), edges)
        full = np.bincount(band, minlength=len(sums)) >= 2
        light = ~full & np.repeat(full.reshape(-1, bands).sum(axis=1) <= differ, bands) & (bands > SPARE_BANDS * differ)
        place = np.tile(np.arange(bands, dtype=np.uint64), len(sets)) << np.uint64(16) | np.uint64(2 * c) + light
        chosen = full | light
        keys.append(mix(sums ^ mix(place))[chosen])
        owners.append(np.repeat(sets, bands)[chosen])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def counts_of(sizes: np.ndarray) -> np.ndarray:
    """How many counts, a power of two, the points of sets of these sizes have."""
    fitting = 2 ** np.ceil(np.log2(np.maximum(sizes, 1) / PER_COUNT)).clip(0, 62).astype(np.int64)
    return np.clip(fitting, LEAST_COUNTS, MOST_COUNTS)


def count_points(hashes: np.ndarray, first: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The points of all sets, one after the other: how many n-grams of a set fall into each of its ``width`` groups."""
    owner = np.repeat(np.arange(len(width)), np.diff(first))
    group = hashes >> (64 - np.log2(width).astype(np.uint64))[owner]
    return np.bincount((np.cumsum(width) - width)[owner] + group.astype(np.int64), minlength=width.sum()).astype(np.int32)


class Points:
    """Points with different numbers of counts, one after the other in ``flat``."""

    def __init__(self, flat: np.ndarray, start: np.ndarray, sizes: np.ndarray):
        self.flat, self.start, self.sizes, self.width = flat, start, sizes, counts_of(sizes)

    def rows(self, chosen: np.ndarray, width: int) -> np.ndarray:
        """The chosen points with ``width`` counts each; finer counts are added up."""
        out = np.empty((len(chosen), width), np.int32)
        for own in np.unique(self.width[chosen]):
            at = np.flatnonzero(self.width[chosen] == own)
            out[at] = self.flat[self.start[chosen[at], None] + np.arange(own)].reshape(len(at), width, own // width).sum(axis=2)
        return out

    def close(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether each of ``a`` may be similar to the one at its place in ``b``."""
        found, width = np.zeros(len(a), bool), np.minimum(self.width[a], self.width[b])
        for w in np.unique(width):
            every = np.flatnonzero(width == w)
            for at in np.array_split(every, len(every) * w // 1_000_000 + 1):
                shared = np.minimum(self.rows(a[at], w), self.rows(b[at], w)).sum(axis=1)
                found[at] = shared * (100 + percent) >= percent * (self.sizes[a[at]] + self.sizes[b[at]])
        return found


class Groups:
    """Labels that are equal for connected items. The smaller of two groups takes the other's label, so long chains stay cheap."""

    def __init__(self, labels: np.ndarray):
        self.labels = labels
        self.order = np.argsort(labels, kind="stable")
        self.begin = np.searchsorted(labels[self.order], np.arange(labels.max(initial=-1) + 2))
        self.grown: dict[int, list[int]] = {}

    def _members(self, label: int) -> list[int]:
        if label not in self.grown:
            self.grown[label] = self.order[self.begin[label] : self.begin[label + 1]].tolist()
        return self.grown[label]

    def connect(self, a: int, b: int) -> None:
        one, two = int(self.labels[a]), int(self.labels[b])
        if one != two:
            if len(self._members(one)) < len(self._members(two)):
                one, two = two, one
            moved = self.grown.pop(two)
            self.labels[moved] = one
            self.grown[one] += moved


class PointIndex:
    """An R-tree over count vectors: boxes of LEAF points, and boxes of boxes, each with its largest counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = self._pack(points, np.arange(len(points)))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.levels = []  # (first point, end, largest counts, least size, largest size), from leaves to the root
        start = np.arange(0, len(points), LEAF)
        end, most = np.minimum(start + LEAF, len(points)), np.maximum.reduceat(self.points, start)
        low, high = np.minimum.reduceat(self.sizes, start), np.maximum.reduceat(self.sizes, start)
        while True:
            self.levels.append((start, end, most, low, high))
            if len(start) == 1:
                break
            up = np.arange(0, len(start), LEAF)
            end = end[np.minimum(up + LEAF, len(start)) - 1]
            start, most, low, high = start[up], np.maximum.reduceat(most, up), np.minimum.reduceat(low, up), np.maximum.reduceat(high, up)

    @classmethod
    def _pack(cls, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Order points so that neighbours are alike: halve along the widest dimension, down to leaves."""
        if len(rows) <= LEAF:
            return rows
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        middle = len(rows) // 2 // LEAF * LEAF or LEAF
        return np.concatenate([cls._pack(points, rows[:middle]), cls._pack(points, rows[middle:])])

    def search(self, leaf: int, percent: int, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Leaves, from this one on, that may have points similar to its own and not connected with them: first point and end.

        Labels may change during the search.
        """
        first, last, most, low, high = (column[leaf] for column in self.levels[0])
        stack = [(len(self.levels) - 1, 0)]
        while stack:
            level, box = stack.pop()
            start, end = self.levels[level][0][box], self.levels[level][1][box]
            if end <= first or ((labels[start:end] == labels[first]).all() and (labels[first:last] == labels[first]).all()):
                continue
            if level:
                below = self.levels[level - 1]
                rows = np.arange(box * LEAF, min((box + 1) * LEAF, len(below[0])))
                shared = np.minimum(below[2][rows], most).sum(axis=1)
                fits = (shared * (100 + percent) >= percent * (below[3][rows] + low)) & (below[4][rows] * 100 >= low * percent) & (high * 100 >= below[3][rows] * percent)
                stack += [(level - 1, int(r)) for r in rows[fits]]
            else:
                yield int(start), int(end)


def shared_at_most(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Bound on the n-grams that each of ``points`` shares with each of ``others``."""
    if len(points) * others.size <= 1_000_000:
        return np.minimum(points[:, None], others).sum(axis=2)
    total = np.zeros((len(points), len(others)), np.int32)
    for one, two in zip(np.ascontiguousarray(points.T), np.ascontiguousarray(others.T)):
        total += np.minimum.outer(one, two)
    return total


def connecting_links(points: np.ndarray, sizes: np.ndarray, percent: int, similar: Callable[[int, np.ndarray], np.ndarray] | None = None, connected: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all points which chains of similar pairs connect.

    Of the points within the bound of one, ``similar`` says which are similar to it;
    without it, all of them are. Points with equal numbers in ``connected`` count as connected from the start.
    """
    index, links = PointIndex(points, sizes), []
    labels = np.unique(np.arange(len(points)) if connected is None else connected[index.order], return_inverse=True)[1]
    left = int(labels.max()) if len(labels) else 0  # links still to find, if all points are connected in the end
    groups = Groups(labels)

    for leaf, (first, last) in enumerate(zip(*index.levels[0][:2])):
        for start, end in index.search(leaf, percent, labels):
            if len(links) == left:
                return links
            close = shared_at_most(index.points[first:last], index.points[start:end]).astype(np.int64) * (100 + percent) >= percent * (index.sizes[first:last, None] + index.sizes[start:end])
            for i in np.flatnonzero((close & (labels[first:last, None] != labels[start:end])).any(axis=1)):
                own = int(first + i)
                others = start + np.flatnonzero(close[i] & (labels[start:end] != labels[own]))
                if similar is not None and len(others):
                    others = others[similar(int(index.order[own]), index.order[others])]
                if len(others):
                    others = others[np.unique(labels[others], return_index=True)[1]]  # one link for each group is enough
                    links += [(int(index.order[own]), int(index.order[j])) for j in others]
                    for j in others:
                        groups.connect(own, j)
    return links


def verified_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of similar pairs connect."""

    sizes, every = np.array([*map(len, sets)]), np.concatenate(sets)
    first = np.append(0, np.cumsum(sizes))

    def similar(own: int, others: np.ndarray) -> np.ndarray:
        n, mine = sizes[others], sets[own]
        begin = np.cumsum(n) - n
        theirs = every[np.repeat(first[others] - begin, n) + np.arange(n.sum())]
        found = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
        shared = np.add.reduceat(found.astype(np.int64), begin)
        return 100 * shared >= percent * (len(mine) + n - shared)

    width = int(counts_of(sizes.mean()))
    return connecting_links(count_points(every, first, np.full(len(sets), width)).reshape(-1, width), sizes, percent, similar)


#: Finds the sets of a byte array's texts: distinct hashes sorted by text and hash, and where each text's begin.
FindSets = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _set_table(docs: DataFrame, find: FindSets) -> DataFrame:
    """Per document: doc_id, n_shingles, a digest of the set, and its point."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            hashes, first = find(*text_bytes(rows.column("text")))
            size, sums = np.diff(first), np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
            digest = mix(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64)).view(np.int64)
            width = counts_of(size)
            points = pa.array([p.tobytes() for p in np.split(count_points(hashes, first, width), np.cumsum(width)[:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(size), pa.array(digest), points], ["doc_id", "n_shingles", "digest", "point"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest long, point binary")


def _provisional_links(found: DataFrame, percent: int, parts: int) -> DataFrame:
    """Links (a, b) between documents that have a key in common and points close enough, given (id, keys, n_shingles, point)."""
    schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "ids", "sizes", "points", "rows"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.frombuffer(b"".join(k), np.uint64) for k in batch.column("keys").to_pylist()]
            owner, every = np.repeat(np.arange(len(keys)), [*map(len, keys)]), np.concatenate([np.zeros(0, np.uint64), *keys])
            ids, sizes = batch.column("id").to_numpy(), batch.column("n_shingles").to_numpy()
            points, out = [np.frombuffer(p, np.int32) for p in batch.column("point").to_pylist()], []
            for p, chosen in enumerate(split(mix(every), parts)):
                if len(chosen):
                    rows, which = np.unique(owner[chosen], return_inverse=True)
                    out.append({"part": p, "keys": planes(every[chosen]), "rows": planes(which), "ids": planes(ids[rows]), "sizes": planes(sizes[rows]), "points": planes(np.concatenate([points[r] for r in rows]))})
            yield pa.RecordBatch.from_pylist(out, schema)

    def link(table: pa.Table) -> pa.Table:
        ids = [from_planes(x, np.int64) for x in table["ids"].to_pylist()]
        before = np.cumsum([0, *map(len, ids)])
        rows = np.concatenate([from_planes(x, np.int64) + b for x, b in zip(table["rows"].to_pylist(), before)])
        sizes, width = numbers(table, "sizes", np.int64), counts_of(numbers(table, "sizes", np.int64))
        ids, at, document = np.unique(np.concatenate(ids), return_index=True, return_inverse=True)
        points = Points(numbers(table, "points", np.int32), (np.cumsum(width) - width)[at], sizes[at])
        keys, docs, _ = heads(numbers(table, "keys", np.uint64), document[rows])
        once = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))
        keys, docs = keys[once], docs[once]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        size = np.diff(np.append(begin, len(keys)))
        # Most keys belong to two documents: these pairs are done side by side.
        pairs = np.unique(docs[begin[size == 2]] * len(ids) + docs[begin[size == 2] + 1])
        a, b = pairs // len(ids), pairs % len(ids)
        close = points.close(a, b, percent)
        links = [np.stack([ids[a[close]], ids[b[close]]], axis=1)]
        # Groups of near copies meet in many keys; what one key has connected, or compared, isn't searched again.
        groups, compared = Groups(np.arange(len(ids))), set()
        for at, n in zip(begin[size > 2], size[size > 2]):
            group = docs[at : at + n]
            connected = groups.labels[group]
            if (connected != connected[0]).any() and (content := hash(group.tobytes())) not in compared:
                compared.add(content)
                near = points.rows(group, points.width[group].min())
                made = group[np.array(connecting_links(near, points.sizes[group], percent, connected=connected), np.int64).reshape(-1, 2)]
                links.append(ids[made])
                for a, b in made:
                    groups.connect(a, b)
        links = np.concatenate(links)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    packed = found.mapInArrow(pack, "part int, keys binary, ids binary, sizes binary, points binary, rows binary")
    return packed.repartition(parts, "part").groupBy("part").applyInArrow(link, "a long, b long")


def compared_sets(docs: DataFrame, find: FindSets, keys_of: FindSets, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All sets, members of equal sets, and the sets that need comparing.

    ``keys_of`` gives the keys of sets; similar sets must have one in common. The last
    table has a row (doc_id, rough, hashes) for each task (large, work, pair) that a set
    takes part in; sets of one provisional component ``rough`` meet in a task.
    """
    sets = stored(_set_table(docs, find), "sets")
    # Equal sets are one point from here on: that of the smallest id.
    firsts = sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    member = stored(sets.where("n_shingles > 0").join(firsts, ["digest", "n_shingles"]).select("doc_id", "n_shingles", "first", F.when(F.col("doc_id") == F.col("first"), F.col("point")).alias("point")), "members")
    one = member.where("doc_id = first").dropDuplicates(["doc_id"])
    parts = max(buckets(docs.sparkSession), (sets.agg(F.sum("n_shingles")).first()[0] or 0) // PART)
    keys = shared_keys(docs, lambda data, offsets: keys_of(*find(data, offsets)), parts)
    provisional = _provisional_links(keys.join(one, F.col("id") == F.col("doc_id")).select("id", "keys", "n_shingles", "point"), percent, parts)
    located = one.join(component_stars(provisional), F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("rough"))
    groups = located.groupBy("rough").agg(F.count(F.lit(1)).alias("points"), F.ceil(F.sum("n_shingles") / PIECE).cast("int").alias("pieces")).where("points > 1")
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int")
    each = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.struct(F.least(piece, other).alias("one"), F.greatest(piece, other).alias("two")))
    # Small components go to tasks many at a time.
    work = F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("rough"), F.lit(16 * buckets(docs.sparkSession)))).otherwise(F.col("rough"))
    tasks = stored(located.join(groups, "rough").select("doc_id", "rough", "pieces", work.alias("work"), each.alias("each")), "tasks")

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            hashes, first = find(*text_bytes(rows.column("text")))
            made = pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "rough", "pieces", "work", "each")), made], ["doc_id", "rough", "pieces", "work", "each", "hashes"])

    kinds = "doc_id long, rough long, pieces int, work long, each array<struct<one: int, two: int>>, hashes binary"
    # The tasks grow with the documents, so the join is by shuffle at any size.
    chosen = docs.join(tasks.hint("merge"), "doc_id").select("doc_id", "text", "rough", "pieces", "work", "each").mapInArrow(as_sets, kinds)

    return sets, member, chosen.select("doc_id", "rough", "work", (F.col("pieces") > 1).alias("large"), F.explode("each").alias("pair"), "hashes")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document of ``docs`` (doc_id integer, text): doc_id, n_shingles, component_id.

    Documents link when their sets of ``shingle``-word n-grams have a Jaccard similarity
    of ``percent`` / 100 or more. component_id is the smallest doc_id that links reach. A
    null text, or one without words, has an empty set and links with nothing. Rows with
    a null id are left out; rows that share an id give one row each, in the component
    that any of them belongs to.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    sets, member, chosen = compared_sets(docs, lambda data, offsets: shingle_sets(data, offsets, shingle), lambda hashes, first: band_keys(hashes, first, percent), percent)

    def link(table: pa.Table) -> pa.Table:
        ids, rough, hashes, out = table["doc_id"].to_numpy(), table["rough"].to_numpy(), table["hashes"], []
        order = np.lexsort((ids, rough))
        for rows in np.split(order, np.flatnonzero(np.diff(rough[order])) + 1):
            out += [(int(ids[rows[a]]), int(ids[rows[b]])) for a, b in verified_links([np.frombuffer(hashes[int(r)].as_py(), np.uint64) for r in rows], percent)]
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    # Dealt out by number: comparing takes long even where the sets are few bytes.
    dealt = chosen.repartition(buckets(docs.sparkSession), "large", "work", "pair")
    links = dealt.groupBy("large", "work", "pair").applyInArrow(link, "a long, b long")
    final = component_stars(links)
    found = member.join(final, F.col("first") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return found.unionByName(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a document with a smaller doc_id; rows with a null id stay."""
    repeated = near_duplicates(docs, shingle, percent).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
