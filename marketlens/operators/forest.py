"""Random forests on binned features, grown tree by tree in parallel.

A split only asks in which of up to 32 bins a value lies. So rows with equal bins, a cell, are alike to every tree,
and how many they are says all: a bootstrap sample draws that number from a Poisson distribution, just as drawing row by
row does. Spark counts the rows of each cell. There are at most :data:`MOST_CELLS`, whatever the number of rows, so
each task can hold them all and grow whole trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from math import gcd, prod

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.session import materialize, scratch_path

BITS = 5
BINS = 1 << BITS
MOST_CELLS = 1 << 19
FEATURES_TRIED = 2
LEAF = 255                                             # in place of the bin at which a node splits
ONE = 1 << 30                                          # a certain vote; whole numbers add up alike in any order
WEIGHT_UNIT = 1 << 20


def _few_values(rows: DataFrame, column: str) -> list[float] | None:
    """All values of a column in order, or None if there are more than bins."""
    found = sorted(r[0] for r in rows.select(column).distinct().limit(BINS + 1).collect())
    return found if len(found) <= BINS else None


def split_points(rows: DataFrame, width: int) -> list[list[float]] | None:
    """Where the bins of each feature end: between all values if they are few, else at quantiles.

    None if the features or weights are too many to be told apart by few cells.
    """
    x = vector_to_array("features")
    values = rows.select(*[x[i].alias(f"x{i}") for i in range(width)])
    cuts: dict[str, list[float]] = {}
    for name in values.columns:
        few = _few_values(values, name)
        if few is not None:
            cuts[name] = [(a + b) / 2 for a, b in zip(few, few[1:])]
        if prod(len(c) + 1 for c in cuts.values()) > MOST_CELLS:
            return None
    many = [name for name in values.columns if name not in cuts]
    for name, points in zip(many, values.approxQuantile(many, [i / BINS for i in range(1, BINS)], 0.001) if many else []):
        cuts[name] = sorted(set(points))
    if prod(len(c) + 1 for c in cuts.values()) > MOST_CELLS or _few_values(rows, "weight") is None:
        return None
    return [cuts[name] for name in values.columns]


def cell_of(cuts: list[list[float]]) -> Column:
    """The bins of all features in one number. A value at the end of a bin is still in it."""
    @arrow_udf("long")
    def cell(features: pa.Array) -> pa.Array:
        x, found = features.flatten().to_numpy().reshape(len(features), len(cuts)), np.zeros(len(features), np.int64)
        for i, points in enumerate(cuts):
            found = found * BINS + np.searchsorted(points, x[:, i])
        return pa.array(found)

    return cell(vector_to_array("features"))


def _bins(cells: np.ndarray, width: int) -> np.ndarray:
    return np.stack([(cells >> BITS * (width - 1 - i)) & (BINS - 1) for i in range(width)], axis=1).astype(np.uint8)


@dataclass
class CountedCells:
    """Bins of each cell, and the number of its rows per fold, label and weight."""

    bins: np.ndarray
    cell: np.ndarray
    fold: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, cuts: list[list[float]], label: str) -> CountedCells:
        keys = [cell_of(cuts).alias("cell"), F.col("fold").cast("int").alias("fold"), F.col(label).cast("int").alias("label"), F.col("weight").cast("double").alias("weight")]
        counts = rows.select(*keys).groupBy("cell", "fold", "label", "weight").count().orderBy("cell", "fold", "label", "weight").toArrow()
        cell, *others = (c.to_numpy() for c in counts.columns)
        cells, place = np.unique(cell, return_inverse=True)
        return cls(_bins(cells, len(cuts)), place, *others)

    def only(self, use: np.ndarray) -> CountedCells:
        """Only the counts ``use``; all cells stay."""
        return CountedCells(self.bins, *[v[use] for v in (self.cell, self.fold, self.label, self.weight, self.count)])

    def trees(self, depth: int, leaves: list[int], seed: list[int]) -> dict[int, Tree]:
        """Trees from one bootstrap sample of the counts, for each least number of rows of a leaf."""
        rng = np.random.default_rng(seed)
        drawn, n = rng.poisson(self.count), len(self.bins)
        weight = np.rint(self.weight * WEIGHT_UNIT) * drawn
        one = self.label == 1
        sums = [np.bincount(self.cell, v, n) for v in (weight * ~one, weight * one, drawn)]
        return Tree.grow_each(self.bins, sums, depth, leaves, rng)


def _purity(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Weight times (1 - Gini impurity)."""
    return (zero * zero + one * one) / np.maximum(zero + one, 1)


def _best_cuts(key: np.ndarray, sums: list, totals: list, leaves: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per node the highest purity that a split by one feature reaches, and the bin after which it splits; for each of ``leaves``.

    All bins of a node are looked at, in one block. An empty bin splits like the one before it, and the first of equals counts.
    """
    nodes = len(totals[0])
    left = [np.bincount(key, v, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for v in sums]
    right = [t[:, None] - v for t, v in zip(totals, left)]
    fewest, reached = np.minimum(left[2], right[2]), _purity(*left[:2]) + _purity(*right[:2])
    for leaf in leaves:
        purity = np.where(fewest >= leaf, reached, -1)
        cut = purity.argmax(axis=1)
        yield purity[np.arange(nodes), cut], cut.astype(np.uint8)


@dataclass
class Tree:
    """Nodes from the root down. The right child follows the left; ``vote`` is the share of class 1, of :data:`ONE`."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    vote: np.ndarray

    @classmethod
    def grow(cls, bins: np.ndarray, sums: list, depth: int, leaf: int, rng: np.random.Generator) -> Tree:
        """Split level by level by the better of two features, until no split makes a node purer.

        ``sums`` holds for each cell the weight of class 0, that of class 1, and the number of rows.
        """
        return cls.grow_each(bins, sums, depth, [leaf], rng)[leaf]

    @classmethod
    def grow_each(cls, bins: np.ndarray, sums: list, depth: int, leaves: list[int], rng: np.random.Generator) -> dict[int, Tree]:
        """The tree that :meth:`grow` gives for each of ``leaves``. They are one tree down to the level where they first split differently."""
        drawn, width, found = np.flatnonzero(sums[2]), bins.shape[1], {}
        flat = bins[drawn].ravel()

        def deeper(leaves: list[int], rng: np.random.Generator, row: np.ndarray, sums: list, at: np.ndarray, nodes: int, before: int, levels: list) -> None:
            """Grow on from ``nodes`` nodes; ``row`` says where in ``flat`` the bins of each row begin, ``at`` in which node it is."""
            totals = [np.bincount(at, s, nodes) for s in sums]
            vote = np.rint(totals[1] / np.maximum(totals[0] + totals[1], 1) * ONE).astype(np.int32)
            splits = {leaf: (np.zeros(nodes, np.uint8), np.full(nodes, LEAF, np.uint8)) for leaf in leaves}
            if len(levels) < depth and len(at):
                best = {leaf: _purity(*totals[:2]) * (1 + 1e-12) for leaf in leaves}
                for tried in rng.random((nodes, width)).argsort(axis=1)[:, :FEATURES_TRIED].T:
                    key = at * BINS + flat.take(row + tried.take(at))
                    for leaf, (top, place) in zip(leaves, _best_cuts(key, sums, totals, leaves)):
                        better, (feature, cut) = top > best[leaf], splits[leaf]
                        best[leaf][better], feature[better], cut[better] = top[better], tried[better], place[better]
            alike: dict[bytes, list[int]] = {}
            for leaf, (feature, cut) in splits.items():
                alike.setdefault(feature.tobytes() + cut.tobytes(), []).append(leaf)
            for same in alike.values():
                feature, cut = splits[same[0]]
                inner, left = cut != LEAF, np.zeros(nodes, np.int64)
                children = 2 * int(inner.sum())
                left[inner] = before + nodes + np.arange(0, children, 2)
                grown = [*levels, (feature, cut, left.astype(np.int32), vote)]
                if not children:
                    found.update(dict.fromkeys(same, cls(*map(np.concatenate, zip(*grown)))))
                    continue
                stay = row, sums, at
                if children < 2 * nodes:
                    moving = np.flatnonzero(inner.take(at))
                    stay = row.take(moving), [s.take(moving) for s in sums], at.take(moving)
                rows, kept, node = stay
                node = left.take(node) - (before + nodes) + (flat.take(rows + feature.take(node)) > cut.take(node))
                deeper(same, deepcopy(rng) if len(alike) > 1 else rng, rows, kept, node, children, before + nodes, grown)

        deeper(leaves, rng, np.arange(0, len(flat), width), [s[drawn] for s in sums], np.zeros(len(drawn), np.int64), 1, 0, [])
        return found

    def votes(self, bins: np.ndarray, depths: list[int]) -> np.ndarray:
        """The vote on each cell if the tree is cut off at each of the ascending ``depths``."""
        at, moving, found = np.zeros(len(bins), np.int64), np.arange(len(bins)), []
        flat, width = bins.ravel(), bins.shape[1]
        for level in range(depths[-1] + 1):
            if level in depths:
                found.append(self.vote[at])
            node = at.take(moving)
            inner = self.cut.take(node) != LEAF
            if not inner.all():
                moving, node = moving[inner], node[inner]
            at[moving] = self.left.take(node) + (flat.take(moving * width + self.feature.take(node)) > self.cut.take(node))
            if not len(moving):
                break
        return np.array(found + [self.vote[at]] * (len(depths) - len(found)), np.int64)


def search_accuracy(spark: SparkSession, cells: CountedCells, sizes: list[int], depths: list[int], leaves: list[int],
                    folds: int, seed: int) -> dict[tuple[int, int, int], float]:
    """Mean held-out accuracy over the folds per (tree count, depth, least rows of a leaf).

    A smaller forest is the first trees of a larger one, and a shallower tree is a deeper one cut off.
    """
    part, depths = gcd(*sizes, 25), sorted(depths)
    jobs = [(fold, first) for fold in range(folds) for first in range(0, max(sizes), part)]
    shared = spark.sparkContext.broadcast(cells)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = shared.value
        for fold, first in (jobs[i] for b in batches for i in b.column(0).to_pylist()):
            out = c.fold == fold
            zeros, ones = (np.bincount(c.cell[out], c.count[out] * (c.label[out] == y), len(c.bins)).astype(np.int64) for y in (0, 1))
            held, rest = np.flatnonzero(zeros + ones), c.only(~out)
            bins, votes = c.bins[held], dict.fromkeys(leaves, 0)
            for tree in range(first, first + part):
                for leaf, grown in rest.trees(depths[-1], leaves, [seed, fold, tree]).items():
                    votes[leaf] = votes[leaf] + grown.votes(bins, depths)
            for leaf in leaves:
                same = [np.full(len(held), v, np.int64) for v in (leaf, fold, first)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (*same, held, zeros[held], ones[held], *votes[leaf])],
                                                 ["leaf", "fold", "first", "cell", "zeros", "ones", *[f"at_{d}" for d in depths]])

    schema = ", ".join(f"{c} long" for c in ["leaf", "fold", "first", "cell", "zeros", "ones", *[f"at_{d}" for d in depths]])
    candidates = [(size, depth) for size in sizes for depth in depths]
    votes = (spark.range(0, len(jobs), 1, len(jobs)).mapInArrow(grow, schema).groupBy("leaf", "fold", "cell", "zeros", "ones")
             .agg(*[F.sum(F.when(F.col("first") < size, F.col(f"at_{depth}"))).alias(f"{size}_{depth}") for size, depth in candidates]))
    right = [F.when(F.col(f"{size}_{depth}") * 2 > size * ONE, F.col("ones")).otherwise(F.col("zeros")) for size, depth in candidates]
    shares = votes.groupBy("leaf", "fold").agg(*[F.sum(r) / F.sum(F.col("zeros") + F.col("ones")) for r in right])
    found = {(size, depth, leaf): 0.0 for size, depth in candidates for leaf in leaves}
    for leaf, _, *values in sorted(map(tuple, shares.collect())):
        for (size, depth), value in zip(candidates, values):
            found[size, depth, leaf] += value / folds
    return found


def fit_forest(spark: SparkSession, cells: CountedCells, cuts: list[list[float]], size: int, depth: int, leaf: int, seed: int) -> BinnedForestModel:
    """A forest from all folds; its trees are written as they are grown."""
    shared, path = spark.sparkContext.broadcast(cells), scratch_path(spark, "forests")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for b in batches for i in b.column(0).to_pylist()):
            t = shared.value.trees(depth, [leaf], [seed, size, i])[leaf]
            yield pa.RecordBatch.from_arrays([pa.array([i]), *[pa.array([v.tobytes()]) for v in (t.feature, t.cut, t.left, t.vote)]],
                                             ["tree", "feature", "cut", "left", "vote"])

    parts = min(size, 4 * spark.sparkContext.defaultParallelism)
    spark.range(0, size, 1, parts).mapInArrow(grow, "tree long, feature binary, cut binary, left binary, vote binary").write.parquet(path)
    return BinnedForestModel(path, cuts, size)


class BinnedForestModel(Model, MLReadable, MLWritable):
    """A forest whose trees are the rows of a Parquet table; it adds ``probability`` like other classifiers.

    Each tree votes once on every cell that the rows fall in. So neither all trees nor all rows meet in one place.
    """

    def __init__(self, path: str, cuts: list[list[float]], size: int):
        super().__init__()
        self.path, self.cuts, self.size = path, cuts, size

    def _transform(self, rows: DataFrame) -> DataFrame:
        spark, width = rows.sparkSession, len(self.cuts)
        rows = rows.withColumn("_cell", cell_of(self.cuts))
        cells = np.sort(rows.select("_cell").distinct().toArrow().column(0).to_numpy())
        shared = spark.sparkContext.broadcast(cells)

        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins, votes = _bins(shared.value, width), np.zeros(len(shared.value), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    tree = Tree(*[np.frombuffer(row[c], t) for c, t in (("feature", np.uint8), ("cut", np.uint8), ("left", np.int32), ("vote", np.int32))])
                    votes += tree.votes(bins, [LEAF])[0]
            yield pa.RecordBatch.from_arrays([pa.array(shared.value), pa.array(votes)], ["_cell", "_votes"])

        votes = materialize(spark.read.parquet(self.path).mapInArrow(vote, "_cell long, _votes long").groupBy("_cell").agg(F.sum("_votes").alias("_votes")))
        p = F.col("_votes") / (self.size * ONE)
        return rows.join(votes, "_cell").withColumn("probability", array_to_vector(F.array(1 - p, p))).drop("_cell", "_votes")

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, forest: BinnedForestModel):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.forest, path, self.sparkSession, {"cuts": self.forest.cuts, "size": self.forest.size})
        self.sparkSession.read.parquet(self.forest.path).write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> BinnedForestModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return BinnedForestModel(f"{path}/trees", about["cuts"], about["size"])._resetUid(about["uid"])
