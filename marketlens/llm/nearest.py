"""Nearest neighbours by inner product, searched by multi-index hashing.

Vectors become binary codes: rotations learned on a bounded sample turn them so that
the signs lose little, and each coordinate's sign is one bit. A code is cut into bytes, and each
byte position has an index from byte to rows. Two codes within ``radius``
differing bits agree so well in at least one byte position that probing all
bytes within a small distance of the query's finds every such code. Those are
checked bit by bit and ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Rotations, each giving as many bits as vectors have coordinates.
ROTATIONS = 4
#: Vectors that the rotations and the radius are learned from, at most.
SAMPLE_ROWS = 2048
#: Share of the sample's true neighbours that the radius must take in.
TARGET_RECALL = 0.97
#: Vectors in a block of the index, and queries in a block, about.
INDEX_BLOCK, QUERY_BLOCK = 8192, 1024
DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Rotations side by side, the centre of the data, and the search radius in bits."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotations > 0, axis=1)


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """Orthogonal matrix that brings the vectors close to their own signs (iterative quantisation)."""
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(vectors @ rotation).T @ vectors)
        rotation = (left @ right).T
    return rotation


def learn_codes(sample: np.ndarray, k: int) -> Codes:
    """Codes and radius from a sample; the radius takes in most of the sample's own neighbours.

    In the whole data neighbours are nearer than in a sample of it, so the
    radius errs on the safe side.
    """
    centre = sample.mean(0)
    rotations = np.hstack([learn_rotation(sample - centre, seed) for seed in range(ROTATIONS)])
    codes = Codes(centre, rotations, 0)
    bits = codes.encode(sample)
    distances = []
    for i in range(0, len(sample), max(1, len(sample) // 128)):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        near = np.argsort(-scores)[:min(k, len(sample) - 1)]
        distances += np.bitwise_count(bits[near] ^ bits[i]).sum(1).tolist()
    codes.radius = int(np.quantile(distances, TARGET_RECALL)) if distances else bits.shape[1] * 8
    return codes


class MultiIndex:
    """Index of one block of codes: for each byte position, rows by byte."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        positions = bits.shape[1]
        slots = bits + 256 * np.arange(positions)
        self.rows = np.argsort(slots.T, axis=1, kind="stable").astype(np.int32).reshape(-1)
        self.sizes = np.bincount(slots.reshape(-1), minlength=256 * positions)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits.

        If position i allows t_i bits and the sum of t_i + 1 is above the
        radius, a code within the radius keeps to t_i at some position i.
        """
        positions = len(code)
        allowed = np.full(positions, (radius + 1) // positions - 1)
        allowed[:(radius + 1) % positions] += 1
        probed = np.flatnonzero(DISTANCE[code].astype(np.int64) <= allowed[:, None])
        sizes = self.sizes[probed]
        places = np.repeat(self.starts[probed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        found = np.zeros(len(self.bits), bool)
        found[self.rows[places]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.bits[rows] ^ code).sum(1) <= radius]


def search_block(index: MultiIndex, vectors: np.ndarray, query: np.ndarray, code: np.ndarray,
                 radius: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``k`` best vectors near the query; the radius grows until there are ``k``."""
    most = 8 * len(code)
    rows = index.within(code, radius)
    while len(rows) < min(k, len(vectors)) and radius < most:
        radius = min(most, radius + len(code))
        rows = index.within(code, radius)
    # Summed row by row, so equal vectors get equal scores wherever they stand.
    scores = (vectors[rows] * query).sum(1)
    if len(rows) > k:
        # Ties at the last place all stay; the caller settles them by id.
        best = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
        rows, scores = rows[best], scores[best]
    return rows, scores


def _blocks(classes: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows of (class, vector) gathered into blocks of about ``size``, and the number of blocks."""
    n = 1 + classes.count() // size
    return (classes.groupBy(F.pmod(F.xxhash64("class"), F.lit(n)).alias(name))
            .agg(F.collect_list(F.struct("class", "vector")).alias(f"{name}_rows"))), n


def nearest_neighbours(table: DataFrame, is_query: str, k: int = NEIGHBOURS, id_column: str = "vec_id",
                       vector_column: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row where ``is_query`` holds.

    Nearness is the inner product in double precision; ties go to the smaller
    id; a row is no neighbour of itself. Rows take no part if their id or
    vector is null, if the vector is zero or empty, has components that are null or
    not finite, or has another length than the row with the smallest id. Equal
    vectors enter the search once, with their k + 1 smallest ids.
    """
    x = F.col("vector")
    usable = (table.withColumn("__query", F.expr(is_query))
              .select(F.col(id_column).cast("long").alias("id"), F.col("__query").alias("query"),
                      F.col(vector_column).cast("array<double>").alias("vector"))
              .filter(F.col("id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)
                                                         & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)))
    first = usable.orderBy("id").select(F.size("vector").alias("n")).limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not first:
        return table.sparkSession.createDataFrame([], schema)
    usable = usable.filter(F.size("vector") == first[0]["n"])
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = (usable.select("id", "vector").withColumn("place", place).filter(F.col("place") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
               .withColumn("class", F.col("members")[0]))
    asked = usable.filter("query").select("id", "vector").join(
        classes.select("class", F.col("vector").alias("same")), F.col("vector") == F.col("same")).select("id", "class")
    sample = classes.orderBy(F.xxhash64("class"), "class").limit(sample_rows).select("vector").collect()
    codes = learn_codes(np.array([r["vector"] for r in sample]), k)

    indexed, n = _blocks(classes.select("class", "vector"), INDEX_BLOCK, "block")
    queries, _ = _blocks(classes.join(asked.select("class").distinct(), "class").select("class", "vector"),
                         QUERY_BLOCK, "queries")
    pairs = (queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
             .join(indexed, "block").select("queries_rows", "block_rows"))

    def unpack(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = rows.values.flatten()
        return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked_rows, block_rows in zip(*batch.columns):
                ids, vectors = unpack(block_rows)
                index = MultiIndex(codes.encode(vectors))
                query_ids, wanted = unpack(asked_rows)
                found = [search_block(index, vectors, q, c, codes.radius, k + 1)
                         for q, c in zip(wanted, codes.encode(wanted))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, [len(r) for r, _ in found])),
                    pa.array(ids[np.concatenate([r for r, _ in found])]),
                    pa.array(np.concatenate([s for _, s in found]))], ["asked", "class", "score"])

    best = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    found = (pairs.repartition(F.rand(0)).mapInArrow(search, "asked long, class long, score double")
             .join(classes.select("class", "members"), "class")
             .select("asked", "score", F.explode("members").alias("id"))
             .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("id").alias("query_id"), F.col("class").alias("asked")).join(found, "asked")
            .select("query_id", F.col("id").alias("vec_id"), "score").filter("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
