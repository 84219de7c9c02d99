"""Removal of lines that many documents share, by lookups in compact count tables.

The distinct line hashes of the corpus are dealt into shards. A minimal
perfect hash gives each hash of a shard its own place in two dense arrays: a
short fingerprint and the number of documents, kept up to the threshold. Lines
probe the arrays of their shard, so neither keys nor line texts are stored or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.quality_rules import bind
from marketlens.llm.ranks import row_name
from marketlens.session import scratch_path

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCUMENTS = 10
#: Distinct lines per shard, about.
SHARD_LINES = 1 << 19
#: Copies of each shard's arrays share the lines that probe them: so many copies at least, and so many lines each, about.
COPIES, PROBE_LINES = 8, 1 << 19


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """Another hash of 64-bit keys for each level (the finaliser of SplitMix64)."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct 64-bit keys to 0 ... n-1 in about four bits a key.

    Each level gives every key left a random bit of an array; keys that are alone on their bit
    are settled there, the others go on. A key's number is the count of set
    bits before its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.before = np.cumsum(bits, dtype=np.int64) - bits
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = 2 * len(left)
            place = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone.astype(np.uint8))
            left = left[~alone[place]]
        return cls(np.concatenate([np.empty(0, np.uint8), *levels]), np.array([len(x) for x in levels], np.int64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; -1 for some keys that were not in the set, a wrong number for the others."""
        number, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts, self.sizes)):
            place = start + (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            settled = self.bits[place] == 1
            number[left[settled]] = self.before[place[settled]]
            left = left[~settled]
        return number


def line_key(line: Column) -> Column:
    """What makes lines equal: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def _hashes(text: Column, min_length: int) -> Column:
    """Hash of each line's key, null for keys shorter than ``min_length``."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: bind(
        line_key(line), lambda key: F.when(F.length(key) >= min_length, F.xxhash64(key))))


def count_tables(hashes: DataFrame, shards: int, threshold: int) -> DataFrame:
    """``shard, sizes, bits, marks, counts``: the arrays of each shard, from rows of (hash, documents)."""
    small = np.min_scalar_type(threshold)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["hash"].to_numpy().view(np.uint64)
        table = PerfectHash.build(keys)
        number = table(keys)
        marks, counts = np.empty(len(keys), np.uint16), np.empty(len(keys), small)
        marks[number] = keys >> np.uint64(48)
        counts[number] = np.minimum(rows["documents"].to_numpy(), threshold)
        return pd.DataFrame([{"shard": rows["shard"].iloc[0], "sizes": table.sizes.tolist(),
                              "bits": np.packbits(table.bits).tobytes(), "marks": marks.tobytes(),
                              "counts": counts.tobytes()}])

    return (hashes.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int")).groupBy("shard")
            .applyInPandas(build, "shard int, sizes array<long>, bits binary, marks binary, counts binary"))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line goes from every document if documents to the number of
    ``min_documents`` hold its key and the key has ``min_length`` characters.
    Null and empty texts are one empty line. Rows that share an id count as
    documents of their own.
    """
    spark = docs.sparkSession
    own = row_name(id_column, text_column)
    base = scratch_path(spark, "line-dedup")
    (docs.select(own.alias("row"), _hashes(F.col(text_column), min_length).alias("hashes"))
     .write.parquet(f"{base}/lines"))
    hashed = spark.read.parquet(f"{base}/lines")
    (hashed.select(F.explode(F.array_distinct("hashes")).alias("hash")).filter("hash is not null")
     .groupBy("hash").agg(F.count("*").alias("documents")).write.parquet(f"{base}/counts"))
    counted = spark.read.parquet(f"{base}/counts")
    shards = 1 + counted.count() // SHARD_LINES
    shard = F.pmod("hash", F.lit(shards)).cast("int").alias("shard")
    # A very common line brings its shard as many copies as it needs. One row a shard.
    copies = F.broadcast(hashed.select(F.explode("hashes").alias("hash")).filter("hash is not null").groupBy(shard)
                         .agg(F.greatest(F.lit(COPIES), F.ceil(F.count("*") / PROBE_LINES)).cast("int").alias("copies")))
    tables = (count_tables(counted, shards, min_documents).join(copies, "shard")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies"))
    small = np.min_scalar_type(min_documents)

    def probe(lines: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        if not len(lines):
            return lines[["k", "l", "line"]]
        arrays = tables.iloc[0]
        sizes = np.array(arrays["sizes"], np.int64)
        table = PerfectHash(np.unpackbits(np.frombuffer(arrays["bits"], np.uint8), count=int(sizes.sum())), sizes)
        keys = lines["hash"].to_numpy().view(np.uint64)
        number = table(keys)
        known = (number >= 0) & (np.frombuffer(arrays["marks"], np.uint16)[number] == keys >> np.uint64(48))
        common = known & (np.frombuffer(arrays["counts"], small)[number] >= min_documents)
        return lines.loc[common, ["k", "l", "line"]]

    asked = (hashed.select("row.k", "row.l", F.posexplode("hashes").alias("line", "hash")).filter("hash is not null")
             .withColumn("shard", shard).join(copies, "shard")
             .withColumn("copy", F.pmod(F.xxhash64("k", "line"), F.col("copies")).cast("int")).drop("copies"))
    common = (asked.groupBy("shard", "copy").cogroup(tables.groupBy("shard", "copy"))
              .applyInPandas(probe, "k long, l long, line int")
              .groupBy(F.struct("k", "l").alias("__row")).agg(F.collect_set("line").alias("__drop")))
    split = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n")
    none = F.array().cast("array<int>")
    return (docs.withColumn("__own", own).join(common, F.col("__own") == F.col("__row"), "left")
            .withColumn("__drop", F.coalesce("__drop", none))
            .withColumn("n_lines", F.size(split).cast("long"))
            .withColumn("n_dropped", F.size("__drop").cast("long"))
            .withColumn("kept_text", F.array_join(F.filter(
                split, lambda line, i: ~F.array_contains(F.col("__drop"), i)), "\n"))
            .drop("__own", "__row", "__drop"))
