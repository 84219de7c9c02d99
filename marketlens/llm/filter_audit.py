"""How text filters overlap: what each removes in every order they can be applied in, and its fair share.

Every document gets a mask with one bit for each filter that it fails. The counts per
mask give what each coalition of filters removes, and a step of any order is the difference of two
coalitions. So all orders follow from one pass over the texts.

A filter's Shapley value is its mean removal over all orders. It is the solution of a least-squares problem: shares that, summed
over each coalition, fit what the coalition removes as well as possible under the Shapley kernel, while all
shares together equal what all filters remove. The equations are solved in rationals, so nothing is rounded.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path

#: A: few words. B: few different words. C: many capitals. D: symbols. E: a copy of an earlier text.
FILTERS = "ABCDE"
FEW_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COPY = 1 << FILTERS.index("E")
COUNTS = ["docs", "good", "toxic"]


def failed_filters(data: bytes, code_points: int) -> int:
    """Bit mask of the filters A to D that a text in UTF-8 fails."""
    words = data.split()                               # at ASCII white space only
    return ((len(words) < FEW_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS * code_points) << 2
            | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def failure_counts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   part_column: str = "source") -> DataFrame:
    """``part, mask``, and how many documents fail exactly those filters: all, good and toxic ones.

    Null texts are empty and a null part is the empty string. Of equal texts, the one with the smallest id is no copy; null ids
    come first, and of rows that share that id one counts as the first. A label that occurs under an id several times counts once.
    """
    from xxhash import xxh3_128_digest

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_pylist()
            masks, keys = [], []
            for text, code_points in zip(batch.column(2).cast(pa.binary()), lengths):
                data = text.as_py() or b""
                masks.append(failed_filters(data, code_points))
                keys.append(xxh3_128_digest(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(masks, pa.int32()), pa.array(keys, pa.binary())],
                ["id", "part", "mask", "key"])

    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "filter-audit")
    known = labels.groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    (docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
                 F.col(text_column).alias("text"))
     .mapInArrow(measure, "id long, part string, mask int, key binary")
     .join(known, "id", "left").na.fill(0, ["good", "toxic"]).withColumn("docs", F.lit(1).cast("long"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    # One row per different text: only copies of it fail the last filter.
    first = rows.groupBy("key").agg(F.min(F.struct("id", "part", "mask", *COUNTS)).alias("r")).select("r.*")

    def counted(df: DataFrame, mask, sign: int) -> DataFrame:
        return (df.withColumn("mask", mask).groupBy("part", "mask")
                .agg(*[(sign * F.sum(c)).alias(c) for c in COUNTS]))

    copied = F.col("mask").bitwiseOR(F.lit(COPY))
    return (counted(rows, copied, 1).union(counted(first, copied, -1)).union(counted(first, F.col("mask"), 1))
            .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS]))


def solve(left: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """``x`` with ``left @ x == right``, by elimination in rationals."""
    rows, n = [[*a, *b] for a, b in zip(left, right)], len(left)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [v - rows[r][i] * w for v, w in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, how often each coalition's removals count in its removals summed over all orders.

    The least-squares problem is linear in the removals, so it is solved once for all of them.
    """
    everyone = (1 << n) - 1

    def kernel(coalition: int) -> Fraction:
        size = coalition.bit_count()
        return Fraction(n - 1, comb(n, size) * size * (n - size)) if 0 < size < n else Fraction(0)

    members = [[s for s in range(1, everyone) if s >> i & 1] for i in range(n)]
    # The last row and column hold the condition that the shares add up to what all filters remove.
    left = [[sum((kernel(s) for s in members[i] if s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)]
            for i in range(n)] + [[Fraction(1)] * n + [Fraction(0)]]
    right = [[kernel(s) * (s >> i & 1) for s in range(everyone + 1)] for i in range(n)]
    right.append([Fraction(s == everyone) for s in range(everyone + 1)])
    return [[int(factorial(n) * w) for w in row] for row in solve(left, right)[:n]]


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of every order of ``filters`` does, for each part of :func:`failure_counts`.

    ``kept`` documents remain after the step, ``removed`` go in it, ``redundant`` fail its filter but went earlier,
    ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are among the removed. ``shapley`` is
    the filter's removals summed over all orders. An empty table has no parts and so no rows.
    """
    n = len(filters)
    everyone = (1 << n) - 1
    steps = [{"filter_order": "".join(order), "step": i + 1, "filter": filters.index(name),
              "own": 1 << filters.index(name), "before": sum(1 << filters.index(f) for f in order[:i])}
             for order in permutations(filters) for i, name in enumerate(order)]

    def removed_by_each(count: str):
        """What each coalition removes, at the place that its mask gives."""
        return F.transform(F.sequence(F.lit(0), F.lit(everyone)), lambda s: F.aggregate(
            F.filter("masks", lambda r: r["mask"].bitwiseAND(s) != 0), F.lit(0).cast("long"), lambda a, r: a + r[count]))

    shares = F.transform(F.lit(shapley_weights(n)), lambda weights: F.aggregate(
        F.zip_with(weights, "docs", lambda w, v: w * v), F.lit(0).cast("long"), lambda a, v: a + v))
    gone = {c: F.col(c)[F.col("before") + F.col("own")] - F.col(c)[F.col("before")] for c in COUNTS}
    return (counts.groupBy("part").agg(F.sum("docs").alias("total"), F.collect_list(F.struct("mask", *COUNTS)).alias("masks"))
            .select("part", "total", *[removed_by_each(c).alias(c) for c in COUNTS]).withColumn("shares", shares)
            .select("*", F.inline(F.from_json(F.lit(json.dumps(steps)),
                                              "array<struct<filter_order:string,step:int,filter:int,own:int,before:int>>")))
            .select("part", "filter_order", "step",
                    (F.col("total") - F.col("docs")[F.col("before") + F.col("own")]).alias("kept"),
                    gone["docs"].alias("removed"),
                    (F.col("docs")[F.col("own")] - gone["docs"]).alias("redundant"),
                    (F.col("docs")[everyone] - F.col("docs")[everyone - F.col("own")]).alias("unique_fails"),
                    gone["good"].alias("good_lost"), gone["toxic"].alias("toxic_lost"),
                    F.col("shares")[F.col("filter")].alias("shapley")))
