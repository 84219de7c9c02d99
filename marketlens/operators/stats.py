"""Generic distributed statistics: box plots, kernel density, correlation, ROC AUC.

None of these collects a column to the driver or funnels a large group
through one task. Exact statistics work on aggregated counts (bounded by the
number of distinct values); the density runs per partition in vectorised
NumPy and sums small partial vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import materialize


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: interpolated quartiles, 1.5-IQR whiskers and the outlier count.

    The rows are read once and reduced to (group, value, count), which is
    checkpointed; everything else is computed from that table, whose size is the number of distinct
    values per group (five for review scores), not the number of rows.
    Quartiles interpolate linearly at position p x (n - 1) between the order
    statistics, which are found from running counts over the sorted values.
    """
    v = F.col(value).cast("double")
    counts = materialize(df.filter(v.isNotNull()).groupBy(group, v.alias("_v"))
                         .agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(group).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(group, "_v", "_c", F.sum("_c").over(running).alias("_cum"),
                           F.sum("_c").over(Window.partitionBy(group)).alias("_n"))

    def order_stat(k):
        # The k-th smallest value (0-based): the first value whose running count exceeds k.
        return F.min(F.when(F.col("_cum") > k, F.col("_v")))

    aggs = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = F.lit(p) * (F.col("_n") - 1)
        k = F.floor(pos)
        aggs += [order_stat(k).alias(f"_{name}_lo"), order_stat(k + 1).alias(f"_{name}_hi"),
                 F.first(pos - k).alias(f"_{name}_frac")]
    q = ranked.groupBy(group).agg(*aggs)
    q = q.select(group, *[(F.col(f"_{n}_lo") + F.col(f"_{n}_frac")
                           * (F.coalesce(F.col(f"_{n}_hi"), F.col(f"_{n}_lo")) - F.col(f"_{n}_lo"))).alias(n)
                          for n in ("q1", "median", "q3")])
    fences = q.select(group, "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # Per-group tables: adaptive execution broadcasts them when their measured size is small.
    joined = counts.join(fences, group)
    whiskers = joined.groupBy(group, "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"))
    outliers = (counts.join(whiskers.select(group, "whisker_low", "whisker_high"), group)
                .groupBy(group).agg(F.sum(F.when((F.col("_v") < F.col("whisker_low"))
                                                 | (F.col("_v") > F.col("whisker_high")), F.col("_c"))
                                          .otherwise(0)).cast("long").alias("outliers")))
    return whiskers.join(outliers, group).select(group, "q1", "median", "q3", "whisker_low",
                                                 "whisker_high", "outliers")


DENSITY_SCHEMA = T.StructType([
    T.StructField("group_key", T.LongType()), T.StructField("point", T.IntegerType()),
    T.StructField("x", T.DoubleType()), T.StructField("partial", T.DoubleType())])


def gaussian_kde(df: DataFrame, group: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation; the grid
    runs from min - 3h to max + 3h. Groups with fewer than two values or zero
    spread give no rows. Each task evaluates its own values against the grid
    (``points`` doubles per group) in NumPy; partial sums are then added with a
    grouped aggregate, so no value-by-grid pairs are ever materialised as rows.
    """
    v = F.col(value).cast("double")
    # Two passes (statistics, then densities) read one stored copy of the values.
    df = materialize(df.filter(v.isNotNull()).select(group, v.alias(value)))
    v = F.col(value)
    stats = (df.groupBy(group)
             .agg(F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_min"),
                  F.max(v).alias("_max"))
             .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    rows = (df.filter(v.isNotNull())
            .select(F.col(group).cast("long").alias("group_key"), v.alias("_x"))
            .join(F.broadcast(stats.select(F.col(group).cast("long").alias("group_key"), "_n", "_h", "_min", "_max")),
                  "group_key"))

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for b in batches:
            for key, part in b.groupby("group_key"):
                n, h = float(part["_n"].iloc[0]), float(part["_h"].iloc[0])
                lo, hi = float(part["_min"].iloc[0]) - 3 * h, float(part["_max"].iloc[0]) + 3 * h
                grid = np.linspace(lo, hi, points)
                xs = part["_x"].to_numpy(dtype=float)
                dens = np.zeros(points)
                for start in range(0, len(xs), 4096):
                    chunk = xs[start:start + 4096]
                    z = (grid[None, :] - chunk[:, None]) / h
                    dens += np.exp(-0.5 * z * z).sum(axis=0)
                dens /= n * h * math.sqrt(2 * math.pi)
                if key in acc:
                    acc[key] = (grid, acc[key][1] + dens)
                else:
                    acc[key] = (grid, dens)
        for key, (grid, dens) in acc.items():
            yield pd.DataFrame({"group_key": np.int64(key), "point": np.arange(points, dtype=np.int32),
                                "x": grid, "partial": dens})

    partial = rows.mapInPandas(partial_sums, DENSITY_SCHEMA)
    return (partial.groupBy("group_key", "point")
            .agg(F.first("x").alias("x"), F.sum("partial").alias("density"))
            .select(F.col("group_key").cast("int").alias(group), "point", "x", "density"))


def pearson(x: str, y: str):
    """Pearson r of two columns over rows where both are present; null when undefined."""
    cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
    both = cx.isNotNull() & cy.isNotNull()
    bx, by = F.when(both, cx), F.when(both, cy)
    return F.try_divide(F.covar_samp(bx, by), F.stddev_samp(bx) * F.stddev_samp(by))


def correlation_with(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Pearson r of each column with ``target`` in one pass, descending; ``target`` included."""
    wide = df.agg(*[pearson(c, target).alias(f"_r{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_r{i}").alias("correlation"))
                     for i, c in enumerate(columns)])
    return wide.select(F.inline(rows)).orderBy(F.col("correlation").desc_nulls_last(), "feature")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Full Pearson matrix in long form (row_feature, column_feature, correlation), one pass."""
    aggs, cells = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            aggs.append(pearson(a, b).alias(f"_r{i}_{j}"))
    wide = df.agg(*aggs)
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = f"_r{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias("row_feature"), F.lit(b).alias("column_feature"),
                                  F.col(name).alias("correlation")))
    return wide.select(F.inline(F.array(*cells)))


def dense_correlation_matrix(spark, df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson matrix of columns without nulls, from one distributed Gramian pass.

    MLlib accumulates the column moments with a tree aggregate; only the k x k
    result reaches the driver. Undefined cells (a constant column) are null.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=columns, outputCol="_v").transform(df.select(*columns))
    matrix = Correlation.corr(vec, "_v").first()[0].toArray()
    rows = [(a, b, None if math.isnan(float(matrix[i][j])) else float(matrix[i][j]))
            for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return spark.createDataFrame(rows, "row_feature string, column_feature string, correlation double")


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve, ties counting half, as a one-row table.

    Rows are first reduced to (score, positives, negatives) counts, one row per
    distinct score, and checkpointed so the input is read once. Negatives below each score are a running sum in score
    order; it is computed in two levels (within score buckets, then bucket
    offsets from a small table) so no single task sorts all distinct scores.
    """
    s = F.col(score).cast("double")
    counts = (scored.groupBy(s.alias("_s"))
              .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
                   F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("_neg")))
    # atan maps any double monotonically into (-pi/2, pi/2); flooring it gives at most
    # 4096 order-preserving buckets without a pass over the data.
    bucket = F.floor(F.atan(F.col("_s")) * F.lit(4096.0 / math.pi)).cast("long")
    counts = materialize(counts.withColumn("_b", bucket))
    per_bucket = counts.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    offsets = per_bucket.select(
        "_b", F.coalesce(F.sum("_bneg").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.join(F.broadcast(offsets), "_b")
              .withColumn("_below", F.coalesce(F.sum("_neg").over(within), F.lit(0)) + F.col("_off")))
    wins = F.col("_pos").cast("double") * (F.col("_below").cast("double") + 0.5 * F.col("_neg").cast("double"))
    return ranked.agg(
        F.try_divide(F.sum(wins), F.sum("_pos").cast("double") * F.sum("_neg").cast("double")).alias("roc_auc"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"))


def running_totals(df: DataFrame, groups: list[str], order: str, totals: dict[str, str]) -> DataFrame:
    """Add each of ``totals``: the sum of the column it names over rows of the same group with a smaller value of ``order``.

    There is one row per group and value. Rows are sorted by ranges, and the totals of the ranges
    before are added, so no task sorts a whole group.
    """
    ranged = materialize(df.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("_range")
    sizes = ranged.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_before_{name}") for name, c in totals.items()])
    offsets = sizes.select(*groups, "_range", *[(F.sum(c).over(before) - F.col(c)).alias(c) for c in (f"_before_{n}" for n in totals)])
    within = Window.partitionBy(*groups, "_range").orderBy(order)
    sums = [(F.col(f"_before_{name}") + F.sum(c).over(within) - F.col(c)).alias(name) for name, c in totals.items()]
    return ranged.join(offsets, [*groups, "_range"]).select(*df.columns, *sums)


def running_total(df: DataFrame, groups: list[str], order: str, amount: str, name: str) -> DataFrame:
    """:func:`running_totals` of one column."""
    return running_totals(df, groups, order, {name: amount})


def roc_auc_by(scored: DataFrame, groups: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """``groups, roc_auc``: the exact area under each group's ROC curve, ties counting half; null if a class is missing.

    Counted in whole numbers, so the result does not depend on how the rows are divided or ordered.
    """
    counts = scored.groupBy(*groups, F.col(score).cast("double").alias("_score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"), F.count(F.when(F.col(label) == 0, 1)).alias("_neg"))
    ranked = running_total(counts, groups, "_score", "_neg", "_below")
    half_wins = F.col("_pos").cast("decimal(19,0)") * (2 * F.col("_below") + F.col("_neg"))
    pairs = F.sum("_pos").cast("double") * F.sum("_neg").cast("double")
    return ranked.groupBy(*groups).agg(F.try_divide(F.sum(half_wins).cast("double"), 2 * pairs).alias("roc_auc"))
