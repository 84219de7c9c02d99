"""Gapless numbering inside groups without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sub-groups per group: a group of any size is numbered by this many tasks at most.
BUCKETS = 256


def bucket_of(*keys: Column, buckets: int = BUCKETS) -> Column:
    """Sub-group of a row, from its keys alone, so that a repeated task deals it alike."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def number_within(df: DataFrame, group: str, order: list[str], name: str,
                  buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    Each group is dealt into ``buckets`` sub-groups by a hash of the ``order``
    columns. Rows are numbered in their sub-group, and the sizes of the
    sub-groups before it are added. Those sizes are broadcast, so the number of
    groups must not grow with the data: groups x buckets rows at most. Rows that
    are equal in every ``order`` column get different numbers in any order.
    """
    dealt = df.withColumn("__bucket", bucket_of(*[F.col(c) for c in order], buckets=buckets))
    sizes = dealt.groupBy(F.col(group).alias("__group"), F.col("__bucket").alias("__part")).count()
    before = sizes.select("__group", "__part", (F.sum("count").over(
        Window.partitionBy("__group").orderBy("__part")) - F.col("count")).alias("__before"))
    place = F.row_number().over(Window.partitionBy(group, "__bucket").orderBy(*order))
    return (dealt.withColumn("__place", place)
            .join(F.broadcast(before), F.col(group).eqNullSafe(F.col("__group"))
                  & (F.col("__bucket") == F.col("__part")), "left")
            .withColumn(name, F.col("__before") + F.col("__place") - 1)
            .drop("__bucket", "__place", "__before", "__group", "__part"))


def row_name(id_column: str, text_column: str) -> Column:
    """128 bits that name a row by its id and text; equal rows share them."""
    return F.struct(F.xxhash64(id_column, text_column).alias("k"),
                    F.xxhash64(text_column, F.lit(0), id_column).alias("l"))
