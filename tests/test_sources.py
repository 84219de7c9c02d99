"""Sources and sinks: CSV exports read back exactly, typed or as raw text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning as C
from marketlens.operators import features as FE
from marketlens.session import scratch_path
from marketlens.sources.csv_exports import read_csv_export, write_csv_export
from marketlens.sources.sinks import checkpoint_parquet, write_csv
from marketlens.sources.tables import DEFAULT_TABLE_NAMES, SCHEMAS, MarketTables, read_csv_raw, read_csv_typed


def test_csv_round_trip_gives_the_same_jobs(spark, small_dir):
    parquet = MarketTables(spark, small_dir)
    folder = scratch_path(spark, "csv-export")
    for logical, name in DEFAULT_TABLE_NAMES.items():
        write_csv(parquet.table(logical), f"{folder}/{name}.csv", null_value=r"\N")
    csv = MarketTables(spark, folder, file_format="csv", csv_null_value=r"\N")
    for logical in DEFAULT_TABLE_NAMES:
        a, b = parquet.table(logical), csv.table(logical)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    want = FE.repeat_buyers(parquet.orders, parquet.customers, parquet.items)
    got = FE.repeat_buyers(csv.orders, csv.customers, csv.items)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_raw_and_inferred_csv_readers(spark, small_dir):
    shoppers = MarketTables(spark, small_dir).customers
    path = scratch_path(spark, "csv-raw")
    write_csv(shoppers, path)
    raw = read_csv_raw(spark, path)
    assert all(t == "string" for _, t in raw.dtypes)
    typed = read_csv_typed(spark, path, SCHEMAS["customers"])
    assert C.clean_customers(typed).count() == C.clean_customers(shoppers).count()


def test_checkpoint_parquet_is_lossless(spark, small_dir):
    orders = MarketTables(spark, small_dir).orders
    back = checkpoint_parquet(orders, scratch_path(spark, "ckpt"))
    assert back.schema == orders.schema and back.exceptAll(orders).count() == 0


def test_csv_exports_keep_every_value(spark):
    """Made-up texts with all that CSV has signs for, and times and numbers at full length."""
    texts = [None, "", " ", "\\N", "\\", "\\\\N", '"', 'a,"b"\\', " padded ", "two\nlines\r\nand\rmore", "é😀", "null", "#", "\t", "''"]
    rows = [(t, dt.datetime(2018, 2, 3, 4, 5, 6, 70 + i), Decimal("-0.10"), 0.1 + 0.2 * i, i) for i, t in enumerate(texts)]
    rows.append((None, None, None, None, None))
    df = spark.createDataFrame(rows, "t string, at timestamp_ntz, money decimal(18,2), x double, n int")
    path = scratch_path(spark, "csv-exports")
    write_csv_export(df, path, rows_per_file=3)
    back = read_csv_export(spark, path, df.schema, multi_line=True)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect())) and back.schema == df.schema
    with pytest.raises(Exception, match="already exists"):
        write_csv_export(df, path)


def test_large_csv_files_are_split(spark):
    path = scratch_path(spark, "csv-exports")
    df = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("s")).coalesce(1)
    write_csv_export(df, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 20)
    try:
        assert read_csv_export(spark, path, df.schema).rdd.getNumPartitions() > 5
        assert read_csv_export(spark, path, df.schema, multi_line=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
