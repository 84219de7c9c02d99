"""Whole jobs: clean the raw tables, build features, train, report.

``end_to_end_repeat_buyer_run`` runs the stages in order. Every stage writes
its output under the run's work folder and is skipped when that output is
already complete, so a failed run resumes from the last finished stage.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning as C
from marketlens.operators import evaluation as E
from marketlens.plans import modeling as PM
from marketlens.session import scratch_path
from marketlens.sources.csv_exports import CsvExports
from marketlens.sources.sinks import (RUN_ID_COLUMN, _path_exists, new_run_id, read_versioned_report, write_table,
                                     write_versioned_report)
from marketlens.sources.tables import DEFAULT_TABLE_NAMES, MarketTables


def clean_tables(t: MarketTables) -> dict[str, DataFrame]:
    """Cleaned version of every table, keyed by logical name (raw layout kept)."""
    return {
        "orders": C.clean_orders(t.orders),
        "customers": C.clean_customers(t.customers),
        "items": C.clean_order_items(t.items),
        "payments": C.clean_payments(t.payments),
        "reviews": C.clean_reviews(t.reviews, t.orders).select(
            "review_id", "order_id", "review_score", F.lit(None).cast("string").alias("review_comment_title"),
            "review_comment_message", "review_creation_date", "review_answer_timestamp"),
        "products": C.clean_products(t.products),
        "sellers": t.sellers,
        "geolocation": C.validated_geolocation(t.geolocation, t.cities).select(*C.GEO_COLUMNS).distinct(),
        "translation": t.translation.distinct(),
        "cities": t.cities,
    }


def audits(t: MarketTables) -> dict[str, DataFrame]:
    """The audit listings of the raw tables."""
    return {
        "audit_sellers": C.audit_sellers(t.sellers),
        "audit_products": C.audit_products(t.products),
        "audit_zero_prices": C.audit_zero_prices(C.clean_order_items(t.items)),
        "audit_missing_delivery_days": C.audit_missing_delivery_days(t.orders),
    }


def clean_marketplace_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every cleaned table and audit under ``out_dir``; list them with row counts.

    Cleaned tables keep the raw folder layout (same table names), so any job
    of this package can read the cleaned folder in place of the raw one. Tables are
    written side by side, as few of them keep all cores busy.
    """
    t = MarketTables(spark, tables_dir)
    out_dir = out_dir or f"{PM.work_dir(spark, tables_dir)}/clean"
    tables = [(df, DEFAULT_TABLE_NAMES[logical], "cleaned", f"{out_dir}/{DEFAULT_TABLE_NAMES[logical]}.parquet") for logical, df in clean_tables(t).items()]
    tables += [(df, name, "audit", f"{out_dir}/audits/{name}.parquet") for name, df in audits(t).items()]

    def write(table: tuple[DataFrame, str, str, str]) -> tuple[str, str, str]:
        df, *about, path = table
        if not _path_exists(spark, f"{path}/_SUCCESS"):
            write_table(df, path)
        return *about, path

    with ThreadPool(4) as pool:
        summary = pool.map(write, tables, chunksize=1)
    listing = spark.createDataFrame(summary, "table string, kind string, path string")
    counts = None
    for name, kind, path in summary:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "table")


def clean_csv_exports(spark: SparkSession, exports_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start from CSV exports: store typed and cleaned tables under ``out_dir``; count what was read and kept.

    The exports hold the ten raw tables in the form of :mod:`marketlens.sources.csv_exports`. Each file is
    parsed once; cleaning reads the typed copies. ``text_length`` counts the characters of all text
    columns, so that a loss on the way shows.
    """
    out_dir = out_dir or scratch_path(spark, "csv-import")
    exports = CsvExports(spark, exports_dir)
    for logical, name in DEFAULT_TABLE_NAMES.items():
        exports.table(logical).write.parquet(f"{out_dir}/typed/{name}.parquet")
    t = MarketTables(spark, f"{out_dir}/typed")
    cleaned = {"orders": C.clean_orders(t.orders), "customers": C.clean_customers(t.customers),
               "items": C.clean_order_items(t.items), "payments": C.clean_payments(t.payments),
               "reviews": C.clean_reviews(t.reviews, t.orders), "products": C.clean_products(t.products),
               "geolocation": C.clean_geolocation(t.geolocation)}
    report = None
    for logical, name in DEFAULT_TABLE_NAMES.items():
        read = t.table(logical)
        kept = write_table(cleaned.get(logical, read), f"{out_dir}/clean/{name}.parquet", mode="error")
        texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in read.schema.fields if f.dataType.typeName() == "string"]
        counts = (read.select(F.lit(1).alias("read"), sum(texts).alias("length"), F.lit(0).alias("kept"))
                  .union(kept.select(F.lit(0), F.lit(0), F.lit(1)))
                  .agg(F.sum("read").alias("rows_read"), F.sum("length").alias("text_length"), F.sum("kept").alias("rows_kept"))
                  .na.fill(0).select(F.lit(name).alias("table_name"), "rows_read", "text_length", "rows_kept"))
        report = counts if report is None else report.union(counts)
    return report


def _report(scored: DataFrame, report_dir: str) -> DataFrame:
    """Store the report of both models under a new run identifier and read it back."""
    run_id = new_run_id(scored.sparkSession)
    write_versioned_report(E.model_report(scored, ["model", "split"]), report_dir, run_id)
    return read_versioned_report(scored.sparkSession, report_dir, run_id).drop(RUN_ID_COLUMN)


def report_trained_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How both trained models do on held-out orders, per split.

    Each run's report, with its confusion counts, stays under its identifier; earlier runs
    are left as they are. ``read_versioned_report`` returns the latest one unless a run is named.
    """
    return _report(PM.train_repeat_buyer_models(spark, tables_dir), f"{PM.work_dir(spark, tables_dir)}/reports")


def end_to_end_repeat_buyer_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, build features, train both models and report them, stage by stage."""
    clean_dir = f"{PM.work_dir(spark, tables_dir)}/clean"
    clean_marketplace_tables(spark, tables_dir, clean_dir)
    PM.build_order_features(spark, clean_dir)
    return report_trained_models(spark, clean_dir)
