"""Writers: tables, CSV exports, run-versioned reports and fitted models.

All writes are distributed (one file per task) and go to paths the caller
chooses; nothing is collected to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_ID_COLUMN = "run_id"
# Run identifiers look like 2024-01-02T00.00.00.000Z: sortable as text, safe in paths.
RUN_ID_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}\.\d{2}\.\d{2}\.\d{3}Z$")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor re-reads them instead of recomputing upstream joins.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_parquet(df: DataFrame, path: str) -> DataFrame:
    """Materialise a typed intermediate table and continue from the written copy."""
    return write_table(df, path)


def write_csv(df: DataFrame, path: str, header: bool = True, null_value: str | None = None) -> None:
    """Overwrite a CSV table (header written and expected on read).

    Spark's CSV writer trims leading and trailing spaces by default, which
    would silently alter values such as padded city or category names; both
    trims are switched off. An empty string and a null are both written as an
    empty field unless ``null_value`` names a marker for nulls (read it back
    with the same marker for an exact round trip).
    """
    writer = (df.write.mode("overwrite").option("header", header).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def new_run_id(spark: SparkSession) -> str:
    """A run identifier from the current time, e.g. 2024-01-02T00.00.00.000Z."""
    value = spark.range(1).select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH.mm.ss.SSS'Z'").alias("r")).first()
    return value["r"]


def write_versioned_report(df: DataFrame, path: str, run_id: str) -> None:
    """Store ``df`` as the report of one run under ``path/run_id=<run_id>``.

    Dynamic partition overwrite replaces only this run's partition, so earlier
    runs are left intact; a run that already exists is refused, never replaced.
    """
    if not RUN_ID_PATTERN.match(run_id):
        raise ValueError(f"run id {run_id!r} is not of the form 2024-01-02T00.00.00.000Z")
    spark = df.sparkSession
    if run_id in list_runs(spark, path):
        raise FileExistsError(f"report run {run_id} already exists under {path}")
    (df.withColumn(RUN_ID_COLUMN, F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(RUN_ID_COLUMN).parquet(path))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_runs(spark: SparkSession, path: str) -> list[str]:
    """Run identifiers stored under ``path``, oldest first (listing only, no data read)."""
    if not _path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{RUN_ID_COLUMN}="):
            runs.append(name.split("=", 1)[1])
    return sorted(runs)


def read_versioned_report(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Read one run's report: the latest run unless ``run_id`` names one.

    The run filter is a partition filter, so only that run's files are read.
    """
    runs = list_runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no report runs under {path}")
    chosen = runs[-1] if run_id is None else run_id
    if chosen not in runs:
        raise FileNotFoundError(f"report run {chosen} not found under {path}")
    df = spark.read.option("basePath", path).parquet(path)
    return df.filter(F.col(RUN_ID_COLUMN) == F.lit(chosen))


def persist_model(model, path: str, run_id: str) -> str:
    """Save a fitted MLlib model under ``path/<run_id>``; an existing run is refused."""
    target = f"{path.rstrip('/')}/{run_id}"
    model.write().save(target)
    return target


def load_model(spark: SparkSession, path: str, run_id: str):
    """Load the pipeline model saved by :func:`persist_model` for ``run_id`` in the session ``spark``."""
    from pyspark.ml import PipelineModel

    return PipelineModel.read().session(spark).load(f"{path.rstrip('/')}/{run_id}")
