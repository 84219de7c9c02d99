"""One current row per key, kept up to date by a stream without a transactional table format.

The table lies in a fixed number of buckets by key. A micro-batch rewrites only the buckets it
changes, in a folder of its own, and then lists where each bucket lies now. That list is the commit:
a reader follows the latest complete one and reads each bucket once, so every key is found once and
the cost of a read does not grow with the number of batches. A batch that is replayed after a failure starts from the list
before it and writes the same rows again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: More buckets make smaller rewrites; a bucket should fit a task.
BUCKETS = 16
BUCKET = "__bucket"


def _commits(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete lists, oldest batch first; they start with the batch's number."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/lists/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in files)


def _buckets(spark: SparkSession, path: str, commits: list[str]) -> dict[int, str]:
    """The folder that holds each bucket as of the last of ``commits``: at most as many rows as there are buckets."""
    return dict(spark.read.parquet(f"{path}/lists/{commits[-1]}").collect()) if commits else {}


def _read(spark: SparkSession, path: str, buckets: dict[int, str]) -> DataFrame:
    return spark.read.parquet(*[f"{path}/rows/{folder}/{BUCKET}={b}" for b, folder in sorted(buckets.items())])


def replace_rows(changed: DataFrame, batch_id: int, path: str, keys: list[str], buckets: int = BUCKETS) -> None:
    """Put one micro-batch's rows in place of those with the same ``keys``; new keys are added.

    ``changed`` has each key once. The number of buckets must stay the same over the life of a table. Nothing
    is overwritten: each attempt at a batch has folders of its own.
    """
    spark = changed.sparkSession
    attempt = f"{batch_id:012}-{uuid.uuid4().hex}"
    current = _buckets(spark, path, [c for c in _commits(spark, path) if c < f"{batch_id:012}"])
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changed = changed.withColumn(BUCKET, bucket).persist()
    try:
        touched = {r[BUCKET] for r in changed.select(BUCKET).distinct().collect()}
        rows, old = changed, {b: folder for b, folder in current.items() if b in touched}
        if old:
            kept = _read(spark, path, old).join(changed.select(*keys), keys, "left_anti")
            rows = rows.unionByName(kept.withColumn(BUCKET, bucket))
        if touched:
            rows.repartition(len(touched), BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/rows/{attempt}")
        current |= dict.fromkeys(touched, attempt)
        (spark.createDataFrame(sorted(current.items()), "bucket int, folder string").coalesce(1)
         .write.parquet(f"{path}/lists/{attempt}"))
    finally:
        changed.unpersist()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table as of the latest complete batch, each key once."""
    buckets = _buckets(spark, path, _commits(spark, path))
    if not buckets:
        raise FileNotFoundError(f"no batch with rows has been written to {path}")
    return _read(spark, path, buckets)
