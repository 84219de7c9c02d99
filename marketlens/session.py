"""Spark session settings and shared storage locations.

Jobs in this package never pick a machine-local scratch folder on a cluster:
intermediate tables and streaming progress go under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a test or
a laptop run) does :func:`ensure_checkpoint_dir` set one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Adaptive execution re-plans joins from real
#: shuffle sizes (turning small sides into broadcasts and splitting skewed
#: partitions); ANSI mode makes bad casts fail loudly instead of silently.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication keeps one small row per key for ever; RocksDB
    # keeps that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partition count so each partition holds about ``target_bytes``.

    Adaptive execution later coalesces small partitions, so erring high is
    cheap while erring low makes tasks spill; at least 200 is kept.
    """
    return max(200, -(-int(input_bytes) // int(target_bytes)))


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None, input_bytes: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    Give ``shuffle_partitions`` directly (a local run: about the core count)
    or ``input_bytes``, the size of the largest table a job shuffles, to size
    partitions for a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
        builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes",
                                 str(TARGET_PARTITION_BYTES))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared file-system folder and
    is used as is. A session started without it (a test or a laptop run) gets
    a fresh local folder through ``SparkContext.setCheckpointDir``.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all nodes of the cluster share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Used before multi-pass statistics so that each pass reads the stored rows
    instead of re-running the upstream scan, cleaning and shuffle; a lost
    executor re-reads the files rather than recomputing the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Like :func:`materialize`, but as Parquet: passes that need few columns read only those."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base, *parts, uuid.uuid4().hex])
