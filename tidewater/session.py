"""Spark session defaults shared by every job.

UTC session time, ANSI arithmetic (so overflows and bad casts fail loudly),
adaptive execution with skew-join splitting, Arrow for pandas exchange, the
RocksDB state store that ``transformWithStateInPandas`` needs, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "tidewater",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULTS.items():
        if key.startswith("spark.sql.") and key != "spark.sql.streaming.stateStore.providerClass":
            spark.conf.set(key, value)
    return spark


def scan_buckets(spark: SparkSession) -> int:
    """Number of arrival-order ranges used by ordered scans.

    Follows the session's shuffle parallelism, so a cluster that sizes
    ``spark.sql.shuffle.partitions`` for its data gets ranges of a matching size.
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", "200") or "200"
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable checkpoints possible, using the folder the session names.

    The cluster's ``spark.checkpoint.dir`` (a shared folder) is used when set.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; ordered scans checkpoint their ranges")
    return sc.getCheckpointDir()


def pinned(df):
    """Materialize ``df`` with a reliable checkpoint so every later use sees identical rows.

    Used where a plan computes something (range bounds, partition ids) that
    must be the same in two branches of a query; it also cuts the lineage, so
    a lost executor never forces the expensive part to be recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself in this run, on whatever storage it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
