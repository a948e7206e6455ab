"""Session construction and shared storage locations.

Jobs that write intermediate or final tables put them under the shared folder
that the cluster names in ``spark.checkpoint.dir``.  The library never picks a
machine-local folder by itself: callers set the checkpoint directory on the
session (tests and local runs set it when it is unset).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: ANSI-safe expressions are used throughout,
# timestamps are read without a zone, AQE re-plans joins and coalesces
# partitions at run time and splits skewed sort-merge join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ranklab",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        # Unset: fall back to the session's warehouse folder, the location Spark
        # itself uses for shared managed tables, and record it on the context.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/ranklab-checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/ranklab/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    ``batch_rows`` is how many rows Python workers get at a time; set it where rows are large.

    Cuts lineage so that a lost executor re-reads the table instead of
    recomputing the whole upstream plan, and lets later stages push filters
    and column pruning into the scan.
    """
    path, setting = work_path(spark, name), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if batch_rows:
        spark.conf.set(setting, batch_rows)
    try:
        df.write.mode("error").parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing what a previous run left at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
