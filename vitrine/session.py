"""Spark session settings and the shared working folder.

Jobs never create their own scratch space on a machine-local disk: anything
that must outlive a task (checkpoints, staged tables, stream progress) goes
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions (one seller
# may hold a large share of all purchases).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams that remember every order keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app_name: str = "vitrine",
                shuffle_partitions: int | None = None,
                checkpoint_dir: str | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build or fetch a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the cluster has not already named
    one; on a cluster it must be a shared file system path.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder.

    This is ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    folder inside the table warehouse, which a cluster also keeps on shared
    storage.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{warehouse_dir(spark)}/_vitrine_work"
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared working folder."""
    return f"{shared_root(spark)}/vitrine/{purpose}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared working folder, reused across runs.

    Jobs whose output is a table that later runs replace or update (the
    current-item table, landed documents, stream state) keep it here unless
    the caller passes an explicit location.
    """
    return f"{shared_root(spark)}/vitrine/{name}"


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table warehouse, where jobs land tables by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def materialize(df, purpose: str):
    """Cut the lineage of ``df`` so later reads all see the same rows.

    Uses a reliable checkpoint when the context has a checkpoint folder, and
    otherwise writes a Parquet table under the shared working folder and
    reads it back.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
