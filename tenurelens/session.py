"""Spark session settings the jobs rely on, and the shared work folder.

Jobs pin the session time zone to UTC (training timestamps are midnight
UTC) and keep adaptive query execution on, so shuffle partitions are
coalesced, skewed join partitions split and small join sides broadcast only
after their size has been measured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def cluster_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a large run, sized from the input volume and the cores.

    * Input splits of ``target_partition_bytes`` keep each scan task's
      decoded rows well inside executor memory.
    * The initial shuffle partition count gives one partition per GiB of
      input, at least two per core and at most 32768: the jobs' shuffles
      carry map-side partial aggregates, far smaller than the input, and
      more reduce partitions would mostly grow shuffle bookkeeping. Adaptive
      execution then coalesces small partitions and splits skewed ones.
    * Streaming state (one row per employee or funnel group) lives in
      RocksDB, off the JVM heap.
    """
    partitions = max(2 * total_cores, min(32768, -(-input_bytes // (1 << 30))))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "tenurelens", **conf) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session
    that names none (a laptop or test session) gets a fresh local folder,
    registered as its checkpoint directory; a cluster session without one is
    an error, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tenurelens-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/tenurelens/{job}/{uuid.uuid4().hex}"


def checkpointed(df):
    """``df`` stored in the session's checkpoint folder, with its lineage cut.

    Used for small intermediate tables that a job reads several times, so
    their inputs are computed once and a lost executor does not send the
    job back to the raw exports.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
