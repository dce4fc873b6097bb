"""Upsert sink for streaming aggregates (merge on read, compacted per run).

A streaming aggregation in ``update`` mode emits, per micro-batch, the keys
whose aggregate changed together with their new value. :func:`upsert_batch`
appends those rows to a change log, one directory per batch id; rewriting a
batch after a restart replaces that directory, so replays are idempotent.
:func:`current_rows` merges the log: the newest logged row of every key,
found with a grouped ``max`` (combined map-side before the shuffle).
:func:`compact` stores that merge as the result table, one row per key, in
a snapshot named after the last batch it includes. Snapshots are never
rewritten, so a reader of an older snapshot is not disturbed by a newer run;
a run ends with a compaction, so readers of the result table never need the
log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.sources import paths

BATCH = "batch_id"


def upsert_batch(result_dir: str):
    """A ``foreachBatch`` function writing each micro-batch's changed keys."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(
            f"{change_log_dir(result_dir)}/{BATCH}={int(batch_id)}"
        )

    return write


SNAPSHOTS = "snapshots"


def change_log_dir(result_dir: str) -> str:
    return f"{result_dir.rstrip('/')}/changes"


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    prefix = f"{BATCH}="
    return [int(n[len(prefix) :]) for n in paths.child_names(spark, folder) if n.startswith(prefix)]


def current_rows(spark: SparkSession, result_dir: str, keys, values) -> DataFrame:
    """The latest value of every key: the last snapshot merged with the batches logged after it."""
    log_dir, snapshot_dir = change_log_dir(result_dir), f"{result_dir.rstrip('/')}/{SNAPSHOTS}"
    stored = [n for n in _numbers(spark, snapshot_dir) if paths.exists(spark, f"{snapshot_dir}/{BATCH}={n}/_SUCCESS")]
    last = max(stored, default=-1)
    newer = [f"{log_dir}/{BATCH}={n}" for n in _numbers(spark, log_dir) if n > last]
    parts = [spark.read.option("basePath", log_dir).parquet(*newer)] if newer else []
    if stored:
        parts.append(spark.read.option("basePath", snapshot_dir).parquet(f"{snapshot_dir}/{BATCH}={last}"))
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = log.groupBy(*keys).agg(
        F.max(F.struct(F.col(BATCH), *[F.col(v) for v in values])).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def run_to_completion(stream_df: DataFrame, result_dir: str, checkpoint_dir: str, query_name: str | None = None):
    """Process every line available now, in update mode, then stop.

    A result folder goes on only with the checkpoint it was made with: a new
    checkpoint would number its batches from 0 again, below those stored.
    """
    spark = stream_df.sparkSession
    if _numbers(spark, change_log_dir(result_dir)) and not paths.exists(spark, f"{checkpoint_dir.rstrip('/')}/offsets"):
        raise ValueError(f"{result_dir} holds results of another checkpoint than {checkpoint_dir}")
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_batch(result_dir))
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query


def compact(spark: SparkSession, result_dir: str, keys, values) -> DataFrame:
    """The result table after the latest logged batch, one row per key.

    Written once per batch id into ``snapshots/batch_id=<last batch>``; an
    existing complete snapshot is reused as it is.
    """
    batches = _numbers(spark, change_log_dir(result_dir))
    if not batches:
        raise ValueError(f"no batches have been written to {result_dir}")
    path = f"{result_dir.rstrip('/')}/{SNAPSHOTS}/{BATCH}={max(batches)}"
    if not paths.exists(spark, f"{path}/_SUCCESS"):
        current_rows(spark, result_dir, keys, values).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
