"""Writing datasets, marts and model runs.

Tables are Parquet directories. Jobs write them as complete sets (see
:mod:`tenurelens.sources.versions`), so every run replaces its tables in full;
the stand-alone loader instead refuses to overwrite.
Row counts are taken with :class:`pyspark.sql.Observation` during the write,
so reporting them costs no extra pass over the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenurelens.session import shared_dir
from tenurelens.sources.versions import latest_version


def table_path(target_dir: str, name: str) -> str:
    return f"{target_dir.rstrip('/')}/{name}"


def job_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """Where a job without a target folder keeps its results over one source."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tenurelens/{job}/{source}"


def _write(df: DataFrame, path: str, mode: str) -> int:
    return counted_write(df, path, mode)["rows"]


def counted_write(df: DataFrame, path: str, mode: str = "overwrite", **conditions: Column) -> dict[str, int]:
    """Store a dataset; returns its number of ``rows``, and of those that meet each condition."""
    obs = Observation()
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in conditions.items()]]
    df.observe(obs, *counts).write.mode(mode).parquet(path)
    return {name: int(n) for name, n in obs.get.items()}


def write_new_table(df: DataFrame, target_dir: str, name: str) -> int:
    """Create a table; fail, leaving any existing table untouched, if it exists.
    Returns the number of rows written."""
    return _write(df, table_path(target_dir, name), "errorifexists")


def publish_mart(df: DataFrame, target_dir: str, name: str) -> int:
    """Store a dataset, replacing an earlier version in full. Returns its row count."""
    return _write(df, table_path(target_dir, name), "overwrite")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a lazily evaluated dataset queryable by name in this session."""
    df.createOrReplaceTempView(name)
    return df


def read_mart(spark: SparkSession, target_dir: str, name: str, types: dict | None = None) -> DataFrame:
    """Read a stored dataset, of the latest complete set in a versioned folder, optionally casting some columns."""
    df = spark.read.parquet(table_path(latest_version(spark, target_dir), name))
    if types:
        df = df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
    return df


def save_predictions(df: DataFrame, target_dir: str, name: str = "ml_turnover_predictions") -> int:
    """Replace the predictions table in full. Returns its row count."""
    return publish_mart(df, target_dir, name)


def publish_catalog_table(df: DataFrame, name: str, mode: str = "overwrite") -> int:
    """Store a dataset as a table of the session catalog (replaced in full
    by default; ``mode="errorifexists"`` refuses to replace). Returns its
    row count."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).saveAsTable(name)
    return int(obs.get["rows"])


def read_catalog_table(spark: SparkSession, name: str, types: dict | None = None) -> DataFrame:
    df = spark.table(name)
    if types:
        df = df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
    return df
