"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def fold(key: str, parts: int) -> Column:
    """The part of ``parts`` a row falls in: the CRC-32 of its key's decimal text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def send_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python 1,000 at a time: the default of 10,000 long texts can fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
