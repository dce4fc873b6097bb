"""Reading the raw HR exports.

An export is either a Parquet dataset or a CSV file with a header row. Both
are read with the declared schema of :mod:`tenurelens.schemas`, so types never
depend on inference and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurelens import schemas
from tenurelens.functions import dates
from tenurelens.sources import paths


def export_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Location of a raw export inside ``source_dir``: ``<table>.parquet``
    (a file or a folder of files), ``<table>.csv``, or a folder ``<table>``."""
    base = source_dir.rstrip("/")
    for candidate in (f"{base}/{table}.parquet", f"{base}/{table}.csv", f"{base}/{table}"):
        if paths.exists(spark, candidate):
            return candidate
    return f"{base}/{table}.parquet"


#: How typed CSV exports are read, in batches and as streams.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def load_typed_csv(spark: SparkSession, path: str, schema, multi_line: bool = False) -> DataFrame:
    """A CSV export with a header, read with declared types.

    Doubled quotes inside quoted fields are the standard escape; the header
    is matched to the schema by name, not position; malformed lines fail the
    read rather than turning into NULLs; leading and trailing blanks are
    kept, because the checks treat padded values as distinct.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=multi_line).csv(path)


def read_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw export with its declared column types, every line kept."""
    schema = schemas.RAW_SCHEMAS[table]
    path = export_path(spark, source_dir, table)
    if path.endswith(".csv"):
        return load_typed_csv(spark, path, schema)
    # With the declared schema given, Spark skips the job that would read the
    # files' footers to infer one.
    return spark.read.schema(schema).parquet(path)


def read_exports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_export(spark, source_dir, t) for t in schemas.RAW_TABLES}


def ingest_inferred(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """An export with inferred column types and leniently parsed dates.

    Date columns become dates: text that is empty, NULL or unparsable gives
    NULL and never fails the load. Two-digit years 69-99 are 19xx here.
    Other columns keep their values with the types the source carries (CSV
    columns are inferred).
    """
    path = export_path(spark, source_dir, table)
    if path.endswith(".csv"):
        df = (
            spark.read.option("header", True)
            .option("inferSchema", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    return dates.coerce_dates(df, schemas.RAW_DATE_COLUMNS[table], pivot=dates.LOADER_PIVOT)
