"""Batch and streaming readers for exported files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse import schemas

# A sentinel that no label file holds: unquoted empty fields become null while
# a quoted empty field stays an empty string.
_CSV_NULL = "\u0000"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_threads(spark: SparkSession, path: str, stream: bool = False, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Exported threads with the raw thread schema, in batch or as a file stream.

    The explicit schema prunes the read to the keys the pipeline uses and lets
    a stream start before any file has arrived.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schemas.RAW_THREAD).format(fmt)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_labeled_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """The labelled training file: comma-separated, a header, every field a string.

    Quoted fields keep commas, doubled quotes, line breaks and surrounding
    white space; an unquoted empty field is null and a quoted one is empty.
    """
    opts = {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "inferSchema": "false",
        "nullValue": _CSV_NULL,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.schema(schemas.LABELED_TEXT).options(**opts).csv(path)


def write_labeled_csv(df: DataFrame, path: str) -> None:
    """Write text/label rows in the format ``read_labeled_csv`` reads."""
    (
        df.select("text", "positive")
        .write.mode("errorifexists")
        .options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
