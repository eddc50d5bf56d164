"""Written intermediate tables, and documents in a defined shape."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.sources.workspace import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: after the loss of an executor Spark rereads the
    files instead of repeating the work, and later plans know the table's size.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_schema(spark: SparkSession, name: str) -> Iterator[str]:
    """A new schema in the shared folder; it is dropped at the end, with all tables written to it."""
    path = new_run_dir(spark, name)
    schema = "spark_catalog." + path.rsplit("/", 1)[1].replace("-", "_")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{location}'")
    try:
        yield schema
    finally:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


def bucketed(df: DataFrame, table: str, column: str, buckets: int) -> DataFrame:
    """Write a table in buckets of a column and read it back.

    A join by that column with rows that are repartitioned by it, into as many parts, leaves the table's rows in place.
    """
    df.write.format("parquet").bucketBy(buckets, column).saveAsTable(table)
    return df.sparkSession.table(table)


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, with null texts as empty strings."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
