"""The searchable store: a Parquet table partitioned by ``document_date``.

Marks name its current parts, one folder of files per write and day (see ``sources.marks``). Appends add
parts. Merging, compacting and rebuilding replace parts, and leave those of other days as they are.
A store that was written plainly by ``document_date`` is taken over as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.sources.marks import current_state, read_marked, read_parts, write_marked
from threadpulse.sources.workspace import written

FILE_BYTES = 128 << 20
_PARTITION_BY = ["document_date"]


def by_date(df: DataFrame) -> DataFrame:
    """Group rows of a day into few tasks before a date-partitioned write.

    Without it every task writes a file into every day it holds. The
    rebalance lets adaptive execution split a day that is very large and
    merge small ones, so a hot day does not serialize the write.
    """
    return df.select(*schemas.SERVING_COLUMNS).hint("rebalance", "document_date")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the store with its declared column order and types."""
    return read_marked(spark, path, schemas.SERVING).select(*schemas.SERVING_COLUMNS)


def append_documents(df: DataFrame, path: str, batch: str | None = None) -> None:
    """Insert-only append of store rows; nothing is replaced.

    A named ``batch`` is written once, however often it is replayed. Without a
    name every call adds its rows.
    """
    write_marked(by_date(df), path, _PARTITION_BY, batch)


def replace_documents(df: DataFrame, path: str) -> None:
    """Make store rows the whole content of ``path``. Its earlier parts are no longer read, nor deleted."""
    write_marked(by_date(df), path, _PARTITION_BY, removed=current_state(df.sparkSession, path).parts)


def _part() -> F.Column:
    """The part that a row was read from: the folder of its file, seen from the store."""
    folder = F.regexp_extract("_metadata.file_path", r"((_data/write=[^/]+/)?([^/]+=[^/]*/)?)[^/]+$", 1)
    return F.rtrim(folder, F.lit("/"))


def merge_documents(rows: DataFrame, gone: DataFrame, path: str) -> set[str]:
    """Replace every stored row whose id is in ``gone`` (document_id) by ``rows``; returns the parts rewritten.

    Only parts that hold such a row are written anew. All other rows stay as they are, null ids included.
    """
    spark = rows.sparkSession
    parts = current_state(spark, path).parts
    stored = read_parts(spark, path, parts, schemas.SERVING)
    hit = set()
    if parts:
        held = stored.select("document_id", _part().alias("part")).join(gone, "document_id", "left_semi")
        hit = {row["part"] for row in held.select("part").distinct().collect()}
    kept = read_parts(spark, path, hit, schemas.SERVING).join(gone, "document_id", "left_anti")
    write_marked(by_date(kept.select(*schemas.SERVING_COLUMNS).unionByName(rows.select(*schemas.SERVING_COLUMNS))),
                 path, _PARTITION_BY, removed=hit)
    return hit


def _files_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Per day: its rows, files, their bytes, and the parts they lie in."""
    rows = read_parts(spark, path, current_state(spark, path).parts, schemas.SERVING)
    files = (rows.select("document_date", _part().alias("part"), "_metadata.file_path", "_metadata.file_size")
             .groupBy("document_date", "part", "file_path").agg(F.count("*").alias("rows"), F.max("file_size").alias("size")))
    return files.groupBy("document_date").agg(
        F.sum("rows").alias("documents"), F.count("*").alias("files"), F.sum("size").alias("bytes"),
        F.collect_set("part").alias("parts"))


def _pack(spark: SparkSession, path: str, days: list, file_bytes: int) -> bool:
    """Write days that have too many files anew, in files of about ``file_bytes``; whether there were any."""
    # Small days share tasks, but only so many that there is a task for every core.
    share = min(file_bytes, sum(day["bytes"] for day in days) // (2 * spark.sparkContext.defaultParallelism))
    tasks, room, plan, parts = 0, 0, [], set()
    for day in days:
        files = max(1, round(day["bytes"] / file_bytes))
        if day["files"] <= files:
            continue
        # A shared task writes one file for each of its days. A large day has tasks of its own.
        if files > 1 or day["bytes"] > room:
            tasks, room = tasks + files, max(share, day["bytes"]) if files == 1 else 0
        room -= day["bytes"]
        plan.append((day["document_date"], tasks - files, files))
        parts.update(day["parts"])
    if not plan:
        return False
    placed = spark.createDataFrame(plan, "day date, first int, files int")
    rows = read_parts(spark, path, parts, schemas.SERVING).select(*schemas.SERVING_COLUMNS)
    spread = F.pmod(F.xxhash64(*schemas.SERVING_COLUMNS), F.col("files")).cast("int")
    dealt = (rows.join(F.broadcast(placed), F.col("document_date").eqNullSafe(F.col("day")))  # one row per day
             .withColumn("task", F.col("first") + spread).repartitionById(tasks, F.col("task")))
    write_marked(dealt.select(*schemas.SERVING_COLUMNS), path, _PARTITION_BY, removed=parts)
    return True


def compact_documents(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each day, without changing a row; per day the files before and after.

    A day of less than ``file_bytes`` ends up in one file, a larger one in files of about that size. Days
    that are packed already are not written, so a second run changes nothing. Sizes are those on storage,
    which can shrink when files are merged; days are packed again until their number of files fits.
    """
    before = after = {day["document_date"]: day for day in _files_by_day(spark, path).collect()}
    while _pack(spark, path, list(after.values()), file_bytes):
        after = {day["document_date"]: day for day in _files_by_day(spark, path).collect()}
    counts = [(key, day["documents"], day["files"], after[key]["files"]) for key, day in before.items()]
    return spark.createDataFrame(counts, "document_date date, documents long, files_before long, files_after long")


def erase_users(spark: SparkSession, path: str, user_ids: list[str], cleaned: str) -> None:
    """Write the store to the new folder ``cleaned`` without anything that the given users wrote.

    No file there holds an erased row. The old folder is left to its owner, who removes it once readers
    have moved: it still holds the rows, also in parts that are no longer current.
    """
    if current_state(spark, cleaned).names:
        raise ValueError(f"{cleaned} is a store already")
    erased = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    write_marked(by_date(read_documents(spark, path).where(~erased)), cleaned, _PARTITION_BY)


def reconcile_documents(expected: DataFrame, path: str) -> DataFrame:
    """Store every row of ``expected`` as often as it occurs there; per changed day the copies added and removed.

    Rows are compared over all columns, nulls equal. Stored rows that ``expected`` does not hold at all stay
    as they are. Only days that lose a copy are written anew, and a second run changes nothing.
    """
    spark, columns = expected.sparkSession, schemas.SERVING_COLUMNS
    sides = (read_documents(spark, path).select(*columns, F.lit(1).alias("held"), F.lit(0).alias("due"))
             .unionAll(expected.select(*columns, F.lit(0), F.lit(1))))
    counted = sides.groupBy(*columns).agg(F.sum("held").alias("held"), F.sum("due").alias("due"))
    changes = written(counted.where("due > 0 and due != held").select(*columns, F.expr("due - held").alias("copies")),
                      "store-changes")
    days = changes.groupBy("document_date").agg(
        F.sum(F.greatest("copies", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed"))
    shrinking = {day["document_date"] for day in days.where("removed > 0").collect()}
    if not changes.isEmpty():
        stored = _files_by_day(spark, path).collect() if shrinking else []
        hit = {part for day in stored if day["document_date"] in shrinking for part in day["parts"]}
        # What the days to rewrite hold, plus and minus the changes, is what they hold from now on.
        rest = read_parts(spark, path, hit, schemas.SERVING).select(*columns, F.lit(1).cast("long").alias("copies"))
        due = rest.unionAll(changes).groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
        rows = due.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        write_marked(by_date(rows), path, _PARTITION_BY, removed=hit)
    return days
