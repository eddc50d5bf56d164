"""Tables whose contents are named by marks, so that readers never see half a write.

Each write goes to a folder of its own below ``_data``. It counts only once a mark names it: a file of
one row below ``_marks`` that lists the parts the write added and those it replaced. A part is a folder
of files, one for each day in a table partitioned by date. So a new state of the table reuses the parts
that did not change, and what a failed write leaves behind is never read.

- Named writes count once, however often they are replayed.
- Marks are numbered. If two writes replace the same part, the first in order counts and the other does
  not, so no clock decides. A write that only adds never clashes.
- Files that lie in the table's folder itself, written without marks, belong to it until they are replaced.

Nothing is deleted: replaced parts stay on storage until the table's owner removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARK = "number long, name string, added array<string>, removed array<string>"
_NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass
class State:
    """What marks say of a table: its current parts, the writes that count, and the highest number."""

    parts: set[str]
    names: set[str] = field(default_factory=set)
    number: int = 0


def _folders(df: DataFrame, below: str) -> set[str]:
    """The folders of a table's files, as ``below`` and their own name if they are partitions."""
    names = {path.rsplit("/", 2)[1] for path in df.inputFiles()}
    return {below + (name if "=" in name and not name.startswith("write=") else "") for name in names}


def current_state(spark: SparkSession, table: str) -> State:
    """Fold the table's marks in their order."""
    try:
        state = State(_folders(spark.read.parquet(table), ""))
    except AnalysisException as error:
        if error.getCondition() not in _NO_TABLE:
            raise
        state = State(set())
    try:
        marks = spark.read.schema(MARK).json(f"{table}/_marks/*").collect()
    except AnalysisException as error:
        if error.getCondition() not in _NO_TABLE:
            raise
        marks = []
    for mark in sorted(marks, key=lambda m: (m["number"], m["name"])):
        state.number = mark["number"]
        if mark["name"] not in state.names and state.parts.issuperset(mark["removed"]):
            state.parts = state.parts.difference(mark["removed"]).union(mark["added"])
            state.names.add(mark["name"])
    return state


def write_marked(df: DataFrame, table: str, partition_by: list[str] | None = None, name: str | None = None,
                 removed: set[str] = frozenset()) -> str | None:
    """Write rows as new parts in place of the ``removed`` ones; returns the write's name.

    Returns None if a write of this ``name`` counts already, and then writes nothing. Raises if another
    write has replaced one of the removed parts in the meantime; the table is then as that one left it.
    """
    spark, name = df.sparkSession, name or uuid.uuid4().hex
    before = current_state(spark, table)
    if name in before.names:
        return None
    attempt = f"write={uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(f"{table}/_data/{attempt}")
    written = spark.read.schema(df.schema).parquet(f"{table}/_data/{attempt}")
    added = sorted(_folders(written, f"_data/{attempt}/"))
    mark = spark.createDataFrame([(before.number + 1, name, added, sorted(removed))], MARK)
    mark.coalesce(1).write.mode("errorifexists").json(f"{table}/_marks/{uuid.uuid4().hex}")
    if removed and name not in current_state(spark, table).names:
        raise RuntimeError(f"another write has replaced parts of {table}; read it again and repeat this one")
    return name


def read_parts(spark: SparkSession, table: str, parts: set[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of some parts of a table. Without parts it is empty, which needs a ``schema``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    found = None
    for base, marked in ((table, False), (f"{table}/_data", True)):
        paths = [f"{table}/{part}" for part in sorted(parts) if part.startswith("_data/") == marked]
        if paths:
            rows = reader.option("basePath", base).parquet(*paths).drop("write")
            found = rows if found is None else found.unionByName(rows)
    if found is None:
        if schema is None:
            raise ValueError(f"{table} holds nothing yet")
        return spark.createDataFrame([], schema)
    return found


def read_marked(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The current rows of a table."""
    return read_parts(spark, table, current_state(spark, table).parts, schema)
