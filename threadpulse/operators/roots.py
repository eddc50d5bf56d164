"""Resolve each document's root post and depth by following parent links.

Pointer doubling: every pending node holds a pointer and the number of links
it spans; each round joins the pending nodes to the nodes they point at and
jumps to *their* pointer, doubling the span. A chain of length L resolves in
about log2(L) rounds, with no cap on depth. A round that resolves nothing
means every remaining node lies on or leads into a cycle: those get nulls.

Each round joins the pending nodes only; settled ones are set aside. The
pointer may be skewed towards a hot post; adaptive execution splits such
partitions. Lineage is cut every
round with a reliable checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.sources.workspace import shared_dir

PENDING = "pending"
ROOT = "root"
BROKEN = "broken"


def document_nodes(docs: DataFrame) -> DataFrame:
    """One node per document id: its type and parent, and whether its rows agree."""
    return (
        docs.where(F.col("document_id").isNotNull())
        .groupBy("document_id")
        .agg(
            F.count_distinct(F.coalesce(F.col("parent_document_id"), F.lit("\u0000null"))).alias("_parents"),
            F.count_distinct(F.coalesce(F.col("document_type"), F.lit("\u0000null"))).alias("_types"),
            F.first("parent_document_id", ignorenulls=False).alias("parent_document_id"),
            F.first("document_type", ignorenulls=False).alias("document_type"),
        )
        .select(
            "document_id",
            F.when(F.col("_types") == 1, F.col("document_type")).alias("document_type"),
            "parent_document_id",
            ((F.col("_parents") == 1) & (F.col("_types") == 1)).alias("consistent"),
        )
    )


def resolve_roots(docs: DataFrame) -> DataFrame:
    """(document_id, document_type, root_document_id, depth) for every distinct document id."""
    spark = docs.sparkSession
    shared_dir(spark)
    nodes = document_nodes(docs).checkpoint()
    status = (
        F.when(~F.col("consistent"), F.lit(BROKEN))
        .when(F.col("parent_document_id").isNull() & (F.col("document_type") == "post"), F.lit(ROOT))
        .when(F.col("parent_document_id").isNull(), F.lit(BROKEN))
        .otherwise(F.lit(PENDING))
    )
    state = nodes.select(
        "document_id",
        "document_type",
        status.alias("status"),
        F.when(status == ROOT, F.col("document_id")).alias("root"),
        F.when(status == ROOT, F.lit(0)).when(status == PENDING, F.lit(1)).alias("depth"),
        F.when(status == PENDING, F.col("parent_document_id")).alias("ptr"),
    ).checkpoint()

    settled = state.where(F.col("status") != PENDING)
    pending = state.where(F.col("status") == PENDING)
    left = pending.count()
    while left > 0:
        target = settled.union(pending).select(
            F.col("document_id").alias("ptr"),
            F.col("status").alias("t_status"),
            F.col("root").alias("t_root"),
            F.col("depth").alias("t_depth"),
            F.col("ptr").alias("t_ptr"),
        )
        stepped = pending.drop("status", "root").join(target, "ptr", "left").select(
            "document_id",
            "document_type",
            F.coalesce("t_status", F.lit(BROKEN)).alias("status"),
            F.col("t_root").alias("root"),
            (F.col("depth") + F.col("t_depth")).alias("depth"),
            F.col("t_ptr").alias("ptr"),
        ).checkpoint()
        settled = settled.union(stepped.where(F.col("status") != PENDING))
        pending = stepped.where(F.col("status") == PENDING)
        before, left = left, pending.count()
        if left == before:
            break

    resolved = F.col("status") == ROOT
    return settled.union(pending).select(
        "document_id",
        "document_type",
        F.when(resolved, F.col("root")).alias("root_document_id"),
        F.when(resolved, F.col("depth")).cast("int").alias("depth"),
    )
