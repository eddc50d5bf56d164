"""Stable shards by jump consistent hashing, with gapless slots, as DataFrame operations.

A row's shard depends on its key and the number of shards alone. No ring table
exists. If one shard is appended, rows move only into it, and only one row in
n + 1 moves. Equal texts under different keys may go to different shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_GROUPS = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of each key.

    A key starts in shard 0 and jumps ahead: from shard b, a pseudorandom
    number r in (0, 1], drawn for (key, b), takes it to floor((b + 1) / r). The
    last shard before a jump would pass the end is its own.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.least(F.floor((state["next"] + 1) / drawn), F.lit(shards).cast("long"))
        ended = state["next"] >= shards
        return F.struct(F.when(ended, state["at"]).otherwise(state["next"]).alias("at"),
                        F.when(ended, state["next"]).otherwise(ahead).alias("next"))

    # A jump moves ahead by at least one shard, so there are at most ``shards`` of them.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)["at"].cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: its size and checksum, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's bytes in UTF-8 plus 8, and a null text has none.
    ``text_crc32`` is that of the text, 0 if null or empty. ``slot`` numbers
    the rows of a shard from 0 without gaps. ``grown_shard`` is the shard with
    one shard more. All rows without a key share one shard. Rows of the same
    key go to the same shard, each with its own slot.

    Slots are counted in many small groups per shard, whose sizes are then
    added up, so no task has to order a whole shard.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                       jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"),
                       F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_GROUPS)).alias("slot_group"))
    groups = rows.groupBy("shard", "slot_group").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot_group")) - F.col("rows")
    offsets = groups.select("shard", "slot_group", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "slot_group").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("within", within).join(offsets, ["shard", "slot_group"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("before") + F.col("within") - 1).alias("slot"), "grown_shard"))
