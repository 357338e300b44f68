"""Stable shards by jump consistent hashing.

A document's key and the number of shards decide its shard; no table of ring
positions is kept. When one shard is added, only the documents that move into it
change their shard. Inside a shard, documents are numbered without gaps.

The hash walks a document from shard to shard: from shard b it jumps to
floor((b + 1) / u), with u uniform in (0, 1] drawn from the key and the step, and
stays at the last shard that exists (Lamping and Veach, 2014).

A document without an id is placed by its text. Equal rows share a shard and get
slots of their own. A null text has size 16, the row overhead, and no checksum.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitledger.llm.corpus import Scratch, carries_any_columns, read

ROW_BYTES = 16
SHARDS = 40
#: Rows numbered in one task.
SLOT_BLOCK = 50_000


def document_key(doc_id: Column, text: Column) -> Column:
    """64 bits from the id, or from the text where there is no id."""
    return F.when(doc_id.isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(F.lit(0), text))


def jump_shards(key: Column, shards: int) -> Column:
    """Struct of the key's ``shard`` among ``shards`` and ``grown_shard`` among one more."""

    def jump(walk: Column, step: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        return F.when(
            walk["next"] <= shards,
            F.struct(
                F.when(walk["next"] < shards, walk["next"]).otherwise(walk["shard"]).alias("shard"),
                walk["next"].alias("grown_shard"),
                F.least(F.floor((walk["next"] + 1) / u), F.lit(shards + 1)).cast("int").alias("next"),
            ),
        ).otherwise(walk)

    zero = F.lit(0).cast("int")
    start = F.struct(zero.alias("shard"), zero.alias("grown_shard"), zero.alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump)


def with_slots(rows: DataFrame, order: list[str], block_rows: int = SLOT_BLOCK) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, as ``slot``.

    Rows are numbered in hashed blocks of about ``block_rows``; each block starts where the
    blocks before it end, so a shard of any size spreads over many tasks.
    """
    counted = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, ceil(counted / block_rows))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(3), *order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("shard", "_block").orderBy(*order)
    numbered = rows.withColumn("_row", F.row_number().over(inside))
    return (
        numbered.join(starts, ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.col("_row") - 1)
        .drop("_block", "_row", "_start")
    )


def assign_shards(docs: DataFrame, scratch: Scratch, shards: int = SHARDS) -> DataFrame:
    """One row per document: size, checksum, shard, slot, and its shard if there were one more."""
    text = F.col("text")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shards(document_key(F.col("doc_id"), text), shards).alias("_jump"),
    ).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "_jump.shard", "_jump.grown_shard")
    rows = scratch.keep(rows, "shards")
    return with_slots(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def place_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their columns, plus ``shard`` and ``slot``; older columns of those names are replaced."""
    return _placed(docs.drop("shard", "slot"), shards)


@carries_any_columns
def _placed(docs: DataFrame, shards: int) -> DataFrame:
    key = document_key(F.col("doc_id"), F.col("text"))
    placed = docs.withColumn("shard", jump_shards(key, shards)["shard"]).withColumn("_key", key)
    return with_slots(placed, ["_key"]).select(*docs.columns, "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents to the new folder ``path``, one subfolder per shard; large shards get several files."""
    placed = place_documents(docs, shards)
    placed.repartition("shard", F.floor(F.col("slot") / SLOT_BLOCK)).write.partitionBy("shard").parquet(path)


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents into 40 shards."""
    return assign_shards(read(spark, folder, "documents"), Scratch(spark, "sharding"))
