"""Compare the tags scanned in a stock-taking round with the register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.operators.joins import in_bounded_parts
from unitledger.session import new_work_dir, written
from unitledger.sources.register import read_table

TAG = r"(?U)^\s*[Ii][Zz][Pp]-([0-9]+)\s*\z"
WRITTEN_OFF = 4
PAIR = ["items_id", "inventory_number"]


def tag_number(tag: Column) -> Column:
    """Inventory number on a scanned tag; NULL when the tag is unreadable."""
    return F.regexp_extract(tag, TAG, 1).try_cast("long")


def reconcile_stocktake(scans: DataFrame, units: DataFrame, work_dir: str) -> DataFrame:
    """One row per model and number that was scanned, or that the register expects among the scanned models.

    finding: found, written_off (scanned, but all such units are written off), other_model (the
    number belongs to another model), unknown (to none), or missing (not scanned). Unreadable scans are written to
    ``work_dir``/unreadable and still count as scanning their model.
    """
    scans = written(scans.withColumn("inventory_number", tag_number(F.col("tag"))), f"{work_dir}/scans")
    readable = F.col("inventory_number").isNotNull()
    scans.where(~readable).select("scan_id", "items_id", "tag").write.parquet(f"{work_dir}/unreadable")
    rows = units.count() + scans.count()
    seen = in_bounded_parts(scans.where(readable), rows, *PAIR).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("scans"))

    numbered = units.where(readable)
    in_use = ~F.col("state").eqNullSafe(F.lit(WRITTEN_OFF))
    covered = numbered.join(scans.select("items_id").distinct(), "items_id", "left_semi")
    expected = in_bounded_parts(covered, rows, *PAIR).groupBy(*PAIR).agg(
        F.count_distinct("property_id").alias("units"), F.bool_or(in_use).alias("in_use"))
    numbers = in_bounded_parts(numbered.select("inventory_number"), rows, "inventory_number")
    known = numbers.join(seen, "inventory_number", "left_semi").distinct()
    pairs = in_bounded_parts(seen.join(expected, PAIR, "full"), rows, "inventory_number").join(
        known.withColumn("known", F.lit(True)), "inventory_number", "left")
    finding = (
        F.when(F.col("scans").isNull(), F.when(F.col("in_use"), F.lit("missing")))
        .when(F.col("in_use"), F.lit("found"))
        .when(F.col("units").isNotNull(), F.lit("written_off"))
        .when(F.col("known"), F.lit("other_model"))
        .otherwise(F.lit("unknown"))
    )
    return pairs.select(
        *PAIR, finding.alias("finding"), F.coalesce("scans", F.lit(0)).cast("long").alias("scans"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
    ).where(F.col("finding").isNotNull())


def reconcile_stocktake_job(spark: SparkSession, base: str) -> DataFrame:
    return reconcile_stocktake(
        read_table(spark, base, S.STOCKTAKE_SCANS), read_table(spark, base, S.UNITS),
        new_work_dir(spark, "reconcile_stocktake"),
    )
