"""The direct edits feed as a stream: latest-change-wins upsert and daily counts.

Late and repeated deliveries are harmless: the merge keeps, per unit, the valid
change with the largest (changed_at, change_id), which no arrival order can
change, and a change delivered twice selects the same winner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.text import utc_day
from unitledger.plans.edits import judged_changes, merge_changes, winning_changes
from unitledger.session import new_work_dir, written_once
from unitledger.sources.register import Register, read_register
from unitledger.streaming.runner import CommitLog, read_stream, run_until_caught_up

WINNER_SCHEMA = "property_id long, changed_at timestamp, change_id long, new_state long, new_owner long"
LATE_AFTER_MICROS = 6 * 3_600_000_000


@dataclass(frozen=True)
class Upserted:
    units: DataFrame
    rejected: DataFrame  # change_id, property_id, changed_at, reason


def upsert_state_changes(spark: SparkSession, reg: Register, stream: DataFrame, work_dir: str) -> Upserted:
    """Merge each batch of changes into the per-unit winners; write the unit table after the last batch."""
    log = CommitLog(spark, work_dir, ("winners", "rejected"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        prev = log.latest()
        out = log.new_folder(batch_id)
        judged = judged_changes(batch, reg)
        judged.write.parquet(f"{out}/judged")
        judged = spark.read.parquet(f"{out}/judged")
        valid = judged.where(F.col("reason").isNull()).select(
            "property_id", "changed_at", "change_id", "new_state", "new_owner"
        )
        earlier = spark.read.parquet(prev.winners) if prev else spark.createDataFrame([], WINNER_SCHEMA)
        winning_changes(earlier.unionByName(valid)).write.parquet(f"{out}/winners")
        judged.where(F.col("reason").isNotNull()).select("change_id", "property_id", "changed_at", "reason").write.parquet(
            f"{out}/rejected"
        )
        log.record(batch_id, winners=f"{out}/winners", rejected=f"{out}/rejected")

    run_until_caught_up(stream, handle, log)
    entries = log.entries()
    winners = spark.read.parquet(entries[-1].winners)
    # A table for every last batch: changes that arrived since an earlier run are in the new one.
    units = written_once(merge_changes(reg.units, winners), f"{work_dir}/units/{entries[-1].batch_id}")
    rejected = spark.read.parquet(*[e.rejected for e in entries]).dropDuplicates(["change_id"])
    return Upserted(units, rejected)


def state_change_daily_counts(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Per (UTC day of changed_at, new_state): distinct changes and units, and changes that arrived late.

    The stream drops repeated deliveries by change_id (its state survives
    restarts) and appends the first delivery of every change; the counts are
    taken over what it wrote.
    """
    firsts = stream.dropDuplicates(["change_id"])
    log = CommitLog(spark, work_dir, ("rows",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        out = log.new_folder(batch_id)
        batch.write.parquet(out)
        log.record(batch_id, rows=out)

    run_until_caught_up(firsts, handle, log)
    rows = spark.read.parquet(*[e.rows for e in log.entries()])
    late = F.unix_micros("received_at") - F.unix_micros("changed_at") > F.lit(LATE_AFTER_MICROS)
    return rows.groupBy(utc_day(F.col("changed_at")).alias("day"), "new_state").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("property_id").alias("units"),
        F.count_if(late).alias("late"),
    )


def state_change_stream_upsert_job(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """The unit table after the edits feed; with the ``run_folder`` of an earlier run, only new changes are read."""
    return upsert_state_changes(
        spark, read_register(spark, base), read_stream(spark, base, S.STATE_CHANGES),
        run_folder or new_work_dir(spark, "state_change_upsert"),
    ).units


def state_change_daily_counts_job(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    return state_change_daily_counts(
        spark, read_stream(spark, base, S.STATE_CHANGES), run_folder or new_work_dir(spark, "state_change_daily")
    )
