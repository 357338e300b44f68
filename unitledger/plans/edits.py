"""The direct edits feed (repair, write-off, transfer): validation, merge and reports.

A change is valid when its unit exists, its new state is not NULL and its new
holder is NULL or a registered employee. Per unit, the valid change with the
largest (changed_at, change_id) wins, whenever it arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.text import utc_month
from unitledger.operators import requests as R
from unitledger.operators.joins import left_join_spreading_nulls
from unitledger.operators.sequence import with_neighbours
from unitledger.plans.replay import RequestReplay, replay_requests
from unitledger.session import new_work_dir, written_once
from unitledger.sources.register import Register, read_register, read_table

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
REPAIR_LIMIT_DAYS = 30
IN_REPAIR, WRITTEN_OFF = 3, 4
DAY_MICROS = 86_400_000_000


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id: rows sharing a change_id are copies of one delivery."""
    return changes.dropDuplicates(["change_id"])


def with_known_owner(changes: DataFrame, reg: Register) -> DataFrame:
    """Changes with ``owner_known``: their new holder is NULL or a registered employee."""
    staff = reg.employees.select(F.col("employee_id").alias("new_owner")).distinct().withColumn("_staff", F.lit(True))
    found = left_join_spreading_nulls(changes, staff, "new_owner")
    return found.withColumn("owner_known", F.col("new_owner").isNull() | F.col("_staff").isNotNull()).drop("_staff")


def judged_changes(changes: DataFrame, reg: Register) -> DataFrame:
    """Distinct changes with ``reason`` (NULL when valid): no_unit, null_state or unknown_owner."""
    units = reg.units.select("property_id").distinct().withColumn("_unit", F.lit(True))
    c = with_known_owner(distinct_changes(changes).join(units, "property_id", "left"), reg)
    reason = (
        F.when(F.col("_unit").isNull(), F.lit("no_unit"))
        .when(F.col("new_state").isNull(), F.lit("null_state"))
        .when(~F.col("owner_known"), F.lit("unknown_owner"))
    )
    return c.withColumn("reason", reason).drop("_unit", "owner_known")


def valid_changes(changes: DataFrame, reg: Register) -> DataFrame:
    return judged_changes(changes, reg).where(F.col("reason").isNull()).drop("reason")


def winning_changes(valid: DataFrame) -> DataFrame:
    """Per unit, the valid change with the largest (changed_at, change_id): a partial max, no window."""
    best = valid.groupBy("property_id").agg(
        F.max(F.struct("changed_at", "change_id", "new_state", "new_owner")).alias("w")
    )
    return best.select("property_id", "w.changed_at", "w.change_id", "w.new_state", "w.new_owner")


def merge_changes(units: DataFrame, winners: DataFrame) -> DataFrame:
    """Unit table with every row of a changed unit set to its winning change's state and holder."""
    w = winners.select(
        "property_id", F.col("new_state").alias("_state"), F.col("new_owner").alias("_owner"), F.lit(True).alias("_hit")
    )
    j = units.join(w, "property_id", "left")
    hit = F.coalesce("_hit", F.lit(False))
    return j.select(
        "property_id", "items_id", "consignment_id", "inventory_number",
        F.when(hit, F.col("_owner")).otherwise(F.col("employee_owner")).alias("employee_owner"),
        F.when(hit, F.col("_state")).otherwise(F.col("state")).alias("state"),
    )


def apply_state_changes(changes: DataFrame, reg: Register) -> DataFrame:
    return merge_changes(reg.units, winning_changes(valid_changes(changes, reg)))


def rejected_state_changes(changes: DataFrame, reg: Register) -> DataFrame:
    return judged_changes(changes, reg).where(F.col("reason").isNotNull()).select(
        "change_id", "property_id", "changed_at", "reason"
    )


def _unit_item(reg: Register) -> DataFrame:
    """Per unit id, the smallest items_id among its rows."""
    return reg.units.groupBy("property_id").agg(F.min("items_id").alias("items_id"))


SEQUENCE_BUCKET_MICROS = 7 * DAY_MICROS


def _sequenced(valid: DataFrame) -> DataFrame:
    """Valid changes with the unit's previous state, next change time and first-change flag.

    Windows run per (unit, week of changed_at), so a unit with a huge share of
    the edits is still spread over many tasks.
    """
    week = F.floor(F.unix_micros("changed_at") / F.lit(SEQUENCE_BUCKET_MICROS))
    seq = with_neighbours(valid, "property_id", ["changed_at", "change_id"], week, ["new_state", "changed_at"])
    return seq.select(
        *valid.columns,
        F.col("prev_new_state").alias("prev_state"),
        F.col("is_first").alias("first"),
        F.col("next_changed_at").alias("next_at"),
    )


def state_transition_counts(changes: DataFrame, reg: Register) -> DataFrame:
    seq = _sequenced(valid_changes(changes, reg))
    initial = reg.units.groupBy("property_id").agg(F.min("state").alias("initial_state"))
    seq = seq.join(initial, "property_id", "left")
    from_state = F.when(F.col("first"), F.col("initial_state")).otherwise(F.col("prev_state"))
    return seq.groupBy(from_state.alias("from_state"), F.col("new_state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def repair_turnaround(changes: DataFrame, reg: Register) -> DataFrame:
    seq = _sequenced(valid_changes(changes, reg)).where(F.col("new_state") == IN_REPAIR)
    days = (F.unix_micros("next_at") - F.unix_micros("changed_at")) / F.lit(float(DAY_MICROS))
    per_item = seq.join(_unit_item(reg), "property_id", "left").groupBy("items_id").agg(
        F.count(F.lit(1)).alias("repairs"),
        F.count("next_at").alias("finished"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
    )
    titles = reg.items.select("items_id", "title")
    out = left_join_spreading_nulls(per_item, titles, "items_id")
    return out.select("items_id", "title", "repairs", "finished", "avg_days", "max_days")


def overdue_repairs(changes: DataFrame, reg: Register, as_of: dt.datetime = AS_OF,
                    limit_days: int = REPAIR_LIMIT_DAYS) -> DataFrame:
    as_of_us = int(as_of.timestamp() * 1_000_000)
    winners = winning_changes(valid_changes(changes, reg))
    late = winners.where(
        (F.col("new_state") == IN_REPAIR)
        & (F.unix_micros("changed_at") < F.lit(as_of_us - limit_days * DAY_MICROS))
    )
    with_item = late.join(_unit_item(reg), "property_id", "left")
    out = left_join_spreading_nulls(with_item, reg.items.select("items_id", "title"), "items_id")
    days = F.floor((F.lit(as_of_us) - F.unix_micros("changed_at")) / F.lit(DAY_MICROS)).cast("long")
    return out.select("property_id", "title", F.col("changed_at").alias("repair_since"), days.alias("days_in_repair"))


def write_off_report(changes: DataFrame, reg: Register) -> DataFrame:
    offs = valid_changes(changes, reg).where(F.col("new_state") == WRITTEN_OFF)
    unit_items = reg.units.select("property_id", "items_id").distinct()
    per = offs.select("change_id", "property_id", utc_month(F.col("changed_at")).alias("month")).join(
        unit_items, "property_id"
    )
    counts = per.groupBy("month", "items_id").agg(
        F.count_distinct("change_id").alias("writeoffs"), F.count_distinct("property_id").alias("units")
    )
    out = left_join_spreading_nulls(counts, reg.items.select("items_id", "title"), "items_id")
    return out.select("month", "items_id", "title", "writeoffs", "units")


def replay_in_time(spark: SparkSession, reg: Register, requests: DataFrame, changes: DataFrame,
                   work_dir: str, write_units: bool = True, record: tuple[str, ...] = ()) -> RequestReplay:
    """Replay of requests (at requested_at) and valid edits (at changed_at) interleaved in time.

    Edits of unknown units are left in: the replay finds no rows to change for them.
    """
    named = changes.select("change_id", "property_id", "changed_at", "new_state", "new_owner")
    edits = with_known_owner(distinct_changes(named).where("property_id IS NOT NULL AND new_state IS NOT NULL"), reg).where("owner_known").select(
        F.unix_micros("changed_at").alias("t"), F.col("change_id").alias("eid"), "property_id", "new_state",
        "new_owner",
    )
    clean = written_once(R.clean_requests(requests), f"{work_dir}/clean_requests")
    return replay_requests(spark, reg, clean, work_dir, order_key=F.unix_micros("requested_at"), edits=edits,
                           write_units=write_units, record=record)


def current_register(spark: SparkSession, reg: Register, requests: DataFrame, changes: DataFrame,
                     work_dir: str) -> DataFrame:
    """Unit table after requests and valid edits, interleaved in time."""
    return replay_in_time(spark, reg, requests, changes, work_dir).units


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, S.STATE_CHANGES)


def apply_state_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Units after the direct edits feed, written to a new table."""
    out = apply_state_changes(_changes(spark, base), read_register(spark, base))
    path = new_work_dir(spark, "apply_state_changes")
    out.write.parquet(path)
    return spark.read.parquet(path)


def rejected_state_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return rejected_state_changes(_changes(spark, base), read_register(spark, base))


def state_transition_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return state_transition_counts(_changes(spark, base), read_register(spark, base))


def repair_turnaround_job(spark: SparkSession, base: str) -> DataFrame:
    return repair_turnaround(_changes(spark, base), read_register(spark, base))


def overdue_repairs_job(spark: SparkSession, base: str) -> DataFrame:
    return overdue_repairs(_changes(spark, base), read_register(spark, base))


def write_off_report_job(spark: SparkSession, base: str) -> DataFrame:
    return write_off_report(_changes(spark, base), read_register(spark, base))


def current_register_job(spark: SparkSession, base: str) -> DataFrame:
    reg = read_register(spark, base)
    return current_register(
        spark, reg, read_table(spark, base, S.REQUESTS), _changes(spark, base), new_work_dir(spark, "current_register")
    )
