"""The register through time: every version of every unit, and what follows from them.

The register overwrites a unit's holder and state. Here requests and direct edits are replayed in time order,
and each state that lasted for some time is kept with the moments it held from and until. Versions
belong to slots, the unit rows with equal id, holder and state at the start, which always change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.labels import ASSIGNED
from unitledger.operators import replay as RP
from unitledger.operators.joins import left_join_spreading_nulls
from unitledger.operators.sequence import last_known, with_neighbours
from unitledger.plans.edits import replay_in_time
from unitledger.session import new_work_dir, written
from unitledger.sources.register import Register, read_register, read_table

#: Time range whose versions of one unit are ordered in one task.
RANGE_MICROS = 7 * 86_400_000_000


def _range():
    return F.floor(F.col("t") / F.lit(RANGE_MICROS))


def slot_versions(spark: SparkSession, reg: Register, requests: DataFrame, changes: DataFrame, work_dir: str) -> DataFrame:
    """(slot key, t, owner, state, prev_state, next_t, is_first) of every change, a written table."""
    found = replay_in_time(spark, reg, requests, changes, work_dir, write_units=False, record=("version",)).versions
    keyed = found.withColumn("slot", F.struct(*RP.SLOT_KEY))
    linked = with_neighbours(keyed, "slot", ["t"], _range(), ["t", "state"])
    before = F.when(F.col("is_first"), F.col("init_state")).otherwise(F.col("prev_state"))
    return written(
        linked.select(*RP.SLOT_KEY, "t", "owner", "state", before.alias("prev_state"), "next_t", "is_first"), f"{work_dir}/versions"
    )


def _of_slot(units: DataFrame, versions: DataFrame) -> list:
    return [
        units["property_id"] == versions["property_id"],
        units["employee_owner"].eqNullSafe(versions["init_owner"]),
        units["state"].eqNullSafe(versions["init_state"]),
    ]


def unit_history(units: DataFrame, versions: DataFrame) -> DataFrame:
    """Every version of every unit row; ``valid_from`` is NULL for the row as given, ``valid_to`` for the last version."""
    # One join: a unit's first change closes the row as given, and every change opens a version.
    both = units.join(versions.withColumnRenamed("state", "new_state"), _of_slot(units, versions), "left")
    at, until = F.timestamp_micros("t"), F.timestamp_micros("next_t")
    given = F.struct(F.col("employee_owner"), units["state"].alias("state"), F.lit(None).cast("timestamp").alias("valid_from"), at.alias("valid_to"))
    later = F.struct(F.col("owner").alias("employee_owner"), F.col("new_state").alias("state"), at.alias("valid_from"), until.alias("valid_to"))
    found = F.when(F.col("t").isNull(), F.array(given)).when(F.col("is_first"), F.array(given, later)).otherwise(F.array(later))
    return both.select(*[units[c] for c in S.UNIT_COLUMNS[:4]], F.explode(found).alias("v")).select(*S.UNIT_COLUMNS[:4], "v.*")


def fault_report_holders(reports: DataFrame, reg: Register, versions: DataFrame) -> DataFrame:
    """Per report, who held the unit at that moment and in what state it was.

    A change at the very moment of the report counts as made before it. For an id on several rows, the
    smallest holder and the smallest state are taken.
    """
    reports = reports.dropDuplicates(["report_id"]).select("report_id", "property_id", "severity", "reported_at")
    slots = RP.unit_slots(reg.units.join(reports, "property_id", "left_semi")).withColumn("slot", F.struct(*RP.SLOT_KEY))
    asked = reports.join(slots, "property_id").select("report_id", "slot", F.unix_micros("reported_at").alias("t"))
    known = versions.select(F.struct(*RP.SLOT_KEY).alias("slot"), "t", "owner", "state")
    at = last_known(asked, known, "slot", "t", _range(), "v")
    since = F.col("v").isNotNull()
    per_report = at.groupBy("report_id").agg(
        F.min(F.when(since, F.col("v.owner")).otherwise(F.col("slot.init_owner"))).alias("employee_id"),
        F.min(F.when(since, F.col("v.state")).otherwise(F.col("slot.init_state"))).alias("state"),
    )
    staff = reg.employees.select("employee_id", "full_name", "department")
    return left_join_spreading_nulls(reports.join(per_report, "report_id", "left"), staff, "employee_id").select(
        "report_id", "property_id", "severity", "reported_at", "employee_id", "full_name", "department", "state"
    )


def peak_use_by_title(reg: Register, versions: DataFrame) -> DataFrame:
    """Per register title: its units, the most that were ever assigned at once, since when, and how many are now.

    A sweep over time: steps up and down are summed per title and moment, then run up per title and time range,
    so the moments of a common title are spread over many tasks.
    """
    # Counted per model before the titles are joined, so that no title is moved once per unit.
    noted = reg.units.join(reg.consignments.select("consignment_id"), "consignment_id")
    titles = reg.items.select("items_id", "title")
    totals = noted.groupBy("items_id").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(F.col("state") == ASSIGNED).alias("at_first")
    ).join(titles, "items_id").groupBy("title").agg(F.sum("units").alias("units"), F.sum("at_first").alias("at_first"))
    now, before = (F.coalesce(versions[c] == ASSIGNED, F.lit(False)).cast("long") for c in ("state", "prev_state"))
    steps = versions.select(*RP.SLOT_KEY, "t", (now - before).alias("step")).where("step != 0")
    moved = reg.units.join(steps, _of_slot(reg.units, steps)).select("items_id", "consignment_id", "t", "step")
    moves = moved.join(reg.consignments.select("consignment_id"), "consignment_id").groupBy("items_id", "t").agg(
        F.sum("step").alias("step")
    ).join(titles, "items_id").groupBy("title", "t").agg(F.sum("step").alias("step"))
    run = "over (partition by title, span order by t)"
    ups = moves.withColumn("span", _range()).selectExpr("title", "span", "t", "step", f"sum(step) {run} as level").groupBy("title", "span").agg(
        F.sum("step").alias("step"), F.max(F.struct("level", (-F.col("t")).alias("t"))).alias("top")
    )
    earlier = "coalesce(sum(step) over (partition by title order by span rows between unbounded preceding and 1 preceding), 0)"
    peaks = ups.selectExpr("title as of", "step", "top", f"{earlier} as offset").groupBy("of").agg(
        F.sum("step").alias("change"), F.max(F.struct((F.col("offset") + F.col("top.level")).alias("level"), "top.t")).alias("top")
    )
    level = F.greatest(F.coalesce("top.level", F.lit(0)), F.lit(0))
    return totals.join(peaks, totals["title"].eqNullSafe(peaks["of"]), "left").select(
        "title", "units", (F.col("at_first") + level).alias("peak_units"),
        F.when(level > 0, F.timestamp_micros(-F.col("top.t"))).alias("peak_at"),
        (F.col("at_first") + F.coalesce("change", F.lit(0))).alias("last_units"),
    )


def _history(spark: SparkSession, base: str, job: str) -> tuple[Register, DataFrame, str]:
    reg, work = read_register(spark, base), new_work_dir(spark, job)
    requests, changes = read_table(spark, base, S.REQUESTS), read_table(spark, base, S.STATE_CHANGES)
    return reg, slot_versions(spark, reg, requests, changes, work), work


def unit_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every unit, written to a new table."""
    reg, versions, work = _history(spark, base, "unit_history")
    return written(unit_history(reg.units, versions), f"{work}/history")


def fault_report_holders_job(spark: SparkSession, base: str) -> DataFrame:
    """Who held each unit when its fault was reported."""
    reg, work = read_register(spark, base), new_work_dir(spark, "fault_report_holders")
    requests, changes = read_table(spark, base, S.REQUESTS), read_table(spark, base, S.STATE_CHANGES)
    # Reports look versions up by time, so the versions need no links to their neighbours.
    versions = replay_in_time(spark, reg, requests, changes, work, write_units=False, record=("version",)).versions
    return fault_report_holders(read_table(spark, base, S.FAULT_REPORTS), reg, versions)


def peak_use_by_title_job(spark: SparkSession, base: str) -> DataFrame:
    """The most units of each title in use at the same time."""
    reg, versions, _ = _history(spark, base, "peak_use_by_title")
    return peak_use_by_title(reg, versions)
