"""What changes if one request is withdrawn from the log.

A request can only affect requests that share units with it, directly or through others. So only its group
is replayed, with the request and without it, over the units that the group names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.functions.labels import OK
from unitledger.operators import replay as RP
from unitledger.operators import requests as R
from unitledger.plans.replay import replay_requests, run_request_replay
from unitledger.session import new_work_dir, written
from unitledger.sources.register import Register


def request_group(clean: DataFrame, groups: DataFrame, request_id: int) -> DataFrame:
    """The requests whose outcome may hang together with that of ``request_id``, itself included.

    ``groups`` are those of a replay of the whole log. It leaves out requests of unknown employees, which affect no others.
    """
    own = R.listed_units(clean.where(F.col("request_id") == request_id)).select("property_id")
    component = groups.join(F.broadcast(own), "property_id", "left_semi").select("component").distinct()
    units = groups.join(F.broadcast(component), "component", "left_semi").select("property_id")
    members = R.listed_units(clean).join(units, "property_id", "left_semi").select("request_id")
    alone = clean.where(F.col("request_id") == request_id).select("request_id")
    return clean.join(members.unionByName(alone).distinct(), "request_id", "left_semi")


def _final_slots(units: DataFrame, overlay: DataFrame, name: str) -> DataFrame:
    slots = RP.unit_slots(units)
    left = slots.withColumn("owner", F.col("init_owner")).withColumn("state", F.col("init_state"))
    return RP.updated_slots(left, overlay).select(*RP.SLOT_KEY, F.struct("owner", "state").alias(name))


def withdrawal_effects(spark: SparkSession, reg: Register, clean: DataFrame, groups: DataFrame, request_id: int,
                       work_dir: str) -> DataFrame:
    """Requests that end differently without ``request_id``, and units that end with another holder or state.

    For a unit id on several rows, the smallest holder and the smallest state are shown.
    """
    requests = written(request_group(clean, groups, request_id), f"{work_dir}/requests")
    named = R.listed_units(requests).select("property_id").distinct()
    small = reg.with_units(written(reg.units.join(named, "property_id", "left_semi"), f"{work_dir}/named_units"))
    old = replay_requests(spark, small, requests, f"{work_dir}/with", write_units=False)
    rest = requests.where(F.col("request_id") != request_id)
    new = replay_requests(spark, small, rest, f"{work_dir}/without", write_units=False)

    def ended(outcomes: DataFrame, name: str) -> DataFrame:
        return outcomes.select("request_id", F.struct("status", "titles").alias(name))

    changed = ended(old.outcomes, "old").join(ended(new.outcomes, "new"), "request_id").where(~F.col("old").eqNullSafe(F.col("new")))
    nothing = F.lit(None).cast("long")
    by_request = changed.select(
        F.lit("request").alias("kind"), F.col("request_id").alias("id"), F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        *[nothing.alias(c) for c in ("old_owner", "new_owner", "old_state", "new_state")],
    )
    before, after = _final_slots(small.units, old.overlay, "old"), _final_slots(small.units, new.overlay, "new")
    match = [before[c].eqNullSafe(after[c]) for c in RP.SLOT_KEY]
    units = before.join(after, match).groupBy(before["property_id"].alias("id")).agg(
        F.bool_or(~F.col("old").eqNullSafe(F.col("new"))).alias("differs"),
        *[F.min(f"{v}.{c}").alias(f"{v}_{c}") for c in ("owner", "state") for v in ("old", "new")],
    )
    by_unit = units.where("differs").drop("differs").withColumns(
        {"kind": F.lit("unit"), "old_status": F.lit(None).cast("string"), "new_status": F.lit(None).cast("string")}
    )
    return by_request.unionByName(by_unit)


def request_withdrawal_effects_job(spark: SparkSession, base: str, request_id: int | None = None) -> DataFrame:
    """Effects of withdrawing ``request_id``; by default the successful issue that names most units."""
    rr = run_request_replay(spark, base, write_units=False)
    work = new_work_dir(spark, "request_withdrawal_effects")
    if request_id is None:
        issued = rr.outcomes.where((F.col("op") == "issue") & (F.col("status") == OK)).select("request_id")
        size = F.size(F.array_distinct(F.array_compact(F.coalesce("property_ids", F.array()))))
        largest = rr.requests.join(issued, "request_id").agg(F.max(F.struct(size, -F.col("request_id")))).first()[0]
        if largest is None:
            return withdrawal_effects(spark, rr.register, rr.requests.limit(0), rr.groups, 0, work)
        request_id = -largest[1]
    return withdrawal_effects(spark, rr.register, rr.requests, rr.groups, request_id, work)
