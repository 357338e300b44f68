"""Request-log building blocks: cleaning, unit facts and judging requests against a snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.functions.labels import (
    NOTHING_HELD,
    OK,
    UNAVAILABLE_STATES,
    UNAVAILABLE_UNITS,
    UNKNOWN_EMPLOYEE,
    UNKNOWN_UNITS,
    outcome_hint,
    outcome_message,
    receipt,
)
from unitledger.operators.joins import left_join_spreading_nulls
from unitledger.session import written, written_once

OPS = ("issue", "return")
CONTENT = ("op", "employee_id", "property_ids", "requested_at", "note")


def normalized_op(op: Column) -> Column:
    """Operation with edge white space removed and lower-cased."""
    return F.lower(F.regexp_replace(op, r"^\s+|\s+$", ""))


def _request_verdicts(raw: DataFrame) -> DataFrame:
    """Per request_id: its least content, whether it is the only one, and the earliest arrival.

    An id has a single content if the least and the greatest are the same. Both are found in one partial
    aggregate, so the log is shuffled once, with one row per id and task.
    """
    with_op = raw.withColumn("op", normalized_op(F.col("op")))
    content = F.struct(*CONTENT)
    found = with_op.groupBy("request_id").agg(
        F.min(content).alias("c"), F.max(content).alias("last"), F.min("received_at").alias("received_at")
    )
    return found.select("request_id", "c", F.col("c").eqNullSafe(F.col("last")).alias("single"), "received_at")


def clean_requests(raw: DataFrame) -> DataFrame:
    """The cleaned log: one row per request id with a single content and a known operation."""
    verdicts = _request_verdicts(raw)
    kept = verdicts.where(F.col("single") & F.col("c.op").isin(*OPS))
    return kept.select("request_id", "c.op", "c.employee_id", "c.property_ids", "c.requested_at", "received_at")


def quarantined_requests(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaned log does not carry, with the reason: reused_id, bad_op or repeat.

    No window ranks the rows of one id: identical (request_id, op, received_at)
    rows are counted together, and for a kept id one row of its earliest
    arrival (raw op first in order, NULL first) is left out, so a request sent
    very many times spreads over tasks like any other key.
    """
    verdicts = _request_verdicts(raw).select(
        "request_id",
        F.when(~F.col("single"), F.lit("reused_id"))
        .when(~F.coalesce(F.col("c.op").isin(*OPS), F.lit(False)), F.lit("bad_op"))
        .alias("id_reason"),
    )
    copies = raw.groupBy("request_id", "op", "received_at").agg(F.count(F.lit(1)).alias("n"))
    first = copies.groupBy("request_id").agg(
        F.min(F.struct("received_at", F.col("op").isNotNull().alias("has_op"), "op")).alias("k")
    )
    j = copies.join(verdicts, "request_id").join(first, "request_id")
    kept = (
        F.col("id_reason").isNull()
        & (F.col("received_at") == F.col("k.received_at"))
        & F.col("op").eqNullSafe(F.col("k.op"))
    )
    out_n = F.when(kept, F.col("n") - 1).otherwise(F.col("n")).cast("int")
    reason = F.coalesce(F.col("id_reason"), F.lit("repeat"))
    return j.select(
        "request_id", "op", "received_at", reason.alias("reason"),
        F.explode(F.array_repeat(F.lit(1), out_n)).alias("_copy"),
    ).drop("_copy")


def lookup_employee(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach ``full_name`` and ``found`` (requester exists) to each request."""
    staff = employees.select(
        F.col("employee_id"), F.col("full_name"), F.lit(True).alias("found")
    ).dropDuplicates(["employee_id"])
    out = left_join_spreading_nulls(requests, staff, "employee_id")
    return out.withColumn("found", F.coalesce("found", F.lit(False)))


def listed_elements(requests: DataFrame, *cols: str) -> DataFrame:
    """One row per list element with its position; NULL and empty lists give no rows."""
    return requests.select("request_id", *cols, F.posexplode("property_ids").alias("pos", "property_id"))


def listed_units(requests: DataFrame, *cols: str) -> DataFrame:
    """Distinct non-NULL unit ids per request."""
    return (
        requests.select("request_id", *cols, F.explode(F.array_distinct("property_ids")).alias("property_id"))
        .where(F.col("property_id").isNotNull())
    )


def _in_listed_order(elements: DataFrame) -> DataFrame:
    return elements.groupBy("request_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "property_id"))), lambda s: s["property_id"]
        ).alias("missing_ids")
    )


def missing_units(requests: DataFrame, units: DataFrame) -> DataFrame:
    """Per request with any unknown element: (request_id, missing_ids) in listed order, repeats and NULLs kept."""
    el = listed_elements(requests)
    known = units.select("property_id").distinct()
    unknown = el.where(F.col("property_id").isNotNull()).join(known, "property_id", "left_anti")
    nulls = el.where(F.col("property_id").isNull())
    return _in_listed_order(unknown.unionByName(nulls))


def written_missing_units(requests: DataFrame, units: DataFrame, work_dir: str) -> DataFrame:
    """``missing_units`` as a table below ``work_dir``, for a written log.

    Only the distinct ids meet the unit table. The unknown ones are written, so that Spark knows their size
    and, where they are few, sends them to the log instead of shuffling the log to them.
    """
    el = listed_elements(requests)
    named = el.where(F.col("property_id").isNotNull()).select("property_id").distinct()
    unknown = written_once(named.join(units.select("property_id"), "property_id", "left_anti"), f"{work_dir}/unknown_ids")
    missing = el.join(unknown, "property_id", "left_semi").unionByName(el.where(F.col("property_id").isNull()))
    return written_once(_in_listed_order(missing), f"{work_dir}/missing_ids")


def sorted_titles(title: Column) -> Column:
    """Aggregate: the titles of a group sorted in binary order, NULL titles kept and placed last."""
    nulls = F.count_if(title.isNull()).cast("int")
    return F.concat(F.array_sort(F.collect_list(title)), F.array_repeat(F.lit(None).cast("string"), nulls))


def unit_facts(units: DataFrame, register_rows: DataFrame) -> DataFrame:
    """Per unit id: whether any row is unavailable (state 2, 3, 4) and its register titles, sorted.

    ``register_rows`` holds (property_id, title) for the readable register's rows.
    """
    blocked = units.groupBy("property_id").agg(
        F.bool_or(F.coalesce(F.col("state").isin(*UNAVAILABLE_STATES), F.lit(False))).alias("blocked")
    )
    titles = register_rows.groupBy("property_id").agg(sorted_titles(F.col("title")).alias("titles"))
    return blocked.join(titles, "property_id", "left")


def titles_in_unit_order(pairs: Column) -> Column:
    """Flatten an array of (property_id, titles) structs in property_id order; NULL when empty."""
    flat = F.flatten(F.transform(F.array_sort(pairs), lambda s: F.coalesce(s["titles"], F.array())))
    return F.when(F.size(flat) > 0, flat)


def assemble_outcomes(judged: DataFrame) -> DataFrame:
    """Outcome columns from (request_id, op, status, missing_ids, employee_name, titles)."""
    ok = F.col("status") == OK
    return judged.select(
        "request_id",
        "op",
        "status",
        outcome_message(F.col("status"), F.col("missing_ids")).alias("message"),
        outcome_hint(F.col("status")).alias("hint"),
        F.when(ok, F.col("employee_name")).alias("employee_name"),
        F.when(ok, F.col("titles")).alias("titles"),
        F.when(ok, receipt(F.col("op"), F.col("employee_name"), F.col("titles"))).alias("receipt"),
    )


def order_free_checks(requests: DataFrame, missing: DataFrame, employees: DataFrame) -> DataFrame:
    """Checks whose result no earlier request can change: unknown employee (E1), unknown units (E2).

    Returns the requests with ``pre_status`` (E1, E2 or NULL), ``missing_ids`` and
    ``employee_name``; ``missing`` are the ``missing_units`` of the requests. Requests never add or remove units, so these hold in any order.
    """
    named = lookup_employee(requests, employees).withColumnRenamed("full_name", "employee_name")
    out = named.join(missing, "request_id", "left")
    status = F.when(~F.col("found"), F.lit(UNKNOWN_EMPLOYEE)).when(
        F.col("missing_ids").isNotNull(), F.lit(UNKNOWN_UNITS)
    )
    return out.withColumn("pre_status", status).drop("found")


def judge_independently(
    requests: DataFrame, units: DataFrame, employees: DataFrame, register_rows: DataFrame, work_dir: str
) -> DataFrame:
    """Judge every request on its own against the given unit table; returns outcome columns.

    The checked requests feed two branches of the plan, so they are written
    once below ``work_dir``.
    """
    missing = missing_units(requests.select("request_id", "property_ids"), units)
    pre = written(order_free_checks(requests, missing, employees), f"{work_dir}/checked_requests")
    el = listed_units(pre.where(F.col("pre_status").isNull()), "op", "employee_id")
    # Facts are needed only for units some request names: cut both unit inputs down first.
    named = el.select("property_id").distinct()
    named_units = units.join(named, "property_id", "left_semi")
    facts = unit_facts(named_units, register_rows.join(named, "property_id", "left_semi"))
    el = el.join(facts, "property_id", "left")
    holders = named_units.where(F.col("employee_owner").isNotNull()).select(
        "property_id", F.col("employee_owner").alias("employee_id")
    ).distinct()
    held = el.join(holders.withColumn("held", F.lit(True)), ["property_id", "employee_id"], "left")
    per_request = held.groupBy("request_id").agg(
        F.bool_or(F.coalesce("blocked", F.lit(False))).alias("blocked"),
        titles_in_unit_order(F.collect_list(F.struct("property_id", "titles"))).alias("issue_titles"),
        titles_in_unit_order(
            F.collect_list(F.when(F.col("held"), F.struct("property_id", "titles")))
        ).alias("return_titles"),
    )
    judged = pre.join(per_request, "request_id", "left")
    is_issue = F.col("op") == "issue"
    titles = F.when(is_issue, F.col("issue_titles")).otherwise(F.col("return_titles"))
    status = (
        F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
        .when(is_issue & F.coalesce("blocked", F.lit(False)), F.lit(UNAVAILABLE_UNITS))
        .when(~is_issue & titles.isNull(), F.lit(NOTHING_HELD))
        .otherwise(F.lit(OK))
    )
    return assemble_outcomes(judged.withColumn("titles", titles).withColumn("status", status))
