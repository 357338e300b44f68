"""Jobs over the request log: cleaning, quarantine, lookups and independent judging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.labels import ASSIGNED, FREE, OK, UNAVAILABLE_STATES
from unitledger.operators import requests as R
from unitledger.plans.reports import matched_units
from unitledger.session import new_work_dir, written
from unitledger.sources.register import Register, read_register, read_table


def register_rows(reg: Register) -> DataFrame:
    """(property_id, title) of every row of the readable register."""
    return matched_units(reg, "property_id").select("property_id", "title")


def find_missing_units(clean: DataFrame, units: DataFrame) -> DataFrame:
    """Requests listing unknown or NULL unit ids, with those elements in listed order."""
    missing = R.missing_units(clean.select("request_id", "property_ids"), units)
    return clean.select("request_id", "op").join(missing, "request_id")


def find_blocked_requests(clean: DataFrame, units: DataFrame) -> DataFrame:
    """Issue requests naming a unit with a row that is assigned, in repair or written off."""
    unavailable = units.where(F.col("state").isin(*UNAVAILABLE_STATES)).select("property_id").distinct()
    el = R.listed_units(clean.where(F.col("op") == "issue"))
    return (
        el.join(unavailable, "property_id", "left_semi")
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_list("property_id")).alias("blocked_ids"))
    )


def top_ranked(df: DataFrame, top: int, *order) -> DataFrame:
    """The first ``top`` rows by ``order`` with their rank 1..top.

    ``limit`` after a sort is a distributed top-k (each partition keeps its best
    ``top`` rows), so only ``top`` rows reach the single-partition rank window.
    """
    best = df.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def most_contended_units(clean: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` unit ids named by the most requests (a report: the limit is the feature)."""
    el = R.listed_units(clean, "op")
    counts = el.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("op") == "issue").alias("issue_requests")
    )
    return top_ranked(counts, top, F.col("requests").desc(), F.col("property_id").asc())


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return R.clean_requests(read_table(spark, base, S.REQUESTS))


def clean_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base)


def quarantined_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return R.quarantined_requests(read_table(spark, base, S.REQUESTS))


def lookup_employee_job(spark: SparkSession, base: str) -> DataFrame:
    reg = read_register(spark, base)
    out = R.lookup_employee(_clean(spark, base).select("request_id", "employee_id"), reg.employees)
    return out.select("request_id", "employee_id", "full_name", "found")


def find_missing_units_job(spark: SparkSession, base: str) -> DataFrame:
    return find_missing_units(_clean(spark, base), read_table(spark, base, S.UNITS))


def find_blocked_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return find_blocked_requests(_clean(spark, base), read_table(spark, base, S.UNITS))


def _judge(spark: SparkSession, base: str, op: str) -> DataFrame:
    reg = read_register(spark, base)
    work = new_work_dir(spark, f"{op}_equipment")
    clean = written(_clean(spark, base).where(F.col("op") == op), f"{work}/clean_requests")
    return R.judge_independently(clean, reg.units, reg.employees, register_rows(reg), work)


def issue_equipment_job(spark: SparkSession, base: str) -> DataFrame:
    """Every issue request judged alone against the register as given."""
    return _judge(spark, base, "issue")


def return_equipment_job(spark: SparkSession, base: str) -> DataFrame:
    """Every return request judged alone against the register as given."""
    return _judge(spark, base, "return")


class RequestRejected(ValueError):
    """The register refuses an issue or a return; ``message`` says why, ``hint`` what to look at (or None)."""

    def __init__(self, message: str, hint: str | None):
        super().__init__(message if hint is None else f"{message}. {hint}")
        self.message, self.hint = message, hint


def answer_request(
    spark: SparkSession, reg: Register, op: str, employee_id: int, property_ids: list[int]
) -> tuple[str, DataFrame]:
    """Issue units to an employee, or take them back (``op``: issue or return).

    Returns the receipt and the unit table as it is afterwards. Raises
    :class:`RequestRejected` when the register refuses.
    """
    if op not in R.OPS:
        raise ValueError(f"op is {op!r}, not one of {', '.join(R.OPS)}")
    request = spark.createDataFrame(
        [(0, op, employee_id, property_ids)], "request_id long, op string, employee_id long, property_ids array<long>"
    )
    work = new_work_dir(spark, "answer_request")
    answer = R.judge_independently(request, reg.units, reg.employees, register_rows(reg), work).first()
    if answer.status != OK:
        raise RequestRejected(answer.message, answer.hint)
    moved = F.coalesce(F.col("property_id").isin([p for p in property_ids if p is not None]), F.lit(False))
    if op == "return":
        moved = moved & F.coalesce(F.col("employee_owner") == employee_id, F.lit(False))
    owner, state = (employee_id, ASSIGNED) if op == "issue" else (None, FREE)
    units = reg.units.withColumns({
        "employee_owner": F.when(moved, F.lit(owner).cast("long")).otherwise(F.col("employee_owner")),
        "state": F.when(moved, F.lit(state).cast("long")).otherwise(F.col("state")),
    })
    return answer.receipt, units


def most_contended_units_job(spark: SparkSession, base: str) -> DataFrame:
    return most_contended_units(_clean(spark, base))
