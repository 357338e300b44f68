"""Issue equipment by model and number of units: orders are served in turn, each with the oldest units available.

Orders for a model draw on one queue of units, oldest first. A running total of the numbers wanted says which
stretch of the queue an order gets, until the first order that asks for more than is left. From there on only
orders that still fit can succeed; of those that want n units, at most the first ``left / n`` can. These
few are settled in turn, so neither a model's orders nor its units ever meet in one task.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.labels import ASSIGNED, OK, UNAVAILABLE_STATES, UNAVAILABLE_UNITS, UNKNOWN_EMPLOYEE
from unitledger.operators.loading import consecutive_numbers
from unitledger.session import written
from unitledger.sources.register import Register

# Python tasks receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ModelIssue:
    """Orders with their outcome, and the unit table after them (a written table)."""

    orders: DataFrame  # request_id, items_id, employee_id, wanted, status, property_ids
    units: DataFrame


def countable_units(units: DataFrame) -> DataFrame:
    """Units with a model and an id of their own: an id on several rows does not say which unit to hand out."""
    once = units.groupBy("property_id").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in S.UNIT_COLUMNS[1:]])
    return once.where((F.col("n") == 1) & F.col("items_id").isNotNull()).select(*S.UNIT_COLUMNS)


def _queue(reg: Register, work_dir: str) -> DataFrame:
    """Available units with their place in the queue of their model, oldest delivery first, undated ones last."""
    free = countable_units(reg.units).where(~F.coalesce(F.col("state").isin(*UNAVAILABLE_STATES), F.lit(False)))
    dates = reg.consignments.groupBy("consignment_id").agg(F.min("receipt_date").alias("receipt_date"))
    dated = free.select("property_id", "items_id", "consignment_id").join(dates, "consignment_id", "left")
    dated = dated.withColumn("undated", F.col("receipt_date").isNull())
    order = ["items_id", "undated", "receipt_date", "property_id"]
    return _from_first(consecutive_numbers(dated, order, work_dir, "place").select("items_id", "property_id", "place"), "place")


def _from_first(numbered: DataFrame, name: str) -> DataFrame:
    """Count ``name`` from the first row of each model."""
    first = numbered.groupBy("items_id").agg(F.min(name).alias("_first"))
    return numbered.join(first, "items_id").withColumn(name, F.col(name) - F.col("_first")).drop("_first")


def _serve_rest(pdf: pd.DataFrame) -> pd.DataFrame:
    """Places in the queue for the last orders of one model, in turn, as long as enough is left."""
    place, end, served = int(pdf["place"].iloc[0]), int(pdf["stock"].iloc[0]), []
    for request_id, items_id, wanted in sorted(zip(pdf["request_id"].tolist(), pdf["items_id"].tolist(), pdf["wanted"].tolist())):
        if place + wanted <= end:
            served.append((request_id, items_id, place))
            place += wanted
    return pd.DataFrame(served, columns=["request_id", "items_id", "place"]).astype("int64")


def _served(orders: DataFrame, stock: DataFrame, work_dir: str) -> DataFrame:
    """(request_id, items_id, place): where in the queue the units of each successful order begin."""
    numbered = consecutive_numbers(orders, ["items_id", "request_id"], f"{work_dir}/orders", "place", weight="wanted")
    queued = _from_first(numbered, "place").join(stock, "items_id")
    short = F.col("place") + F.col("wanted") > F.col("stock")
    first_short = queued.where(short).groupBy("items_id").agg(F.min(F.struct("request_id", "place")).alias("s"))
    queued = written(queued.join(first_short, "items_id", "left"), f"{work_dir}/queued")
    in_turn = queued.where(F.col("s").isNull() | (F.col("request_id") < F.col("s.request_id")))

    rest = queued.where(F.col("request_id") > F.col("s.request_id")).select(
        "items_id", "request_id", "wanted", "stock", F.col("s.place").alias("place")
    )
    can_fit = F.floor((F.col("stock") - F.col("place")) / F.col("wanted"))
    # First within each task, so that orders of one size for a hot model do not meet in one.
    for key in (["items_id", "wanted", F.spark_partition_id()], ["items_id", "wanted"]):
        rank = F.row_number().over(Window.partitionBy(*key).orderBy("request_id"))
        rest = rest.withColumn("rank", rank).where(F.col("rank") <= can_fit).drop("rank")
    late = rest.groupBy("items_id").applyInPandas(_serve_rest, "request_id long, items_id long, place long")
    return in_turn.select("request_id", "items_id", "place").unionByName(late)


def issue_by_model(spark: SparkSession, reg: Register, orders: DataFrame, work_dir: str) -> ModelIssue:
    """Serve ``orders`` (request_id, items_id, employee_id, wanted; one row per request and model) by ascending request_id.

    An order of an unknown employee is rejected (E1), and so is one that wants more units than are left (E3);
    a rejected order takes nothing. The others get their units in full: the oldest by delivery date, then by id.
    """
    staff = reg.employees.select("employee_id").distinct().withColumn("known", F.lit(True))
    orders = written(
        orders.join(staff, "employee_id", "left").select("request_id", "items_id", "employee_id", "wanted", "known"),
        f"{work_dir}/judged",
    )
    queue = written(_queue(reg, f"{work_dir}/queue"), f"{work_dir}/places")
    stock = queue.groupBy("items_id").agg(F.count(F.lit(1)).alias("stock"))
    served = written(_served(orders.where("known"), stock, work_dir), f"{work_dir}/served")
    places = orders.join(served, ["request_id", "items_id"]).select(
        "request_id", "items_id", "employee_id", F.explode(F.sequence("place", F.col("place") + F.col("wanted") - 1)).alias("place")
    )
    taken = written(places.join(queue, ["items_id", "place"]), f"{work_dir}/taken")
    lists = taken.groupBy("request_id", "items_id").agg(F.array_sort(F.collect_list(F.struct("place", "property_id"))).alias("t"))
    status = F.when(F.col("known").isNull(), UNKNOWN_EMPLOYEE).when(F.col("t").isNull(), UNAVAILABLE_UNITS).otherwise(OK)
    outcome = orders.join(lists, ["request_id", "items_id"], "left").select(
        "request_id", "items_id", "employee_id", "wanted", status.alias("status"), F.col("t.property_id").alias("property_ids")
    )
    new = taken.select("property_id", F.col("employee_id").alias("_holder"))
    units = reg.units.join(new, "property_id", "left").withColumns({
        "employee_owner": F.coalesce("_holder", "employee_owner"),
        "state": F.when(F.col("_holder").isNotNull(), ASSIGNED).otherwise(F.col("state")),
    })
    return ModelIssue(outcome, written(units.select(*S.UNIT_COLUMNS), f"{work_dir}/{S.UNITS}"))
