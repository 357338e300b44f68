"""Cheap approximate analytics over the request log and the register, and sampling for audits.

Sketches (quantiles, distinct counts, heavy hitters) are built per partition
and merged, so every pass is a single partial aggregation.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.labels import inventory_tag
from unitledger.functions.text import utc_day
from unitledger.operators import requests as R
from unitledger.plans.reports import matched_units
from unitledger.session import new_work_dir, written
from unitledger.sources.register import Register, read_register, read_table

# Python tasks receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AS_OF_DATE = dt.date(2026, 1, 1)
QUANTILE_ACCURACY = 10_000  # relative rank error 1e-4, well inside the allowed 0.005
LATE_AFTER_SECONDS = 3600
MICROS = 1_000_000


def delay_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(float(MICROS))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per UTC day of requested_at: rows, rows more than an hour late, largest delay in whole seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return raw.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > F.lit(LATE_AFTER_SECONDS * MICROS)).alias("late_rows"),
        F.floor(F.max(delay_us) / F.lit(MICROS)).cast("long").alias("max_delay_s"),
    )


def approx_request_delay_quantiles(raw: DataFrame) -> DataFrame:
    """Per UTC day: exact row count and approximate median and 99th percentile of the arrival delay."""
    q = F.percentile_approx(delay_seconds(), [0.5, 0.99], QUANTILE_ACCURACY)
    return raw.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    ).select("day", "rows", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p99_s"))


def approx_unit_age_quantiles(reg: Register, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Per title: units with a receipt date, and approximate median and 90th percentile age in days."""
    rows = matched_units(reg).where(F.col("receipt_date").isNotNull())
    age = F.datediff(F.lit(as_of), F.col("receipt_date")).cast("double")
    q = F.percentile_approx(age, [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("title").agg(F.count(F.lit(1)).alias("units"), q.alias("q")).select(
        "title", "units", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days")
    )


def approx_requesters_per_title(reg: Register, clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per title: estimated distinct employees asking for it, from mergeable HLL sketches.

    Below a few thousand distinct values the sketch keeps exact coupons, so
    small counts come out exact.
    """
    asks = R.listed_units(clean.where(F.col("employee_id").isNotNull()), "employee_id")
    titles = matched_units(reg, "property_id").select("property_id", "title").where(F.col("title").isNotNull())
    pairs = asks.join(titles, "property_id").select("title", "employee_id")
    sketch = F.hll_sketch_agg("employee_id", lg_k)
    return pairs.groupBy("title").agg(F.hll_sketch_estimate(sketch).cast("double").alias("requesters_est"))


HEAVY_SHARE = 0.0005
HEAVY_SLACK = 0.0001
HEAVY_COUNTERS = 10_000  # counters per summary: the estimate is short by at most N / (counters + 1) < 0.0001 N


def _partition_summaries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for pdf in batches:
            vc = pdf["property_id"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or counts.empty:
            return
        counts = counts.sort_values(ascending=False)
        floor = counts.iloc[k] if len(counts) > k else 0
        kept = counts[counts > floor] - floor
        yield pd.DataFrame({"property_id": kept.index.astype("int64"), "c": kept.values.astype("int64")})
        yield pd.DataFrame({"property_id": pd.array([None], "Int64"), "c": [int(counts.sum())]})

    return summarize


def approx_heavy_units(clean: DataFrame, work_dir: str, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Unit ids named unusually often: every id with at least 0.05% of all listed elements.

    Each partition reduces its exact counts to a Misra-Gries summary of ``k``
    counters (subtract the (k+1)-th largest count); summaries add up per id,
    and the sum is reduced once more the same way. Estimates fall short of the
    true count by at most N/(k+1), so reporting ids estimated at 0.04% of N or
    more keeps every id at 0.05% and none below 0.04%. The log is read once: each partition
    also reports its number of elements, under a NULL id, and the sums are written.
    """
    el = clean.select(F.explode("property_ids").alias("property_id")).where(F.col("property_id").isNotNull())
    summaries = el.mapInPandas(_partition_summaries(k), "property_id long, c long")
    sums = written(summaries.groupBy("property_id").agg(F.sum("c").alias("c")), f"{work_dir}/sums")
    n = sums.where(F.col("property_id").isNull()).agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    summed = sums.where(F.col("property_id").isNotNull())
    kth = summed.orderBy(F.col("c").desc()).limit(k + 1)
    floor_row = kth.agg(F.count(F.lit(1)).alias("m"), F.min("c").alias("c")).first()
    floor = floor_row["c"] if floor_row["m"] == k + 1 else 0
    est = (F.col("c") - F.lit(floor)).cast("double")
    return summed.select("property_id", est.alias("count_est")).where(
        F.col("count_est") >= F.lit((HEAVY_SHARE - HEAVY_SLACK) * n)
    )


AUDIT_SAMPLE = 5
AUDIT_SEED = 20240101


def audit_sample_by_title(reg: Register, k: int = AUDIT_SAMPLE, seed: int = AUDIT_SEED) -> DataFrame:
    """Per title, ``k`` of its distinct units chosen uniformly at random (the same for the same seed).

    Each unit gets a seeded hash as its random key; the sample is the ``k`` smallest keys per
    title. Spark keeps only the first ``k`` rows per title of every partition before
    the shuffle, so a title with millions of units costs it little. A unit id listed
    under several titles may be drawn under each.
    """
    units = matched_units(reg, "property_id", "inventory_number").groupBy("title", "property_id").agg(
        F.min(inventory_tag(F.col("inventory_number"))).alias("inventory_number")
    )
    key = F.xxhash64(F.lit(seed), F.col("title"), F.col("property_id"))
    rank = F.row_number().over(Window.partitionBy("title").orderBy("_key", "property_id"))
    return units.withColumn("_key", key).withColumn("_rank", rank).where(F.col("_rank") <= k).select(
        "property_id", "title", "inventory_number"
    )


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return R.clean_requests(read_table(spark, base, S.REQUESTS))


def late_arrival_report_job(spark: SparkSession, base: str) -> DataFrame:
    return late_arrival_report(read_table(spark, base, S.REQUESTS))


def approx_request_delay_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_request_delay_quantiles(read_table(spark, base, S.REQUESTS))


def approx_unit_age_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_unit_age_quantiles(read_register(spark, base))


def approx_requesters_per_title_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_requesters_per_title(read_register(spark, base), _clean(spark, base))


def approx_heavy_units_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_heavy_units(_clean(spark, base), new_work_dir(spark, "approx_heavy_units"))


def audit_sample_by_title_job(spark: SparkSession, base: str) -> DataFrame:
    return audit_sample_by_title(read_register(spark, base))
