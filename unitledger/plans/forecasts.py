"""Predictive reports: write-off risk of units in use, and weekly issue demand per title.

Both learn from history with a time cut: features come from before the cut and
the outcome from after it, so the model is judged on the future it did not see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.text import utc_day
from unitledger.operators import requests as R
from unitledger.plans.edits import valid_changes
from unitledger.plans.reports import matched_units
from unitledger.session import new_work_dir, written
from unitledger.sources.register import Register, read_register, read_table

WRITTEN_OFF, IN_REPAIR = 4, 3
FEATURES = ["age_days", "repairs", "changes", "holders", "model_rate", "in_repair_now"]


def _listed_units(reg: Register) -> DataFrame:
    """Per unit id: what the register says of it."""
    return matched_units(reg, "property_id", "state").groupBy("property_id").agg(
        F.min("items_id").alias("items_id"), F.min("receipt_date").alias("receipt_date"),
        F.max((F.col("state") == WRITTEN_OFF).cast("int")).alias("listed_off"),
    )


def _unit_history(listed: DataFrame, changes: DataFrame, until) -> DataFrame:
    """Per listed unit delivered before ``until``: features from the register and the valid edits before then."""
    until_date = until.date() if isinstance(until, dt.datetime) else until
    units = listed.where(F.col("receipt_date").isNull() | (F.col("receipt_date") <= F.lit(until_date)))
    seen = changes.where(F.col("changed_at") < F.lit(until))
    per_unit = seen.groupBy("property_id").agg(
        F.count_if(F.col("new_state") == IN_REPAIR).alias("repairs"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("new_owner").alias("holders"),
        F.max_by("new_state", F.struct("changed_at", "change_id")).alias("last_state"),
    )
    f = units.join(per_unit, "property_id", "left").fillna(0, ["repairs", "changes", "holders"])
    offs = f.groupBy("items_id").agg(
        F.avg((F.col("last_state") == WRITTEN_OFF).cast("double")).alias("model_rate")
    )
    f = f.join(offs, "items_id", "left").fillna(0.0, ["model_rate"])
    return f.select(
        "property_id", "items_id",
        # The register says how a unit stood before its first edit.
        F.coalesce("last_state", F.when(F.col("listed_off") == 1, F.lit(WRITTEN_OFF).cast("long"))).alias("last_state"),
        F.coalesce(F.datediff(F.lit(until_date), "receipt_date"), F.lit(0)).cast("double").alias("age_days"),
        F.col("repairs").cast("double"), F.col("changes").cast("double"), F.col("holders").cast("double"),
        "model_rate",
        (F.col("last_state") == IN_REPAIR).cast("double").alias("in_repair_now"),
    ).fillna(0.0, ["in_repair_now"])


def writeoff_training_set(reg: Register, changes: DataFrame, cut: dt.datetime) -> DataFrame:
    """Units not written off before ``cut``, with features at ``cut`` and label 1 if written off after it."""
    return _training_set(_listed_units(reg), valid_changes(changes, reg), cut)


def _training_set(listed: DataFrame, valid: DataFrame, cut: dt.datetime) -> DataFrame:
    feats = _unit_history(listed, valid, cut).where(
        F.col("last_state").isNull() | (F.col("last_state") != WRITTEN_OFF)
    )
    later = valid.where((F.col("changed_at") >= F.lit(cut)) & (F.col("new_state") == WRITTEN_OFF)).select(
        "property_id").distinct().withColumn("label", F.lit(1.0))
    return feats.join(later, "property_id", "left").fillna(0.0, ["label"])


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def feed_midpoint(changes: DataFrame) -> dt.datetime | None:
    """The middle of the time that the feed covers; None for an empty feed."""
    row = changes.agg(F.min("changed_at").alias("a"), F.max("changed_at").alias("b")).first()
    return None if row["a"] is None else row["a"] + (row["b"] - row["a"]) / 2


def writeoff_risk_scores(reg: Register, changes: DataFrame, work_dir: str) -> DataFrame:
    """Chance that each unit in use is written off next, from a model fitted on the edits feed.

    The model learns at the feed's midpoint (features before, write-offs after)
    and scores every unit not written off with features from the whole feed. Without any
    edits there is nothing to learn from, and no unit gets a row.

    Fitting reads its rows several times, and both sets of features start from the same units and edits, so
    these are written once below ``work_dir``.
    """
    cut = feed_midpoint(changes)
    if cut is None:
        columns = ["property_id long", "items_id long", *(f"{f} double" for f in FEATURES), "risk_score double"]
        return changes.sparkSession.createDataFrame([], ", ".join(columns))
    listed = written(_listed_units(reg), f"{work_dir}/listed_units")
    valid = written(
        valid_changes(changes, reg).select("change_id", "property_id", "new_state", "new_owner", "changed_at"),
        f"{work_dir}/valid_changes",
    )
    model = _pipeline().fit(written(_training_set(listed, valid, cut), f"{work_dir}/training_set"))
    end = changes.agg(F.max("changed_at")).first()[0] + dt.timedelta(microseconds=1)
    now = _unit_history(listed, valid, end).where(
        F.col("last_state").isNull() | (F.col("last_state") != WRITTEN_OFF)
    )
    scored = model.transform(now)
    return scored.select(
        "property_id", "items_id", *FEATURES, vector_to_array("probability")[1].alias("risk_score")
    )


def weekly_issue_counts(reg: Register, clean: DataFrame) -> DataFrame:
    """(title, week, requests): issue requests per title and ISO week (Monday start) of requested_at."""
    titles = matched_units(reg, "property_id").select("property_id", "title").where(F.col("title").isNotNull())
    asks = R.listed_units(clean.where(F.col("op") == "issue"), "requested_at").join(titles, "property_id")
    per_request = asks.select("request_id", "title", F.date_trunc("week", utc_day(F.col("requested_at"))).cast(
        "date").alias("week")).distinct()
    return per_request.groupBy("title", "week").agg(F.count(F.lit(1)).alias("requests"))


def forecast_weekly(counts: DataFrame, first_week: dt.date, last_week: dt.date, horizon: int = 13) -> DataFrame:
    """Linear trend per title from ``first_week`` to ``last_week`` (missing weeks count as zero), ``horizon`` weeks ahead.

    The zero weeks need no rows: with x = 1..W, sums of x and x^2 are fixed, and
    only weeks with requests add to the sums of y and x*y.
    """
    w = max(2, (last_week - first_week).days // 7 + 1)
    sx, sxx = w * (w + 1) / 2, w * (w + 1) * (2 * w + 1) / 6
    start = last_week - dt.timedelta(weeks=w - 1)
    x = (F.datediff(F.col("week"), F.lit(start)) / 7 + 1).cast("double")
    # Titles asked for in part weeks only keep their rows, with a flat forecast of zero.
    y = F.when((F.col("week") >= F.lit(start)) & (F.col("week") <= F.lit(last_week)), F.col("requests")).otherwise(F.lit(0))
    fit = counts.groupBy("title").agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
    slope = (F.lit(w) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(w * sxx - sx * sx)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.lit(sx)) / F.lit(w))
    ahead = fit.select("title", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "title",
        F.date_add(F.lit(last_week), F.col("h") * 7).alias("week_start"),
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.lit(w) + F.col("h"))).alias("forecast_requests"),
    )


def issue_demand_forecast(reg: Register, clean: DataFrame) -> DataFrame:
    """Forecast from the whole history up to the last week that the log covers in full."""
    counts = weekly_issue_counts(reg, clean)
    day = utc_day(F.col("requested_at"))
    first, last = clean.agg(F.min(day), F.max(day)).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)  # an empty log forecasts nothing
    first_full = first + dt.timedelta(days=-first.weekday() % 7)
    last_full = last + dt.timedelta(days=1)
    last_full -= dt.timedelta(days=last_full.weekday() + 7)
    return forecast_weekly(counts, first_full, last_full)


def writeoff_risk_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return writeoff_risk_scores(
        read_register(spark, base), read_table(spark, base, S.STATE_CHANGES), new_work_dir(spark, "writeoff_risk_scores")
    )


def issue_demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    clean = R.clean_requests(read_table(spark, base, S.REQUESTS))
    return issue_demand_forecast(read_register(spark, base), clean)
