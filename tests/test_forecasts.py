"""Predictive reports judged on held-out future data."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.conftest import data
from unitledger import schemas as S
from unitledger.operators import requests as R
from unitledger.plans import forecasts as FC
from unitledger.sources.register import read_register, read_table


def test_writeoff_model_on_held_out_units(spark):
    base = data("sf0.1")
    reg = read_register(spark, base)
    changes = read_table(spark, base, S.STATE_CHANGES)
    cut = FC.feed_midpoint(changes)
    train_set = FC.writeoff_training_set(reg, changes, cut)
    train, test = train_set.randomSplit([0.8, 0.2], seed=7)
    model = FC._pipeline().fit(train)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    # The feed carries little signal beyond past repairs: the held-out ranking must not be worse than chance,
    # and units repaired before the cut must rank as riskier than the rest.
    assert auc >= 0.5
    by_repairs = {r.repaired: r.s for r in scored.groupBy((F.col("repairs") > 0).alias("repaired")).agg(
        F.avg("score").alias("s")).collect()}
    assert by_repairs[True] > by_repairs[False]


def test_risk_scores_cover_units_in_use(spark):
    base = data("sf0.01")
    out = FC.writeoff_risk_scores_job(spark, base)
    rows = out.select("property_id", "risk_score").collect()
    assert rows and all(0.0 <= r.risk_score <= 1.0 for r in rows)
    assert len({r.property_id for r in rows}) == len(rows)
    edited = {r.property_id for r in read_table(spark, base, S.STATE_CHANGES).select("property_id").distinct().collect()}
    off = {r.property_id for r in read_register(spark, base).units.where("state = 4").select("property_id").collect()}
    assert not {r.property_id for r in rows} & (off - edited)


def test_training_knows_only_delivered_units(spark):
    base = data("sf0.01")
    changes = read_table(spark, base, S.STATE_CHANGES)
    known = FC.writeoff_training_set(read_register(spark, base), changes, FC.feed_midpoint(changes))
    assert known.where("age_days < 0").count() == 0


def test_forecast_ends_its_history_with_the_last_full_week(spark):
    base = data("sf0.01")
    clean = R.clean_requests(read_table(spark, base, S.REQUESTS))
    first = FC.issue_demand_forecast(read_register(spark, base), clean).agg(F.min("week_start")).first()[0]
    last_day = clean.agg(F.max(F.to_date("requested_at"))).first()[0]
    assert first.weekday() == 0 and dt.timedelta(0) <= first - last_day + dt.timedelta(days=6) <= dt.timedelta(days=7)


def test_demand_forecast_beats_zero_on_held_out_quarter(spark):
    base = data("sf0.1")
    reg = read_register(spark, base)
    clean = R.clean_requests(read_table(spark, base, S.REQUESTS))
    counts = FC.weekly_issue_counts(reg, clean).cache()
    last = counts.agg(F.max("week")).first()[0]
    cut = last - dt.timedelta(weeks=13)
    fc = FC.forecast_weekly(counts.where(F.col("week") <= F.lit(cut)), cut - dt.timedelta(weeks=80), cut)
    actual = counts.where(F.col("week") > F.lit(cut))
    joined = fc.join(actual, (fc.title == actual.title) & (fc.week_start == actual.week), "left").select(
        fc.title, "forecast_requests", F.coalesce("requests", F.lit(0)).alias("actual"))
    m = joined.agg(F.avg(F.abs(F.col("forecast_requests") - F.col("actual"))).alias("mae"),
                   F.avg("actual").alias("zero_mae")).first()
    assert m.mae < m.zero_mae
    assert fc.count() == fc.select("title").distinct().count() * 13
