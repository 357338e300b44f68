"""Scores of held-out made-up texts, and cases without anything to learn from."""

import random

from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, words
from unitledger.llm import compression


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        w = words(rng, rng.choice([20, 100, 900]), 3000)
        good = i % 3 > 0
        rows.append((i, " ".join(w if good else [f"{x.upper()}!!" for x in w])))
        labels.append((i, int(good)))
    docs = documents(spark, rows).withColumn("predicted", F.lit("extra"))
    model = compression.fit_quality(docs, spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, quality int"))
    got = docs.select("doc_id", compression.quality_score(F.col("text"), model).alias("s")).where("doc_id % 5 = 0").collect()
    assert sum((r.s >= 0.3) == (r.doc_id % 3 > 0) for r in got) >= 0.95 * len(got)
    odd = documents(spark, ODD).select(compression.quality_score(F.col("text"), model).alias("s")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.s <= 1 for r in odd)


def test_one_label_only_gives_its_share(spark):
    docs = documents(spark, ODD)
    for labels in ([], [(903, 1), (904, 1), (None, 0)]):
        model = compression.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = {r.s for r in docs.select(compression.quality_score(F.col("text"), model).alias("s")).collect()}
        assert scores == {0.75 if labels else 0.5}
