"""Filtering operators carry further columns through, also under names that they use themselves."""

import random

from pyspark.sql import functions as F

from tests.llm.rows import documents, words
from unitledger.llm import decontaminate, mixing, rules, sharding, simhash
from unitledger.llm.corpus import Scratch

NAMES = ["_group", "_fp", "_rank", "_text_statistics", "_copy", "_copies", "_text", "_hit", "_key", "size", "key", "weight", "shard", "a.b"]


def test_clashing_columns_come_through(spark):
    rng = random.Random(12)
    docs = documents(spark, [(i, " ".join(words(rng, 60, 5000))) for i in range(40)])
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in NAMES})
    items = spark.createDataFrame([("x", "nothing of this kind")], "item_id string, text string")
    for kept in (
        rules.keep_good(docs, []), simhash.drop_near_duplicates(docs, Scratch(spark, "test")),
        decontaminate.drop_contaminated(docs, items, Scratch(spark, "test")), mixing.mixed_documents(docs, Scratch(spark, "test")),
        sharding.place_documents(docs),
    ):
        placed = "slot" in kept.columns
        names = [n for n in NAMES if not (placed and n == "shard")]
        assert [c for c in kept.columns if c not in ("shard", "slot")] == [c for c in docs.columns if c != "shard"]
        rows = kept.collect()
        assert len({r.doc_id for r in rows}) == 40 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
