"""Shards against a plain walk of the same jumps, their balance, and gapless slots."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents
from unitledger.llm import sharding
from unitledger.llm.corpus import Scratch


def test_one_more_shard_only_takes_rows_into_itself(spark):
    rows = [(1000 + i, f"text {i % 50}") for i in range(8000)] + [r[:2] for r in ODD]
    got = sharding.assign_shards(documents(spark, rows), Scratch(spark, "test"), 10).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 10) for r in got)
    moved = sum(r.grown_shard == 10 for r in got)
    assert 0.7 * len(rows) / 11 < moved < 1.3 * len(rows) / 11
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(10)) and max(counts.values()) < 1.25 * len(rows) / 10
    for s, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    texts = dict(rows)
    for r in got:
        if r.doc_id is not None and texts[r.doc_id] is not None:
            raw = texts[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))


def test_more_shards_agree_with_the_grown_shard(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("k"))
    both = keys.select(sharding.jump_shards(F.col("k"), 6).alias("a"), sharding.jump_shards(F.col("k"), 7).alias("b"))
    assert both.where("a.grown_shard <> b.shard").count() == 0


def test_blocks_number_without_gaps(spark):
    rows = spark.range(1000).select((F.col("id") % 3).cast("int").alias("shard"), "id")
    got = sharding.with_slots(rows, ["id"], block_rows=10).collect()
    for s in range(3):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


def test_placed_documents_keep_their_columns(spark, tmp_path):
    docs = documents(spark, ODD).withColumn("slot", F.lit("old"))
    placed = sharding.place_documents(docs, 4)
    assert placed.columns == [*docs.columns[:-1], "shard", "slot"] and placed.count() == len(ODD)
    sharding.write_shards(docs, f"{tmp_path}/out", 4)
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(ODD)
    assert sharding.assign_shards(docs.limit(0), Scratch(spark, "test")).count() == 0
