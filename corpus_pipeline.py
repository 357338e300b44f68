"""Prepare a training corpus: reject poor texts, drop near duplicates and benchmark text, mix sources, deal out shards.

Every stage takes (spark, docs, folder) and returns documents for the next one. ``run`` writes each
stage's result below the shared checkpoint folder and reads it back, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.llm import decontaminate, mixing, rules, sharding, simhash
from unitledger.llm.corpus import Scratch, read


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that neither the base rule nor the learned list rejects."""
    return rules.keep_good(docs, rules.fit_rules(docs, read(spark, folder, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, Scratch(spark, "near_duplicates"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark items do not contaminate."""
    return decontaminate.drop_contaminated(docs, read(spark, folder, "benchmark"), Scratch(spark, "decontamination"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source weights ask for them."""
    return mixing.mixed_documents(docs, Scratch(spark, "mixing"))


def deal_out_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharding.place_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", deal_out_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, folder), f"stage-{i}")
    return docs
