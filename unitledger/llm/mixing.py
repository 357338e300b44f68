"""Mix sources to target weights with Pareto order sampling.

Sources get word targets by weight; no source is repeated more than ``MOST_COPIES``
times, and what a capped source cannot take goes to the others by weight. A
document's expected number of copies is its source's target over its source's size
(times its own weight, if one is given). The whole part is taken for certain. For
the rest, documents are ranked by their random odds over their inclusion odds
(Rosen, 1997), and the first ones are taken until the target is met. Since the
random number comes from a hash of the document, reruns agree.

The rank at which a source is full is found from sums over rank ranges first, then
inside one range, so a source of any size spreads over many tasks.

A null text has no words. Null is a source of its own, last in order. Repeated rows
are taken or left together. A source without words has target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitledger.llm.corpus import Scratch, carries_any_columns, read

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: Rank ranges per source.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in order take the weights in turn. With sources sorted by how soon they reach their
    cap, the capped ones come first, so one running sum settles the sharing.
    """
    everything = Window.partitionBy(F.lit(0))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    soonest = everything.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    left_weight = F.sum("_weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    shared = (
        sizes.withColumn("_weight", weight).withColumn("_cap", cap)
        .withColumn("_total", F.sum("source_size").over(everything) * total_share)
        .withColumn("_level", left / left_weight)  # words per unit of weight if this source and all later ones share
        .withColumn("_open", F.col("_cap") > F.col("_level") * F.col("_weight"))
    )
    # Levels fall from the first open source on, so the highest is the one at which all open sources share.
    level = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    target = F.when(F.col("_open"), level * F.col("_weight")).otherwise(F.col("_cap"))
    return shared.select("source", "source_size", target.alias("target"))


def _expected(weight: Column, most: int) -> Column:
    """Copies expected of a document."""
    ratio = F.col("_target") / F.greatest(F.col("_source_size"), F.lit(1))
    return F.least(ratio * weight, F.lit(float(most)))


def _rank(key: Column, expected: Column) -> Column:
    """Random odds over inclusion odds, both odds for the part of a copy that is not certain."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(11), key), 11) + 0.5) / float(1 << 53)
    part = F.greatest(F.least(expected - F.floor(expected), F.lit(1 - 1e-9)), F.lit(1e-9))
    return (u / (1 - u)) / (part / (1 - part))


def _joined(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with the plan of their source; the plan has one row per source."""
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def sampling_plan(
    rows: DataFrame, scratch: Scratch, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
    most: int = MOST_COPIES,
) -> DataFrame:
    """Per source: size, target and ``last_rank``, the rank of the last document that gets one more copy.

    ``rows`` has source, size, key (64 bits that name the document) and weight.
    """
    targets = scratch.keep(source_targets(rows, weights, total_share, most), "targets")
    expected = _expected(F.col("weight"), most)
    ranked = _joined(rows, targets).select(
        "source", "size", "_target", (F.floor(expected) * F.col("size")).alias("certain"),
        _rank(F.col("key"), expected).alias("rank"),
        # The odds of a source as a whole spread its ranks evenly over the ranges.
        (F.col("_target") / F.greatest(F.col("_source_size"), F.lit(1))).alias("_ratio"),
    )
    part = F.greatest(F.least(F.col("_ratio") - F.floor("_ratio"), F.lit(1 - 1e-9)), F.lit(1e-9))
    odds = F.col("rank") * part / (1 - part)
    ranked = ranked.withColumn("range", F.least(F.floor(odds / (1 + odds) * RANGES), F.lit(RANGES - 1)).cast("int"))
    sums = ranked.groupBy("source", "range").agg(
        F.sum("size").alias("words"), F.sum("certain").alias("certain"), F.first("_target").alias("_target")
    )
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    full = scratch.keep(
        sums.select(
            F.col("source").alias("_source"), F.col("range").alias("_range"), "words",
            (F.col("_target") - F.sum("certain").over(Window.partitionBy("source"))).alias("_need"),
            F.coalesce(F.sum("words").over(by_range), F.lit(0)).alias("_before"),
        ).where(F.col("_before") <= F.col("_need")).groupBy("_source").agg(
            F.max(F.struct("_range", "_before", "_need")).alias("_last")
        ).select("_source", "_last.*"),
        "ranges",
    )
    edge = ranked.join(full, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    inside = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2 <= F.col("_need")
    # Without a document taken in its last range, a source takes all of the ranges before.
    least = F.min("rank").over(Window.partitionBy("source"))
    last = edge.withColumn("_taken", taken).withColumn("_least", least).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("_taken"), F.col("rank"))), F.min("_least") * (1 - 1e-12)).alias("last_rank")
    )
    return scratch.keep(
        targets.join(last.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
        .select("source", "source_size", "target", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank")),
        "plan",
    )


def with_copies(rows: DataFrame, plan: DataFrame, key: Column, weight: Column, most: int = MOST_COPIES) -> DataFrame:
    """``rows`` with _copies, _target and _source_size."""
    expected = _expected(weight, most)
    more = ((expected > F.floor(expected)) & (_rank(key, expected) <= F.col("_last_rank"))).cast("int")
    return _joined(rows, plan).withColumn("_copies", (F.floor(expected) + more).cast("int")).drop("_last_rank")


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def mix(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken of it, copies counted."""
    rows = scratch.keep(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(docs).alias("key"),
                    F.lit(1.0).alias("weight")),
        "sizes",
    )
    mixed = with_copies(rows, sampling_plan(rows, scratch), F.col("key"), F.col("weight"))
    return mixed.select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_copies") * F.col("size")).alias("taken"), F.col("_copies").alias("copies"), "source",
    )


@carries_any_columns
def mixed_documents(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    rows = scratch.keep(
        docs.select("source", word_count(F.col("text")).alias("size"), _key(docs).alias("key"), F.lit(1.0).alias("weight")),
        "sizes",
    )
    chosen = with_copies(docs, sampling_plan(rows, scratch), F.xxhash64("doc_id", "text"), F.lit(1.0))
    return (
        chosen.where(F.col("_copies") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
    )


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: source weights 5, 2, 1 in turn, 150% of all words, no source more than twice."""
    return mix(read(spark, folder, "documents"), Scratch(spark, "mixing"))
