"""Previous and next rows per key without putting a whole key into one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sort every row of a key in a
single task, so one hot key (a unit with a third of all events) stalls the job.
Here rows are windowed per (key, bucket), where the bucket is an
order-preserving coarsening of the order (a time or id range). Only the first
and last row of each bucket need a neighbour from another bucket; those come
from a small table with one row per (key, bucket), and a key's buckets are
few compared with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_neighbours(df: DataFrame, key: str, order: list[str], bucket: Column, values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` and ``next_<v>`` for each of ``values`` (NULL at the ends) and ``is_first``.

    Neighbours are taken per ``key`` in ``order``, which must be unique within
    a key; ``bucket`` must not decrease as ``order`` grows.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_o", F.struct(*order))
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_has_prev", F.lag("_o").over(inner).isNotNull()).withColumn(
        "_has_next", F.lead("_o").over(inner).isNotNull()
    )
    for v in values:
        b = b.withColumn(f"_prev_{v}", F.lag(v).over(inner)).withColumn(f"_next_{v}", F.lead(v).over(inner))
    firsts_lasts = []
    for v in values:
        firsts_lasts += [F.min_by(v, "_o").alias(f"_first_{v}"), F.max_by(v, "_o").alias(f"_last_{v}")]
    edges = df.withColumn("_bucket", bucket).withColumn("_o", F.struct(*order)).groupBy(key, "_bucket").agg(
        *firsts_lasts
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    edges = edges.select(
        key, "_bucket",
        F.lag("_bucket").over(across).isNull().alias("_first_bucket"),
        *[F.lag(f"_last_{v}").over(across).alias(f"_before_{v}") for v in values],
        *[F.lead(f"_first_{v}").over(across).alias(f"_after_{v}") for v in values],
    )
    j = b.join(edges, [key, "_bucket"])
    return j.select(
        *df.columns,
        *[F.when(F.col("_has_prev"), F.col(f"_prev_{v}")).otherwise(F.col(f"_before_{v}")).alias(f"prev_{v}")
          for v in values],
        *[F.when(F.col("_has_next"), F.col(f"_next_{v}")).otherwise(F.col(f"_after_{v}")).alias(f"next_{v}")
          for v in values],
        (F.col("_first_bucket") & ~F.col("_has_prev")).alias("is_first"),
    )


def last_known(facts: DataFrame, values: DataFrame, key: str, time: str, bucket: Column, name: str) -> DataFrame:
    """Add to ``facts`` as ``name`` the row of ``values`` with the latest ``time`` not after theirs, NULL if there is none.

    Both have the columns ``key`` and ``time``, and ``values`` has one row per key and time. Rows are windowed per
    (key, ``bucket``), a coarsening of the time; a fact before its bucket's first value takes the last one of an earlier bucket.
    """
    fact, value = F.struct(*facts.columns), F.struct(*values.columns)
    both = facts.select(key, time, fact.alias("_fact"), F.lit(None).cast(_struct_type(values)).alias("_value")).unionByName(
        values.select(key, time, F.lit(None).cast(_struct_type(facts)).alias("_fact"), value.alias("_value"))
    ).withColumn("_bucket", bucket)
    until_here = Window.partitionBy(key, "_bucket").orderBy(time, F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_here", F.last("_value", ignorenulls=True).over(until_here)).where(F.col("_fact").isNotNull())
    per_bucket = both.groupBy(key, "_bucket").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(time))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(key, "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    return found.join(per_bucket, [key, "_bucket"]).select("_fact.*", F.coalesce("_here", "_earlier").alias(name))


def _struct_type(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
