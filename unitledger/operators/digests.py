"""Digests of tables by ranges of their key, to tell which parts of two tables differ without comparing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys per range.
RANGE_KEYS = 10_000
#: Changed stretches of keys that a scan is told apart; of more, it reads everything between the first and the last.
SCANNED_STRETCHES = 500


def key_range(key: str) -> Column:
    return F.floor(F.col(key) / F.lit(RANGE_KEYS))


def row_hash(columns: list[str]) -> Column:
    """A hash of a row. NULL leaves Spark's hash as it is, so which columns are NULL is hashed as well."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return F.xxhash64(*columns, nulls)


def range_digests(df: DataFrame, key: str) -> DataFrame:
    """(span, rows, digest) for each range of keys. Equal rows in any order and any files give equal digests."""
    digest = F.sum(row_hash(df.columns).cast("decimal(20,0)"))
    return df.groupBy(key_range(key).alias("span")).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"))


def differing_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """(span) of the ranges whose digests differ or that only one side has."""
    both = old.withColumn("side", F.lit(1)).unionByName(new.withColumn("side", F.lit(2)))
    return both.groupBy("span", "rows", "digest").agg(F.sum("side").alias("sides")).where("sides <> 3").select("span").distinct()


def rows_in_ranges(df: DataFrame, key: str, spans: DataFrame) -> DataFrame:
    """Rows whose key lies in one of ``spans``. The scan gets plain bounds on the key, so it can skip other files and row groups."""
    few = sorted(r.span for r in spans.where("span IS NOT NULL").limit(SCANNED_STRETCHES + 1).collect())
    if len(few) > SCANNED_STRETCHES:
        ends = spans.agg(F.min("span"), F.max("span")).first()
        stretches = [[ends[0], ends[1]]]
    else:
        stretches = []
        for span in few:
            if stretches and stretches[-1][1] == span - 1:
                stretches[-1][1] = span
            else:
                stretches.append([span, span])
    near = F.col(key).isNull()
    for first, last in stretches:
        near = near | F.col(key).between(first * RANGE_KEYS, (last + 1) * RANGE_KEYS - 1)
    marked = df.where(near).withColumn("_span", key_range(key))
    return marked.join(spans, marked["_span"].eqNullSafe(spans["span"]), "left_semi").drop("_span")
