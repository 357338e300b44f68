"""Integrity rules of the register as jobs that return the violating rows.

Spark's file tables enforce no key, uniqueness or reference rule, so every rule
is a query. Each rule keeps the shuffle small: keys that repeat are found with a
key-only partial count first, and only rows carrying those keys travel further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column with NULLs, in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns]))
        .alias("s")
    )
    return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows").where(
        F.col("null_rows") > 0
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL ``key`` values on two or more rows, with rows and distinct rows carrying each.

    The key-only count is partially aggregated before its shuffle; the all-column
    distinct then runs only over rows of repeated keys.
    """
    dup = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)
    rows = df.join(dup, key, "left_semi")
    distinct_rows = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return distinct_rows.groupBy(key).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def repeated_values(df: DataFrame, cols: list[str], id_col: str, ids_name: str) -> DataFrame:
    """Groups of non-NULL ``cols`` on two or more rows, with their sorted ids (repeats kept)."""
    clean = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    dup = clean.groupBy(*cols).count().where(F.col("count") > 1).select(*cols)
    return (
        clean.join(dup, cols, "left_semi")
        .groupBy(*cols)
        .agg(F.array_sort(F.collect_list(id_col)).alias(ids_name), F.count(F.lit(1)).alias("rows"))
    )


def dangling_references(child: DataFrame, fk: str, parent: DataFrame, pk: str, keep: list[str]) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``fk`` matches no ``parent.pk``."""
    keys = parent.select(F.col(pk).alias(fk))
    return child.select(*dict.fromkeys([*keep, fk])).where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
