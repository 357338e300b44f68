"""Shuffle helpers: NULL join keys that spread over all partitions, and partitions of a bounded number of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_null_salt"

#: Rows of a table that one task should hold in memory, about.
TASK_ROWS = 500_000


def in_bounded_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of at most ``rows`` rows, dealt by ``keys`` so that a task gets about ``TASK_ROWS`` of them.

    Adaptive execution merges partitions by their compressed size. Columns of numbers that compress well
    take many times that size in memory once they are sorted or grouped; a fixed number of partitions is left as it is.
    """
    return df.repartition(max(1, math.ceil(rows / TASK_ROWS)), *keys)


def left_join_spreading_nulls(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``df`` left join ``dim`` on ``key``, one pass over ``df``.

    A NULL key matches nothing, yet a plain shuffle join hashes every NULL-key
    row to the same partition; when most rows have no key (most units have no
    holder) that partition holds most of the table. Here the join also matches
    on a salt: 0 on both sides for rows with a key, and a hash of the whole row
    for rows without one, so those rows spread over all partitions and still
    find no match.
    """
    salt = F.when(F.col(key).isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("long"))
    left = df.withColumn(_SALT, salt)
    right = dim.withColumn(_SALT, F.lit(0).cast("long"))
    return left.join(right, [key, _SALT], "left").drop(_SALT)
