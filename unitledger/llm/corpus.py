"""Reading corpus tables, identifying texts, and scratch tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.session import new_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_key(text: Column) -> Column:
    """128 bits that stand for a whole text, so joins need neither ids nor the text itself.

    Rows without an id, or with a repeated one, still meet their own results.
    A null text counts as an empty one.
    """
    t = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(t).alias("a"), F.xxhash64(F.lit(1), t).alias("b"))


def carries_any_columns(operate: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operate(docs, ...)`` carry further columns of ``docs`` through whatever their names are.

    While it works they bear names that no operator gives to columns of its own.
    """

    @wraps(operate)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        other = {c: f"other {i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
        return operate(docs.withColumnsRenamed(other), *args, **kwargs).withColumnsRenamed({new: c for c, new in other.items()})

    return run


class Scratch:
    """Tables written once below the cluster's shared checkpoint folder and read back.

    They cut lineage and survive lost executors.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_work_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id's text modulo ``parts``: a fixed split into folds (a null id: remainder 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def bounded_share(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """At most about ``limit`` of ``rows``, chosen by a hash of ``key``; all of them when they are fewer.

    For fitting models only. The choice repeats on every run.
    """
    count = rows.count()
    if count <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(1_000_000)) < int(1_000_000 * limit / count))
