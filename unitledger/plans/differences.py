"""What changed between two published registers: rows added, removed or changed, and in which columns.

A published register keeps digests of its tables by ranges of keys. Only ranges with different digests are
read and compared row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.operators.digests import differing_ranges, rows_in_ranges
from unitledger.plans.snapshot import read_snapshot
from unitledger.session import new_work_dir, written


def _column_changes(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(key_value, names): the columns whose sets of values differ between the sides."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns]))
    values = rows.select(F.col(key).alias("key_value"), "old", "new", cells.alias("cell")).groupBy("key_value", "cell").agg(
        (F.sum("old") > 0).alias("was"), (F.sum("new") > 0).alias("is")
    )
    return values.where(F.col("was") != F.col("is")).groupBy("key_value").agg(F.collect_set("cell.name").alias("names"))


def table_differences(old: DataFrame, new: DataFrame, table: str, folder: str) -> DataFrame:
    """One row per key whose rows differ, repeated rows counted: table_name, key_value, change, old_rows, new_rows, changed_columns.

    Intermediate tables are written below ``folder``.
    """
    key, columns = S.PRIMARY_KEYS[table], [f.name for f in S.SCHEMAS[table].fields]
    sides = old.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        new.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    # Equal rows meet first, so a key with very many rows costs one row per different one.
    rows = written(sides.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new")), f"{folder}/rows")
    keys = written(
        rows.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
            F.bool_or(F.col("old") != F.col("new")).alias("differs"), F.bool_or(F.col("old") == F.col("new")).alias("shares"),
        ).where("differs"),
        f"{folder}/keys",
    )
    # Rows that both sides have alike matter only beside different ones of the same key. Few keys have both, as a rule.
    shared = written(keys.where("shares").select(F.col("key_value").alias("of")), f"{folder}/shared_keys")
    alike = rows.where("old = new")
    compared = rows.where("old <> new").unionByName(alike.join(shared, alike[key].eqNullSafe(shared["of"]), "left_semi"))
    changes = _column_changes(compared, key, columns).withColumnRenamed("key_value", "of")
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    names = F.coalesce("names", F.array().cast("array<string>"))
    in_order = F.filter(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_contains(names, c))
    return keys.join(changes, keys["key_value"].eqNullSafe(changes["of"]), "left").select(
        F.lit(table).alias("table_name"), "key_value", change.alias("change"), "old_rows", "new_rows",
        F.when(change == "changed", in_order).alias("changed_columns"),
    )


def register_differences(spark: SparkSession, old_folder: str, new_folder: str) -> DataFrame:
    """Differences between the registers that ``write_register`` published in two folders."""
    old, new = read_snapshot(spark, old_folder), read_snapshot(spark, new_folder)
    found, work = [], new_work_dir(spark, "differences")
    for table in S.REGISTER_TABLES:
        digests = [spark.read.parquet(f"{folder}/digests/{table}") for folder in (old_folder, new_folder)]
        spans = differing_ranges(*digests)
        sides = [rows_in_ranges(r.table(table), S.PRIMARY_KEYS[table], spans) for r in (old, new)]
        found.append(table_differences(*sides, table, f"{work}/{table}"))
    return reduce(DataFrame.unionByName, found)
