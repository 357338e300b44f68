"""Repair a register that breaks its declared rules, and keep a record of everything that changed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.operators.integrity import union_all
from unitledger.operators.joins import in_bounded_parts, left_join_spreading_nulls
from unitledger.plans.integrity import FOREIGN_KEYS
from unitledger.plans.snapshot import read_snapshot, write_register
from unitledger.session import new_work_dir, written
from unitledger.sources.register import Register, read_register


@dataclass(frozen=True)
class Repair:
    """A repaired register, the rows set aside, and the ids merged into others."""

    register: Register
    removed: DataFrame  # table_name, reason, row (JSON), rows
    merged: DataFrame  # table_name, old_id, kept_id


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _removed(rows: DataFrame, table: str, reason: Column, count: Column | None = None) -> DataFrame:
    columns = [f.name for f in S.SCHEMAS[table].fields]
    return rows.select(
        F.lit(table).alias("table_name"), reason.alias("reason"), F.to_json(F.struct(*columns)).alias("row"),
        (F.lit(1) if count is None else count).cast("long").alias("rows"),
    )


def _merges(rows: DataFrame, table: str, same: list[str]) -> DataFrame:
    """(table_name, old_id, kept_id) of rows equal in ``same`` (none NULL) to a row with a smaller id."""
    key = S.PRIMARY_KEYS[table]
    kept = rows.groupBy(*same).agg(F.min(key).alias("kept_id"), F.max(key).alias("_last")).where(
        F.col("kept_id") != F.col("_last"))
    return rows.join(kept, same).where(F.col(key) != F.col("kept_id")).select(
        F.lit(table).alias("table_name"), F.col(key).alias("old_id"), "kept_id")


def _redirected(units: DataFrame, merged: DataFrame, table: str, column: str) -> DataFrame:
    to = merged.where(F.col("table_name") == table).select(F.col("old_id").alias(column), "kept_id")
    return left_join_spreading_nulls(units, to, column).withColumn(column, F.coalesce("kept_id", column)).select(
        *S.UNIT_COLUMNS)


def repair_register(spark: SparkSession, reg: Register, folder: str) -> Repair:
    """Write a register that passes all integrity checks below ``folder`` (a new folder).

    Rows with NULL in a required column go. Models of one title, and employees of one name, birth
    date and department, merge into the smallest id, and their units follow. Units that then refer
    to nothing go, copies of a unit row become one, and units whose id still has several rows go.
    """
    incomplete = {t: _any([F.col(c).isNull() for c in cols]) for t, cols in S.REQUIRED_COLUMNS.items()}
    whole = {t: reg.table(t).where(~bad) for t, bad in incomplete.items()}
    merged = written(
        _merges(whole[S.ITEMS], S.ITEMS, ["title"]).unionByName(
            _merges(whole[S.EMPLOYEES], S.EMPLOYEES, ["full_name", "birth_date", "department"])),
        f"{folder}/merged",
    )
    for table in (S.ITEMS, S.EMPLOYEES):
        gone = merged.where(F.col("table_name") == table).select(F.col("old_id").alias(S.PRIMARY_KEYS[table]))
        whole[table] = whole[table].join(gone, S.PRIMARY_KEYS[table], "left_anti")

    units = _redirected(whole[S.UNITS], merged, S.ITEMS, "items_id")
    units = _redirected(units, merged, S.EMPLOYEES, "employee_owner")
    for column, parent, key in FOREIGN_KEYS:
        known = whole[parent].select(F.col(key).alias(column)).distinct().withColumn(f"_{column}", F.lit(True))
        units = left_join_spreading_nulls(units, known, column)
    dangling = _any([F.col(c).isNotNull() & F.col(f"_{c}").isNull() for c, _, _ in FOREIGN_KEYS])
    # One row per different unit row, with its copies and whether a reference fails.
    judged = written(
        in_bounded_parts(units.withColumn("dangling", dangling), reg.units.count(), "property_id").groupBy(*S.UNIT_COLUMNS, "dangling").agg(
            F.count(F.lit(1)).alias("copies")),
        f"{folder}/judged_units",
    )
    sound = judged.where(~F.col("dangling"))
    # Few ids clash as a rule. Once they are written, the joins below know it and need not sort all units.
    clashing = written(
        sound.groupBy("property_id").count().where(F.col("count") > 1).select("property_id"), f"{folder}/clashing_ids")

    removed = union_all([
        *(_removed(reg.table(t).where(bad), t, F.lit("not_null")) for t, bad in incomplete.items()),
        _removed(judged.where("dangling"), S.UNITS, F.lit("foreign_key"), F.col("copies")),
        _removed(sound.where(F.col("copies") > 1), S.UNITS, F.lit("copy"), F.col("copies") - 1),
        _removed(sound.join(clashing, "property_id", "left_semi"), S.UNITS, F.lit("primary_key")),
    ])
    repaired = Register(
        whole[S.ITEMS], whole[S.EMPLOYEES], whole[S.CONSIGNMENTS],
        sound.join(clashing, "property_id", "left_anti").select(*S.UNIT_COLUMNS),
    )
    removed = written(removed, f"{folder}/removed")
    write_register(spark, repaired, folder)
    return Repair(read_snapshot(spark, folder), removed, merged)


def repair_register_job(spark: SparkSession, base: str) -> DataFrame:
    """The units of the repaired register."""
    return repair_register(spark, read_register(spark, base), new_work_dir(spark, "repair_register")).register.units
