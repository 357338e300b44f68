"""Integrity reports over the register: required values, keys, unique titles and people, references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.text import normalized_text
from unitledger.operators.integrity import (
    dangling_references,
    null_counts,
    repeated_keys,
    repeated_values,
    union_all,
)
from unitledger.sources.register import Register, read_register

FOREIGN_KEYS = (
    ("items_id", S.ITEMS, "items_id"),
    ("consignment_id", S.CONSIGNMENTS, "consignment_id"),
    ("employee_owner", S.EMPLOYEES, "employee_id"),
)


class BrokenRegister(ValueError):
    """A register breaks rules that it declares."""


def check_not_null(reg: Register) -> DataFrame:
    """Required columns holding NULLs, with how many rows each."""
    return union_all([null_counts(reg.table(t), t, cols) for t, cols in S.REQUIRED_COLUMNS.items()])


def check_primary_keys(reg: Register) -> DataFrame:
    """Key values on two or more rows of their table, with rows and distinct rows."""
    frames = []
    for table, key in S.PRIMARY_KEYS.items():
        frames.append(
            repeated_keys(reg.table(table), key).select(
                F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "rows", "distinct_rows"
            )
        )
    return union_all(frames)


def check_unique_title(reg: Register) -> DataFrame:
    """Non-NULL titles used by two or more models, compared byte for byte."""
    return repeated_values(reg.items, ["title"], "items_id", "items_ids")


def check_unique_employee(reg: Register) -> DataFrame:
    """People (name, birth date, department, none NULL) registered on two or more rows."""
    return repeated_values(reg.employees, ["full_name", "birth_date", "department"], "employee_id", "employee_ids")


def check_foreign_keys(reg: Register) -> DataFrame:
    """One row per unit row and failing reference to a missing model, note or holder."""
    frames = []
    for fk, parent, pk in FOREIGN_KEYS:
        missing = dangling_references(reg.units, fk, reg.table(parent), pk, ["property_id"])
        frames.append(missing.select("property_id", F.lit(fk).alias("fk_column"), F.col(fk).alias("missing_value")))
    return union_all(frames)


def register_integrity_report(reg: Register) -> DataFrame:
    """Every declared rule checked at once; one row per violation group, none for clean tables."""
    not_null = check_not_null(reg).select(
        "table_name", F.lit("not_null").alias("rule"), F.col("column_name").alias("key"),
        F.col("null_rows").alias("row_count"),
    )
    keys = check_primary_keys(reg).select(
        "table_name", F.lit("primary_key").alias("rule"), F.col("key_value").cast("string").alias("key"),
        F.col("rows").alias("row_count"),
    )
    titles = check_unique_title(reg).select(
        F.lit(S.ITEMS).alias("table_name"), F.lit("unique_title").alias("rule"), F.col("title").alias("key"),
        F.col("rows").alias("row_count"),
    )
    people = check_unique_employee(reg).select(
        F.lit(S.EMPLOYEES).alias("table_name"),
        F.lit("unique_employee").alias("rule"),
        F.concat_ws("\t", "full_name", F.date_format("birth_date", "yyyy-MM-dd"), "department").alias("key"),
        F.col("rows").alias("row_count"),
    )
    refs = (
        check_foreign_keys(reg)
        .groupBy("fk_column")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(S.UNITS).alias("table_name"), F.lit("foreign_key").alias("rule"),
                F.col("fk_column").alias("key"), "row_count")
    )
    return union_all([not_null, keys, titles, people, refs])


def read_sound_register(spark: SparkSession, base: str) -> Register:
    """The register in folder ``base``; raises :class:`BrokenRegister`, naming the rules, when it breaks any."""
    reg = read_register(spark, base)
    broken = register_integrity_report(reg).select("table_name", "rule").distinct().collect()
    if broken:
        raise BrokenRegister(", ".join(sorted(f"{r.table_name}: {r.rule}" for r in broken)))
    return reg


def duplicate_employee_candidates(reg: Register) -> DataFrame:
    """Employees equal once case, spacing and Unicode composition of name and department are ignored."""
    emp = reg.employees.where(F.col("full_name").isNotNull()).select(
        "employee_id",
        normalized_text(F.col("full_name")).alias("norm_name"),
        "birth_date",
        normalized_text(F.col("department")).alias("norm_department"),
    )
    keys = ["norm_name", "birth_date", "norm_department"]
    return (
        emp.groupBy(*keys)
        .agg(F.array_sort(F.collect_list("employee_id")).alias("employee_ids"))
        .where(F.size("employee_ids") >= 2)
    )


def duplicate_title_candidates(reg: Register) -> DataFrame:
    """Catalogue models whose titles are equal once case, spacing and Unicode composition are ignored."""
    items = reg.items.where(F.col("title").isNotNull()).select(
        "items_id", "title", normalized_text(F.col("title")).alias("norm_title")
    )
    return (
        items.groupBy("norm_title")
        .agg(
            F.array_sort(F.collect_list("items_id")).alias("items_ids"),
            F.array_sort(F.collect_set("title")).alias("titles"),
        )
        .where(F.size("items_ids") >= 2)
    )


def check_not_null_job(spark: SparkSession, base: str) -> DataFrame:
    return check_not_null(read_register(spark, base))


def check_primary_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return check_primary_keys(read_register(spark, base))


def check_unique_title_job(spark: SparkSession, base: str) -> DataFrame:
    return check_unique_title(read_register(spark, base))


def check_unique_employee_job(spark: SparkSession, base: str) -> DataFrame:
    return check_unique_employee(read_register(spark, base))


def check_foreign_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return check_foreign_keys(read_register(spark, base))


def register_integrity_report_job(spark: SparkSession, base: str) -> DataFrame:
    return register_integrity_report(read_register(spark, base))


def duplicate_employee_candidates_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_employee_candidates(read_register(spark, base))


def duplicate_title_candidates_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_title_candidates(read_register(spark, base))
