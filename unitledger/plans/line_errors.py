"""Check what a nightly load brings: every line of the four load feeds that breaks a declared rule.

Only register rows that the lines refer to matter. The register tables are therefore cut down by the keys of the
feeds, which are small beside them, before anything is joined or grouped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.plans.integrity import FOREIGN_KEYS
from unitledger.plans.loading import parsed_receipt_date
from unitledger.sources.register import Register, read_register, read_table

LINE = ["arrival_batch", "line_no"]
FEEDS = {
    S.ITEMS: S.ITEM_ARRIVALS, S.EMPLOYEES: S.EMPLOYEE_ARRIVALS, S.CONSIGNMENTS: S.CONSIGNMENT_ARRIVALS, S.UNITS: S.UNIT_ARRIVALS,
}
#: Columns that no two rows may share, with the rule and the column it is reported under.
UNIQUE = {S.ITEMS: (["title"], "unique_title", "title"), S.EMPLOYEES: (["full_name", "birth_date", "department"], "unique_employee", "full_name")}


def _errors(lines: DataFrame, table: str, rule: str, column: str, existing: Column | None = None) -> DataFrame:
    existing = F.lit(None).cast("long") if existing is None else existing
    return lines.select(F.lit(table).alias("table_name"), *LINE, F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), existing.alias("existing_id"))


def _missing_references(lines: DataFrame, reg: Register) -> list[DataFrame]:
    found = []
    for column, parent, key in FOREIGN_KEYS:
        named = lines.where(F.col(column).isNotNull())
        keys = reg.table(parent).select(F.col(key).alias(column)).join(named.select(column).distinct(), column, "left_semi")
        found.append(_errors(named.join(keys, column, "left_anti"), S.UNITS, "foreign_key", column))
    return found


def _repeats(lines: DataFrame, table: str, register: DataFrame) -> DataFrame:
    """Lines whose values a register row or another line has too."""
    columns, rule, shown = UNIQUE[table]
    whole = lines.dropna(subset=columns)
    counts = whole.groupBy(*columns).agg(F.count(F.lit(1)).alias("lines"))
    known = register.join(counts, columns, "left_semi").groupBy(*columns).agg(F.min(S.PRIMARY_KEYS[table]).alias("existing_id"))
    taken = counts.join(known, columns, "left").where((F.col("lines") > 1) | F.col("existing_id").isNotNull())
    return _errors(whole.join(taken, columns), table, rule, shown, F.col("existing_id"))


def load_line_errors(feeds: dict[str, DataFrame], reg: Register) -> DataFrame:
    """One row per line, broken rule and column; copies of a line count once.

    ``feeds`` has the new lines of each register table by its name. ``existing_id`` is the smallest key of a register
    row that holds a value which may not repeat, and NULL if only lines clash.
    """
    found = []
    for table, feed in feeds.items():
        lines = feed.dropDuplicates(LINE)
        found += [_errors(lines.where(F.col(c).isNull()), table, "not_null", c) for c in S.REQUIRED_COLUMNS[table] if c in feed.columns]
        if table in UNIQUE:
            found.append(_repeats(lines, table, reg.table(table)))
        if table == S.UNITS:
            found += _missing_references(lines, reg)
        if table == S.CONSIGNMENTS:
            date = F.col("receipt_date")
            found.append(_errors(lines.where(date.isNotNull() & parsed_receipt_date(date).isNull()), table, "bad_date", "receipt_date"))
    return reduce(DataFrame.unionByName, found)


def load_line_errors_job(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the four load feeds that breaks a rule."""
    return load_line_errors({table: read_table(spark, base, feed) for table, feed in FEEDS.items()}, read_register(spark, base))
