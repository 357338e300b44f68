"""Direct inserts and corrections of models, employees and delivery notes, applied in order.

Only edits that touch the same row, or rows that may share a title or a person's name, depend on
each other's order. Such edits form groups (connected components); each group streams through one
task in edit order, and all groups run in parallel.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger import schemas as S
from unitledger.functions.text import utc_day
from unitledger.operators.components import connected_components
from unitledger.operators.integrity import union_all
from unitledger.operators.loading import consecutive_numbers, max_or
from unitledger.plans.loading import parsed_receipt_date
from unitledger.session import new_work_dir, written
from unitledger.sources.register import read_table

# Python tasks receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_DEPARTMENT = "Иное"
EDITED_TABLES = (S.ITEMS, S.EMPLOYEES, S.CONSIGNMENTS)
UNIQUE_TABLES = (S.ITEMS, S.EMPLOYEES)  # no two rows may agree in all columns beside the key, none NULL
OPTIONAL = "birth_date"


@dataclass(frozen=True)
class EditedTables:
    """Outcome of every edit, and where each table's new version was written."""

    outcomes: DataFrame
    table_paths: dict[str, str]


def _columns(table: str) -> list[str]:
    return [f.name for f in S.SCHEMAS[table].fields][1:]


def parse_body(body: str | None) -> dict[str, str | None] | None:
    """The columns an edit sets; None unless ``body`` is a JSON object of texts and nulls."""
    try:
        fields = json.loads(body)
        "".join([*fields, *(v or "" for v in fields.values())]).encode()  # texts only, and valid ones
    except (TypeError, ValueError, AttributeError):
        return None
    return fields if all(v is None or isinstance(v, str) for v in fields.values()) else None


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _parse_body(bodies: pd.Series) -> pd.Series:
    return bodies.map(parse_body)


def _default(column: str) -> Column:
    """Value of a column that an insert leaves out."""
    known = {
        "department": F.lit(DEFAULT_DEPARTMENT),
        "number_consignment": F.lit(""),
        "receipt_date": utc_day(F.col("edited_at")).cast("string"),
    }
    return known.get(column, F.lit(None).cast("string"))


def _prepared(edits: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """Edits of one table with the row each starts from (``given``), the values it sets, and early rejections.

    ``values`` and ``given`` hold the table's columns beside the key as text, in order.
    """
    key, columns = S.PRIMARY_KEYS[table], _columns(table)
    dates = [f.name for f in S.SCHEMAS[table].fields if isinstance(f.dataType, T.DateType)]
    text = {c: F.try_element_at("fields", F.lit(c)) for c in columns}
    values = {c: parsed_receipt_date(text[c]).cast("string") if c in dates else text[c] for c in columns}
    bad = F.col("fields").isNull() | (F.size(F.array_except(F.map_keys("fields"), F.array(*map(F.lit, columns)))) > 0)
    for c in dates:
        bad |= text[c].isNotNull() & values[c].isNull()
    given = rows.select(
        F.col(key).alias("target"), F.array(*[F.col(c).cast("string") for c in columns]).alias("_row"))
    joined = edits.where(F.col("table_name") == table).withColumn("target", F.col(key)).join(given, "target", "left")
    return joined.select(
        "edit_id", "table_name", "target",
        F.when(bad, "bad_edit").when(F.col("target").isNotNull() & F.col("_row").isNull(), "no_row").alias("early"),
        F.coalesce("_row", F.array(*map(_default, columns))).alias("given"),
        F.array(*values.values()).alias("values"),
        F.array(*[F.map_contains_key("fields", c) for c in columns]).alias("is_set"),
    )


def _grouped(edits: DataFrame, work_dir: str) -> DataFrame:
    """Add ``grp``: equal for edits whose order may matter to each other.

    An edit meets others at its row, and at each title or name its row has or gets.
    """
    def node(*parts: Column | str) -> Column:
        return F.concat_ws("|", *parts)  # its parts are never NULL where it is used

    names = F.when(F.col("table_name").isin(*UNIQUE_TABLES), F.array_compact(F.array(
        F.col("given")[0], F.when(F.col("is_set")[0], F.col("values")[0]))))
    at_names = F.transform(names, lambda n: node(F.lit("name"), F.col("table_name"), n))
    at_row = F.when(F.col("target").isNotNull(), F.array(
        node(F.lit("row"), F.col("table_name"), F.col("target").cast("string"))))
    nothing = F.array().cast("array<string>")
    nodes = F.concat(F.coalesce(at_row, nothing), F.coalesce(at_names, nothing))
    met = edits.withColumn("nodes", nodes).withColumn(
        "anchor", F.coalesce(F.get("nodes", F.lit(0)), node(F.lit("edit"), F.col("edit_id").cast("string"))))
    links = met.select(F.col("anchor").alias("a"), F.explode("nodes").alias("b"))
    groups = connected_components(links, f"{work_dir}/components").withColumnRenamed("node", "anchor")
    return met.join(groups, "anchor", "left").withColumn("grp", F.coalesce("component", "anchor")).drop(
        "anchor", "component", "nodes")


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge edits in order; each group's rows arrive together, the register's values before its edits."""
    group, holders, current = None, Counter(), {}
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.grp != group:
                group, holders, current = r.grp, Counter(), {}
            if r.copies > 0:
                holders[(r.table_name, *r.given)] += r.copies
                continue
            place = (r.table_name, r.target)
            old = current.get(place, tuple(r.given)) if r.is_update else None
            new = tuple(v if s else g for v, s, g in zip(r.values, r.is_set, r.given if old is None else old))
            optional = 1 if r.table_name == S.EMPLOYEES else None
            if any(v is None for i, v in enumerate(new) if i != optional):
                status = "not_null"
            elif (r.table_name in UNIQUE_TABLES and None not in new
                  and holders[(r.table_name, *new)] > (new == old)):  # an unchanged row is no other row
                status = "not_unique"
            else:
                status = "ok"
                if old is not None:
                    holders[(r.table_name, *old)] -= 1
                    current[place] = new
                holders[(r.table_name, *new)] += 1
            out.append((r.edit_id, status, list(new)))
        yield pd.DataFrame(out, columns=["edit_id", "status", "row"])


def apply_register_edits(spark: SparkSession, edits: DataFrame, tables: dict[str, DataFrame],
                         work_dir: str) -> EditedTables:
    """Judge every edit once, in ``edit_id`` order, and write the edited tables below ``work_dir``.

    status: bad_edit, no_row, not_null, not_unique or ok. Only ok edits take effect; the others
    show no row.
    """
    once = edits.dropDuplicates(["edit_id"]).withColumn("fields", _parse_body("body"))
    once = written(once, f"{work_dir}/edits")
    judged = written(union_all([_prepared(once, tables[t], t) for t in EDITED_TABLES]), f"{work_dir}/prepared")
    open_edits = written(_grouped(judged.where(F.col("early").isNull()), work_dir), f"{work_dir}/grouped")

    # What the register holds under the titles and names of each group, equal rows counted.
    named = open_edits.where(F.col("table_name").isin(*UNIQUE_TABLES)).select(
        "table_name", "grp", F.explode(F.array(F.col("given")[0], F.col("values")[0])).alias("name")
    ).where(F.col("name").isNotNull()).distinct()
    held = union_all([
        tables[t].groupBy(F.array(*[F.col(c).cast("string") for c in _columns(t)]).alias("given")).agg(
            F.count(F.lit(1)).alias("copies")).withColumn("table_name", F.lit(t))
        for t in UNIQUE_TABLES
    ]).withColumn("name", F.col("given")[0]).join(named, ["table_name", "name"])
    none = F.lit(None)
    stream = open_edits.select(
        "grp", "edit_id", "table_name", F.coalesce("target", F.lit(0)).alias("target"),
        F.col("target").isNotNull().alias("is_update"), "given", "values", "is_set", F.lit(0).cast("long").alias("copies"),
    ).unionByName(held.select(
        "grp", F.lit(0).cast("long").alias("edit_id"), "table_name", F.lit(0).cast("long").alias("target"),
        F.lit(False).alias("is_update"), "given", none.cast("array<string>").alias("values"),
        none.cast("array<boolean>").alias("is_set"), "copies",
    ))
    settled = written(
        stream.repartition("grp").sortWithinPartitions("grp", F.col("copies") == 0, "edit_id").mapInPandas(
            _settle, "edit_id long, status string, row array<string>"),
        f"{work_dir}/settled",
    )
    status = judged.join(settled, "edit_id", "left").select(
        "edit_id", "table_name", "target", F.coalesce("early", "status").alias("status"), "row")
    status = written(status, f"{work_dir}/status")

    outcomes, paths = [], {}
    columns = {f.name: f.dataType for t in EDITED_TABLES for f in S.SCHEMAS[t].fields[1:]}
    for table in EDITED_TABLES:
        key, mine = S.PRIMARY_KEYS[table], status.where(F.col("table_name") == table)
        ok = F.col("status") == "ok"
        inserts = consecutive_numbers(
            mine.where(ok & F.col("target").isNull()), ["edit_id"], f"{work_dir}/numbering-{table}", "seq"
        ).select("edit_id", (F.col("seq") + max_or(tables[table], key) + 1).alias("new_id"))
        at = {c: i for i, c in enumerate(_columns(table))}
        rows = mine.join(inserts, "edit_id", "left").select(
            "edit_id", "table_name", "status", F.when(ok, F.coalesce("target", "new_id")).alias("row_id"),
            *[(F.when(ok, F.col("row")[at[c]]) if c in at else F.lit(None)).cast(kind).alias(c)
              for c, kind in columns.items()],
        )
        outcomes.append(rows)
        last = rows.where(ok).groupBy(F.col("row_id").alias(key)).agg(
            F.max_by(F.struct(*at), "edit_id").alias("row")).select(key, "row.*")
        paths[table] = f"{work_dir}/{table}.parquet"
        tables[table].join(last, key, "left_anti").select(key, *at).unionByName(last).write.parquet(paths[table])
    known = F.coalesce(F.col("table_name").isin(*EDITED_TABLES), F.lit(False))
    outcomes.append(once.where(~known).select(
        "edit_id", "table_name", F.lit("bad_edit").alias("status"), F.lit(None).cast("long").alias("row_id"),
        *[F.lit(None).cast(kind).alias(c) for c, kind in columns.items()],
    ))
    return EditedTables(written(union_all(outcomes), f"{work_dir}/outcomes"), paths)


def apply_register_edits_job(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every edit of the feed."""
    tables = {t: read_table(spark, base, t) for t in EDITED_TABLES}
    return apply_register_edits(
        spark, read_table(spark, base, S.REGISTER_EDITS), tables, new_work_dir(spark, "apply_register_edits")
    ).outcomes
