"""The repaired register passes every check, and findings of a stock-taking match SQL."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_over, rows_of
from tests.conftest import data
from unitledger.operators.joins import TASK_ROWS, in_bounded_parts
from unitledger.plans import integrity, reference_sql, repair, stocktake
from unitledger.session import new_work_dir
from unitledger.sources.register import read_register


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_register_passes_all_checks_and_needs_no_second_repair(spark, folder):
    base = data(folder)
    reg = read_register(spark, base)
    first = repair.repair_register(spark, reg, new_work_dir(spark, "test-repair"))
    assert_same(first.register.units, duckdb_over(base), reference_sql("repair_register"))
    assert integrity.register_integrity_report(first.register).count() == 0
    removed = {(r.table_name, r.reason): r.n for r in first.removed.groupBy("table_name", "reason").agg(
        {"rows": "sum"}).withColumnRenamed("sum(rows)", "n").collect()}
    gone = sum(n for (table, _), n in removed.items() if table == "property_list")
    assert reg.units.count() == first.register.units.count() + gone
    again = repair.repair_register(spark, first.register, new_work_dir(spark, "test-repair"))
    assert again.removed.count() == again.merged.count() == 0
    assert rows_of(again.register.units) == rows_of(first.register.units)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stocktake_findings_match_sql(spark, folder):
    base = data(folder)
    out = stocktake.reconcile_stocktake_job(spark, base)
    assert_same(out, duckdb_over(base), reference_sql("reconcile_stocktake"))


def test_tags_are_read_whatever_their_case_and_edges(spark):
    tags = {" izP-007\t": 7, "IZp-12": 12, "IZp-": None, "IZp-1 2": None, "IZp-99999999999999999999": None,
            "IZp--3": None, "p-4": None, "IZp-٣": None, None: None}
    df = spark.createDataFrame([(t,) for t in tags], "tag string")
    got = {r.tag: r.n for r in df.select("tag", stocktake.tag_number(df.tag).alias("n")).collect()}
    assert got == tags


def test_tasks_hold_a_bounded_number_of_rows(spark):
    rows = spark.range(3 * TASK_ROWS).withColumn("n", F.col("id") % 1000)
    sizes = [r["count"] for r in in_bounded_parts(rows, 3 * TASK_ROWS, "id").groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 3 and max(sizes) < 1.1 * TASK_ROWS
