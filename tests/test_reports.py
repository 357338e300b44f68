import tempfile

import pytest
from pyspark.sql import functions as F
from tests.conftest import data
from unitledger import schemas as S
from unitledger.plans import reports
from unitledger.sources.register import SchemaMismatch, read_register

JOBS = {
    "stock_statistics": reports.stock_statistics_job,
    "unit_register": reports.unit_register_job,
    "scan_register": reports.scan_register,
    "titles_out_of_stock": reports.titles_out_of_stock_job,
    "items_without_units": reports.items_without_units_job,
    "unit_state_distribution": reports.unit_state_distribution_job,
    "employee_holdings": reports.employee_holdings_job,
    "department_holdings": reports.department_holdings_job,
    "stock_by_department_title": reports.stock_by_department_title_job,
    "consignment_stock": reports.consignment_stock_job,
    "stock_by_receipt_year": reports.stock_by_receipt_year_job,
    "monthly_receipts": reports.monthly_receipts_job,
    "units_missing_from_register": reports.units_missing_from_register_job,
    "owner_state_mismatches": reports.owner_state_mismatches_job,
    "inventory_number_clashes": reports.inventory_number_clashes_job,
    "repeated_note_numbers": reports.repeated_note_numbers_job,
}


def test_statistics_laws(spark):
    reg = read_register(spark, data("odd"))
    stats = reports.stock_statistics(reg)
    bad = stats.where(F.col("free_cnt") + F.col("busy_cnt") != F.col("total_cnt")).count()
    assert bad == 0
    total = stats.agg(F.sum("total_cnt")).first()[0]
    assert total == reports.unit_register(reg).count()
    missing = reports.units_missing_from_register(reg).count()
    assert reg.units.count() == missing + total


def test_both_forms_of_statistics_agree(spark):
    reg = read_register(spark, data("sf0.01"))
    a = reports.stock_statistics(reg)
    b = reports.stock_statistics_from_register_view(reg)
    assert sorted(a.collect()) == sorted(b.collect())


def test_statistics_scan_units_once(spark):
    reg = read_register(spark, data("sf0.01"))
    plan = reports.stock_statistics(reg)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("property_list") == 1


@pytest.mark.parametrize("name", sorted(JOBS))
def test_reports_stay_on_the_jvm(spark, name):
    plan = JOBS[name](spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("change, fault", [
    (lambda items: items.drop("title"), "missing column title"),
    (lambda items: items.withColumn("title", F.lit(1)), "column title is int"),
])
def test_scan_checks_every_file(spark, change, fault):
    folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/register"
    reg = read_register(spark, data("sf0.001"))
    for name in S.REGISTER_TABLES:
        reg.table(name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    counts = {r.table_name: r.rows for r in reports.scan_register(spark, folder).collect()}
    assert counts == {name: reg.table(name).count() for name in S.REGISTER_TABLES}
    change(reg.items).coalesce(1).write.mode("append").parquet(f"{folder}/{S.ITEMS}.parquet")
    with pytest.raises(SchemaMismatch, match=fault):
        reports.scan_register(spark, folder)


def test_statistics_are_sorted_by_title(spark):
    titles = [r.equp for r in reports.stock_statistics_job(spark, data("sf0.01")).collect()]
    assert titles == sorted(titles)
