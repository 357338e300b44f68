from tests.compare import assert_same, duckdb_over
from tests.conftest import data
from unitledger import schemas as S
from unitledger.plans import reference_sql, snapshot, views
from unitledger.session import new_work_dir
from unitledger.sources.register import read_register


def test_snapshot_round_trip_keeps_rows_and_descriptions(spark):
    reg = read_register(spark, data("odd"))
    folder = new_work_dir(spark, "test-snapshot")
    counts = {r.table_name: r.rows_written for r in snapshot.write_register(spark, reg, folder).collect()}
    back = snapshot.read_snapshot(spark, folder)
    for name in S.REGISTER_TABLES:
        assert counts[name] == reg.table(name).count()
        assert back.table(name).exceptAll(reg.table(name)).count() == 0
        assert reg.table(name).exceptAll(back.table(name)).count() == 0
    assert back.units.schema["state"].metadata["comment"] == S.COLUMN_DESCRIPTIONS["state"]


def test_views_on_views_match_report(spark):
    base = data("sf0.01")
    assert_same(views.sql_over_views_job(spark, base), duckdb_over(base), reference_sql("sql_over_views"))
    out = views.run_sql(spark, base, "SELECT count(*) AS n FROM unit_register WHERE full_name = 'n/d'")
    assert out.first().n > 0
