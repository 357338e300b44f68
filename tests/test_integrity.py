import pytest

from tests.compare import assert_same, duckdb_over
from tests.conftest import data
from unitledger import schemas as S
from unitledger.functions.text import normalize_text_value
from unitledger.plans import integrity, reference_sql
from unitledger.sources.register import Register

JOBS = {
    "check_not_null": integrity.check_not_null_job,
    "check_primary_keys": integrity.check_primary_keys_job,
    "check_unique_title": integrity.check_unique_title_job,
    "check_unique_employee": integrity.check_unique_employee_job,
    "check_foreign_keys": integrity.check_foreign_keys_job,
    "register_integrity_report": integrity.register_integrity_report_job,
    "duplicate_employee_candidates": integrity.duplicate_employee_candidates_job,
    "duplicate_title_candidates": integrity.duplicate_title_candidates_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_integrity_matches_sql(spark, name, folder):
    base = data(folder)
    assert_same(JOBS[name](spark, base), duckdb_over(base), reference_sql(name))


def small_register(spark, items, employees, notes, units):
    def frame(rows, name):
        return spark.createDataFrame(rows, S.SCHEMAS[name])

    return Register(frame(items, S.ITEMS), frame(employees, S.EMPLOYEES), frame(notes, S.CONSIGNMENTS),
                    frame(units, S.UNITS))


def test_clean_register_has_no_violations(spark):
    import datetime as dt

    reg = small_register(
        spark,
        [(1, "item-1"), (2, "item-2")],
        [(1, "employee-1", None, "dept"), (2, "employee-1", None, "dept")],
        [(1, "CN-1", dt.date(2022, 5, 26))],
        [(1, 1, 1, 1, None, 1), (2, 2, 1, 2, 1, 2)],
    )
    assert integrity.register_integrity_report(reg).count() == 0


def test_each_injected_fault_is_found(spark):
    import datetime as dt

    d = dt.date(2022, 5, 26)
    reg = small_register(
        spark,
        [(1, "item-1"), (2, "item-1"), (3, None)],
        [(1, "employee-1", d, "dept"), (2, "employee-1", d, "dept"), (3, "employee-3", None, None)],
        [(1, "CN-1", d), (1, "CN-1", d)],
        [(1, 1, 1, 1, None, 1), (1, 1, 1, 1, None, 1), (2, 99, 98, 2, 97, None)],
    )
    rules = {(r.table_name, r.rule, r.key): r.row_count for r in integrity.register_integrity_report(reg).collect()}
    assert rules[("items_list", "unique_title", "item-1")] == 2
    assert rules[("items_list", "not_null", "title")] == 1
    assert rules[("employees_list", "unique_employee", "employee-1\t2022-05-26\tdept")] == 2
    assert rules[("employees_list", "not_null", "department")] == 1
    assert rules[("consignment", "primary_key", "1")] == 2
    assert rules[("property_list", "primary_key", "1")] == 2
    assert rules[("property_list", "not_null", "state")] == 1
    for fk in ("items_id", "consignment_id", "employee_owner"):
        assert rules[("property_list", "foreign_key", fk)] == 1
    keys = {r.key_value: (r.rows, r.distinct_rows) for r in integrity.check_primary_keys(reg).collect()}
    assert keys[1] == (2, 1)


def test_null_birth_dates_never_conflict(spark):
    reg = small_register(spark, [], [(1, "a", None, "d"), (2, "a", None, "d")], [], [])
    assert integrity.check_unique_employee(reg).count() == 0
    groups = integrity.duplicate_employee_candidates(reg).collect()
    assert [g.employee_ids for g in groups] == [[1, 2]]


def test_normalisation_ignores_case_space_and_composition():
    # The first name has и and a combining breve, the second the composed letter.
    assert normalize_text_value("  Ча\u0438\u0306ка  ИВАН ") == normalize_text_value("ча\u0439ка иван")
    assert normalize_text_value("Й  Б") == normalize_text_value("Й б")
    assert normalize_text_value(" A  b\tC ") == "a b c"


def test_only_sound_registers_load(spark, tmp_path):
    with pytest.raises(integrity.BrokenRegister, match="property_list: foreign_key"):
        integrity.read_sound_register(spark, data("odd"))
    # a made-up register that keeps its rules
    rows = {"items_list": [(1, "a")], "employees_list": [(1, "b", None, "c")], "consignment": [],
            "property_list": []}
    for name, values in rows.items():
        spark.createDataFrame(values, S.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert integrity.read_sound_register(spark, str(tmp_path)).items.count() == 1
