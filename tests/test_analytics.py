"""Approximate analytics within their stated error, and the audit sample's laws."""

import math

import pytest

from tests.compare import assert_same, duckdb_over
from tests.conftest import data
from unitledger.plans import analytics as A
from unitledger.plans import reference_sql
from unitledger.session import new_work_dir


def nearest_rank(sorted_values, p):
    n = len(sorted_values)
    return sorted_values[max(1, min(n, math.ceil(p * n))) - 1]


def within_ranks(value, values, p, slack):
    s = sorted(values)
    return nearest_rank(s, max(p - slack, 0)) <= value <= nearest_rank(s, min(p + slack, 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_sql(spark, folder):
    base = data(folder)
    assert_same(A.late_arrival_report_job(spark, base), duckdb_over(base), reference_sql("late_arrival_report"))


def test_delay_quantiles_within_rank_error(spark):
    base = data("sf0.01")
    con = duckdb_over(base)
    delays = {}
    for day, d in con.execute("SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE), "
                              "(epoch_us(received_at) - epoch_us(requested_at)) / 1e6 FROM equipment_requests").fetchall():
        delays.setdefault(day, []).append(d)
    for r in A.approx_request_delay_quantiles_job(spark, base).collect():
        assert r.rows == len(delays[r.day])
        assert within_ranks(r.p50_s, delays[r.day], 0.5, 0.005)
        assert within_ranks(r.p99_s, delays[r.day], 0.99, 0.005)


def test_unit_age_quantiles_within_rank_error(spark):
    base = data("sf0.01")
    con = duckdb_over(base)
    ages = {}
    for title, age in con.execute(
            "SELECT i.title, date_diff('day', c.receipt_date, DATE '2026-01-01') FROM property_list p "
            "JOIN items_list i ON p.items_id = i.items_id JOIN consignment c ON c.consignment_id = p.consignment_id "
            "WHERE c.receipt_date IS NOT NULL").fetchall():
        ages.setdefault(title, []).append(age)
    out = A.approx_unit_age_quantiles_job(spark, base).collect()
    assert len(out) == len(ages)
    for r in out:
        assert r.units == len(ages[r.title])
        assert within_ranks(r.p50_days, ages[r.title], 0.5, 0.01)
        assert within_ranks(r.p90_days, ages[r.title], 0.9, 0.01)


def test_requesters_per_title_within_error(spark):
    base = data("sf0.01")
    con = duckdb_over(base)
    exact = dict(con.execute(
        "WITH clean AS (" + reference_sql("clean_requests") + ") "
        "SELECT i.title, count(DISTINCT c.employee_id) FROM (SELECT employee_id, unnest(property_ids) AS pid FROM clean "
        "WHERE employee_id IS NOT NULL) c JOIN property_list p ON p.property_id = c.pid "
        "JOIN items_list i ON p.items_id = i.items_id JOIN consignment n ON n.consignment_id = p.consignment_id "
        "WHERE i.title IS NOT NULL GROUP BY i.title").fetchall())
    got = {r.title: r.requesters_est for r in A.approx_requesters_per_title_job(spark, base).collect()}
    assert set(got) == set(exact)
    good = sum(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    assert good >= 0.95 * len(exact)
    assert all(got[t] == exact[t] for t in exact if exact[t] < 100)


def test_heavy_units_found_with_bounded_error(spark):
    # made-up request lists: unit 7 is named in a third of all lists, units 1..20000 once or twice
    rows = [(i, [7] if i % 3 == 0 else [i % 20000 + 100, i % 15000 + 100]) for i in range(60000)]
    clean = spark.createDataFrame(rows, "request_id long, property_ids array<long>").repartition(8)
    exact = {}
    n = 0
    for _, ids in rows:
        for x in ids:
            exact[x] = exact.get(x, 0) + 1
            n += 1
    got = {r.property_id: r.count_est for r in A.approx_heavy_units(clean, new_work_dir(spark, "test-heavy"), k=50).collect()}
    for pid, f in exact.items():
        if f >= 0.0005 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.0004 * n
        assert abs(est - exact[pid]) <= n / 51


def test_no_requests_have_no_heavy_units(spark):
    clean = spark.createDataFrame([], "request_id long, property_ids array<long>")
    assert A.approx_heavy_units(clean, new_work_dir(spark, "test-heavy")).count() == 0


def test_audit_sample_laws(spark):
    base = data("odd")
    s1 = A.audit_sample_by_title_job(spark, base)
    rows = s1.collect()
    assert len({(r.title, r.property_id) for r in rows}) == len(rows)
    con = duckdb_over(base)
    units = con.execute("SELECT title, count(*) FROM (SELECT DISTINCT p.property_id, i.title FROM property_list p "
                        "JOIN items_list i ON p.items_id = i.items_id JOIN consignment c "
                        "ON c.consignment_id = p.consignment_id) GROUP BY title").fetchall()
    titles = dict(con.execute("SELECT p.property_id, list(DISTINCT i.title) FROM property_list p JOIN items_list i "
                              "ON p.items_id = i.items_id JOIN consignment c ON c.consignment_id = p.consignment_id "
                              "GROUP BY p.property_id").fetchall())
    assert all(r.title in titles[r.property_id] for r in rows)
    per = {}
    for r in rows:
        per[r.title] = per.get(r.title, 0) + 1
    assert per == {t: min(5, d) for t, d in units}
    assert sorted(rows) == sorted(A.audit_sample_by_title_job(spark, base).collect())
