"""Unit history and what is derived from it, against one pass over all events in time order."""

from collections import Counter, defaultdict

import duckdb
import pytest

from tests.conftest import data
from tests.test_replay import time_ordered_events
from tests.replay_model import replay_model
from unitledger import schemas as S
from unitledger.plans import history as H
from unitledger.plans.reports import matched_units
from unitledger.sources.register import read_table


def plain_history(base):
    """Versions of each unit row [holder, state, from, to], from the register after every moment with an event."""
    units, employees, items, notes, events = time_ordered_events(base)
    versions = [[[u["employee_owner"], u["state"], None, None]] for u in units]
    place = defaultdict(list)
    for i, u in enumerate(units):
        place[u["property_id"]].append(i)
    rows, at = units, 0
    while at < len(events):
        to = at
        while to < len(events) and events[to]["key"][0] == events[at]["key"][0]:
            to += 1
        moment = events[at:to]
        named = {p for e in moment for p in (e.get("property_ids") or [e.get("property_id")]) if p in place}
        chosen = [i for p in sorted(named) for i in place[p]]
        _, after, _ = replay_model([rows[i] for i in chosen], employees, items, notes, [
            e for e in moment if "change_id" in e or all(p in place for p in e["property_ids"] or [])])
        for i, r in zip(chosen, after):
            rows[i] = r
            last = versions[i][-1]
            if (r["employee_owner"], r["state"]) != (last[0], last[1]):
                last[3] = moment[0]["key"][0]
                versions[i].append([r["employee_owner"], r["state"], last[3], None])
        at = to
    return units, versions


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    base = data(request.param)
    reg, versions, _ = H._history(spark, base, "test-history")
    return base, reg, versions, *plain_history(base)


def micros(t):
    return None if t is None else round(t.timestamp() * 1_000_000)


def test_versions(case):
    _, reg, versions, units, expected = case
    rows = H.unit_history(reg.units, versions).selectExpr(*S.UNIT_COLUMNS, "unix_micros(valid_from)", "unix_micros(valid_to)").collect()
    assert Counter(map(tuple, rows)) == Counter(
        (*[u[c] for c in S.UNIT_COLUMNS[:4]], *v) for u, all_ in zip(units, expected) for v in all_)


def test_fault_report_holders(case, spark):
    base, reg, versions, units, expected = case
    of = defaultdict(list)
    for u, all_ in zip(units, expected):
        of[u["property_id"]].append(all_)
    con = duckdb.connect()
    reports = con.execute(f"SELECT DISTINCT report_id, property_id, epoch_us(reported_at) FROM '{base}/fault_reports.parquet'").fetchall()
    names = dict(con.execute(f"SELECT employee_id, full_name FROM '{base}/employees_list.parquet'").fetchall())
    plain = {}
    for report, unit, t in reports:
        at = [v for all_ in of[unit] for v in all_ if (v[2] is None or v[2] <= t) and (v[3] is None or v[3] > t)]
        holder, state = (min((v[i] for v in at if v[i] is not None), default=None) for i in (0, 1))
        plain[report] = (unit, holder, names.get(holder), state)
    found = H.fault_report_holders(read_table(spark, base, S.FAULT_REPORTS), reg, versions).collect()
    assert {r.report_id: (r.property_id, r.employee_id, r.full_name, r.state) for r in found} == plain
    assert len(found) == len(plain)


def test_peak_use(case):
    _, reg, versions, units, expected = case
    titles = {(r.property_id, r.items_id, r.consignment_id): r.title for r in matched_units(reg, "property_id").collect()}
    by_title = defaultdict(list)
    for u, all_ in zip(units, expected):
        key = u["property_id"], u["items_id"], u["consignment_id"]
        if key in titles:
            by_title[titles[key]].append(all_)
    plain = {}
    for title, rows in by_title.items():
        steps = Counter()
        for all_ in rows:
            for a, b in zip(all_, all_[1:]):
                steps[b[2]] += (b[1] == 2) - (a[1] == 2)
        level = peak = sum(all_[0][1] == 2 for all_ in rows)
        when = None
        for t in sorted(steps):
            level += steps[t]
            if level > peak:
                peak, when = level, t
        plain[title] = (len(rows), peak, when, level)
    got = {r.title: (r.units, r.peak_units, micros(r.peak_at), r.last_units) for r in H.peak_use_by_title(reg, versions).collect()}
    assert got == plain


def test_unit_history_joins_the_units_once(spark):
    units = spark.createDataFrame([(1, 1, 1, 1, None, 1), (2, 1, 1, 2, None, 1)], S.SCHEMAS[S.UNITS])
    versions = spark.createDataFrame(
        [(1, None, 1, 10, 7, 2, 1, 20, True), (1, None, 1, 20, None, 1, 2, None, False)],
        "property_id long, init_owner long, init_state long, t long, owner long, state long, prev_state long, next_t long, is_first boolean")
    found = H.unit_history(units, versions)
    assert sorted((r.property_id, r.employee_owner or 0, r.state) for r in found.collect()) == [(1, 0, 1), (1, 0, 1), (1, 7, 2), (2, 0, 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
