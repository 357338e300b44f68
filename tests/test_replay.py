"""The distributed replay against a plain sequential model, on real tables and on small built cases."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from tests.conftest import data
from tests.replay_model import receipt_text, replay_model
from unitledger import schemas as S
from unitledger.operators import requests as R
from unitledger.plans import reference_sql
from unitledger.session import new_work_dir, written_once
from unitledger.sources.register import Register, read_register


def load_model_inputs(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in S.REGISTER_TABLES + (S.REQUESTS,):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cols = S.UNIT_COLUMNS
    units = [dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM property_list").fetchall()]
    employees = dict(con.execute("SELECT employee_id, full_name FROM employees_list").fetchall())
    items = dict(con.execute("SELECT items_id, title FROM items_list").fetchall())
    notes = {r[0] for r in con.execute("SELECT consignment_id FROM consignment").fetchall()}
    clean = con.execute(reference_sql("clean_requests") + " ORDER BY request_id").fetchall()
    requests = [dict(request_id=r[0], op=r[1], employee_id=r[2], property_ids=r[3]) for r in clean]
    return units, employees, items, notes, requests


def model_outcomes(outcomes, requests):
    out = {}
    for req in requests:
        o = outcomes[req["request_id"]]
        if o[0] == "OK":
            out[req["request_id"]] = ("OK", tuple(o[1]) if o[1] else None, receipt_text(req["op"], o[2], o[1]))
        else:
            out[req["request_id"]] = (o[0], None, None)
    return out


def unit_rows(df):
    return Counter(tuple(r) for r in df.select(*S.UNIT_COLUMNS).collect())


def tiny_register(spark, units, employees=((1, "employee-1"), (2, "employee-2"), (3, "employee-3"))):
    d = dt.date(2022, 5, 26)
    items = [(i, f"item-{i}") for i in range(1, 10)]
    return Register(
        spark.createDataFrame(items, S.SCHEMAS[S.ITEMS]),
        spark.createDataFrame([(e, n, None, "dept") for e, n in employees], S.SCHEMAS[S.EMPLOYEES]),
        spark.createDataFrame([(1, "CN-1", d), (2, "CN-2", d)], S.SCHEMAS[S.CONSIGNMENTS]),
        spark.createDataFrame(units, S.SCHEMAS[S.UNITS]),
    )


def free_units(n):
    return [(i, (i - 1) % 9 + 1, 1, i, None, 1) for i in range(1, n + 1)]


def requests_frame(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(rid, op, emp, ids, ts, ts) for rid, op, emp, ids in rows],
        "request_id long, op string, employee_id long, property_ids array<long>, requested_at timestamp, "
        "received_at timestamp",
    )


def time_ordered_events(base):
    """The register of ``base`` as plain rows, and its requests and valid edits in time order."""
    units, employees, items, notes, _ = load_model_inputs(base)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in S.REGISTER_TABLES + (S.REQUESTS, S.STATE_CHANGES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    clean = con.execute(
        "SELECT request_id, op, employee_id, property_ids, epoch_us(requested_at) FROM ("
        + reference_sql("clean_requests") + ")").fetchall()
    valid_sql = reference_sql("apply_state_changes").split(", win AS")[0].split("\n", 1)[1]
    edits = con.execute(valid_sql + " SELECT change_id, property_id, new_state, new_owner, epoch_us(changed_at) FROM valid").fetchall()
    events = [dict(request_id=r[0], op=r[1], employee_id=r[2], property_ids=r[3], key=(r[4], 1, r[0])) for r in clean]
    events += [dict(change_id=c[0], property_id=c[1], new_state=c[2], new_owner=c[3], key=(c[4], 0, c[0])) for c in edits]
    events.sort(key=lambda e: e["key"])
    return units, employees, items, notes, events


def time_ordered_model(base):
    """Unit rows after all events, applied one at a time."""
    return replay_model(*time_ordered_events(base))[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_register_matches_time_ordered_model(spark, folder):
    from unitledger.plans import edits as E
    from unitledger.sources.register import read_table

    base = data(folder)
    reg = read_register(spark, base)
    got = E.current_register(spark, reg, read_table(spark, base, S.REQUESTS), read_table(spark, base, S.STATE_CHANGES),
                             new_work_dir(spark, "test-current"))
    assert unit_rows(got) == Counter(tuple(r[c] for c in S.UNIT_COLUMNS) for r in time_ordered_model(base))


def test_half_written_tables_are_not_taken_as_complete(spark, tmp_path):
    """A stopped run leaves a table without its record; the next run writes and reads a new one."""
    folder = f"{tmp_path}/table"
    spark.range(3).write.parquet(f"{folder}/stopped")
    assert written_once(spark.range(10), folder).count() == 10
    assert written_once(spark.range(99), folder).count() == 10


def test_missing_units_of_a_written_log(spark, tmp_path):
    """Only the unknown ids are kept apart, and each request gets its own in listed order."""
    reqs = requests_frame(spark, [(1, "issue", 1, [7, 1, 8, 7]), (2, "issue", 1, [1, None]), (3, "return", 1, [1, 2]), (4, "issue", 1, None)])
    units = tiny_register(spark, free_units(3)).units
    found = R.written_missing_units(reqs, units, f"{tmp_path}/checks")
    assert {r.request_id: r.missing_ids for r in found.collect()} == {1: [7, 8, 7], 2: [None]}
    assert sorted(found.collect()) == sorted(R.missing_units(reqs, units).collect())
