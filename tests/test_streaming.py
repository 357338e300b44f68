"""Stream jobs: final results against SQL or the sequential model, and independence from batching."""

import datetime as dt
import tempfile
from collections import Counter

import duckdb
import pytest

from tests.compare import assert_same, duckdb_over
from tests.conftest import data
from tests.replay_model import receipt_text, replay_model
from tests.test_replay import load_model_inputs
from unitledger import schemas as S
from unitledger.plans import reference_sql
from unitledger.streaming import edits_stream, requests_stream


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_volume_matches_sql(spark, folder):
    base = data(folder)
    assert_same(requests_stream.request_volume_hourly_job(spark, base), duckdb_over(base),
                reference_sql("request_volume_hourly"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_edit_counts_match_sql(spark, folder):
    base = data(folder)
    assert_same(edits_stream.state_change_daily_counts_job(spark, base), duckdb_over(base),
                reference_sql("state_change_daily_counts"))


def split_feed(folder: str, table: str, parts: int, order: str) -> str:
    """Copy ``table`` from ``folder`` into a new folder as ``parts`` files cut along ``order``."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS _part "
                f"FROM read_parquet('{folder}/{table}.parquet')")
    for i in range(1, parts + 1):
        con.execute(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {i}) TO '{out}/{table}-{i:03d}.parquet'")
    return out


def live_model(base):
    units, employees, items, notes, _ = load_model_inputs(base)
    con = duckdb.connect()
    raw = con.execute(
        f"SELECT request_id, op, employee_id, property_ids, epoch_us(received_at) AS r FROM read_parquet('{base}/equipment_requests.parquet') "
        "ORDER BY r, request_id, op, employee_id, epoch_us(requested_at), to_json(property_ids)").fetchall()
    seen, requests = set(), []
    for rid, op, emp, ids, _ in raw:
        if rid in seen:
            continue
        seen.add(rid)
        norm = op.strip().lower() if op is not None else None
        if norm in ("issue", "return"):
            requests.append(dict(request_id=rid, op=norm, employee_id=emp, property_ids=ids))
    outcomes, rows, _ = replay_model(units, employees, items, notes, requests)
    expected = {}
    for req in requests:
        o = outcomes[req["request_id"]]
        expected[req["request_id"]] = (o[0], tuple(o[1]) if o[0] == "OK" and o[1] else None,
                                       receipt_text(req["op"], o[2], o[1]) if o[0] == "OK" else None)
    return expected, Counter(tuple(r[c] for c in S.UNIT_COLUMNS) for r in rows)
