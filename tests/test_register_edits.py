"""Edits of the register against a plain sequential model."""

import datetime as dt
import json
import re

import pytest

from tests.compare import rows_of
from tests.conftest import data
from unitledger import schemas as S
from unitledger.plans import register_edits as E
from unitledger.session import new_work_dir
from unitledger.sources.register import read_table

KEYS = {S.ITEMS: "items_id", S.EMPLOYEES: "employee_id", S.CONSIGNMENTS: "consignment_id"}
COLUMNS = {S.ITEMS: ["title"], S.EMPLOYEES: ["full_name", "birth_date", "department"],
           S.CONSIGNMENTS: ["number_consignment", "receipt_date"]}
SHOWN = ["title", "full_name", "birth_date", "department", "number_consignment", "receipt_date"]


def read_body(text, columns):
    try:
        body = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(body, dict) or set(body) - set(columns):
        return None
    for c, v in body.items():
        if v is not None and not isinstance(v, str):
            return None
        if v is not None and c.endswith("_date"):
            try:
                body[c] = dt.date.fromisoformat(v.strip()) if re.fullmatch(r"\d{4}-\d\d-\d\d", v.strip()) else None
            except ValueError:
                return None
            if body[c] is None:
                return None
    return body


def model(edits, tables):
    """tables: {name: {id: dict}}, changed in place. Returns {edit_id: (table, status, row_id, *shown)}."""
    given = {t: set(rows) for t, rows in tables.items()}
    top = {t: max(rows, default=0) for t, rows in tables.items()}
    out = {}
    for e in sorted({e.edit_id: e for e in edits}.values(), key=lambda e: e.edit_id):
        t, status, row_id, row = e.table_name, "ok", None, {}
        body = read_body(e.body, COLUMNS[t]) if t in COLUMNS else None
        if body is None:
            status = "bad_edit"
        else:
            row_id = e[KEYS[t]]
            if row_id is not None and row_id not in given[t]:
                status = "no_row"
            else:
                start = dict(title=None, full_name=None, birth_date=None, department="Иное", number_consignment="",
                             receipt_date=e.edited_at.date()) if row_id is None else tables[t][row_id]
                row = {c: body.get(c, start[c]) for c in COLUMNS[t]}
                if any(v is None for c, v in row.items() if c != "birth_date"):
                    status = "not_null"
                elif t != S.CONSIGNMENTS and None not in row.values() and any(
                        r == row for i, r in tables[t].items() if i != row_id):
                    status = "not_unique"
        if status == "ok":
            if row_id is None:
                row_id = top[t] = top[t] + 1
            tables[t][row_id] = row
        else:
            row_id, row = None, {}
        out[e.edit_id] = (t, status, row_id, *[row.get(c) for c in SHOWN])
    return out


def check(spark, edits, tables):
    result = E.apply_register_edits(spark, edits, tables, new_work_dir(spark, "test-edits"))
    state = {t: {r[KEYS[t]]: {c: r[c] for c in COLUMNS[t]} for r in df.collect()} for t, df in tables.items()}
    expected = model(edits.collect(), state)
    rows = result.outcomes.collect()
    assert result.outcomes.columns == ["edit_id", "table_name", "status", "row_id", *SHOWN]
    assert len(rows) == len(expected)
    assert {r.edit_id: tuple(r)[1:] for r in rows} == expected
    for t, path in result.table_paths.items():
        back = spark.read.parquet(path)
        assert back.columns == [KEYS[t], *COLUMNS[t]]
        assert rows_of(back) == {(i, *r.values()): 1 for i, r in state[t].items()}
    return expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edits_match_the_sequential_model(spark, folder):
    base = data(folder)
    check(spark, read_table(spark, base, S.REGISTER_EDITS), {t: read_table(spark, base, t) for t in KEYS})


def test_titles_and_people_are_freed_and_taken_in_order(spark):
    # made-up rows and edits for the test
    at, born = dt.datetime(2024, 5, 1, 23, 30), dt.date(1980, 1, 2)
    tables = {
        S.ITEMS: spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], S.SCHEMAS[S.ITEMS]),
        S.EMPLOYEES: spark.createDataFrame(
            [(1, "Ким", born, "IT"), (2, "Ким", None, "IT"), (3, "Ли", born, None)], S.SCHEMAS[S.EMPLOYEES]),
        S.CONSIGNMENTS: spark.createDataFrame([(5, "n", born)], S.SCHEMAS[S.CONSIGNMENTS]),
    }
    bodies = [
        (S.ITEMS, None, '{"title": "a"}'), (S.ITEMS, 1, '{"title": "c"}'), (S.ITEMS, None, '{"title": "a"}'),
        (S.ITEMS, 1, '{"title": "a"}'), (S.ITEMS, 1, "{}"), (S.ITEMS, 2, "{}"), (S.ITEMS, 3, '{"title": "d"}'),
        (S.ITEMS, 2, "{}"), (S.ITEMS, 4, "{}"), (S.ITEMS, 6, '{"title": "x"}'), (S.ITEMS, None, '{"title": 5}'),
        (S.ITEMS, None, '["title"]'), (S.ITEMS, None, None), (S.ITEMS, None, '{"items_id": "9"}'), (S.ITEMS, None, "{"),
        (S.EMPLOYEES, 2, '{"birth_date": " 1980-01-02 "}'), (S.EMPLOYEES, 1, '{"department": "HR"}'),
        (S.EMPLOYEES, 2, '{"birth_date": "1980-01-02"}'), (S.EMPLOYEES, 3, '{"full_name": "Ким"}'),
        (S.EMPLOYEES, 3, '{"full_name": "Ким", "department": "HR"}'), (S.EMPLOYEES, None, '{"full_name": "Ким"}'),
        (S.EMPLOYEES, None, '{"full_name": "Ким"}'), (S.EMPLOYEES, None, '{"birth_date": "1980-02-30"}'),
        (S.CONSIGNMENTS, None, "{}"), (S.CONSIGNMENTS, 5, '{"receipt_date": null}'),
        (S.CONSIGNMENTS, 5, '{"number_consignment": "m"}'), (S.CONSIGNMENTS, 5, "{}"), (S.UNITS, None, "{}"),
    ]
    rows = [(i, at, t, *[n if t == u else None for u in KEYS], b) for i, (t, n, b) in enumerate(bodies, 1)]
    edits = spark.createDataFrame(rows + rows[:3], S.SCHEMAS[S.REGISTER_EDITS]).repartition(5)
    expected = check(spark, edits, tables)
    assert [expected[i][1] for i in range(1, 9)] == [
        "not_unique", "ok", "ok", "not_unique", "ok", "not_unique", "ok", "ok"]


def test_no_edits_change_nothing(spark):
    base = data("sf0.01")
    check(spark, read_table(spark, base, S.REGISTER_EDITS).where("false"), {t: read_table(spark, base, t) for t in KEYS})
