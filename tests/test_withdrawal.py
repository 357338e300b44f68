"""Effects of a withdrawn request against two full replays, one request at a time."""

from tests.conftest import data
from tests.replay_model import replay_model
from tests.test_replay import load_model_inputs
from unitledger.plans.withdrawal import request_group, request_withdrawal_effects_job


def smallest(rows, column):
    return min((r[column] for r in rows if r[column] is not None), default=None)


def plain_effects(base):
    units, employees, items, notes, requests = load_model_inputs(base)
    old, rows, _ = replay_model(units, employees, items, notes, requests)
    issues = [r for r in requests if r["op"] == "issue" and old[r["request_id"]][0] == "OK"]
    gone = min(issues, key=lambda r: (-len(set(r["property_ids"] or []) - {None}), r["request_id"]))["request_id"]
    new, after, _ = replay_model(units, employees, items, notes, [r for r in requests if r["request_id"] != gone])
    out = {("request", i, old[i][0], new[i][0], None, None, None, None) for i in new if old[i][:2] != new[i][:2]}
    for unit in {a["property_id"] for a, b in zip(rows, after) if a != b}:
        a, b = ([r for r in x if r["property_id"] == unit] for x in (rows, after))
        out.add(("unit", unit, None, None, smallest(a, "employee_owner"), smallest(b, "employee_owner"), smallest(a, "state"), smallest(b, "state")))
    return out


def test_effects_match_two_full_replays(spark):
    base = data("odd")
    found = request_withdrawal_effects_job(spark, base).select(
        "kind", "id", "old_status", "new_status", "old_owner", "new_owner", "old_state", "new_state")
    expected = plain_effects(base)
    assert {tuple(r) for r in found.collect()} == expected and {e[0] for e in expected} == {"unit", "request"}


def test_group_of_a_request_is_taken_from_the_replay(spark):
    clean = spark.createDataFrame([(1, [1, 2]), (2, [2, 3]), (3, [4]), (4, None)], "request_id long, property_ids array<long>")
    groups = spark.createDataFrame([(1, 2), (2, 2), (3, 2), (4, 4)], "property_id long, component long")
    found = {i: sorted(r.request_id for r in request_group(clean, groups, i).collect()) for i in (1, 3, 4)}
    assert found == {1: [1, 2], 3: [3], 4: [4]}
