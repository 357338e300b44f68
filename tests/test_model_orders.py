"""Orders by model against a plain queue served one order at a time."""

import datetime as dt
import random

from unitledger import schemas as S
from unitledger.plans.model_orders import issue_by_model
from unitledger.session import new_work_dir
from unitledger.sources.register import Register


def serve_plainly(units, notes, staff, orders):
    """Statuses and units of the orders, and who holds each unit afterwards."""
    ids = [u[0] for u in units]
    dates = {n[0]: n[2] for n in notes}
    queue = sorted((u for u in units if ids.count(u[0]) == 1 and u[1] is not None and u[5] not in (2, 3, 4)),
                   key=lambda u: (dates.get(u[2]) is None, dates.get(u[2]) or dt.date.min, u[0]))
    out, holder = {}, {}
    for request_id, items_id, employee_id, wanted in sorted(orders):
        mine = [u[0] for u in queue if u[1] == items_id and u[0] not in holder]
        if employee_id not in staff:
            out[request_id, items_id] = ("E1", None)
        elif len(mine) < wanted:
            out[request_id, items_id] = ("E3", None)
        else:
            out[request_id, items_id] = ("OK", mine[:wanted])
            holder.update(dict.fromkeys(mine[:wanted], employee_id))
    return out, holder


def test_orders_are_served_in_turn(spark):
    rng = random.Random(9)
    notes = [(n, "", dt.date(2020, 1, rng.randrange(1, 28)) if n % 5 else None) for n in range(12)]
    units = [(i * 7, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(14), None]), i, None, rng.choice([1, 1, 1, 2, 3, 4, 0, None])) for i in range(400)]
    units += units[:9]  # made-up repeated rows
    orders = [(r, m, rng.choice([1, 2, 3, 99, None]), rng.choice([1, 1, 2, 3, 9, 25])) for r in range(90) for m in {rng.randrange(1, 5), 1}]
    reg = Register(
        spark.createDataFrame([], S.SCHEMAS[S.ITEMS]),
        spark.createDataFrame([(e, "", None, "") for e in (1, 2, 3)], S.SCHEMAS[S.EMPLOYEES]),
        spark.createDataFrame(notes, S.SCHEMAS[S.CONSIGNMENTS]), spark.createDataFrame(units, S.SCHEMAS[S.UNITS]),
    )
    frame = spark.createDataFrame(orders, "request_id long, items_id long, employee_id long, wanted long").repartition(5)
    issue = issue_by_model(spark, reg, frame, new_work_dir(spark, "test"))
    expected, holder = serve_plainly(units, notes, {1, 2, 3}, orders)
    assert {(r.request_id, r.items_id): (r.status, r.property_ids) for r in issue.orders.collect()} == expected
    assert {s for s, _ in expected.values()} == {"OK", "E1", "E3"}
    after = sorted(tuple(r) for r in issue.units.collect() if r.property_id in holder)
    assert after == sorted((*u[:4], holder[u[0]], 2) for u in units if u[0] in holder)
    assert issue.units.count() == len(units)
