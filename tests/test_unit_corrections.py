"""Corrections of single columns, valid and not, and batches whose lines bring their own state and number."""

import datetime as dt

from unitledger import schemas as S
from unitledger.plans.unit_corrections import correct_units
from unitledger.session import new_work_dir
from unitledger.sources.register import Register


def small_register(spark, units):
    return Register(
        spark.createDataFrame([(1, "a"), (2, "b")], S.SCHEMAS[S.ITEMS]),
        spark.createDataFrame([(5, "e", None, "d")], S.SCHEMAS[S.EMPLOYEES]),
        spark.createDataFrame([(8, "n", dt.date(2020, 1, 1)), (9, "m", None)], S.SCHEMAS[S.CONSIGNMENTS]),
        spark.createDataFrame(units, S.SCHEMAS[S.UNITS]),
    )


def test_corrections(spark):
    reg = small_register(spark, [(10, 1, 8, 100, 5, 2), (10, 1, 8, 101, None, 1), (11, None, 8, 102, None, 1)])
    rows = [
        (1, 10, ["items_id"], 2, None, None, None, None), (2, 10, ["items_id"], 3, None, None, None, None),
        (3, 10, ["employee_owner"], None, None, None, None, None), (4, 10, ["employee_owner", "state"], None, None, None, 6, 2),
        (5, 11, ["inventory_number", "consignment_id"], None, 9, 7, None, None), (6, 11, ["state"], None, None, None, None, None),
        (7, 12, ["state"], None, None, None, None, 1), (8, 11, ["inventory_number"], None, None, 103, None, None),
    ]
    schema = "correction_id long, property_id long, sets array<string>, items_id long, consignment_id long, inventory_number long, employee_owner long, state long"
    done = correct_units(spark.createDataFrame(rows, schema).repartition(3), reg, new_work_dir(spark, "test"))
    assert sorted(map(tuple, done.units.fillna(-1).collect())) == [(10, 2, 8, 100, -1, 2), (10, 2, 8, 101, -1, 1), (11, -1, 9, 103, -1, 1)]
    assert {r.correction_id: r.reason for r in done.verdicts.collect() if not r.effective} == {
        2: "unknown_reference", 4: "unknown_reference", 6: "null_value", 7: "no_unit"}
