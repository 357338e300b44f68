import pytest
from tests.conftest import data
from unitledger.plans import requests as Q

JOBS = {
    "clean_requests": Q.clean_requests_job,
    "quarantined_requests": Q.quarantined_requests_job,
    "lookup_employee": Q.lookup_employee_job,
    "find_missing_units": Q.find_missing_units_job,
    "find_blocked_requests": Q.find_blocked_requests_job,
    "issue_equipment": Q.issue_equipment_job,
    "return_equipment": Q.return_equipment_job,
    "most_contended_units": Q.most_contended_units_job,
}


def test_cleaning_accounts_for_every_raw_row(spark):
    from unitledger import schemas as S
    from unitledger.sources.register import read_table

    raw = read_table(spark, data("odd"), S.REQUESTS)
    assert raw.count() == Q.clean_requests_job(spark, data("odd")).count() + Q.quarantined_requests_job(
        spark, data("odd")).count()


def test_single_calls_answer_or_raise(spark):
    from pyspark.sql import functions as F

    from unitledger.functions.labels import ASSIGNED, FREE
    from unitledger.sources.register import read_register

    reg = read_register(spark, data("sf0.001"))
    known = reg.units.join(reg.items, "items_id", "left_semi").join(reg.consignments, "consignment_id", "left_semi")
    unit = known.where(F.col("state") == FREE).agg(F.min("property_id")).first()[0]
    person, other = (r.employee_id for r in reg.employees.orderBy("employee_id").limit(2).collect())

    receipt, units = Q.answer_request(spark, reg, "issue", person, [unit])
    assert reg.employees.where(F.col("employee_id") == person).first().full_name in receipt
    assert {(r.employee_owner, r.state) for r in units.where(F.col("property_id") == unit).collect()} == {(person, ASSIGNED)}
    assert units.exceptAll(reg.units).where(F.col("property_id") != unit).count() == 0

    issued = reg.with_units(units)
    for op, who, ids in (("issue", other, [unit]), ("return", other, [unit]), ("issue", -1, [unit]), ("issue", person, [-5])):
        with pytest.raises(Q.RequestRejected) as refused:
            Q.answer_request(spark, issued, op, who, ids)
        assert refused.value.message
    assert "-5" in refused.value.message and refused.value.hint
    _, units = Q.answer_request(spark, issued, "return", person, [unit])
    assert {(r.employee_owner, r.state) for r in units.where(F.col("property_id") == unit).collect()} == {(None, FREE)}
