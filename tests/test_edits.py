import pytest

from tests.compare import assert_same, duckdb_over
from tests.conftest import data
from unitledger.plans import edits as E
from unitledger.plans import reference_sql

JOBS = {
    "apply_state_changes": E.apply_state_changes_job,
    "rejected_state_changes": E.rejected_state_changes_job,
    "state_transition_counts": E.state_transition_counts_job,
    "repair_turnaround": E.repair_turnaround_job,
    "overdue_repairs": E.overdue_repairs_job,
    "write_off_report": E.write_off_report_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_edits_job_matches_sql(spark, name, folder):
    base = data(folder)
    assert_same(JOBS[name](spark, base), duckdb_over(base), reference_sql(name))
