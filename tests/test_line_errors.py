import pytest

from tests.compare import assert_same, duckdb_over
from tests.conftest import data
from unitledger.plans import reference_sql
from unitledger.plans.line_errors import load_line_errors_job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_errors_match_sql(spark, folder):
    base = data(folder)
    assert_same(load_line_errors_job(spark, base), duckdb_over(base), reference_sql("load_line_errors"))
