"""SQL access for analysts: the four tables and the two reports as named views.

The statistics view is itself SQL over the register view (a view on a view),
so analysts can define their own views the same way and query them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger import schemas as S
from unitledger.plans.reports import unit_register
from unitledger.sources.register import Register, read_register

# The statistics report written as SQL over the register view.
STATISTICS_VIEW_SQL = """
SELECT title AS equp, count(*) AS total_cnt,
       count_if(state <=> 'Незакреплено за сотрудником(свободно)') AS free_cnt,
       count_if(NOT state <=> 'Незакреплено за сотрудником(свободно)') AS busy_cnt
FROM unit_register
GROUP BY title
"""


def register_views(spark: SparkSession, reg: Register) -> list[str]:
    """Create temporary views: the four tables, ``unit_register`` and ``stock_statistics``."""
    for name in S.REGISTER_TABLES:
        reg.table(name).createOrReplaceTempView(name)
    unit_register(reg).createOrReplaceTempView("unit_register")
    spark.sql(STATISTICS_VIEW_SQL).createOrReplaceTempView("stock_statistics")
    return [*S.REGISTER_TABLES, "unit_register", "stock_statistics"]


def run_sql(spark: SparkSession, base: str, query: str) -> DataFrame:
    """Run an analyst's SQL over the register in ``base`` with every view registered."""
    register_views(spark, read_register(spark, base))
    return spark.sql(query)


def sql_over_views_job(spark: SparkSession, base: str) -> DataFrame:
    """The statistics view queried by name: SQL over a view that is SQL over another view."""
    return run_sql(spark, base, "SELECT equp, total_cnt, free_cnt, busy_cnt FROM stock_statistics")
