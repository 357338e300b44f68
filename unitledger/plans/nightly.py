"""The nightly run: load what arrived, apply edits and requests in time order, publish the new register."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.labels import OK
from unitledger.operators.integrity import union_all
from unitledger.plans import edits, loading
from unitledger.plans.reports import stock_statistics
from unitledger.plans.snapshot import read_snapshot, write_register
from unitledger.session import new_work_dir, written
from unitledger.sources.register import Register, read_register, read_table

ARRIVALS = (S.ITEM_ARRIVALS, S.EMPLOYEE_ARRIVALS, S.CONSIGNMENT_ARRIVALS, S.UNIT_ARRIVALS)


@dataclass(frozen=True)
class NightlyRun:
    """The published register, and what was accepted and rejected on the way."""

    register: Register
    verdicts: DataFrame  # table_name, arrival_batch, rows, accepted, first_rule
    rejected: DataFrame  # kind (change or request), id, reason


def nightly_register_run(spark: SparkSession, reg: Register, arrivals: dict[str, DataFrame], changes: DataFrame,
                         requests: DataFrame, folder: str) -> NightlyRun:
    """Publish the next register below ``folder`` (a new folder); its manifest is written last.

    New models, people and notes are loaded first, then units that may refer to them. Edits and
    requests are judged against the grown tables. Rejected batches, edits and requests change nothing.
    """
    def grown(name: str, load: loading.Load) -> DataFrame:
        loads[name] = load
        return spark.read.schema(S.SCHEMAS[name]).parquet(load.table_path)

    loads: dict[str, loading.Load] = {}
    grown_reg = Register(
        grown(S.ITEMS, loading.append_items(spark, reg.items, arrivals[S.ITEM_ARRIVALS], f"{folder}/load/items")),
        grown(S.EMPLOYEES, loading.append_employees(
            spark, reg.employees, arrivals[S.EMPLOYEE_ARRIVALS], f"{folder}/load/employees")),
        grown(S.CONSIGNMENTS, loading.append_consignments(
            spark, reg.consignments, arrivals[S.CONSIGNMENT_ARRIVALS], f"{folder}/load/notes")),
        reg.units,
    )
    grown_reg = grown_reg.with_units(
        grown(S.UNITS, loading.append_units(spark, grown_reg, arrivals[S.UNIT_ARRIVALS], f"{folder}/load/units")))
    verdicts = union_all([
        load.verdicts.select(F.lit(t).alias("table_name"), "arrival_batch", "rows", "accepted", "first_rule")
        for t, load in loads.items()
    ])

    replayed = edits.replay_in_time(spark, grown_reg, requests, changes, f"{folder}/replay")
    rejected = edits.rejected_state_changes(changes, grown_reg).select(
        F.lit("change").alias("kind"), F.col("change_id").alias("id"), "reason"
    ).unionByName(replayed.outcomes.where(F.col("status") != OK).select(
        F.lit("request").alias("kind"), F.col("request_id").alias("id"), F.col("status").alias("reason")))
    verdicts, rejected = written(verdicts, f"{folder}/verdicts"), written(rejected, f"{folder}/rejected")
    write_register(spark, grown_reg.with_units(replayed.units), folder)
    return NightlyRun(read_snapshot(spark, folder), verdicts, rejected)


def nightly_register_run_job(spark: SparkSession, base: str) -> DataFrame:
    """Stock statistics of the register that the nightly run publishes."""
    run = nightly_register_run(
        spark, read_register(spark, base), {name: read_table(spark, base, name) for name in ARRIVALS},
        read_table(spark, base, S.STATE_CHANGES), read_table(spark, base, S.REQUESTS),
        new_work_dir(spark, "nightly_register_run"),
    )
    return stock_statistics(run.register)
