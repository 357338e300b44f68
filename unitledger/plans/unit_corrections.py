"""Corrections of existing units, in any column but their id.

A correction names a unit and the columns it sets, and applies to all rows with that id. It has no effect if
it breaks a rule: no such unit, NULL in a column other than the holder, or a model, delivery note or holder that does
not exist. None of this depends on other corrections, so the last valid one decides each column: a partial
maximum per unit, however many corrections a unit gets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.operators.joins import left_join_spreading_nulls
from unitledger.session import written
from unitledger.sources.register import Register

CORRECTABLE = tuple(S.UNIT_COLUMNS[1:])


@dataclass(frozen=True)
class Correction:
    """The corrected unit table and what became of each correction, both written."""

    units: DataFrame
    verdicts: DataFrame  # correction_id, property_id, effective, reason


def judged(corrections: DataFrame, reg: Register) -> DataFrame:
    """Corrections with the ``reason`` why they have no effect: no_unit, null_value, unknown_reference or NULL."""
    known = reg.units.select("property_id").distinct().withColumn("_unit", F.lit(True))
    out = corrections.join(known, "property_id", "left")
    sets = {c: F.array_contains("sets", c) for c in CORRECTABLE}
    dangling = F.lit(False)
    for column, table, key in (
        ("items_id", reg.items, "items_id"), ("consignment_id", reg.consignments, "consignment_id"),
        ("employee_owner", reg.employees, "employee_id"),
    ):
        found = f"_has_{column}"
        out = left_join_spreading_nulls(out, table.select(F.col(key).alias(column)).distinct().withColumn(found, F.lit(True)), column)
        dangling = dangling | (sets[column] & F.col(column).isNotNull() & F.col(found).isNull())
    empty = F.lit(False)
    for column in CORRECTABLE:
        if column != "employee_owner":
            empty = empty | (sets[column] & F.col(column).isNull())
    reason = F.when(F.col("_unit").isNull(), "no_unit").when(empty, "null_value").when(dangling, "unknown_reference")
    return out.select(*corrections.columns, reason.alias("reason"))


def correct_units(corrections: DataFrame, reg: Register, work_dir: str) -> Correction:
    """Apply ``corrections`` by ascending ``correction_id``.

    They have the columns correction_id, property_id, ``sets`` (an array with the names of the columns they set) and
    the unit columns from items_id to state. Columns that are not named in ``sets`` are ignored.
    """
    verdicts = written(judged(corrections, reg), f"{work_dir}/judged")
    valid = verdicts.where(F.col("reason").isNull())
    last = valid.groupBy("property_id").agg(*[
        # The value is packed, so that a holder who is cleared differs from a holder who is not set.
        F.max_by(F.struct(F.col(c).alias("value")), F.when(F.array_contains("sets", c), F.col("correction_id"))).alias(f"_new_{c}")
        for c in CORRECTABLE
    ])
    joined = reg.units.join(last, "property_id", "left")
    units = joined.select("property_id", *[
        F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.value")).otherwise(F.col(c)).alias(c) for c in CORRECTABLE
    ])
    return Correction(
        written(units, f"{work_dir}/{S.UNITS}"),
        verdicts.select("correction_id", "property_id", F.col("reason").isNull().alias("effective"), "reason"),
    )
