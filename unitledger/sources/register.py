"""Read register tables and feeds with their declared schemas."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from unitledger import schemas as S


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in folder ``base`` (one Parquet dataset per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _same_type(found.elementType, declared.elementType)
    return type(found) is type(declared)


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise when a declared column is missing or has another type; extra columns are fine."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(have[f.name], f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The file footer is checked first (metadata only), so that a missing column
    fails instead of silently reading as NULL. Only declared columns are read.
    """
    path = table_path(base, name)
    declared = S.SCHEMAS[name]
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def check_files(spark: SparkSession, base: str, name: str) -> None:
    """Raise when any file of a table lacks a declared column or stores it with another type.

    Spark looks at one footer only and reads a column that another file lacks as NULL. Here tasks
    read all footers, and the few schemas that differ are checked.
    """
    files = spark.read.parquet(table_path(base, name)).inputFiles()
    if len(files) < 2:
        return

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for uri in b.column("file").to_pylist():
                store, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                found.append(from_arrow_schema(pq.read_schema(path, filesystem=store)).json())
            yield pa.RecordBatch.from_pydict({"found": pa.array(found, pa.string())})

    # Columns that partition the table stand in its folder names, not in its files.
    stored = T.StructType([f for f in S.SCHEMAS[name].fields if f"/{f.name}=" not in files[0]])
    listed = spark.createDataFrame([(f,) for f in files], "file string")
    for row in listed.mapInArrow(footers, "found string").distinct().toLocalIterator():
        check_schema(name, T.StructType.fromJson(json.loads(row.found)), stored)


@dataclass(frozen=True)
class Register:
    """The four register tables as lazy DataFrames."""

    items: DataFrame
    employees: DataFrame
    consignments: DataFrame
    units: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            S.ITEMS: self.items,
            S.EMPLOYEES: self.employees,
            S.CONSIGNMENTS: self.consignments,
            S.UNITS: self.units,
        }[name]

    def with_units(self, units: DataFrame) -> "Register":
        return Register(self.items, self.employees, self.consignments, units)


def read_register(spark: SparkSession, base: str) -> Register:
    """Read the four register tables from folder ``base``."""
    return Register(
        items=read_table(spark, base, S.ITEMS),
        employees=read_table(spark, base, S.EMPLOYEES),
        consignments=read_table(spark, base, S.CONSIGNMENTS),
        units=read_table(spark, base, S.UNITS),
    )
