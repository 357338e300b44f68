"""Persist a register snapshot: four tables with their column descriptions, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger import schemas as S
from unitledger.operators.digests import differing_ranges, range_digests
from unitledger.session import COMPRESSION, new_work_dir
from unitledger.sources.register import Register, read_register


class SnapshotMismatch(RuntimeError):
    """A table read back from the snapshot differs from what was written."""


def described(df: DataFrame) -> DataFrame:
    """The table with each known column's description attached as column metadata."""
    for c in df.columns:
        if c in S.COLUMN_DESCRIPTIONS:
            df = df.withMetadata(c, {"comment": S.COLUMN_DESCRIPTIONS[c]})
    return df


def write_register(spark: SparkSession, reg: Register, folder: str) -> DataFrame:
    """Write the four tables below ``folder`` (a new folder), verify them, then publish a manifest.

    Readers should trust a snapshot only when ``folder/manifest`` exists: it is
    written last, after every table was written, read back and compared by the
    digests of its rows, with its column descriptions intact. The digests stay beside the
    tables, for comparing registers.
    """
    written = []
    for name in S.REGISTER_TABLES:
        path = f"{folder}/tables/{name}.parquet"
        source = described(reg.table(name).select(*[f.name for f in S.SCHEMAS[name].fields]))
        source.write.parquet(path, compression=COMPRESSION)
        back = spark.read.parquet(path)
        for f in back.schema.fields:
            if f.name in S.COLUMN_DESCRIPTIONS and f.metadata.get("comment") != S.COLUMN_DESCRIPTIONS[f.name]:
                raise SnapshotMismatch(f"{name}.{f.name} lost its description")
        key = S.PRIMARY_KEYS[name]
        digests = f"{folder}/digests/{name}"
        range_digests(back, key).write.parquet(digests)
        if not differing_ranges(range_digests(source, key), spark.read.parquet(digests)).isEmpty():
            raise SnapshotMismatch(f"{name} read back differs from the source")
        written.append((name, back.count(), path))
    manifest = spark.createDataFrame(written, "table_name string, rows_written long, path string")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest").select("table_name", "rows_written")


def read_snapshot(spark: SparkSession, folder: str) -> Register:
    """Read a published snapshot back as a register."""
    paths = {r.table_name: r.path for r in spark.read.parquet(f"{folder}/manifest").collect()}
    return Register(*(spark.read.parquet(paths[n]) for n in S.REGISTER_TABLES))


def write_register_job(spark: SparkSession, base: str) -> DataFrame:
    return write_register(spark, read_register(spark, base), new_work_dir(spark, "write_register"))
