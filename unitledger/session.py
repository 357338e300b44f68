"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

#: Written tables are read a few times at most; smaller files matter more than the fastest codec.
COMPRESSION = "zstd"


class NoWorkFolder(RuntimeError):
    """No shared checkpoint folder is configured for jobs that must write tables."""


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that persist intermediate or final tables write below it, so that they
    survive lost executors and can restart. A local session that names no
    checkpoint folder uses one below its SQL warehouse; a cluster has to name one, since
    its machines share no other folder for certain.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not spark.sparkContext.master.startswith("local"):
            raise NoWorkFolder("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
        root = f"{warehouse.rstrip('/')}/_unitledger_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, never reused by another run."""
    return f"{work_root(spark)}/unitledger/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a new folder) and read it back.

    Used where one intermediate result feeds several branches of a plan, so it
    is computed once instead of once per branch, and where lineage should end.
    """
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def written_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as a table below ``folder``; a rerun reads the table of the first run that finished.

    Every attempt writes to a folder of its own, which is recorded only when it is
    complete, so a table that a stopped run left half-written is never read.
    """
    spark, record = df.sparkSession, f"{folder}/finished"
    try:
        path = spark.read.schema("path string").parquet(record).agg({"path": "min"}).first()[0]
    except AnalysisException:
        path = None
    if path is None:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression=COMPRESSION)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(record)
    return spark.read.schema(df.schema).parquet(path)
