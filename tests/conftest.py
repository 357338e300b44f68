import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, REPO)
# Python workers started by Spark import the package from the same folder.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(folder: str) -> str:
    return f"{DATA_DIR}/{folder}"


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="unitledger-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("unitledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
