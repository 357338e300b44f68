"""Differences between two published registers against a plain comparison of all rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from unitledger import schemas as S
from unitledger.operators.digests import RANGE_KEYS, differing_ranges, range_digests, rows_in_ranges
from unitledger.plans.differences import register_differences, table_differences
from unitledger.plans.snapshot import write_register
from unitledger.session import new_work_dir
from unitledger.sources.register import read_register


def plain_differences(old, new):
    out = {}
    for table in S.REGISTER_TABLES:
        names = [f.name for f in S.SCHEMAS[table].fields]
        sides = []
        for reg in (old, new):
            rows = defaultdict(Counter)
            for r in reg.table(table).select(*names).collect():
                rows[r[0]][tuple(r)] += 1
            sides.append(rows)
        for key in sides[0].keys() | sides[1].keys():
            a, b = sides[0][key], sides[1][key]
            if a != b:
                change = "added" if not a else "removed" if not b else "changed"
                columns = [c for i, c in enumerate(names) if {r[i] for r in a} != {r[i] for r in b}] if a and b else None
                out[table, key] = (change, a.total(), b.total(), columns)
    return out


def found(spark, a, b):
    return {(r.table_name, r.key_value): tuple(r)[2:] for r in register_differences(spark, a, b).collect()}


def test_differences(spark):
    old = read_register(spark, data("odd"))
    moved = F.when(F.col("property_id") % 50 == 0, F.col("employee_owner")).otherwise(F.col("state"))
    units = old.units.where("property_id % 71 <> 0").withColumn("state", moved)
    new = old.with_units(units.unionByName(old.units.where("property_id % 97 = 0")).repartition(7))
    folders = [new_work_dir(spark, "test-published") for _ in range(2)]
    for reg, folder in zip((old, new), folders):
        write_register(spark, reg, folder)
    expected = plain_differences(old, new)
    assert found(spark, *folders) == expected and {e[0] for e in expected.values()} >= {"removed", "changed"}
    back = found(spark, *folders[::-1])
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {k: (swapped[c], n, o, x) for k, (c, o, n, x) in expected.items()}
    assert found(spark, folders[0], folders[0]) == {}


def test_only_rows_of_differing_keys_are_compared_by_column(spark, tmp_path):
    """A row that both sides share counts only beside a different row of its key."""
    # Unit 1 keeps one row and changes another; unit 2 stays; unit 3 only loses a copy.
    old = [(1, 1, 1, 1, None, 1), (1, 2, 1, 1, None, 2), (2, 1, 1, 1, None, 1), (3, 1, 1, 1, None, 1), (3, 1, 1, 1, None, 1)]
    new = [(1, 1, 1, 1, None, 1), (1, 2, 1, 1, None, 1), (2, 1, 1, 1, None, 1), (3, 1, 1, 1, None, 1)]
    sides = [spark.createDataFrame(rows, S.SCHEMAS[S.UNITS]) for rows in (old, new)]
    got = {r.key_value: tuple(r)[2:] for r in table_differences(*sides, S.UNITS, f"{tmp_path}/work").collect()}
    assert got == {1: ("changed", 2, 2, ["state"]), 3: ("changed", 2, 1, [])}
    assert [r.of for r in spark.read.parquet(f"{tmp_path}/work/shared_keys").collect()] == [1]


@pytest.mark.parametrize("changed", [[], [3], [3, 4, 9000], list(range(0, 2000, 2))])
def test_only_changed_ranges_are_read(spark, changed):
    rng = random.Random(1)
    rows = [(k * RANGE_KEYS + rng.randrange(RANGE_KEYS), rng.choice([None, 1])) for k in [*range(2000), 9000]] + [(None, 5)]
    old = spark.createDataFrame(rows, "k long, v long")
    new = old.withColumn("v", F.when(F.floor(F.col("k") / RANGE_KEYS).isin(changed), 7).otherwise(F.col("v"))).repartition(3)
    spans = differing_ranges(range_digests(old, "k"), range_digests(new, "k"))
    assert sorted(r.span for r in spans.collect()) == changed
    assert sorted(r.k // RANGE_KEYS for r in rows_in_ranges(new, "k", spans).collect()) == changed
