"""Whole conversations, one after another, from a table of turns.

Rows are dealt out by conversation and sorted by turn (null turns first), then by role and text, so
the order is the same on every run. A task streams its rows and holds one conversation at a time. What
the operators return for a conversation is a row that holds all of it, so it has to fit in memory anyway.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters of text in a batch of results.
BATCH_CHARACTERS = 4 << 20


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, with the rows of every conversation side by side and in order."""
    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def by_first_column(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The first column's value and the rows of every group of neighbouring rows that share it."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    return groupby(rows, key=itemgetter(0))


def batched(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from rows that come with their number of characters."""
    held: list[tuple] = []
    size = 0
    for characters, row in rows:
        held.append(row)
        size += characters + 100
        if size > BATCH_CHARACTERS:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
