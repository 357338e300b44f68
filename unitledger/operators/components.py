"""Connected components of an undirected graph given as an edge DataFrame.

Rounds of random contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020):
every node merges into the neighbour that comes first in an order drawn anew for each round, or stays if it comes
first itself. The edges that remain join the merged nodes. Whole components vanish as soon as they are one node, and of the
rest a fixed share of nodes goes in each round on average, whatever the shape of the graph, so all rounds together
cost little more than the first. No node's neighbours are ever collected into one row, and a hub node only costs a
partial aggregate plus a join that adaptive execution splits when it is skewed. Each round's edges are written to
shared storage and read back, which cuts the lineage.

Once at most ``TASK_EDGES`` edges are left, one task labels them in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.session import written

# Python tasks receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Edges that one task labels in memory (about 100 MB for numbers).
TASK_EDGES = 1_000_000


def _normalized(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _merges(edges: DataFrame, step: int) -> DataFrame:
    """(node, into): the node of the closed neighbourhood that comes first in the order of this step."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")
    place = F.xxhash64("v", F.lit(step))
    first = ends.groupBy(F.col("u").alias("node")).agg(F.min(place).alias("place"), F.min_by("v", place).alias("v"))
    return first.select("node", F.when(F.col("place") < F.xxhash64("node", F.lit(step)), F.col("v")).otherwise(F.col("node")).alias("into"))


def _contracted(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """The edges between different merged nodes."""
    for end in ("a", "b"):
        edges = edges.withColumnRenamed(end, "node").join(merges, "node").drop("node").withColumnRenamed("into", end)
    return _normalized(edges)


def _materialized(df: DataFrame, work_dir: str, step: int) -> DataFrame:
    """Write ``df`` once and read it back: cuts lineage without computing it twice."""
    path = f"{work_dir}/edges-{step:03d}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) of a whole graph: labels sink along edges and jump to their own labels until all agree."""
    held = list(batches)
    if not held:
        return
    ends = pa.concat_arrays([b.column(side) for side in (0, 1) for b in held])
    nodes, places = np.unique(ends.to_numpy(zero_copy_only=False), return_inverse=True)
    a, b = places.reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, label[end], least)
            np.minimum.at(label, end, least)
        while (label != label[label]).any():
            label = label[label]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, ends.type), pa.array(nodes[label], ends.type)], ["node", "component"])


def connected_components(edges: DataFrame, work_dir: str, max_rounds: int = 64, task_edges: int = TASK_EDGES,
                         smallest: bool = True) -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node of its component.

    Without ``smallest`` it may be any node of the component, which saves a pass over all nodes.

    ``edges`` has columns ``a`` and ``b`` of one orderable type (ids or strings);
    direction and repeats do not matter.
    Each round's edges are written below ``work_dir`` (a fresh folder on shared storage).
    """
    e = _materialized(_normalized(edges.select("a", "b")), work_dir, 0)
    kind = e.schema["a"].dataType.simpleString()
    merged = []
    while e.count() > task_edges:
        if len(merged) == max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        step = len(merged) + 1
        merged.append(written(_merges(e, step), f"{work_dir}/merges-{step:03d}"))
        e = _materialized(_contracted(e, merged[-1]), work_dir, step)
    labels = written(e.coalesce(1).mapInArrow(_labelled, f"node {kind}, component {kind}"), f"{work_dir}/labels")
    if not merged:
        return labels
    for merges in reversed(merged):
        labels = merges.join(labels.withColumnRenamed("node", "into"), "into", "left").select(
            "node", F.coalesce("component", "into").alias("component"))
    if not smallest:
        return written(labels, f"{work_dir}/components")
    # Nodes merged in random order, so the smallest one of each component is looked up at the end.
    labels = written(labels.withColumnRenamed("component", "root"), f"{work_dir}/roots")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return written(labels.join(smallest, "root").select("node", "component"), f"{work_dir}/components")
