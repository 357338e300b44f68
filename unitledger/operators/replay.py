"""Ordered replay of register events (issues, returns, direct state edits) against the unit table.

An issue succeeds only if none of its units is unavailable at that moment, so
the outcome of a request depends on which earlier requests succeeded. The
replay therefore runs in order, but only where order matters:

* Checks that no earlier request can change (unknown employee, empty lists) are settled
  beforehand; those requests never reach the replay. Unknown units show in the replay itself, which
  holds all rows of the units named, so the unit table is not searched for them separately.
* Events that share no unit, directly or through others, are independent: connected components of the
  units they name split the log into groups. All groups of ordinary size are replayed in one parallel
  step, many groups to a task, each sorted by the order key.
* Only a group of more events than a task should hold (around a very hot unit) is cut into chunks of
  consecutive order-key ranges. Its chunks run one after another, and inside a chunk the events
  fall into smaller groups again.

Every step's results are written and recorded, so a stopped run goes on with the first step that is missing.

Unit rows are tracked as *slots*: rows with the same (property_id, holder,
state) always change together, because every update is decided by exactly
those three values. Only slots that change are written (the overlay); the
final unit table is the original joined with the overlay.
"""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from unitledger.functions.labels import (
    ASSIGNED,
    FREE,
    NOTHING_HELD,
    OK,
    UNAVAILABLE_STATES,
    UNAVAILABLE_UNITS,
    UNKNOWN_UNITS,
)
from unitledger.operators.components import connected_components
from unitledger.session import written

# Python tasks receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kind of event, also its rank among events at the same order key: edits apply before requests.
EDIT, REQUEST = 0, 1

EVENT_COLUMNS = ("t", "k", "eid", "op", "employee_id", "ids", "new_state", "new_owner")
SLOT_KEY = ("property_id", "init_owner", "init_state")

FOLD_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("eid", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("titles", T.ArrayType(T.StringType(), True)),
        T.StructField("unknown", T.ArrayType(T.LongType(), True)),
        T.StructField("property_id", T.LongType()),
        T.StructField("init_owner", T.LongType()),
        T.StructField("init_state", T.LongType()),
        T.StructField("owner", T.LongType()),
        T.StructField("state", T.LongType()),
        T.StructField("prev_owner", T.LongType()),
        T.StructField("prev_state", T.LongType()),
        T.StructField("new_owner", T.LongType()),
        T.StructField("new_state", T.LongType()),
        T.StructField("t", T.LongType()),
    ]
)
PROGRESS_SCHEMA = "chunk int, fold_path string, slots_path string"

_LONG = pa.int64()
_ARROW = {
    "kind": pa.string(), "k": pa.int32(), "status": pa.string(), "titles": pa.list_(pa.string()), "unknown": pa.list_(_LONG),
} | {f.name: _LONG for f in FOLD_SCHEMA.fields if f.dataType == T.LongType()}
#: Columns that each kind of row fills; the others are NULL.
_FILLED = {
    "outcome": ("k", "eid", "status", "titles", "unknown"),
    "custody": ("k", "eid", "property_id", "prev_owner", "prev_state", "new_owner", "new_state"),
    "slot": ("property_id", "init_owner", "init_state", "owner", "state", "titles"),
    "version": ("property_id", "init_owner", "init_state", "owner", "state", "t"),
}


def _folded(kind: str, rows: list[tuple]) -> pa.Table:
    """Rows of one kind with all columns of ``FOLD_SCHEMA``."""
    filled = dict(zip(_FILLED[kind], zip(*rows)))
    columns = {
        name: pa.array(filled[name], of) if name in filled else pa.nulls(len(rows), of) for name, of in _ARROW.items() if name != "kind"
    }
    columns["kind"] = pa.repeat(pa.scalar(kind), len(rows))
    return pa.table({f.name: columns[f.name] for f in FOLD_SCHEMA.fields})


def _numbers(table: pa.Table, name: str) -> list:
    """A column of longs as Python numbers, None for NULL."""
    column = table[name]
    if column.null_count == 0:
        return column.to_numpy().tolist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy()] = None
    return values.tolist()


def _lists(table: pa.Table, name: str) -> list[list[int]]:
    """A column of lists of longs, without NULL, as Python lists."""
    found = []
    for chunk in table[name].chunks:
        values, ends = chunk.values.to_numpy(zero_copy_only=False).tolist(), chunk.offsets.to_numpy().tolist()
        found += [values[i:j] for i, j in zip(ends, ends[1:])]
    return found


def _min_present(values) -> int | None:
    present = [v for v in values if v is not None]
    return min(present) if present else None


def fold_group(events: pa.Table, rows: pa.Table, record: tuple[str, ...] = ("custody", "version")) -> pa.Table:
    """Replay one group's events in (t, k, eid) order against the slots of its unit rows.

    Emits an ``outcome`` row per request, a ``slot`` row per slot that an event set and, where ``record`` asks for
    them, a ``custody`` row per (successful request, unit changed) and a ``version`` row per moment
    ``t`` that left a slot with other values than before.
    """
    with_custody, with_versions = "custody" in record, "version" in record
    # Per unit, its slots as [owner, state, initial owner, initial state, (t, owner, state) of each change].
    units: dict[int, list[list]] = {}
    titles: dict[int, list] = {}
    repeated: dict[int, set[tuple]] = {}
    names = rows["title"].combine_chunks().dictionary_encode()
    if isinstance(names, pa.ChunkedArray):
        names = names.combine_chunks()
    known = [*names.dictionary.to_pylist(), None]
    places = names.indices.fill_null(len(known) - 1).to_numpy(zero_copy_only=False).tolist()
    # Without an earlier replay, slots still have their first values.
    now = ("owner", "state") if "owner" in rows.column_names else SLOT_KEY[1:]
    values = [_numbers(rows, c) for c in (*SLOT_KEY, *now)]
    registered_rows = rows["registered"].to_numpy().tolist()
    for pid, io, ist, o, st, place, registered in zip(*values, places, registered_rows):
        if pid not in units:
            units[pid] = [[o, st, io, ist, None]]
        else:
            seen = repeated.setdefault(pid, {tuple(units[pid][0][2:4])})
            if (io, ist) not in seen:
                seen.add((io, ist))
                units[pid].append([o, st, io, ist, None])
        if registered:
            if pid in titles:
                titles[pid].append(known[place])
            else:
                titles[pid] = [known[place]]
    for pid in repeated.keys() & titles.keys():
        titles[pid].sort(key=lambda title: (title is None, title or ""))
    # Titles of each slot, for units with several rows; the slot of any other unit has the unit's titles.
    slot_titles: dict[tuple, list] = {}
    if repeated:
        for pid, io, ist, place, registered in zip(*values[:3], places, registered_rows):
            if registered and pid in repeated:
                slot_titles.setdefault((pid, io, ist), []).append(known[place])

    out: dict[str, list[tuple]] = {kind: [] for kind in _FILLED}
    outcome, custody = out["outcome"].append, out["custody"].append

    def change(row, new_owner, new_state, t):
        if not with_versions:
            row[:2], row[4] = (new_owner, new_state), ()
            return
        if row[4] is None:
            row[4] = [(None, row[0], row[1])]
        # Of several events at one moment, only what the last one leaves counts.
        elif row[4][-1][0] == t:
            row[4].pop()
        row[0], row[1] = new_owner, new_state
        row[4].append((t, new_owner, new_state))

    def hand_over(k, eid, pid, new_owner, new_state):
        if not with_custody:
            return
        held = units.get(pid, [])
        if len(held) == 1:
            owner, state = held[0][:2]
        else:
            owner, state = (_min_present(r[i] for r in held) for i in (0, 1))
        custody((k, eid, pid, owner, state, new_owner, new_state))

    order = np.lexsort([events[c].to_numpy() for c in ("eid", "k", "t")]).tolist()
    ts, ks, eids, emp_ids, new_states, new_owners = (
        _numbers(events, c) for c in ("t", "k", "eid", "employee_id", "new_state", "new_owner"))
    ops, ids = events["op"].to_pylist(), _lists(events, "ids")
    for i in order:
        t, k, eid, op, emp = ts[i], ks[i], eids[i], ops[i], emp_ids[i]
        pids = sorted(set(ids[i])) if len(ids[i]) > 1 else ids[i]
        if op == "set":
            for pid in pids:
                for r in units.get(pid, []):
                    change(r, new_owners[i], new_states[i], t)
            continue
        unknown = [pid for pid in pids if pid not in units]
        if unknown or op == "find":
            outcome((k, eid, UNKNOWN_UNITS, None, unknown or None))
            continue
        if op == "issue":
            if any(r[1] in UNAVAILABLE_STATES for pid in pids for r in units.get(pid, [])):
                outcome((k, eid, UNAVAILABLE_UNITS, None, None))
                continue
            got = [title for pid in pids for title in titles.get(pid, [])]
            for pid in pids:
                hand_over(k, eid, pid, emp, ASSIGNED)
                for r in units.get(pid, []):
                    change(r, emp, ASSIGNED, t)
        else:
            released = [pid for pid in pids if any(r[0] == emp for r in units.get(pid, []))]
            got = [title for pid in released for title in titles.get(pid, [])]
            if not got:
                outcome((k, eid, NOTHING_HELD, None, None))
                continue
            for pid in released:
                hand_over(k, eid, pid, None, FREE)
                for r in units[pid]:
                    if r[0] == emp:
                        change(r, None, FREE, t)
        outcome((k, eid, OK, got or None, None))

    for pid, of_unit in units.items():
        for r in of_unit:
            if r[4] is None:
                continue
            of_slot = slot_titles.get((pid, r[2], r[3])) if pid in repeated else titles.get(pid)
            out["slot"].append((pid, r[2], r[3], r[0], r[1], of_slot))
            for before, (t, o, st) in zip(r[4], r[4][1:]):
                if before[1:] != (o, st):
                    out["version"].append((pid, r[2], r[3], o, st, t))
    return pa.concat_tables([_folded(kind, found) for kind, found in out.items()])


#: Events that one Python call replays, about; a call takes whole groups.
BUCKET_EVENTS = 5_000


@dataclass(frozen=True)
class ReplayResult:
    """Written tables of a finished replay."""

    outcomes: DataFrame  # (k, eid, status, titles, unknown) for every replayed request; ``unknown`` are ids without a unit
    custody: DataFrame  # (k, eid, property_id, prev_owner, prev_state, new_owner, new_state), if recorded
    overlay: DataFrame  # final (owner, state) of every changed slot, with the titles of its register rows
    versions: DataFrame  # (slot key, t, owner, state): what a slot became at moment t, if recorded
    groups: DataFrame  # (property_id, component) of the units named; requests only affect others of their component


def _exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def unit_slots(units: DataFrame) -> DataFrame:
    """Distinct (property_id, holder, state) of the unit table, as slot keys."""
    return units.select(
        "property_id", F.col("employee_owner").alias("init_owner"), F.col("state").alias("init_state")
    ).distinct()


def _plan(spark: SparkSession, work_dir: str, events: DataFrame, slots: "Slots", chunk_size: int) -> dict:
    """Write the groups of the events and, for oversized groups, their events, slots and chunk bounds; reused on restart."""
    plan_path = f"{work_dir}/plan"
    found = _exists(spark, plan_path)
    if found is not None:
        return found.first().asDict()
    out = f"{work_dir}/planned/{uuid.uuid4().hex}"
    ev = events.select(*EVENT_COLUMNS)
    groups = written(_unit_groups(ev, f"{out}/components"), f"{out}/groups")
    n = ev.count()
    plan = {"folder": out, "events": n, "oversized": False, "bounds": []}
    if n > chunk_size:
        sizes = _in_groups(ev, groups).groupBy("component").count()
        large = written(sizes.where(F.col("count") > chunk_size).select("component"), f"{out}/large")
        if not large.isEmpty():
            # In order within each file, so that a chunk reads only the pages of its own range.
            held = _in_groups(ev, groups).join(large, "component", "left_semi").sortWithinPartitions("t")
            held = written(held.select(*EVENT_COLUMNS), f"{out}/large_events")
            slots(groups.join(large, "component", "left_semi").select("property_id")).write.parquet(f"{out}/large_slots")
            chunks = math.ceil(held.count() / chunk_size)
            cut = held.agg(F.percentile_approx("t", [i / chunks for i in range(1, chunks)], 10_000).alias("q")).first()["q"]
            plan |= {"oversized": True, "bounds": sorted(set(map(int, cut)))}
    schema = "folder string, events long, oversized boolean, bounds array<long>"
    spark.createDataFrame([plan], schema).coalesce(1).write.parquet(plan_path)
    return plan


def _chunk_filter(bounds: list[int], i: int) -> Column:
    cond = F.lit(True)
    if i > 0:
        cond = cond & (F.col("t") > F.lit(bounds[i - 1]))
    if i < len(bounds):
        cond = cond & (F.col("t") <= F.lit(bounds[i]))
    return cond


def _unit_groups(ev: DataFrame, work_dir: str) -> DataFrame:
    """(property_id, component) of every unit that the events name; units named together share a component."""
    touched = ev.select(F.explode("ids").alias("property_id")).distinct()
    edges = ev.where(F.size("ids") > 1).select(
        F.explode("ids").alias("a"), F.array_min("ids").alias("b")
    ).where(F.col("a") != F.col("b"))
    labels = connected_components(edges, work_dir, smallest=False).withColumnRenamed("node", "property_id")
    return touched.join(labels, "property_id", "left").select(
        "property_id", F.coalesce("component", "property_id").alias("component")
    )


def _in_groups(ev: DataFrame, groups: DataFrame) -> DataFrame:
    """Events with the component of their units."""
    return ev.withColumn("property_id", F.col("ids")[0]).join(groups, "property_id").drop("property_id")


def _fold_groups(events: DataFrame, current: DataFrame, n_events: int, record: tuple[str, ...]) -> DataFrame:
    """Replay events over the rows of their units, both with their ``component``.

    A Python call replays many components, since a call for each would cost more than the replay itself.
    """
    buckets = max(1, math.ceil(n_events / BUCKET_EVENTS))
    bucket = F.pmod(F.xxhash64("component"), F.lit(buckets))
    events = events.withColumn("event_group", bucket).drop("component")
    current = current.withColumn("slot_group", bucket).drop("component")

    def fold(of_events: pa.Table, of_rows: pa.Table) -> pa.Table:
        return fold_group(of_events, of_rows, record)

    return events.groupBy("event_group").cogroup(current.groupBy("slot_group")).applyInArrow(fold, FOLD_SCHEMA)


def _slot_match(left: DataFrame, right: DataFrame) -> list[Column]:
    """Equal slot keys. The unit id is never null; a plain equality lets the join shuffle on it."""
    same = [left[c].eqNullSafe(right[c]) for c in SLOT_KEY[1:]]
    return [left["property_id"] == right["property_id"], *same]


def updated_slots(slots: DataFrame, changed: DataFrame) -> DataFrame:
    """``slots`` with the rows of ``changed`` in place of their own."""
    return slots.join(changed, _slot_match(slots, changed), "left_anti").unionByName(changed, allowMissingColumns=True)


#: From units (``property_id`` and other columns), those columns with the slot key, ``title`` and ``registered`` of each unit
#: row. Only a ``registered`` row has its title in the register.
Slots = Callable[[DataFrame], DataFrame]


def _current_slots(slots: Slots, overlay: DataFrame | None) -> Slots:
    """Slots as an earlier replay left them, with ``owner`` and ``state``."""

    def current(touched: DataFrame) -> DataFrame:
        given = slots(touched)
        if overlay is None:
            return given.withColumn("owner", F.col("init_owner")).withColumn("state", F.col("init_state"))
        o = overlay.withColumn("hit", F.lit(True))
        j = given.join(o, _slot_match(given, o), "left")
        return j.select(
            *[given[c] for c in given.columns],
            F.when(F.col("hit"), o["owner"]).otherwise(given["init_owner"]).alias("owner"),
            F.when(F.col("hit"), o["state"]).otherwise(given["init_state"]).alias("state"),
        )

    return current


def _set_slots(fold: DataFrame) -> DataFrame:
    return fold.where(F.col("kind") == "slot").select(*SLOT_KEY, "owner", "state", "titles")


def _with_titles(rows: DataFrame) -> DataFrame:
    """Slots, with the titles of their register rows as a list."""
    listed = F.collect_list(F.struct("registered", "title"))
    titles = F.transform(F.filter(listed, lambda x: x["registered"]), lambda x: x["title"])
    return rows.groupBy(*SLOT_KEY, "owner", "state").agg(titles.alias("titles"))


def replay(
    spark: SparkSession,
    events: DataFrame,
    slots: Slots,
    work_dir: str,
    chunk_size: int = 500_000,
    stop_after: int | None = None,
    initial_overlay: str | None = None,
    record: tuple[str, ...] = ("custody", "version"),
) -> ReplayResult:
    """Replay ``events`` in (t, k, eid) order over ``slots``; resumable from ``work_dir``.

    ``events``: t long (order key), k int (EDIT or REQUEST),
    eid long, op ('issue', 'return', 'set', or 'find' for a request that only asks which ids are unknown), employee_id,
    ids (distinct non-NULL unit ids, non-empty), new_state, new_owner. They are read several times and again by a rerun, so they
    should come from written tables. ``record`` names what else to keep: 'custody', 'version'. ``slots`` finds the rows of the units
    that the events name (see ``Slots``). ``chunk_size`` is the most events of one group that a task replays at once. Each step's results
    are written under ``work_dir`` and recorded in a progress table; a rerun with the same
    ``work_dir`` continues after the last recorded step, so no event is applied twice. ``stop_after``
    ends the run after that many steps (used to exercise restarts).
    ``initial_overlay`` names the overlay a previous replay ended with, to
    continue from the state it left.
    """
    before = spark.read.parquet(initial_overlay) if initial_overlay else None
    current = _current_slots(slots, before)
    plan = _plan(spark, work_dir, events, current, chunk_size)
    planned, bounds = plan["folder"], plan["bounds"]
    progress = _exists(spark, f"{work_dir}/progress")
    done = sorted(progress.collect(), key=lambda r: r.chunk) if progress is not None else []
    folds = [r.fold_path for r in done]
    large_slots = done[-1].slots_path if len(done) > 1 else f"{planned}/large_slots"
    steps = 1 + (len(bounds) + 1 if plan["oversized"] else 0)
    for step in range(len(done), min(steps, len(done) + (stop_after or steps))):
        out = f"{work_dir}/steps/{step:06d}/{uuid.uuid4().hex}"
        if step == 0:
            groups = spark.read.parquet(f"{planned}/groups")
            if plan["oversized"]:
                groups = groups.join(spark.read.parquet(f"{planned}/large"), "component", "left_anti")
            ev = _in_groups(events.select(*EVENT_COLUMNS), groups)
            rows = slots(groups) if before is None else current(groups)
            fold = written(_fold_groups(ev, rows, plan["events"], record), f"{out}/fold")
        else:
            ev = spark.read.parquet(f"{planned}/large_events").where(_chunk_filter(bounds, step - 1))
            groups = written(_unit_groups(ev, f"{out}/components"), f"{out}/groups")
            left = spark.read.parquet(large_slots)
            fold = written(_fold_groups(_in_groups(ev, groups), left.join(groups, "property_id"), chunk_size, record), f"{out}/fold")
            changed = _set_slots(fold)
            titles = left.join(changed, _slot_match(left, changed)).select(
                *[left[c] for c in SLOT_KEY], "title", "registered", changed["owner"], changed["state"]
            )
            large_slots = f"{out}/slots"
            updated_slots(left, titles).write.parquet(large_slots)
        finished = [(step, f"{out}/fold", large_slots)]
        spark.createDataFrame(finished, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work_dir}/progress")
        folds.append(f"{out}/fold")
    if len(folds) < steps:
        raise ReplayStopped(f"replay stopped after {len(folds)} of {steps} steps")
    overlay = _set_slots(spark.read.schema(FOLD_SCHEMA).parquet(folds[0]))
    if plan["oversized"]:
        overlay = overlay.unionByName(_with_titles(spark.read.parquet(large_slots)))
    if before is not None:
        overlay = updated_slots(before, overlay)
    fold = spark.read.schema(FOLD_SCHEMA).parquet(*folds)
    return ReplayResult(
        outcomes=fold.where(F.col("kind") == "outcome").select("k", "eid", "status", "titles", "unknown"),
        custody=fold.where(F.col("kind") == "custody").select(
            "k", "eid", "property_id", "prev_owner", "prev_state", "new_owner", "new_state"
        ),
        overlay=overlay,
        versions=fold.where(F.col("kind") == "version").select(*SLOT_KEY, "t", "owner", "state"),
        groups=spark.read.parquet(f"{planned}/groups"),
    )


class ReplayStopped(RuntimeError):
    """The replay ended before its last step (``stop_after``); rerun with the same folder to finish."""


def apply_overlay(units: DataFrame, overlay: DataFrame) -> DataFrame:
    """Unit table with each row's holder and state replaced by its slot's final values, if changed."""
    o = overlay.select(
        F.col("property_id").alias("o_pid"), F.col("init_owner").alias("o_io"), F.col("init_state").alias("o_is"),
        F.col("owner").alias("o_owner"), F.col("state").alias("o_state"), F.lit(True).alias("o_hit"),
    )
    cond = [
        units["property_id"] == o["o_pid"],
        units["employee_owner"].eqNullSafe(o["o_io"]),
        units["state"].eqNullSafe(o["o_is"]),
    ]
    j = units.join(o, cond, "left")
    hit = F.coalesce(F.col("o_hit"), F.lit(False))
    cols = []
    for c in units.columns:
        if c == "employee_owner":
            cols.append(F.when(hit, F.col("o_owner")).otherwise(F.col(c)).alias(c))
        elif c == "state":
            cols.append(F.when(hit, F.col("o_state")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def changed_rows(units: DataFrame, overlay: DataFrame) -> DataFrame:
    """(property_id, old_owner, old_state, new_owner, new_state) of unit rows the overlay changes."""
    o = overlay.select(
        F.col("property_id").alias("o_pid"), F.col("init_owner").alias("o_io"), F.col("init_state").alias("o_is"),
        F.col("owner").alias("new_owner"), F.col("state").alias("new_state"),
    )
    cond = [
        units["property_id"] == o["o_pid"],
        units["employee_owner"].eqNullSafe(o["o_io"]),
        units["state"].eqNullSafe(o["o_is"]),
    ]
    j = units.join(o, cond, "inner")
    same = F.col("employee_owner").eqNullSafe(F.col("new_owner")) & F.col("state").eqNullSafe(F.col("new_state"))
    return j.where(~same).select(
        "property_id",
        F.col("employee_owner").alias("old_owner"),
        F.col("state").alias("old_state"),
        "new_owner",
        "new_state",
    )
