"""Find every stretch of text that also stands elsewhere, in words or in bytes.

A window is a fixed number of consecutive units (words or bytes) of one text. All
units inside a window that starts anywhere else, in the same text or another, are
repeated. Comparing all windows would move several times the corpus, so each window
is filed under its seed: the least hash among its short runs of units. Equal windows
have equal seeds, and neighbouring windows mostly share one.

1. Count the seeds of all texts; only seeds that occur twice or more matter.
2. Cut out the stretches of windows under those seeds. Equal stretches become one
   row with a count, so a passage that a third of all documents share costs one row.
3. Compare the stretches of each seed. How they are compared is up to the caller. A seed
   with more of them than a task should hold is split first (see ``longer_seeds``).
4. Carry the repeated windows back to the texts that hold them.

Texts are known by a 128-bit hash, so null or repeated document ids do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger.llm import textbytes as tb
from unitledger.llm.corpus import Scratch, text_key
from unitledger.llm.longer_seeds import PIECE, longer_length, seed_hashes, split_stretches

#: Stretches compared at once in a task, in units. Sorting so few stays in a processor's cache.
COMPARED_UNITS = 100_000
#: Texts hashed at once, in bytes, for the same reason.
HASHED_BYTES = 256 << 10
#: Bytes of different stretches under one seed from which on it is split.
SPLIT_BYTES = 500_000

#: From stretches (arrays of units), how often each occurs, and the window length: for each stretch, marks of the window
#: starts that occur twice or more.
Compare = Callable[[list[np.ndarray], np.ndarray, int], list[np.ndarray]]


@dataclass(frozen=True)
class Units:
    """What texts are cut into: ``words`` or bytes, the window length, and the length of a seed."""

    words: bool
    window: int
    seed: int

    @property
    def kind(self) -> type:
        return np.uint32 if self.words else np.uint8

    def of(self, s: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
        """The units of a slice (32 bits of each word's hash, or bytes) and each text's first unit."""
        if not self.words:
            return s.data, s.bounds
        starts, ends, bounds = tb.word_spans(s)
        return (tb.span_hashes(s.data, starts, ends, "byte") >> np.uint64(32)).astype(np.uint32), bounds


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, doubling the reach each step."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def window_seeds(units: np.ndarray, bounds: np.ndarray, u: Units) -> tuple[np.ndarray, np.ndarray]:
    """Starts and seeds of all windows."""
    starts, seeds, _ = _seeds(units, bounds, u)
    return starts, seeds


def seed_places(units: np.ndarray, bounds: np.ndarray, u: Units) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a seed stands, and the seed there."""
    starts, seeds, grams = _seeds(units, bounds, u)
    if not len(starts):
        return starts, seeds
    # A run of units is a seed if it is the least of some window that holds it.
    width = u.window - u.seed + 1
    padded = np.zeros(len(grams) + width - 1, dtype=np.uint64)
    padded[starts + width - 1] = seeds
    places = np.flatnonzero(grams == _sliding(np.maximum, padded, width))
    return places, grams[places]


def _seeds(units: np.ndarray, bounds: np.ndarray, u: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = tb.run_starts(bounds, u.window)
    if not len(starts):
        none = np.zeros(0, dtype=np.uint64)
        return starts, none, none
    grams = seed_hashes(units, np.arange(len(units) - u.seed + 1), u.seed)
    return starts, _sliding(np.minimum, grams, u.window - u.seed + 1)[starts], grams


def _stretches(units: np.ndarray, bounds: np.ndarray, u: Units, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """First unit, end and seed of every stretch of neighbouring windows under one of the ``wanted`` seeds."""
    starts, seeds = window_seeds(units, bounds, u)
    if not len(starts):
        return starts, starts, seeds
    new = np.concatenate([[True], (np.diff(starts) != 1) | (seeds[1:] != seeds[:-1])])
    first = np.flatnonzero(new)
    # Neighbouring windows mostly share a seed, so it is looked up once for all of them.
    chosen = np.repeat(np.isin(seeds[first], wanted), np.diff(np.append(first, len(starts))))
    starts, seeds, new = starts[chosen], seeds[chosen], new[chosen]
    if not len(starts):
        return starts, starts, seeds
    first = np.flatnonzero(new)
    inside = starts - np.repeat(starts[first], np.diff(np.append(first, len(starts))))
    # Texts of one repeated phrase have endless runs under one seed; cut them to the usual length.
    new |= inside % (u.window - u.seed + 1) == 0
    first = np.flatnonzero(new)
    return starts[first], starts[np.append(first[1:], len(starts)) - 1] + u.window, seeds[first]


def _seed_rows(u: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names = b.column("name").to_numpy(zero_copy_only=False)
            for s in tb.slices(b.column("text"), HASHED_BYTES):
                units, bounds = u.of(s)
                places, seeds = seed_places(units, bounds, u)
                text = s.first + np.searchsorted(bounds, places, side="right") - 1
                yield pa.RecordBatch.from_pydict({"seed": seeds.view(np.int64), "name": names[text]})

    return run


def repeated_seeds(docs: DataFrame, u: Units, scratch: Scratch) -> DataFrame:
    """(name, seeds): for each text, named by a 64-bit hash, its seeds that occur twice or more anywhere."""
    rows = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("name"), "text")
    # Hashing all texts costs far more than reading the seeds back.
    seeds = scratch.keep(rows.mapInArrow(_seed_rows(u), "seed long, name long"), "places")
    # Written first, so that adaptive execution may split the places of a frequent seed in the join.
    twice = scratch.keep(seeds.groupBy("seed").count().where(F.col("count") > 1).select("seed"), "twice")
    return seeds.join(twice, "seed").groupBy("name").agg(F.collect_set("seed").alias("seeds"))


def _cut(u: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seeds = b.column("seeds")
            keys = [b.column(k).to_numpy(zero_copy_only=False) for k in ("a", "b")]
            for s in tb.slices(b.column("text"), HASHED_BYTES):
                units, bounds = u.of(s)
                wanted = seeds.slice(s.first, len(s)).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                start, end, seed = _stretches(units, bounds, u, np.unique(wanted))
                if not len(start):
                    continue
                text = np.searchsorted(bounds, start, side="right") - 1
                content = [units[x:y].tobytes() for x, y in zip(start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "seed": seed.view(np.int64), "content": pa.array(content, pa.binary()),
                    "a": keys[0][s.first + text], "b": keys[1][s.first + text], "start": start - bounds[text],
                })

    return run


_STRETCH = "seed long, content binary, a long, b long, start long"


def _content_key() -> Column:
    return F.struct(F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b"))


def _compare_rows(u: Units, compare: Compare) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hands whole seeds to ``compare``, as many at once as fit ``COMPARED_UNITS``. Rows come by seed."""

    def settle(held: list[tuple]) -> pa.RecordBatch:
        contents = [np.frombuffer(r[1], dtype=u.kind) for r in held]
        marks = compare(contents, np.array([r[2] for r in held]), u.window)
        runs = runs_per_text(np.concatenate(marks), np.cumsum([0, *map(len, marks)]))
        found = pa.RecordBatch.from_arrays([pa.array([r[1] for r in held], pa.binary()), runs], ["content", "runs"])
        return found.filter(pc.greater(pc.list_value_length(runs), 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for b in batches:
            for r in zip(*(b.column(c).to_pylist() for c in ("seed", "content", "n"))):
                if size > COMPARED_UNITS and r[0] != held[-1][0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(r)
                size += len(r[1]) // u.kind().itemsize
        if held:
            yield settle(held)

    return run


def _compared(stretches: DataFrame, u: Units, compare: Compare) -> DataFrame:
    return (
        stretches.repartition("seed").sortWithinPartitions("seed")
        .mapInArrow(_compare_rows(u, compare), "content binary, runs array<struct<first: long, end: long>>")
        .select(_content_key().alias("stretch"), "runs")
    )


def repeated_windows(stretches: DataFrame, u: Units, compare: Compare, scratch: Scratch, length: int) -> DataFrame:
    """(stretch, runs): runs [first, end) of the window starts that occur twice or more.

    ``stretches`` (seed, content, n) are written ones. ``length`` is that of their seeds. A stretch may have several rows.
    """
    size = F.sum(F.octet_length("content"))
    large = stretches.groupBy("seed").agg(size.alias("size")).where(F.col("size") > SPLIT_BYTES).select("seed")
    large = scratch.keep(large, f"large-{length}")
    if length == u.window or large.isEmpty():
        return _compared(stretches, u, compare)
    named = stretches.join(large, "seed").select("seed", "content", "n", _content_key().alias("key")).select("*", "key.*").drop("key")
    pieces = scratch.keep(named.mapInArrow(split_stretches(u.kind, u.window, length), PIECE), f"pieces-{length}")
    longer = longer_length(length, u.window)
    distinct = scratch.keep(pieces.groupBy("seed", "content").agg(F.sum("n").alias("n")), f"stretches-{longer}")
    found = repeated_windows(distinct, u, compare, scratch, longer)
    moved = F.transform("runs", lambda r: F.struct(
        (r["first"] + F.col("offset")).alias("first"), (r["end"] + F.col("offset")).alias("end")))
    found = pieces.select("a", "b", "offset", _content_key().alias("stretch")).join(found, "stretch").select(
        F.struct("a", "b").alias("stretch"), moved.alias("runs"))
    return _compared(stretches.join(large, "seed", "left_anti"), u, compare).unionByName(found)


def repeated_spans(marked: DataFrame, u: Units, compare: Compare, scratch: Scratch) -> DataFrame:
    """(key, spans): the repeated units of every text, as possibly overlapping spans [first, end)."""
    source = marked.where(F.col("seeds").isNotNull()).select("key.a", "key.b", "text", "seeds")
    distinct = source.mapInArrow(_cut(u), _STRETCH).groupBy("seed", "content").agg(F.count("*").alias("n"))
    found = repeated_windows(scratch.keep(distinct, f"stretches-{u.seed}"), u, compare, scratch, u.seed)
    found = scratch.keep(found, "repeated")
    places = source.mapInArrow(_cut(u), _STRETCH).select("a", "b", "start", _content_key().alias("stretch"))
    span = F.struct(
        (F.col("start") + F.col("run.first")).alias("first"), (F.col("start") + F.col("run.end") + u.window - 1).alias("end")
    )
    return (
        places.join(found, "stretch").select("a", "b", "start", F.explode("runs").alias("run"))
        .groupBy(F.struct("a", "b").alias("key")).agg(F.collect_set(span).alias("spans"))
    )


#: Places [first, end) in words or bytes.
SPANS = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))


def remove_repeats(docs: DataFrame, u: Units, compare: Compare, split: Callable[..., Column], scratch: Scratch) -> DataFrame:
    """One row per document: doc_id, the text that is ``kept``, and the spans that are ``removed``.

    ``split`` makes a struct of both from a text and its spans, which may overlap. Texts without a repeated
    seed are kept whole and not moved again.
    """
    seeds = scratch.keep(repeated_seeds(docs, u, scratch), "seeds")
    name = F.xxhash64(F.coalesce("text", F.lit("")))
    none = F.array().cast(SPANS)
    whole = F.col("seeds").isNull()
    marked = scratch.keep(
        docs.select("doc_id", "text", name.alias("name")).join(seeds, "name", "left")
        .select("doc_id", text_key(F.col("text")).alias("key"), "text", "seeds"),
        "marked",
    )
    # Written first, so that adaptive execution may split the copies of a frequent text in the join.
    spans = scratch.keep(repeated_spans(marked, u, compare, scratch), "spans")
    rest = marked.where(~whole).select("doc_id", "key", "text").join(spans, "key", "left")
    rest = rest.select("doc_id", split(F.col("text"), F.coalesce("spans", none)).alias("s")).select("doc_id", "s.*")
    text = F.coalesce("text", F.lit("")).cast(rest.schema["kept"].dataType)
    return marked.where(whole).select("doc_id", text.alias("kept"), none.alias("removed")).unionByName(rest)


def removed_units(removed: Column) -> Column:
    """How many words or bytes the removed spans hold."""
    return F.aggregate(removed, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def split_texts(data: np.ndarray, gone: np.ndarray, bounds: np.ndarray, spans: pa.Array, kind: pa.DataType) -> pa.StructArray:
    """Structs of the bytes of each text that are not ``gone``, as ``kind``, and its removed spans."""
    left = np.concatenate([[0], np.cumsum(tb.per_text(~gone, bounds))]).astype(np.int32)
    kept = pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(left.tobytes()), pa.py_buffer(data[~gone].tobytes())])
    return pa.StructArray.from_arrays([kept, spans], ["kept", "removed"])


def runs_per_text(marks: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of marked units [first, end) of every text, counted from its start."""
    edge = np.zeros(len(marks) + 1, dtype=bool)
    edge[bounds] = True
    first, last = marks.copy(), marks.copy()
    first[1:] &= ~marks[:-1] | edge[1:-1]
    last[:-1] &= ~marks[1:] | edge[1:-1]
    first, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    base = bounds[np.searchsorted(bounds, first, side="right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(first - base, pa.int64()), pa.array(end - base, pa.int64())], ["first", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds), pa.int32()), spans)


def span_marks(n_units: int, spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Marks of all units of a slice inside the spans of its texts."""
    step = np.zeros(n_units + 1, dtype=np.int64)
    counts = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    base = np.repeat(bounds[:-1], counts)
    np.add.at(step, base + flat.field("first").to_numpy(zero_copy_only=False), 1)
    np.add.at(step, base + flat.field("end").to_numpy(zero_copy_only=False), -1)
    return np.cumsum(step[:-1]) > 0
