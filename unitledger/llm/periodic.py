"""Find and collapse stretches of text that repeat with a fixed period, by block convolution.

A run is a stretch of words in which words one period apart are equal, at least ``MIN_WORDS`` and two
periods long, and as long as it can be. Periods are searched in dyadic scales. A text is cut into blocks
of 2, 4, 8, ... words; a run with a period of 2 to 4 blocks holds a whole block that stands again one
period later. ``ntt.zero_distances`` locates every such place exactly, and each distance found is
extended to both sides as far as the words agree. Blocks with a word that does not come again in time
are left out beforehand, which spares most of ordinary prose.

Work and memory follow the length of a text, n log^2 n at worst, also for one word repeated throughout. A null
text has no words, and a text without runs is kept whole. Repeated rows are treated alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from unitledger.llm import ntt
from unitledger.llm import textbytes as tb

#: Shortest run, in words.
MIN_WORDS = 12
_FIRST_BLOCK = 2
#: Values transformed at once.
_TRANSFORMED = 1 << 19
_HASH_BASE = 1_000_003

RUN = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])
COLLAPSED = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("kept", T.StringType())
])


class _Agreement:
    """How far two places of ``values`` agree, by prefix hashes and halving."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.prefixes = [
            np.concatenate([[np.uint64(0)], np.cumsum(ntt.mod((values.astype(np.uint64) + np.uint64(1)) * self._powers(p)[: self.n], p))])
            for p, _ in ntt.PRIMES[:2]
        ]

    def _powers(self, p: int) -> np.ndarray:
        return ntt.powers(_HASH_BASE, 1 << self.n.bit_length(), p)

    def _equal(self, first: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        same = np.ones(len(first), dtype=bool)
        for (p, _), total in zip(ntt.PRIMES, self.prefixes):
            here = ntt.mod(total[end] - total[first], p) * self._powers(p)[distance]
            same &= ntt.mod(here, p) == ntt.mod(total[end + distance] - total[first + distance], p)
        return same

    def extend(self, first: np.ndarray, end: np.ndarray, distance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """[first, end) grown by up to ``most`` to each side while the words ``distance`` further on are equal."""
        before, after = np.minimum(most, first), np.minimum(most, self.n - distance - end)
        grown = []
        for limit, span in ((before, lambda k: (first - k, first)), (after, lambda k: (end, end + k))):
            good, bad = np.zeros_like(limit), limit + 1
            while (open_ := bad - good > 1).any():
                middle = np.where(open_, (good + bad) // 2, good)
                same = self._equal(*span(middle), distance)
                good, bad = np.where(open_ & same, middle, good), np.where(open_ & ~same, middle, bad)
            grown.append(good)
        return first - grown[0], end + grown[1]


def _next_distance(values: np.ndarray) -> np.ndarray:
    """How far on each value comes again (very far if it does not)."""
    order = np.argsort(values, kind="stable")
    again = values[order][1:] == values[order][:-1]
    out = np.full(len(values), np.iinfo(np.int64).max)
    out[order[:-1][again]] = np.diff(order)[again]
    return out


def find_runs(values: np.ndarray, min_length: int = MIN_WORDS) -> np.ndarray:
    """Every run of ``values`` (small integers from 0) as a row (start, length, period), by start and period."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    n = len(values)
    farthest = _next_distance(values)
    agreement = None
    block = _FIRST_BLOCK
    while n >= min_length and 2 * block <= max(n // 2, 2 * _FIRST_BLOCK):
        low, high = 1 if block == _FIRST_BLOCK else 2 * block, 4 * block
        whole = n // block * block
        # Some word of a block comes again too late, or not at all: then so does the block.
        starts = np.flatnonzero(farthest[:whole].reshape(-1, block).max(axis=1) < high) * block
        batch = max(1, _TRANSFORMED // high)
        places, distances = [], []
        for i in range(0, len(starts), batch):
            at, distance = ntt.zero_distances(values, starts[i : i + batch], block, low, high)
            places.append(starts[i + at])
            distances.append(distance)
        if places and sum(map(len, places)):
            place, distance = np.concatenate(places), np.concatenate(distances)
            order = np.lexsort((place, distance))
            place, distance = place[order], distance[order]
            # Neighbouring blocks that come again at one distance are one stretch, which ends inside the next block.
            new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != block) | (np.diff(distance) != 0)]))
            end = place[np.append(new[1:], len(place)) - 1] + block
            agreement = agreement or _Agreement(values)
            first, end = agreement.extend(place[new], end, distance[new], block)
            length = end - first + distance[new]
            run = length >= np.maximum(min_length, 2 * distance[new])
            found.append(np.stack([first, length, distance[new]], axis=1)[run])
        block *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period gives the same stretch again; the least one is its period.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words_by_text(s: tb.Slice, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for every different word of every text: texts have no number in common."""
    text = np.repeat(np.arange(len(s)), np.diff(bounds)).astype(np.uint64)
    return np.unique(tb.span_hashes(s.data, starts, ends, "byte") ^ tb.mixed(text + np.uint64(1)), return_inverse=True)[1]


def _joined(s: tb.Slice, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by single spaces."""
    edge = np.zeros(len(s.data) + 1, dtype=np.int64)
    edge[starts[kept]] += 1
    edge[ends[kept]] -= 1
    taken = np.cumsum(edge[:-1]) > 0
    data = s.data.copy()
    text = np.searchsorted(bounds, np.flatnonzero(kept), side="right")
    # Behind every kept word but the last of its text stands white space.
    gaps = ends[kept][:-1][text[1:] == text[:-1]]
    taken[gaps], data[gaps] = True, 0x20
    offsets = np.concatenate([[0], np.cumsum(tb.per_text(taken, s.bounds))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(s), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[taken].tobytes())])


def _repetition(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Marks of the words that some run holds after its first period."""
    step = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(step, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(step, runs[:, 0] + runs[:, 1], 1)
    return np.cumsum(step[:-1]) > 0


@F.arrow_udf(COLLAPSED)
def collapse_runs(texts: pa.Array) -> pa.Array:
    """Each text's number of words, its runs, and its words joined by single spaces, every run cut to its first period."""
    parts = []
    for s in tb.slices(texts):
        starts, ends, bounds = tb.word_spans(s)
        runs = find_runs(_words_by_text(s, starts, ends, bounds))
        text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
        places = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - bounds[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]
        )
        parts.append(pa.StructArray.from_arrays([
            pa.array(np.diff(bounds)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(s) + 1)), pa.int32()), places),
            _joined(s, starts, ends, bounds, ~_repetition(len(starts), runs)),
        ], ["n_words", "runs", "kept"]))
    return pa.concat_arrays(parts) if parts else pa.array([], to_arrow_type(COLLAPSED))


def collapse_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, its ``runs`` by start and period, and the ``kept`` text."""
    return docs.select("doc_id", collapse_runs("text").alias("_c")).select("doc_id", "_c.*")


def longest_run(runs: Column) -> Column:
    """The run with most words; of equals the first, then the one with the smallest period. Null without runs."""
    ranked = F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    return F.array_min(ranked)["run"]


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the longest one, and hashes of all runs and of the kept text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = longest_run(F.col("runs"))
    return collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_r"), "runs", "kept").select(
        "doc_id", "n_runs", "_r.start", "_r.length", "_r.period",
        F.floor(1000 * F.col("_r.length") / F.col("_r.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )
