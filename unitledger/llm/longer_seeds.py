"""Split the stretches of a frequent seed among longer seeds.

A seed inside a passage that very many texts share has a different stretch in each of them, since
their words before and after the passage differ. No task should hold them all. Of the units that a
window has beside its seed, at least half stand on one side. The seed and so many units on that
side are its longer seed: equal windows still have equal ones, and a seed that takes in what stands
beside the passage is rare. Every step halves the units left over, until a seed is a whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from unitledger.llm import textbytes as tb

PIECE = "seed long, content binary, n long, a long, b long, offset long"


def longer_length(length: int, window: int) -> int:
    """Length of the seeds that follow those of ``length`` units."""
    return length + (window - length + 1) // 2


def seed_hashes(units: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return tb.span_hashes(units, starts, starts + length, "word") | np.uint64(1)


def split_stretches(kind: type, window: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From stretches (seed, content, n, a, b) under seeds of ``length`` units to their pieces under longer seeds.

    ``a`` and ``b`` name the stretch, and ``offset`` is where in it the piece begins.
    """
    longer, width = longer_length(length, window), np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seed, n, a, b = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("seed", "n", "a", "b"))
            for s in tb.slices(batch.column("content")):
                units, bounds = s.data.view(kind), s.bounds // width
                starts = tb.run_starts(bounds, window)
                wanted = np.repeat(seed[s.first : s.first + len(s)].view(np.uint64), np.diff(bounds))
                hashes = seed_hashes(units, np.arange(len(units) - length + 1), length)
                places = np.flatnonzero(hashes == wanted[: len(hashes)])
                place = places[np.searchsorted(places, starts)]  # each window's first seed
                before = longer - length
                place = np.where(place - starts >= before, place - before, place)
                first = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(place) != 0)]))
                start, end = starts[first], starts[np.append(first[1:], len(starts)) - 1] + window
                inside = np.searchsorted(bounds, start, side="right") - 1
                row = s.first + inside
                content = [units[x:y].tobytes() for x, y in zip(start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "seed": seed_hashes(units, place[first], longer).view(np.int64), "content": pa.array(content, pa.binary()),
                    "n": n[row], "a": a[row], "b": b[row], "offset": start - bounds[inside],
                })

    return run
