"""Vectorised word splitting and hashing over Arrow batches of texts.

Texts are handled as one run of UTF-8 bytes per slice of a batch, so the cost per
word is a few numpy operations and memory stays near a fixed multiple of the
slice (or of the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

#: Space and the control characters tab to carriage return part words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = {"byte": 0x9E3779B97F4A7C15 | 1, "word": 0xC2B2AE3D27D4EB4F | 1}
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Slice:
    """Some whole texts: ``data[bounds[i]:bounds[i + 1]]`` are the bytes of text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Whole texts in order, about ``size`` bytes at a time; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        to = min(to, n)
        yield Slice(at, raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers_to(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    have = _powers.get(kind)
    if have is None or len(have[0]) < n:
        base = _BASE[kind]
        size = max(n, SLICE_BYTES + 1024)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        have = _powers[kind] = (both[0], both[1])
    return have


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: str) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for every span: equal spans hash alike wherever they stand."""
    up, down = _powers_to(kind, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def word_spans(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the index of its first word (one more at the end)."""
    if not len(s.data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(s.bounds), dtype=np.int64)
    inside = ~IS_SPACE[s.data]
    # A text's first byte starts a word even when the text before it ends in one.
    edge = np.zeros(len(s.data) + 1, dtype=bool)
    edge[s.bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, s.bounds)


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` units that stay inside one text."""
    end_of_text = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(len(end_of_text)) + length <= end_of_text)


def covered(n_units: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Marks of the units inside any run of ``length`` units from one of the distinct ``starts``."""
    step = np.zeros(n_units + 1, dtype=np.int32)
    step[starts] += 1
    step[starts + length] -= 1
    return np.cumsum(step[:-1]) > 0


def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` over each text."""
    total = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
