"""Remove byte strings that also stand elsewhere, found by sorting suffixes with bucket-pointer refinement.

Texts are cut into candidate stretches (see ``repeats``) and dealt out by seed. A task
sorts the suffixes of its stretches into buckets by their first bytes. Each
round refines the buckets of depth h by the bucket that each suffix has h bytes
further on, which doubles the depth; suffixes alone in their bucket are settled and
keep their bucket number for the others to use. Suffixes whose next h bytes run out of
their stretch are left aside, since no window begins there or needs them. At the depth of
a window, suffixes that still share a bucket begin with the same window.

Null texts are empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from unitledger.llm import textbytes as tb
from unitledger.llm.corpus import Scratch, read
from unitledger.llm.repeats import SPANS, Units, remove_repeats, removed_units, runs_per_text, span_marks, split_texts

WINDOW_BYTES = 400
SEED_BYTES = 64
_FIRST_DEPTH = 8


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of ``keys`` in sorted order, and which keys are not alone."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(keys)))
    bucket, shared = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    # The place of its first member numbers a bucket, so refined buckets keep clear of their neighbours.
    bucket[order] = np.repeat(first, size)
    shared[order] = np.repeat(size > 1, size)
    return bucket, shared


def shared_windows(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Bucket of the ``window`` bytes from each of ``starts``, or -1 where no other start has them."""
    depth = min(_FIRST_DEPTH, window)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    grams = np.zeros(len(data), np.uint64)
    for i in range(depth):
        grams = (grams << np.uint64(8)) | padded[i : i + len(data)]
    bucket, shared = _numbered(grams)
    last = np.full(len(data), -window)
    last[starts] = starts
    past = np.arange(len(data)) - np.maximum.accumulate(last)  # how far the last window start lies back
    while depth < window:
        step = min(depth, window - depth)
        open_ = np.flatnonzero(shared & (past <= window - depth - step))
        if not len(open_):
            break
        finer, more = _numbered((bucket[open_].astype(np.uint64) << np.uint64(32)) | bucket[open_ + step].astype(np.uint64))
        # The members of a bucket stay together in this order, so its number plus their place among them is free.
        old = bucket[open_]
        base = np.full(len(data), len(data), np.int64)
        np.minimum.at(base, old, finer)
        bucket[open_] = old + finer - base[old]
        shared = np.zeros(len(data), bool)
        shared[open_] = more
        depth += step
    return np.where(shared[starts], bucket[starts], -1)


def compare_suffixes(stretches: list[np.ndarray], counts: np.ndarray, window: int) -> list[np.ndarray]:
    """Marks of the window starts that occur twice or more, for every stretch."""
    data = np.concatenate(stretches)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in stretches])])
    starts = tb.run_starts(bounds, window)
    bucket = shared_windows(data, starts, window)
    weight = counts[np.searchsorted(bounds, starts, side="right") - 1]
    # Suffixes that run over the end of a stretch may share a bucket with a whole window; only whole ones count.
    _, which = np.unique(bucket, return_inverse=True)
    often = (weight > 1) | ((bucket >= 0) & (np.bincount(which)[which] > 1))
    marks = np.zeros(len(data), bool)
    marks[starts[often]] = True
    return [marks[a : z - window + 1] for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


_SPLIT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("removed", SPANS)])


@F.arrow_udf(_SPLIT)
def _split_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    parts = []
    for s in tb.slices(texts):
        gone = span_marks(len(s.data), spans.slice(s.first, len(s)), s.bounds)
        parts.append(split_texts(s.data, gone, s.bounds, runs_per_text(gone, s.bounds), pa.binary()))
    return pa.concat_arrays(parts) if parts else pa.array([], to_arrow_type(_SPLIT))


def remove_repeated_bytes(docs: DataFrame, scratch: Scratch, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """One row per document: doc_id, the bytes ``kept``, and the ``removed`` spans, in bytes.

    A span may begin or end inside a character, so what is kept need not be valid UTF-8.
    """
    return remove_repeats(docs, Units(False, window, seed), compare_suffixes, _split_bytes, scratch)


def byte_counts(split: DataFrame) -> DataFrame:
    """Bytes of each document, how many were removed and in how many spans, and a hash of the bytes that are left."""
    removed = removed_units(F.col("removed"))
    return split.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 400 bytes or more that stand twice anywhere in the documents."""
    return byte_counts(remove_repeated_bytes(read(spark, folder, "documents"), Scratch(spark, "suffixes")))
