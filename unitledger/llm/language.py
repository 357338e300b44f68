"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams (one to three letters, word edges
included) in order. A document gets the profile of its whole text and the language
whose profile is nearest: the distance adds up how far each n-gram is out of place,
with a fixed penalty for those that the language's profile lacks (Cavnar and Trenkle, 1994).

Texts without a letter, null ones included, are ``und`` with score 0; so is every text when
there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger.llm import textbytes as tb
from unitledger.llm.corpus import id_remainder, read

PROFILE_SIZE = 400
#: N-grams that a task holds before it counts them.
HELD_GRAMS = 4_000_000
UNKNOWN = "und"
_EDGE = 1  # stands for everything between words

#: Grams of each language in rank order.
Profiles = dict[str, np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or the word edge."""
    table = np.full(0x110000, _EDGE, dtype=np.uint64)
    for c in range(0x32000):
        if (x := chr(c)).isalpha():
            table[c] = ord(low) if len(low := x.lower()) == 1 else c
    return table


def letter_grams(text: bytes) -> np.ndarray:
    """All n-grams of one to three letters, 21 bits for each letter; empty without a letter."""
    codes = _letters()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), dtype="<u4")]
    codes = np.concatenate([[np.uint64(_EDGE)], codes, [np.uint64(_EDGE)]])
    letter = codes != _EDGE
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes, letter = codes[keep], letter[keep]
    if not letter.any():
        return np.zeros(0, np.uint64)
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    return np.concatenate([codes[letter], pairs, ((pairs[:-1] << np.uint64(21)) | codes[2:])[letter[1:-1]]])


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    return grams[first], np.diff(np.append(first, len(grams)))


def ranked_grams(text: bytes, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's most frequent n-grams in order; equally frequent ones by their letters."""
    grams, counts = _counted(letter_grams(text))
    if len(grams) > size:
        often = counts >= np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[often], counts[often]
    return grams[np.argsort(-counts, kind="stable")][:size]


def _texts(column: pa.Array) -> Iterator[bytes]:
    for s in tb.slices(column):
        raw = s.data.tobytes()
        for a, z in zip(s.bounds[:-1].tolist(), s.bounds[1:].tolist()):
            yield raw[a:z]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from all documents with a text and a ``lang``, so that rare languages are learned at any size."""
    known = docs.select("lang", "text").dropna()

    def counts_of(held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, grams in held.items():
            each, n = _counted(np.concatenate(grams))
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(each), "gram": each.view(np.int64), "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        waiting = 0
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), _texts(b.column("text"))):
                grams = letter_grams(text)
                held.setdefault(lang, []).append(grams)
                waiting += len(grams)
                if waiting > HELD_GRAMS:
                    yield from counts_of(held)
                    held, waiting = {}, 0
        yield from counts_of(held)

    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    out: dict[str, list[int]] = {}
    for r in counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        out.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams, dtype=np.int64).view(np.uint64) for lang, grams in out.items()}


def nearest(own: np.ndarray, profiles: Profiles) -> tuple[str, float]:
    """The language at the least out-of-place distance, and 1 less that distance as a share of the largest one."""
    best = (UNKNOWN, 0.0)
    places = np.arange(len(own))
    for lang in sorted(profiles):
        profile = profiles[lang]
        order = np.argsort(profile)
        at = order[np.minimum(np.searchsorted(profile, own, sorter=order), len(profile) - 1)]
        away = np.where(profile[at] == own, np.minimum(np.abs(at - places), len(profile)), len(profile))
        score = 1 - away.sum() / (len(profile) * len(own))
        if best[0] == UNKNOWN or score > best[1]:
            best = (lang, float(score))
    return best


_RESULT = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def predicted(text: Column, profiles: Profiles) -> Column:
    """Struct of the predicted language and its score from 0 to 1."""

    @F.arrow_udf(_RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        found = [nearest(own, profiles) if len(own := ranked_grams(t)) else (UNKNOWN, 0.0) for t in _texts(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], _RESULT.names
        )

    return predict(text)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out of learning."""
    docs = read(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), profiles).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )
