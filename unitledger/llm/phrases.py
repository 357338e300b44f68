"""Remove passages of words that also stand elsewhere, found with repeated-phrase automata.

Texts are cut into candidate stretches (see ``repeats``) and dealt out by seed, so every
task has all places where its passages can stand. A task confirms which passages
recur, compiles them into an Aho-Corasick automaton, and streams its stretches
through it to locate every occurrence. Automata are as many and as large as the work
in a task, never as the corpus.

An automaton reads one character per word, taken from the word's hash; each match is
then checked against 32 bits of every word. Null texts have no words.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from unitledger.llm import textbytes as tb
from unitledger.llm.corpus import Scratch, read
from unitledger.llm.repeats import SPANS, Units, remove_repeats, removed_units, runs_per_text, span_marks, split_texts

WINDOW_WORDS = 35
SEED_WORDS = 8


def _characters(words: np.ndarray) -> str:
    """One character per word; surrogates are left out."""
    code = words % np.uint32(0x110000 - 0x800)
    code[code >= 0xD800] += np.uint32(0x800)
    return code.astype("<u4").tobytes().decode("utf-32-le")


def recurring_passages(stretches: list[np.ndarray], counts: np.ndarray, window: int) -> set[bytes]:
    """The longest passages whose windows all occur twice or more."""
    words = np.concatenate(stretches)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in stretches])])
    starts = tb.run_starts(bounds, window)
    windows = tb.span_hashes(words, starts, starts + window, "word")
    weight = counts[np.searchsorted(bounds, starts, side="right") - 1]
    _, which = np.unique(windows, return_inverse=True)
    often = np.bincount(which, weights=weight)[which] > 1
    starts = starts[often]
    new = np.flatnonzero(np.concatenate([[True], np.diff(starts) != 1]))
    ends = np.append(new[1:], len(starts)) - 1
    return {words[a : z + window].tobytes() for a, z in zip(starts[new].tolist(), starts[ends].tolist())} if len(starts) else set()


def locate_passages(stretches: list[np.ndarray], counts: np.ndarray, window: int) -> list[np.ndarray]:
    """Marks of the window starts inside any recurring passage, for every stretch."""
    marks = [np.zeros(len(s) - window + 1, dtype=bool) for s in stretches]
    passages: dict[str, list[bytes]] = {}
    for p in recurring_passages(stretches, counts, window):
        passages.setdefault(_characters(np.frombuffer(p, np.uint32)), []).append(p)
    if not passages:
        return marks
    automaton = ahocorasick.Automaton()
    for characters, exact in passages.items():
        automaton.add_word(characters, exact)
    automaton.make_automaton()
    for words, found in zip(stretches, marks):
        raw = words.tobytes()
        for last, exact in automaton.iter(_characters(words)):
            end = last + 1
            first = end - len(exact[0]) // 4
            if raw[4 * first : 4 * end] in exact:
                found[first : end - window + 1] = True
    return marks


_SPLIT = T.StructType([T.StructField("kept", T.StringType()), T.StructField("removed", SPANS)])


@F.arrow_udf(_SPLIT)
def _split_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    parts = []
    for s in tb.slices(texts):
        starts, _, bounds = tb.word_spans(s)
        gone = span_marks(len(starts), spans.slice(s.first, len(s)), bounds)
        # A removed word goes with the space up to the next word or the end of its text.
        after = np.append(starts[1:], len(s.data))
        filled = np.flatnonzero(np.diff(bounds))
        after[bounds[filled + 1] - 1] = s.bounds[filled + 1]
        step = np.zeros(len(s.data) + 1, dtype=np.int64)
        step[starts[gone]] += 1
        np.subtract.at(step, after[gone], 1)
        parts.append(split_texts(s.data, np.cumsum(step[:-1]) > 0, s.bounds, runs_per_text(gone, bounds), pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], to_arrow_type(_SPLIT))


def remove_repeated_passages(docs: DataFrame, scratch: Scratch, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """One row per document: doc_id, the text ``kept`` with its own spacing, and the ``removed`` spans, in words."""
    return remove_repeats(docs, Units(True, window, seed), locate_passages, _split_words, scratch)


def passage_counts(split: DataFrame) -> DataFrame:
    """Words of each document, how many were removed, and a hash of the words that are left, joined by single spaces."""
    removed = removed_units(F.col("removed"))
    words = F.btrim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    left = F.when(words == "", F.lit(0)).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    return split.select(
        "doc_id", (left + removed).cast("long").alias("n_words"), removed.alias("n_removed"), F.sha2(words, 256).alias("kept_sha256")
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that stand twice anywhere in the documents."""
    return passage_counts(remove_repeated_passages(read(spark, folder, "documents"), Scratch(spark, "passages")))
