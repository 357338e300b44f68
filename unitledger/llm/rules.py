"""Quality rules: text statistics, and a decision list over them learned from labelled documents.

The list is a sequence of rules, each a conjunction of thresholds on text
statistics. Rules are learned one after another (sequential covering): a rule is
grown condition by condition on one part of the labelled documents, pruned on the
rest, and kept only if it is precise there; the documents it covers are then set
aside. The learned list becomes one ordered Spark ``CASE WHEN``, so judging a
corpus is a projection over its statistics.

A null or empty text has no words: all its statistics are 0 and the base rule
rejects it. Repeated rows are judged alike. Without usable labels the list is
empty, and only the base rule rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger.llm import textbytes as tb
from unitledger.llm.corpus import bounded_share, carries_any_columns, read

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
REPEAT_WINDOW = 5
#: Labelled documents used to learn the list, at most.
MAX_LABELLED = 20_000


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _bytes("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a code point
_SPACES = " \t\n\v\f\r"


def _repeat_words(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Per text, the words inside 5-word windows that occur twice or more in that text."""
    at = tb.run_starts(bounds, REPEAT_WINDOW)
    if not len(at):
        return np.zeros(len(bounds) - 1, dtype=np.int64)
    words = tb.span_hashes(data, starts, ends, "byte")
    text = np.searchsorted(bounds, at, side="right").astype(np.uint64)
    windows = tb.span_hashes(words, at, at + REPEAT_WINDOW, "word") ^ tb.mixed(text)
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(bounds) - 1, dtype=np.int64)
    found = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
    return tb.per_text(tb.covered(len(starts), at[found], REPEAT_WINDOW), bounds)


def _dup_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


@F.arrow_udf(T.StructType([T.StructField(x, T.LongType()) for x in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each whole text."""
    columns: dict[str, list] = {x: [np.zeros(0, np.int64)] for x in STATISTICS}
    for s in tb.slices(texts):
        starts, ends, bounds = tb.word_spans(s)
        columns["n_words"].append(np.diff(bounds))
        columns["word_chars"].append(tb.per_text(_FIRST_BYTE[s.data] & ~tb.IS_SPACE[s.data], s.bounds))
        for name, table in (("n_symbols", _SYMBOLS), ("n_upper", _UPPER), ("n_marks", _MARKS)):
            columns[name].append(tb.per_text(table[s.data], s.bounds))
        columns["n_repeat_words"].append(_repeat_words(starts, ends, bounds, s.data))
    columns["n_dup_lines"].append(np.fromiter(map(_dup_lines, texts.to_pylist()), np.int64, len(texts)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(columns[x])) for x in STATISTICS], list(STATISTICS))


def base_failed(s: Column) -> Column:
    """Too short, or over a fifth of the words repeat themselves."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


#: What rules may test: a name and its value from the statistics (each share guards against division by 0).
MEASURES = {
    "n_words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}


def measure(s: Column, name: str) -> Column:
    top, per = MEASURES[name]
    return s[top].cast("double") if per is None else s[top] / F.greatest(s[per], F.lit(1))


@dataclass(frozen=True)
class Condition:
    """``measure > threshold`` if ``above``, else ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.measure]
        return v > self.threshold if self.above else v <= self.threshold

    def column(self, s: Column) -> Column:
        v = measure(s, self.measure)
        return v > self.threshold if self.above else v <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule])


def _thresholds(v: np.ndarray, bad: np.ndarray, good: np.ndarray, cuts: int) -> list[tuple[float, float]]:
    """Middles between neighbouring quantiles of either class, and how wide each gap is for this measure."""
    at = np.linspace(0, 1, cuts)
    seen = np.unique(np.concatenate([np.quantile(v[bad], at), np.quantile(v[good], at)]))
    gaps = np.diff(seen)
    return list(zip((seen[:-1] + gaps / 2).tolist(), (gaps / (v.std() + 1e-12)).tolist()))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int, cuts: int = 48) -> Rule:
    """Add the condition of the highest information gain until the rule covers bad documents only."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < most and (inside & ~bad).any():
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, (1e-9, 0.0)
        for name, v in values.items():
            for t, gap in _thresholds(v, inside & bad, inside & ~bad, cuts):
                for above in (True, False):
                    c = Condition(name, above, t)
                    now = inside & c.holds(values)
                    p, n = (now & bad).sum(), (now & ~bad).sum()
                    if p and (g := (p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))), gap)) > gain:
                        best, gain = c, g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return tuple(rule)


def _precision(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    inside = _covers(rule, values)
    return (inside & bad).sum() / (inside.sum() + 1)


def _rows(chosen: np.ndarray, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    return {k: v[chosen] for k, v in values.items()}, bad[chosen]


def learn_list(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, max_rules: int = 12, max_conditions: int = 4
) -> list[Rule]:
    """Rules that pick out ``bad`` rows, in the order they were learned.

    Every third row is held back for pruning. Learning stops when a pruned rule is not
    ``precision`` precise on those rows.
    """
    rules: list[Rule] = []
    grows = np.arange(len(bad)) % 3 != 0
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < max_rules and (left & grows & bad).any():
        rule = _grow(*_rows(left & grows, values, bad), max_conditions)
        if not rule:
            break
        held = _rows(left & ~grows, values, bad)
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _precision(r, *held))
        inside = _covers(rule, held[0])
        if not inside.any() or (inside & held[1]).sum() < precision * inside.sum():
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn the list from documents labelled good (1) or bad (0).

    At most about ``max_labelled`` labelled rows are used, chosen by a hash of their id, so the
    broadcast and the learning have a fixed size bound.
    """
    marked = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality")).dropna()
    marked = bounded_share(marked, F.col("_id"), max_labelled)
    s = F.col("_s")
    rows = (
        docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
        .join(F.broadcast(marked), "_id")
        .select("_id", "_quality", text_statistics("_text").alias("_s"))
        .select("_id", "_quality", base_failed(s).alias("_base"), *[measure(s, m).alias(m) for m in MEASURES])
        .toPandas()
    )
    rows = rows[~rows["_base"]].sort_values(["_id", *MEASURES], kind="stable")
    return learn_list({m: rows[m].to_numpy() for m in MEASURES}, rows["_quality"].to_numpy() == 0)


def failed_rule(s: Column, rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that the statistics meet, or null."""
    chain = F.when(F.lit(False), F.lit(0))
    for i, rule in enumerate(rules, 1):
        met = rule[0].column(s)
        for c in rule[1:]:
            met = met & c.column(s)
        chain = chain.when(met, F.lit(i))
    return chain


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its id, statistics, failed rule and whether it is kept."""
    s = F.col("_s")
    return (
        docs.select("doc_id", text_statistics("text").alias("_s"))
        .select("doc_id", "_s", base_failed(s).alias("base_failed"), failed_rule(s, rules).alias("failed_rule"))
        .select(
            "doc_id", "_s.*", "base_failed", "failed_rule",
            (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"),
        )
    )


@carries_any_columns
def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    s = F.col("_text_statistics")
    return (
        docs.withColumn("_text_statistics", text_statistics("text"))
        .where(~base_failed(s) & failed_rule(s, rules).isNull())
        .drop("_text_statistics")
    )


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the base rule and the list learned from ``labels``."""
    docs = read(spark, folder, "documents")
    return judge(docs, fit_rules(docs, read(spark, folder, "labels")))
