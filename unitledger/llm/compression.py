"""Quality scores from compression: text compresses better with a dictionary made from text like it.

One zstandard dictionary is built from labelled good text and one from bad text. Every
text is compressed with both, piece by piece, so that the dictionaries matter in long texts
too. The difference of the two sizes over their sum, together with how far the text shrinks at
all, is calibrated to the chance of a good label by logistic regression on labelled texts that
the dictionaries have not seen.

Null and empty texts get the score of a text that shrinks with neither dictionary. When a label is
missing altogether, every score is the share of good labels (a half without any).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm import textbytes as tb
from unitledger.llm.corpus import bounded_share, id_remainder, read

PIECE_BYTES = 2048
DICTIONARY_BYTES = 32 << 10
LEVEL = 3
GOOD_FROM = 0.3
#: Labelled texts of each label used for fitting, at most. They are used whole.
MAX_LABELLED = 3000


def build_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the plain end of the texts where there are too few to train on."""
    pieces = [t[i : i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-DICTIONARY_BYTES:]


def _measures(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: the difference of the compressed sizes over their sum, and the smaller size over the text's."""
    tools = [
        zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
        )
        for d in (good, bad)
    ]
    out = np.zeros((len(texts), 2))
    for i, t in enumerate(texts):
        pieces = [t[a : a + PIECE_BYTES] for a in range(0, len(t), PIECE_BYTES)]
        g, b = (sum(len(tool.compress(p)) for p in pieces) for tool in tools)
        out[i] = ((b - g) / (b + g), min(b, g) / len(t)) if t else (0.0, 1.0)
    return out


def _terms(m: np.ndarray) -> np.ndarray:
    d, r = m[:, 0], np.minimum(m[:, 1], 1.5)
    return np.column_stack([np.ones(len(m)), d, r, d * r, d * d, r * r])


def fit_logistic(x: np.ndarray, good: np.ndarray, weight: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weighted logistic regression by Newton's method, slightly held back so that it always settles."""
    beta = np.zeros(x.shape[1])
    hold = np.full(x.shape[1], 1e-3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (good - p)) - hold * beta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(hold + 1e-9)
        beta = beta + np.clip(np.linalg.solve(bend, slope), -20, 20)
    return beta


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    beta: tuple[float, ...]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not self.good or not self.bad:
            return np.full(len(texts), self.beta[0])
        return 1 / (1 + np.exp(-np.clip(_terms(_measures(texts, self.good, self.bad)) @ np.array(self.beta), -30, 30)))


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["_id", "text"])
    return pd.DataFrame({"quality": rows["_quality"].iloc[:1], "dictionary": [build_dictionary([t.encode() for t in rows["text"]])]})


def measures(text: Column, good: bytes, bad: bytes) -> Column:
    """What ``_measures`` finds for whole texts, as an array."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(_measures([t.encode() for t in texts.to_pylist()], good, bad).tolist(), pa.list_(pa.float64()))

    return measure(text)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from at most about ``max_labelled`` documents of each label.

    Half of them train the dictionaries, one task per label. The others are measured where they lie, as whole as the
    texts that will be scored, and only their measures calibrate the score.
    """
    marked = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality")).dropna().distinct()
    counts = {r["_quality"]: r["count"] for r in marked.groupBy("_quality").count().collect()}
    chosen = [bounded_share(marked.where(F.col("_quality") == q), F.col("_id"), max_labelled) for q in (0, 1)]
    rows = docs.select(F.col("doc_id").alias("_id"), "text").where(F.length("text") > 0).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "_id")
    trains = F.pmod(F.xxhash64(F.lit(11), "_id"), F.lit(2)) == 0
    trained = rows.where(trains).groupBy("_quality").applyInPandas(_train, "quality int, dictionary binary").collect()
    found = {r["quality"]: bytes(r["dictionary"]) for r in trained}
    measured = []
    if len(found) == 2:
        measured = rows.where(~trains).select("_quality", measures(F.col("text"), found[1], found[0]).alias("m")).collect()
    label = np.array([r["_quality"] for r in measured], dtype=float)
    if len(np.unique(label)) < 2:
        return QualityModel(b"", b"", ((counts.get(1, 0) + 1) / (counts.get(0, 0) + counts.get(1, 0) + 2),))
    # Sorted, so that sums do not depend on the order in which tasks finish.
    x = np.array([r["m"] for r in measured])
    order = np.lexsort((*x.T, label))
    x, label = x[order], label[order]
    weight = np.where(label == 1, counts[1] / label.sum(), counts[0] / (1 - label).sum())
    return QualityModel(found[1], found[0], tuple(fit_logistic(_terms(x), label, weight / weight.mean()).tolist()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance from 0 to 1 that the whole text would be labelled good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for s in tb.slices(texts):
            raw = s.data.tobytes()
            found.append(model.scores([raw[a:z] for a, z in zip(s.bounds[:-1].tolist(), s.bounds[1:].tolist())]))
        return pa.array(np.concatenate(found))

    return score(text)


def quality_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out of learning."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_quality(docs, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
