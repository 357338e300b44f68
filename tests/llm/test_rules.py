"""Text statistics against plain Python, and decision lists learned from made-up labels."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, words
from unitledger.llm import rules


def plain_statistics(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    repeated = {j for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_statistics_match_plain_python(spark):
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randrange(60), 4)) for _ in range(60)]
    texts += ["a b\na b\n a b\n\n\t\n", "x# *é|　ü\n" * 5, " ".join(words(rng, 30_000, 20_000))]
    rows = [(i, t) for i, t in enumerate(texts)] + ODD
    docs = documents(spark, rows)
    got = Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in rules.judge(docs, []).collect()
    )
    expected = Counter()
    for r in rows:
        s = plain_statistics(r[1])
        expected[(r[0], *s, s[0] < 10 or 100 * s[4] > 20 * s[0])] += 1
    assert got == expected


def test_learned_list_finds_a_planted_conjunction():
    rng = np.random.default_rng(5)
    values = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (values["a"] > 0.7) & (values["b"] <= 0.4)
    learned = rules.learn_list(values, bad)
    found = np.logical_or.reduce([rules._covers(r, values) for r in learned])
    assert (found & bad).sum() > 0.95 * bad.sum()
    assert (found & ~bad).sum() < 0.05 * bad.sum()


def test_rules_reject_bad_documents_only(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(300):
        w = words(rng, rng.randrange(20, 80), 5000)
        bad = i % 4 == 0
        rows.append((i, " ".join(f"{x}###" if bad else x for x in w)))
        if i % 3:
            labels.append((i, 0 if bad else 1))
    docs = documents(spark, rows).withColumn("kept", F.lit("mine"))
    learned = rules.fit_rules(docs, spark.createDataFrame(labels + [(None, 1), (5000, None)], "doc_id long, quality int"))
    kept = {r.doc_id for r in rules.judge(docs, learned).where("kept").collect()}
    assert kept == {i for i in range(300) if i % 4}
    left = rules.keep_good(docs, learned)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, ODD)
    assert rules.fit_rules(docs, none) == []
    assert rules.judge(docs.limit(0), []).count() == 0
