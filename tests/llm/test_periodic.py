"""Periodic runs against a search of every period, for numbers, texts and the exact transform beneath."""

import random
import re

import numpy as np

from tests.llm.rows import ODD, documents, words
from unitledger.llm import ntt, periodic


def plain_runs(x, least=12):
    found = {}
    for q in range(1, len(x) // 2 + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def some_words(rng):
    n, kinds = rng.randrange(120), rng.choice([1, 2, 3, 5, 30])
    x = [f"w{rng.randrange(kinds)}" for _ in range(n)]
    if n > 3 and rng.random() < 0.6:
        a = rng.randrange(n)
        p = 1 + (n - a) // (3 + rng.randrange(8))
        x = [w if i < a else x[a + (i - a) % p] for i, w in enumerate(x)]
    return x


def test_runs_match_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(800):
        x = some_words(rng)
        numbers = np.unique(np.array(x, dtype=str), return_inverse=True)[1] if x else np.zeros(0, np.int64)
        expected = sorted(plain_runs(x), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in periodic.find_runs(numbers).tolist()] == expected, x


def test_blocks_are_located_exactly():
    rng = np.random.default_rng(2)
    for top in (2, 1000, 1 << 24):
        values = rng.integers(0, top, 400)
        values[200:264] = values[100:164]
        starts = np.arange(0, 384, 16)
        which, distance = ntt.zero_distances(values, starts, 16, 32, 110)
        expected = {(i, d) for i, s in enumerate(starts.tolist()) for d in range(32, 110)
                    if s + d + 16 <= 400 and (values[s:s + 16] == values[s + d:s + d + 16]).all()}
        assert set(zip(which.tolist(), distance.tolist())) == expected


def test_collapsed_documents(spark):
    rng = random.Random(3)
    rows = [(i, "\n ".join(some_words(rng))) for i in range(150)] + ODD
    rows += [(700, "no " * 50_000), (701, " ".join(words(rng, 40_000, 30_000))), (702, "é\x0cü　x " * 9)]
    docs = documents(spark, rows)
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.kept) for r in periodic.collapse_documents(docs).collect())
    expected = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")
        runs = [(0, 50_000, 1)] if r[0] == 700 else [] if r[0] == 701 else sorted(plain_runs(w), key=lambda x: (x[0], x[2]))
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        expected.append((str(r[0]), len(w), runs, " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert got == sorted(expected)


def test_report_names_the_longest_run(spark):
    rows = [(1, "a b " * 10 + "c " + "d " * 20), (2, "one two"), (3, None)]
    got = {r.doc_id: tuple(r)[1:6] for r in periodic.run_report(periodic.collapse_documents(documents(spark, rows))).collect()}
    assert got == {1: (2, 0, 20, 2, 10_000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
    assert periodic.run_report(periodic.collapse_documents(documents(spark, rows).limit(0))).count() == 0
