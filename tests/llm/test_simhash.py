"""Fingerprints against a direct computation, links and groups against all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, words
from tests.test_components import union_find_labels
from unitledger.llm import simhash
from unitledger.llm.corpus import Scratch


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, distance=3):
    edges = [(a, b) for i, a in enumerate(fps) for b in fps[i:] if bin(a ^ b).count("1") <= distance]
    return union_find_labels(edges)


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for g in range(25):
        base = words(rng, rng.choice([2, 5, 60, 300]))
        for _ in range(rng.choice([1, 2, 9])):
            edited = list(base)
            if rng.random() < 0.7:
                edited[rng.randrange(len(edited))] = "Édit" + str(rng.randrange(9))
            rows.append((len(rows) * 3 % 1000, (" " * rng.choice([1, 2])).join(edited) + "\n" * rng.randrange(2)))
    rows += [r[:2] for r in ODD] + [(950, " ".join(words(rng, 40_000)))]
    got = simhash.near_duplicate_groups(documents(spark, rows), Scratch(spark, "test")).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    assert sorted((str(r.doc_id), r.fingerprint) for r in got) == sorted((str(i), f"{f:016x}") for i, f in prints)
    group = plain_groups(sorted({f for _, f in prints}))
    smallest = {}
    for i, f in prints:
        if i is not None:
            smallest[group[f]] = min(i, smallest.get(group[f], i))
    assert all(r.component_id == smallest.get(group[int(r.fingerprint, 16)]) for r in got)


def test_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(9)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    fps = set(centres.tolist())
    for c in centres[:6]:  # dense groups, many of them in one bucket
        for _ in range(150):
            flips = rng.choice(64, rng.integers(1, 7), replace=False)
            fps.add(int(c) ^ sum(1 << int(b) for b in flips))
    fps = sorted(fps)
    table = spark.createDataFrame([(int(np.uint64(f).view(np.int64)),) for f in fps], "fp long")
    for distance in (1, 3):
        found = simhash.links(table, distance).collect()
        pairs = [(r.a % 2**64, r.b % 2**64) for r in found]
        assert all(bin(a ^ b).count("1") <= distance for a, b in pairs)
        assert union_find_labels(pairs + [(f, f) for f in fps]) == plain_groups(fps, distance)


def test_thresholds_cover_the_distance():
    work = [[0, 5, 50, 500, 5000], [0, 1, 10, 100, 1000], [0, 9, 90, 900, 9000]]
    assert simhash.allocate(work, 3) == [0, 1, 0]
    assert simhash.allocate([[0, 1, 2, 3, 4]], 3) == [3]


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d"), (3, "A b  c d"), (7, "other words stand here"), (None, "a b c d"), (3, "A b  c d")]
    docs = documents(spark, rows).withColumn("component", F.lit("extra"))
    left = simhash.drop_near_duplicates(docs, Scratch(spark, "test"))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 7]
    assert simhash.drop_near_duplicates(docs.limit(0), Scratch(spark, "test")).count() == 0


def test_search_stays_cheap_for_billions():
    for n in (10**5, 10**8, 10**10):
        evenly = np.full((64, 64), n / 4)
        np.fill_diagonal(evenly, n / 2)
        search = simhash.cheapest_parts(evenly, n, 3)
        assert sum(t + 1 for _, t in search) == 4
        rows = sum(len(simhash._variants(len(g), t)) for g, t in search)
        met = sum(n / 2 ** len(g) * len(simhash._variants(len(g), t)) for g, t in search)
        assert rows + met < 400
