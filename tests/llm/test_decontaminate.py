"""Benchmark matches against a search of every window in every document."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, words
from unitledger.llm import decontaminate
from unitledger.llm.corpus import Scratch


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items, n=13):
    windows = {}
    for item, text in items:
        w = tokens(text)
        for i in range(max(1, len(w) - n + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add("" if item is None else str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, ids = tokens(text), set(), set()
        for k in lengths:
            for i in range(len(w) - k + 1):
                if (p := tuple(w[i:i + k])) in windows:
                    hit |= set(range(i, i + k))
                    ids |= windows[p]
        sha = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out.append((str(doc), len(w), len(hit), len(ids), sha, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


def corpus():
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, rng.choice([3, 12, 13, 20, 40]), 300))) for i in range(15)]
    items += [(20, None), (21, " ?! "), (None, "Only Here, é9"), (3, items[3][1]), (22, "absent " + items[4][1])]
    docs = []
    for i in range(80):
        w = words(rng, rng.randrange(5, 400), 300)
        for _ in range(rng.randrange(3)):
            piece = rng.choice(items)[1] or ""
            at = rng.randrange(len(w))
            w[at:at] = piece.upper().split()[rng.randrange(3):]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w)))
    docs += [r[:2] for r in ODD] + [docs[5], docs[6], (99, "x only here é9 only here é9"), (98, "w1 " * 20_000)]
    return docs, items


def test_matches_equal_a_full_search(spark):
    docs, items = corpus()
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(documents(spark, docs), table, Scratch(spark, "test")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == plain(docs, items)


def test_contaminated_documents_go(spark):
    docs, items = corpus()
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = documents(spark, docs).withColumn("n_hit", F.lit("extra"))
    left = decontaminate.drop_contaminated(rows, table, Scratch(spark, "test"))
    assert left.columns == rows.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(r[0] for r in plain(docs, items) if not r[-1])


def test_no_benchmark_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ODD)
    assert decontaminate.contamination(docs, none, Scratch(spark, "test")).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(docs.limit(0), none, Scratch(spark, "test")).count() == 0


def test_proximity_allows_order_and_gaps(spark):
    docs = documents(spark, [(1, "red big old house"), (2, "old x red house big"), (3, "red big x x x x old house"), (4, "red big")])
    phrases = spark.createDataFrame([(["red", "big", "old", "house"],)], "phrase array<string>")
    starts = decontaminate.rarest_starts(phrases, decontaminate.term_counts(docs, phrases.select(F.explode("phrase").alias("term"))))
    index = decontaminate.build_index(docs, starts.select("term"), 6)
    found = decontaminate.proximity_matches(index, starts, 1).select("text").distinct().count()
    assert found == 2
    assert decontaminate.phrase_matches(index, starts).count() == 1


def test_whole_windows_match_by_proximity(spark):
    w = [f"n{i}" for i in range(13)]
    spread = " ".join([*w[:6], "x", "y", *w[6:]])
    # The first word is the rarest, so the last one stands as far from it as a match allows.
    docs = documents(spark, [(1, " ".join(w)), (2, spread), (3, spread.replace("y", "y x x")), (4, " ".join(w[1:]))])
    items = spark.createDataFrame([(7, " ".join(w))], "item_id long, text string")
    got = decontaminate.benchmark_matches(docs, items, Scratch(spark, "test"), extra_words=2).collect()
    assert sorted((r.doc_id, r.item_id, r.position, r.exact) for r in got) == [(1, 7, 0, False), (1, 7, 0, True), (2, 7, 0, False)]
