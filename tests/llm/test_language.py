"""Languages of held-out made-up texts, ranks against a plain count, and odd rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents
from unitledger.llm import language

SYLLABLES = {"en": "the ing er and sh wh".split(), "de": "sch ung ü ei ß keit".split(), "fr": "eau é qu ç oi aux".split()}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_ranks_match_a_plain_count():
    rng = random.Random(2)
    words = text(rng, "de", 300).split()
    grams = Counter()
    for w in words:
        w = f"\x01{w}\x01"
        grams.update(w[1:-1])
        grams.update(w[i:i + 2] for i in range(len(w) - 1))
        grams.update(w[i:i + 3] for i in range(len(w) - 2))
    code = lambda g: sum(ord(c) << 21 * i for i, c in enumerate(reversed(g)))
    expected = [code(g) for g, _ in sorted(grams.items(), key=lambda x: (-x[1], code(x[0])))][:200]
    assert language.ranked_grams("!? ".join(words).encode(), 200).tolist() == expected


def test_rare_languages_are_learned_among_many_documents(spark):
    docs = spark.range(40_000).selectExpr("IF(id < 20, concat('rare', id), 'en') AS lang", "concat('some words ', id) AS text")
    assert set(language.learn_profiles(docs)) == {"en", *(f"rare{i}" for i in range(20))}


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, text(rng, lang, rng.choice([5, 40, 300])), lang, "a", 1))
    docs = documents(spark, rows).withColumn("score", F.lit("extra"))
    profiles = language.learn_profiles(docs.where("doc_id % 4 <> 2"))
    got = docs.select("lang", "doc_id", language.predicted(F.col("text"), profiles).alias("p")).where("doc_id % 4 = 2").collect()
    assert sum(r.lang == r.p.lang_pred for r in got) >= 0.95 * len(got)
    assert all(0 <= r.p.score <= 1 for r in got)
    odd = documents(spark, ODD + [(1, "12 :-) 34", "en", "a", 3)])
    for r in odd.select("text", language.predicted(F.col("text"), profiles).alias("p")).collect():
        assert (r.p.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert language.learn_profiles(odd.limit(0)) == {}
    assert {r[0] for r in odd.select(language.predicted(F.col("text"), {})["lang_pred"]).collect()} == {"und"}
