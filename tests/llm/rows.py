"""Small made-up corpora for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Rows that trip careless code: nulls everywhere, no words, only spaces, odd separators, repeated rows.
ODD = [
    (None, None, None, None, None),
    (900, None, "en", "a", 0),
    (901, "", "en", None, 0),
    (902, " \t\n\r ", None, "a", 5),
    (903, "one", "en", "b", 3),
    (904, "é ü   ñ", "fr", "b", 7),
    (905, "same row", "en", "c", 8),
    (905, "same row", "en", "c", 8),
    (None, "no id here", "en", "c", 10),
]


def words(rng: random.Random, n: int, vocabulary: int = 500) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, rows):
    """A documents table from (doc_id, text) pairs or full rows, over a few partitions."""
    full = [r if len(r) == 5 else (r[0], r[1], "en", "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
