"""Find benchmark text in training documents with a positional inverted index.

Benchmark items are cut into windows of words. The index stores postings of training
words: which text, at which position, and the words around it. Only the words that
queries start from are stored: each window starts from its rarest word, counted over
the whole corpus. Shifting that word's postings by its place in the window gives all
starts the window could have; the other words' places are then intersected with the
neighbourhood stored beside the posting. Exact phrases need every word in place;
proximity matches need all of them, in any order, within a few extra words.

Equal texts share their postings. A null text has no words. An item without words has
no windows; one shorter than a window is a window of its own.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm.corpus import Scratch, carries_any_columns, read, text_key

WINDOW_WORDS = 13
#: How many words further apart the words of a proximity match may stand.
EXTRA_WORDS = 3
#: A document is contaminated if at least one word in so many is inside a benchmark window.
WORDS_PER_HIT = 20
#: Benchmark words broadcast at once; a larger benchmark is looked up in several blocks.
BLOCK_WORDS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII other than digits and lower-case letters parts words.
_SEPARATORS = "".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).islower()))


def words_of(text: Column) -> Column:
    """Runs of digits, lower-cased ASCII letters and non-ASCII characters."""
    plain = F.btrim(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_SEPARATORS))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(
        F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    )


def windows_of(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, phrase): every run of ``length`` words of every item, or the whole of a shorter item."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (
        items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(length)).alias("phrase")).distinct()
    )


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """The terms in parts small enough to broadcast."""
    parts = max(1, ceil(terms.count() / BLOCK_WORDS))
    if parts == 1:
        return [terms]
    return [terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == i) for i in range(parts)]


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` occurs in all documents."""
    found = [
        docs.select(F.explode(words_of(F.col("text"))).alias("term")).join(F.broadcast(t), "term").groupBy("term").count()
        for t in _blocks(terms)
    ]
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def rarest_starts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(phrase, term, offset): each phrase's rarest word and its place; phrases with a word that never occurs are left out."""
    placed = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term", "left")
    return (
        placed.groupBy("phrase")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")).alias("rarest"))
        .where(F.col("rarest.count") > 0).select("phrase", "rarest.term", "rarest.offset")
    )


def build_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings (term, text, position, first, around) of ``terms`` in all documents.

    ``around`` holds the words up to ``reach`` places before and after; ``first`` is the position of its first word.
    """
    words = docs.select(text_key(F.col("text")).alias("text"), words_of(F.col("text")).alias("words"))
    first = F.greatest(F.col("position") - reach, F.lit(0))
    postings = [
        words.select("text", "words", F.posexplode("words").alias("position", "term")).join(F.broadcast(t), "term")
        .select("term", "text", "position", first.alias("first"),
                F.slice("words", first + 1, F.col("position") - first + reach + 1).alias("around"))
        for t in _blocks(terms)
    ]
    out = postings[0]
    for p in postings[1:]:
        out = out.unionByName(p)
    return out


def phrase_matches(index: DataFrame, starts: DataFrame) -> DataFrame:
    """(text, start, phrase) wherever all words of a phrase stand in their places."""
    start = F.col("position") - F.col("offset")
    here = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("phrase"))
    return (
        index.join(starts, "term").where((start >= 0) & (here == F.col("phrase")))
        .select("text", start.alias("start"), "phrase")
    )


def proximity_matches(index: DataFrame, starts: DataFrame, extra_words: int) -> DataFrame:
    """(text, position, phrase) wherever all distinct words of a phrase stand near its rarest one.

    The words may come in any order, up to ``extra_words`` further from it than the phrase is long. The index
    must reach that far.
    """
    position, first = F.col("position"), F.col("first")
    reach = F.size("phrase") - 1 + extra_words
    low = F.greatest(position - reach, first)
    near = F.slice("around", low - first + 1, position - low + reach + 1)
    return (
        index.join(starts, "term").where(F.size(F.array_except("phrase", near)) == 0).select("text", "position", "phrase")
    )


def indexed_windows(docs: DataFrame, items: DataFrame, scratch: Scratch, reach: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The windows of all items, where to start looking for them, and the index to look in."""
    windows = scratch.keep(windows_of(items), "windows")
    terms = scratch.keep(windows.select(F.explode("phrase").alias("term")).distinct(), "terms")
    counts = scratch.keep(term_counts(docs, terms), "counts")
    starts = scratch.keep(rarest_starts(windows.select("phrase").distinct(), counts), "starts")
    return windows, starts, scratch.keep(build_index(docs, starts.select("term").distinct(), reach), "index")


def benchmark_matches(docs: DataFrame, items: DataFrame, scratch: Scratch, extra_words: int = EXTRA_WORDS) -> DataFrame:
    """(doc_id, item_id, phrase, position, exact): every exact and every proximity match of benchmark windows.

    An exact match is at its first word; a proximity match is at the window's rarest word. Exact matches are
    proximity matches too.
    """
    windows, starts, index = indexed_windows(docs, items, scratch, WINDOW_WORDS - 1 + extra_words)
    exact = phrase_matches(index, starts).select("text", "phrase", F.col("start").alias("position"), F.lit(True).alias("exact"))
    near = proximity_matches(index, starts, extra_words).select("text", "phrase", "position", F.lit(False).alias("exact"))
    found = scratch.keep(exact.unionByName(near).distinct(), "all_matches")
    return (
        docs.select("doc_id", text_key(F.col("text")).alias("text")).join(found, "text").join(windows, "phrase")
        .select("doc_id", "item_id", "phrase", "position", "exact")
    )


def contaminated_texts(docs: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame:
    """(text, n_hit, item_ids) for every text that holds a window: its words inside windows, and the items they are from."""
    windows, starts, index = indexed_windows(docs, items, scratch, WINDOW_WORDS - 1)
    found = scratch.keep(phrase_matches(index, starts).distinct(), "matches")
    places = F.transform(F.collect_set(F.struct("start", F.size("phrase").alias("n"))),
                         lambda m: F.sequence(m["start"], m["start"] + m["n"] - 1))
    hits = found.groupBy("text").agg(F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_hit"))
    owners = found.select("text", "phrase").distinct().join(windows, "phrase").groupBy("text").agg(
        F.sort_array(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("")))).alias("item_ids")
    )
    return scratch.keep(hits.join(owners, "text"), "texts")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (WORDS_PER_HIT * n_hit >= n_words)


def contamination(docs: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items found."""
    found = contaminated_texts(docs, items, scratch)
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit, ids = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.join(found, "text", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


@carries_any_columns
def drop_contaminated(docs: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = contaminated_texts(docs, items, scratch).select(F.col("text").alias("_text"), F.col("n_hit").alias("_hit"))
    marked = docs.withColumn("_text", text_key(F.col("text"))).join(found, "_text", "left")
    clean = F.col("_hit").isNull() | ~is_contaminated(F.col("_hit"), F.size(words_of(F.col("text"))))
    return marked.where(clean).select(*docs.columns)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark windows of 13 words in all documents."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"), Scratch(spark, "decontamination"))
