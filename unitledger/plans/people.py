"""Entity resolution for people: which employee records, arriving lines and request forms are one person.

Two records link when their birth dates are equal and their names agree word by
word, in any order, but for one typo in one word. Latin spellings are brought
to Cyrillic first. Records are never compared pairwise: equal names are merged,
and each remaining name is indexed under the keys that every name one typo away
shares with it. Entities are the connected components of those links.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger import schemas as S
from unitledger.operators.components import connected_components
from unitledger.session import new_work_dir, written
from unitledger.sources.register import read_table

# Python tasks receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Latin letter groups and letters with the Cyrillic letters they stand for; groups are replaced first, in this order.
LATIN_GROUPS = {"shch": "щ", "zh": "ж", "kh": "х", "ts": "ц", "ch": "ч", "sh": "ш"}
LATIN_LETTERS = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абкдефгхииклмнопкрстуввхиз")
# Cyrillic letters that spellings mix up.
MERGED_LETTERS = str.maketrans({"ё": "е", "э": "е", "й": "и", "ы": "и", "ю": "иу", "я": "иа", "ъ": "", "ь": ""})
TYPO_MIN_LETTERS = 3


def name_words(name: str | None) -> str | None:
    """The words of a name in one spelling, sorted and joined by spaces; NULL when it has no letters."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name).lower()
    for latin, letter in LATIN_GROUPS.items():
        text = text.replace(latin, letter)
    text = text.translate(LATIN_LETTERS).translate(MERGED_LETTERS)
    words = "".join(ch if ch.isalpha() else " " for ch in text).split()
    return " ".join(sorted(words)) or None


@F.pandas_udf(T.StringType())
def _name_words(names: pd.Series) -> pd.Series:
    return names.map(name_words, na_action="ignore")


def _without(word: Column, i: Column) -> Column:
    """``word`` without its letter at position ``i`` (from 1)."""
    return F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))


def typo_keys(words: Column) -> Column:
    """Keys that link a name with all names one typo away: an array of (key, whole).

    For each word, the rest of the name goes with the word less one letter: marked with the
    letter's position for replaced letters, unmarked for dropped ones. An unmarked key links
    only when some name has that very word (``whole``), which is then one letter shorter.
    """
    def keys_of(word: Column, at: Column) -> Column:
        rest = F.array_join(F.filter(words, lambda _, j: j != at), " ")
        letters = F.sequence(F.lit(1), F.length(word))

        def key(mark: Column, text: Column, whole: bool) -> Column:
            return F.struct(F.concat_ws("|", rest, mark, text).alias("key"), F.lit(whole).alias("whole"))

        replaced = F.transform(letters, lambda i: key(i.cast("string"), _without(word, i), True))
        dropped = F.transform(letters, lambda i: key(F.lit(""), _without(word, i), False))
        itself = F.array(key(F.lit(""), word, True))
        return (
            F.when(F.length(word) > TYPO_MIN_LETTERS, F.concat(replaced, itself, dropped))
            .when(F.length(word) == TYPO_MIN_LETTERS, F.concat(replaced, itself))
            .otherwise(F.filter(itself, lambda _: F.lit(False)))
        )

    return F.array_distinct(F.flatten(F.transform(words, keys_of)))


def person_records(employees: DataFrame, arrivals: DataFrame, forms: DataFrame) -> DataFrame:
    """(record, name, birth_date) of every employee, arriving line and request form, copies once."""
    def record(kind: str, *ids: str) -> Column:
        return F.concat_ws(":", F.lit(kind), *[F.col(i).cast("string") for i in ids]).alias("record")

    return (
        employees.select(record("employee", "employee_id"), F.col("full_name").alias("name"), "birth_date")
        .unionByName(arrivals.select(
            record("arrival", "arrival_batch", "line_no"), F.col("full_name").alias("name"), "birth_date"))
        .unionByName(forms.select(record("form", "form_id"), F.col("requester_name").alias("name"), "birth_date"))
        .dropDuplicates(["record"])
    )


def resolve_people(records: DataFrame, work_dir: str) -> DataFrame:
    """(record, entity) for every record; entity is the smallest record of the same person.

    A record without a birth date or without letters in its name is a person of its own.
    """
    named = written(records.select("record", "birth_date", _name_words("name").alias("words")), f"{work_dir}/named")
    known = F.col("birth_date").isNotNull() & F.col("words").isNotNull()
    names = written(
        named.where(known).groupBy("birth_date", "words").agg(F.min("record").alias("first")), f"{work_dir}/names"
    )
    keys = written(
        names.select("birth_date", "first", F.inline(typo_keys(F.split("words", " ")))), f"{work_dir}/typo_keys"
    )
    shared = keys.groupBy("birth_date", "key").agg(
        F.min("first").alias("hub"), F.max("first").alias("last"), F.bool_or("whole").alias("linked")
    ).where(F.col("linked") & (F.col("hub") != F.col("last")))
    links = keys.join(shared, ["birth_date", "key"]).select(F.col("first").alias("a"), F.col("hub").alias("b"))
    persons = connected_components(links, f"{work_dir}/components").withColumnRenamed("node", "first")
    entities = names.join(persons, "first", "left").select(
        "birth_date", "words", F.coalesce("component", "first").alias("entity")
    )
    return named.where(known).join(entities, ["birth_date", "words"]).select("record", "entity").unionByName(
        named.where(~known).select("record", F.col("record").alias("entity"))
    )


def employee_entity_resolution_job(spark: SparkSession, base: str) -> DataFrame:
    records = person_records(
        read_table(spark, base, S.EMPLOYEES), read_table(spark, base, S.EMPLOYEE_ARRIVALS),
        read_table(spark, base, S.REQUEST_FORMS),
    )
    return resolve_people(records, new_work_dir(spark, "employee_entity_resolution"))
