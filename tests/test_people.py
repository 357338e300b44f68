"""Person links against a pairwise comparison of all records."""

import datetime as dt
from itertools import combinations

import pytest

from tests.conftest import data
from unitledger import schemas as S
from unitledger.plans import people
from unitledger.session import new_work_dir
from unitledger.sources.register import read_table


def one_typo(a: str, b: str) -> bool:
    if min(len(a), len(b)) < 3 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def same_person(a: str, b: str) -> bool:
    left, right = a.split(), b.split()
    for w in list(left):
        if w in right:
            left.remove(w)
            right.remove(w)
    # Equal words always pair up first: any other pairing with one typo leaves the same two words over.
    return not left and not right or len(left) == len(right) == 1 and one_typo(left[0], right[0])


def expected_entities(rows) -> dict:
    parent = {r.record: r.record for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_date = {}
    for r in rows:
        words = people.name_words(r.name)
        if r.birth_date is not None and words:
            by_date.setdefault(r.birth_date, []).append((r.record, words))
    for same_date in by_date.values():
        for (r1, w1), (r2, w2) in combinations(same_date, 2):
            if same_person(w1, w2):
                a, b = sorted((root(r1), root(r2)))
                parent[b] = a
    return {r: root(r) for r in parent}


def test_name_words_ignore_script_case_order_and_composition():
    assert people.name_words("Щукин Пётр") == people.name_words("petr SHCHUKIN")
    assert people.name_words("Йорг") == people.name_words("Йорг")
    assert people.name_words("Иванов Пётр") != people.name_words("Петров Иван")
    assert people.name_words(" 12 - ") is None and people.name_words(None) is None


def test_links_allow_one_typo_in_one_word(spark):
    # made-up people for the test
    d, other = dt.date(1980, 1, 2), dt.date(1990, 3, 4)
    names = {
        "a": ("Абрамович Иван", d), "b": ("Рабинович Иван", d), "c": ("Иван Абрамовичч", d), "d": ("Иван Абромович", d),
        "e": ("Абромовичч Иван", other), "f": ("Иван", d), "g": ("Ли Ан", d), "h": ("Ле Ан", d), "i": ("Ким Ан", d),
        "j": ("Кима Ан", d), "k": ("Абрамович Иван", None), "l": ("", d), "m": (None, d), "n": ("аб аб вгд", d),
        "o": ("аб вгд вгд", d), "p": ("жабвг Олег", d), "q": ("абвгж Олег", d), "r": ("Абромович Иван", other),
    }
    rows = spark.createDataFrame([(k, *v) for k, v in names.items()], "record string, name string, birth_date date")
    got = {r.record: r.entity for r in people.resolve_people(rows, new_work_dir(spark, "test-people")).collect()}
    assert got == expected_entities(rows.collect())
    assert got["a"] == got["c"] == got["d"] == "a" and got["r"] == "e" and got["j"] == "i"
    assert all(got[x] == x for x in "befghiklmnopq")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolution_matches_pairwise_comparison(spark, folder):
    base = data(folder)
    records = people.person_records(*(read_table(spark, base, t) for t in (
        S.EMPLOYEES, S.EMPLOYEE_ARRIVALS, S.REQUEST_FORMS)))
    out = people.employee_entity_resolution_job(spark, base).collect()
    assert len(out) == len({r.record for r in out})
    assert {r.record: r.entity for r in out} == expected_entities(records.collect())
