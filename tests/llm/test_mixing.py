"""Targets against a step-by-step sharing, and samples against their targets."""

import random

import pytest

from tests.llm.rows import ODD, documents, words
from unitledger.llm import mixing
from unitledger.llm.corpus import Scratch


def plain_targets(sizes):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in capped)
        share = sum(weight[s] for s in names if s not in capped)
        target = {s: 2 * sizes[s] if s in capped else rest * weight[s] / share for s in names}
        above = {s for s in names if s not in capped and target[s] > 2 * sizes[s]}
        if not above:
            return target
        capped |= above


@pytest.mark.parametrize("seed", [1, 2])
def test_each_source_comes_near_its_target(spark, seed):
    rng = random.Random(seed)
    rows = [r for r in ODD]
    for i in range(1500):
        source = rng.choice(["big"] * 8 + ["B", "é", "zz", None, "\U0001F600", "�"])
        rows.append((i, " ".join(words(rng, rng.randrange(1, 60))), "en", source, 1))
    docs = documents(spark, rows)
    got = mixing.mix(docs, Scratch(spark, "test")).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken <= 2 * r.size
    target = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    again = mixing.mix(docs.repartition(7), Scratch(spark, "test")).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    out = mixing.mixed_documents(docs, Scratch(spark, "test"))
    assert out.columns == docs.columns
    assert out.count() == sum(r.copies for r in got)


def test_sources_of_equal_size_share_the_whole_total(spark):
    sizes = {s: 1000 for s in "abcdefgh"}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))
    assert sum(r.target for r in got) == pytest.approx(12_000)


def test_empty_table(spark):
    none = documents(spark, ODD).limit(0)
    assert mixing.mix(none, Scratch(spark, "test")).count() == 0
    assert mixing.mixed_documents(none, Scratch(spark, "test")).count() == 0
