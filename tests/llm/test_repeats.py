"""Repeated words and bytes against a count of every window."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.rows import ODD, documents, words
from unitledger.llm import phrases, repeats, suffixes
from unitledger.llm import textbytes as tb
from unitledger.llm.corpus import Scratch


def plain(units_of, rows, window, joint):
    """(id, units, removed, runs, hash of what is left) per row, from a count of all windows."""
    texts = [units_of(t) for _, t in rows]
    counts = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if counts[tuple(t[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = joint([x for x, g in zip(t, gone) if not g])
        out.append((str(doc), len(t), sum(gone), runs, sha256(kept).hexdigest()))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    shared = [words(rng, n) for n in (12, 15, 40, 100)]
    rows = []
    for i in range(120):
        w = words(rng, rng.randrange(1, 150))
        for _ in range(rng.randrange(3)):
            piece = rng.choice(shared)
            a, z = sorted(rng.sample(range(len(piece) + 1), 2))
            at = rng.randrange(len(w) + 1)
            w[at:at] = piece[a:z]
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(w)))
    edited = rows[7][1].replace("w1", "é1")
    rows += [rows[3], (500, rows[7][1]), (501, edited), (502, "ab " * 700), (503, "x " + "ab " * 30 + "y"), (504, "z" * 900)]
    rows += [(505, "q r s t u v " * 3), (506, " ".join(words(rng, 30_000, 10**6)))]
    return rows + [r[:2] for r in ODD]


def shared_by_all(seed):
    """One passage in every text, with other words around it, some of which recur."""
    rng = random.Random(seed)
    passage, beside = words(rng, 40), [words(rng, n) for n in (1, 3, 6, 9)]
    rows = []
    for i in range(80):
        a, z = rng.randrange(0, 20), rng.randrange(20, 41)
        rows.append((i, " ".join(
            words(rng, 9) + rng.choice(beside) + passage[a * (i % 3 == 0):z if i % 4 == 0 else 40] + rng.choice(beside) + words(rng, 9))))
    return rows + [(100, "ab " * 200), (101, "x y " * 90 + "ab " * 50)]


@pytest.mark.parametrize("make", [corpus, shared_by_all])
def test_split_seeds_give_the_same_result(spark, monkeypatch, make):
    monkeypatch.setattr(repeats, "SPLIT_BYTES", 600)
    rows = make(3)
    split = phrases.remove_repeated_passages(documents(spark, rows), Scratch(spark, "test"), window=12, seed=4)
    expected = plain(lambda t: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")], rows, 12, b" ".join)
    got = phrases.passage_counts(split).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == [(*r[:3], r[4]) for r in expected]
    split = suffixes.remove_repeated_bytes(documents(spark, rows), Scratch(spark, "test"), window=50, seed=11)
    got = suffixes.byte_counts(split).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == plain(lambda t: (t or "").encode(), rows, 50, bytes)


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_a_count_of_all_windows(spark, seed):
    rows = corpus(seed)
    split = phrases.remove_repeated_passages(documents(spark, rows), Scratch(spark, "test"), window=12, seed=4)
    got = phrases.passage_counts(split).collect()
    expected = plain(lambda t: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")], rows, 12, b" ".join)
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == [(*r[:3], r[4]) for r in expected]


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_a_count_of_all_windows(spark, seed):
    rows = corpus(seed)
    split = suffixes.remove_repeated_bytes(documents(spark, rows), Scratch(spark, "test"), window=50, seed=11)
    got = suffixes.byte_counts(split).collect()
    expected = plain(lambda t: (t or "").encode(), rows, 50, bytes)
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == expected


def test_kept_texts_and_removed_spans_are_returned(spark):
    again = "a b c d e f"
    docs = documents(spark, [(1, f" one\n two {again}\nlast  é\n"), (2, f"{again} x"), (3, "left\n alone "), (4, None)])
    got = phrases.remove_repeated_passages(docs, Scratch(spark, "test"), window=5, seed=2).collect()
    assert {r.doc_id: (r.kept, [tuple(s) for s in r.removed]) for r in got} == {
        1: (" one\n two last  é\n", [(2, 8)]), 2: ("x", [(0, 6)]), 3: ("left\n alone ", []), 4: ("", []),
    }
    got = suffixes.remove_repeated_bytes(docs, Scratch(spark, "test"), window=9, seed=4).collect()
    assert {r.doc_id: (bytes(r.kept).decode(), [tuple(s) for s in r.removed]) for r in got} == {
        1: (" one\n two \nlast  é\n", [(10, 21)]), 2: (" x", [(0, 11)]), 3: ("left\n alone ", []), 4: ("", []),
    }


def test_empty_table(spark):
    none = documents(spark, ODD).limit(0)
    assert phrases.remove_repeated_passages(none, Scratch(spark, "test")).count() == 0
    assert suffixes.remove_repeated_bytes(none, Scratch(spark, "test")).count() == 0


def test_refined_buckets_hold_equal_windows():
    rng = np.random.default_rng(3)
    for window in (3, 8, 13, 37):
        data = rng.integers(0, 3, 900).astype(np.uint8)
        data[500:700] = data[100:300]
        starts = tb.run_starts(np.array([0, 450, 900]), window)
        buckets = suffixes.shared_windows(data, starts, window)
        content = [data[s:s + window].tobytes() for s in starts]
        for i in range(0, len(starts), 7):
            same = [j for j, c in enumerate(content) if c == content[i]]
            if len(same) > 1:
                assert buckets[i] >= 0 and (np.flatnonzero(buckets == buckets[i]) == same).all()


def test_suffixes_that_run_out_of_their_text_are_not_sorted_again(monkeypatch):
    sizes = []
    numbered = suffixes._numbered
    monkeypatch.setattr(suffixes, "_numbered", lambda keys: sizes.append(len(keys)) or numbered(keys))
    text = np.random.default_rng(5).integers(0, 256, 450).astype(np.uint8)
    starts = tb.run_starts(np.array([0, 450, 900]), 400)
    assert (suffixes.shared_windows(np.concatenate([text, text]), starts, 400) >= 0).all()
    assert sizes == [900, *(2 * (451 - depth) for depth in (16, 32, 64, 128, 256, 400))]
