"""Repairs of conversations against every sequence of edits, and against turns repaired by hand."""

import itertools
import random
import re

from unitledger.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(turns):
    """The cheapest edits of (initial, must_go, truncated) turns, by trying all of them with up to 2 insertions around each turn."""
    best = None
    choices = []
    for initial, must_go, truncated in turns:
        extra = 3 if truncated else 0
        stays = [] if must_go else [(extra, "K", initial or "x"), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        choices.append([(4, "D", ""), *stays])
    inserted = ["".join(p) for n in range(3) for p in itertools.product("ua", repeat=n)]
    for edits in itertools.product(*choices):
        for gaps in itertools.product(inserted, repeat=len(turns) + 1):
            roles = gaps[0] + "".join(e[2] + g for e, g in zip(edits, gaps[1:]))
            if re.fullmatch(r"(s?(ua)+)?", roles):
                cost = sum(e[0] for e in edits) + 3 * sum(map(len, gaps))
                audit = "I" * len(gaps[0]) + "".join(e[1] + "I" * len(g) for e, g in zip(edits, gaps[1:]))
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_repairs_are_the_cheapest():
    kinds = [(i, g, t) for i in ("s", "u", "a", "") for g, t in ((False, False), (False, True), (True, False))]
    for n in range(3):
        for turns in itertools.product(kinds, repeat=n):
            assert dialogue.cheapest_repair([dialogue.turn_cell(*t) for t in turns]) == brute_force(turns), turns
    rng = random.Random(6)
    for _ in range(6):
        turns = [rng.choice(kinds) for _ in range(3)]
        assert dialogue.cheapest_repair([dialogue.turn_cell(*t) for t in turns]) == brute_force(turns), turns


def test_every_split_gives_the_same_repair():
    rng = random.Random(7)
    for _ in range(200):
        cells = [dialogue.turn_cell(rng.choice(["s", "u", "a", ""]), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(1, 12))]
        one_by_one = cells[0]
        for c in cells[1:]:
            one_by_one = dialogue.join(one_by_one, c)
        assert dialogue.cheapest_repair(cells) == min(one_by_one[dialogue.START, j] for j in dialogue.SOUND if (dialogue.START, j) in one_by_one)


def test_repaired_conversations(spark):
    # Made-up turns, broken on purpose.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye?"),
        (2, None, None, None), (2, 5, "user", " \t"),
        (3, 0, "system", "Be kind."), (3, 1, "user", "So"), (3, 2, "user", "And now?"),
        (None, 0, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame([r + (0,) for r in rows], SCHEMA + ", cost int").repartition(3)
    got = {r.conv_id: r for r in dialogue.repair_conversations(turns).collect()}
    faults = {c: tuple(r)[1:8] for c, r in got.items()}
    assert faults == {
        1: (2, 0, 1, 0, 1, 7, "KKDKI"), 2: (0, 2, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 1, 1, 6, "KKR"), None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert {c: [tuple(t) for t in r.repaired] for c, r in got.items()} == {
        1: [("user", "Hi."), ("assistant", "Hello!"), ("user", "Bye?"), ("assistant", "")], 2: [],
        3: [("system", "Be kind."), ("user", "So"), ("assistant", "And now?")], None: [("user", ""), ("assistant", "Alone.")],
    }


def test_long_conversation(spark):
    rows = [(1, t, "user", f"Question {t}?") for t in range(3000)]
    r = dialogue.repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert r.cost == 4500 and r.audit == "KR" * 1500 and len(r.repaired) == 3000


def test_no_turns(spark):
    assert dialogue.repair_report(dialogue.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
