"""Training examples of conversations: an exact round trip through the template, and one trainable reply each."""

import random

from tests.llm.rows import words
from unitledger.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
#: Pieces of the template's own marks, made up to confuse it.
PIECES = ["\\", "### ", "</turn>", ": ", "#", "<", "/turn>", "a", " ", "\n", ":", "</turn", "é", "😀"]

#: Made-up turns: nulls, empty texts, equal turn numbers, repeated rows, no assistant, an assistant first, odd roles.
ODD = [
    (1, 0, "user", None), (1, 1, "assistant", ""), (2, None, None, "no number"), (2, 0, "user", "only a question"),
    (3, 0, "assistant", "first"), (3, 0, "assistant", "first"), (4, 1, "a: ### </turn>\\", "odd role"), (4, 2, "assistant", "\\### x"),
    (None, 0, "user", "no conversation"), (None, 1, "assistant", "known"),
]


def expected(rows):
    """Examples by conversation: the turns so far, and the reply to learn."""
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: tuple((x is not None, x) for x in r[1:]))
        said = [(r[2] or "", r[3] or "") for r in turns]
        last = [i for i, t in enumerate(said) if t[0] == "assistant"]
        out[conv] = [(said[: i + 1], said[i][1]) for i in last]
        if not last or last[-1] != len(said) - 1:
            out[conv].append((said, None))
    return out


def test_examples_hold_their_context_and_one_reply(spark):
    rng = random.Random(4)
    rows = ODD + [
        (10 + c, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choice(PIECES) for _ in range(rng.randrange(9))))
        for c in range(60) for t in range(rng.randrange(1, 9))
    ]
    rows += [(500, t, ("user", "assistant")[t % 2], " ".join(words(rng, 3000))) for t in range(40)]
    turns = spark.createDataFrame([r + ("mine",) for r in rows], SCHEMA + ", example string").repartition(4)
    got = {}
    for r in chat.training_examples(turns).collect():
        reply = None if r.loss_start is None else chat.unescape(r.text[r.loss_start:r.loss_end])
        got.setdefault(r.conv_id, []).append((r.example, chat.read_turns(r.text), reply))
    assert got == {c: [(i, *e) for i, e in enumerate(x)] for c, x in expected(rows).items()}


def test_report_reads_back_everything(spark):
    report = {r.conv_id: r for r in chat.example_report(chat.training_examples(spark.createDataFrame(ODD, SCHEMA))).collect()}
    assert {c: r.n_turns for c, r in report.items()} == {1: 2, 2: 2, 3: 2, 4: 2, None: 2}
    assert report[3].loss_chars == 10 and report[2].loss_chars == 0 and report[4].loss_chars == 6


def test_no_turns(spark):
    assert chat.example_report(chat.training_examples(spark.createDataFrame([], SCHEMA))).count() == 0
