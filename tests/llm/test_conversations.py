"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import itertools
import random

from cuewise.llm.conversations import cheapest_edits, conversation_report, repair_edits, repaired_turns

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(turns):
    """The least (cost, initials) by going through all turns and keeping the best for each last role."""
    best = {"": (0, "")}

    def inserted(best):
        for _ in range(3):
            for role, (cost, edits) in list(best.items()):
                then = "a" if role == "u" else "u"
                best[then] = min(best.get(then, (10**9, "")), (cost + 3, edits + "I"))
        return best

    for turn in turns:
        after = {}
        for role, (cost, edits) in inserted(best).items():
            options = [(role, 4, "D")]
            if turn != "x":
                extra = 3 if turn.isupper() else 0
                options.append(("a" if role == "u" else "u", 3 + extra, "R"))
                if turn.lower() in NEXT[role]:
                    options.append((turn.lower(), extra, "K"))
            for then, more, edit in options:
                after[then] = min(after.get(then, (10**9, "")), (cost + more, edits + edit))
        best = after
    return min(best for role, best in inserted(best).items() if role in ("", "a"))


def test_short_conversations_get_the_least_cheapest_edits():
    for size in range(6):
        for turns in itertools.product("suaUxoO", repeat=size):
            assert cheapest_edits("".join(turns)) == plain_edits(turns)


def test_pieces_give_the_same_edits_as_the_whole():
    draw = random.Random(5)
    for size in [17, 32, 33, 100, 400] * 20:
        turns = "".join(draw.choices("suaSUAxoO", (1, 8, 8, 1, 1, 1, 2, 1, 1), k=size))
        assert repair_edits(turns) == plain_edits(turns)
    assert repair_edits("u" * 1000)[0] == 1500


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),                                     # good
        (2, 5, "user", "Why"), (2, 7, "assistant", "So. \n"), (2, 7, "assistant", "So. \n"),      # cut short, a gap, repeated
        (3, 1, "user", "One."), (3, 2, "user", "Two."), (3, None, None, None), (3, 3, "assistant", "Ok?"),
        (4, None, "tool", "\t"), (5, 2, "system", "Rules."),
    ]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, kind string")
    report = conversation_report(turns)
    assert {row[0]: tuple(row)[1:] for row in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 0, 1, 1, 1, 7, "KKD"), 3: (0, 1, 0, 0, 2, 7, "DKIKK"), 4: (0, 1, 0, 0, 0, 4, "D"),
        5: (0, 0, 0, 0, 0, 4, "D")}
    said = {}
    for row in repaired_turns(turns, report).orderBy("conv_id", "place").collect():
        said.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert said == {1: [("user", "Hi."), ("assistant", "Hello!")], 2: [("user", "Why"), ("assistant", "So. \n")],
                    3: [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "Ok?")]}


def test_one_conversation_may_be_very_long(spark):
    rows = spark.range(60000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    found = conversation_report(rows).collect()
    assert [(row["cost"], row["audit"]) for row in found] == [(0, "K" * 60000)]
    assert repaired_turns(rows, conversation_report(rows)).count() == 60000


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_report(none).count() == 0 and repaired_turns(none, conversation_report(none)).count() == 0
