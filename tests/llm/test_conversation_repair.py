"""Conversation repair on turns made up for the tests."""

import random
from functools import cache

from souk.llm import conversation_repair
from souk.llm.conversation_repair import cheapest_edits, plan_repairs, repair_conversations, repair_report

TURNS = "conv_id long, turn int, role string, text string, cost string"


def plain_edits(codes):
    """Cost and letters of the cheapest edits, by trying all."""
    @cache
    def best(i, last, inserted):
        made = "a" if last == "u" else "u"
        ways = [(0, "")] if i == len(codes) and last in ("", "a") else []
        step = lambda cost, letter, way: (cost + way[0], letter + way[1])
        if inserted < 3:
            ways.append(step(3, "I", best(i, made, inserted + 1)))
        if i < len(codes):
            ways.append(step(4, "D", best(i + 1, last, 0)))
            role, extra = codes[i].lower(), 3 * codes[i].isupper()
            if not role.isdigit():
                ways.append(step(3 + extra, "R", best(i + 1, made, 0)))
                if last + role in ("s", "u", "su", "ua", "au"):
                    ways.append(step(extra, "K", best(i + 1, role, 0)))
        return min(ways, default=(1 << 40, ""))
    return best(0, "", 0)


def test_edits_are_the_cheapest_and_sort_first():
    rng = random.Random(3)
    for _ in range(1500):
        codes = "".join(rng.choices("suaxSUAX013", weights=[1, 4, 4, 1, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 9)))
        assert cheapest_edits(codes) == plain_edits(codes), codes


def test_faults_edits_and_turns(spark):
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 1, "user", "Hello?", "x"), (1, 5, "assistant", "Hi!\n", "x"),
            (2, None, None, None, None), (2, 3, "assistant", "Yes", "x"), (None, 1, "user", "Whose is this?", "x"),
            (3, 0, "user", "Why?", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    plans = {r.conv_id: tuple(r)[1:] for r in plan_repairs(turns).collect()}
    # Conversation: gaps, blank, duplicate, truncated, illegal, cost, edits.
    assert plans == {1: (3, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 0, 1, 1, 8, "DD"), 3: (0, 0, 0, 0, 0, 3, "KI")}
    repaired = repair_conversations(turns, plan_repairs(turns)).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in repaired] == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!\n"), (3, 0, "user", "Why?"), (3, 1, "assistant", "")]


def test_blocks_give_what_the_whole_conversation_gives(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["a.", "b?", "c", " ", f"{turn}."]), None)
            for conv in range(12) for turn in range(rng.randint(1, 60))]
    turns = spark.createDataFrame(rows, TURNS)
    whole = sorted(map(tuple, plan_repairs(turns).collect()))
    for short in (1, 1000):
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 7)
        monkeypatch.setattr(conversation_repair, "SHORT_TURNS", short)
        assert sorted(map(tuple, plan_repairs(turns).collect())) == whole


def test_conversations_without_turns_and_long_texts(spark):
    none = spark.createDataFrame([], TURNS)
    assert plan_repairs(none).count() == repair_report(none, none).count() == 0
    ids = spark.createDataFrame([(7,), (None,)], "conv_id long")
    assert [r[1:8] for r in repair_report(none, ids).collect()] == [(0, 0, 0, 0, 0, 0, "")]
    long = spark.createDataFrame([(1, 0, "user", "why? " * 1_000_000, None), (1, 1, "assistant", "so. " * 1_000_000, None)], TURNS)
    assert repair_report(long, long).first().audit == "KK"
