"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

import hashlib
import random

import pytest

from starmart.llm import conversations

TURNS = "conv_id long, turn int, role string, text string, place long, cost long"


def best_repair(turns):
    """The least (cost, audit) of all edits that lead to a proper conversation."""
    best, waiting = (len(turns), "D" * (len(turns) // 2)), [(0, "", 0, "")]
    while waiting:
        cost, audit, k, last = waiting.pop()
        if cost > best[0]:
            continue
        if 2 * k == len(turns) and last in ("", "a"):
            best = min(best, (cost, audit))
        follows = {"": "us", "s": "u", "u": "a", "a": "u"}[last]
        waiting.append((cost + 5, audit + "I", k, follows[0]))
        if 2 * k < len(turns):
            speaker, fault = turns[2 * k:2 * k + 2]
            waiting.append((cost + 2, audit + "D", k + 1, last))
            if fault in ".t":
                cost += 5 * (fault == "t")
                waiting.append((cost + 1, audit + "R", k + 1, follows[0]))
                if speaker in follows:
                    waiting.append((cost, audit + "K", k + 1, speaker))
    return best


@pytest.mark.parametrize("piece", [1, 2, 3, 16])
def test_repair_equals_full_search(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    conversations.repair_piece.cache_clear()
    rng = random.Random(piece)
    for _ in range(500):
        turns = "".join(rng.choice("suauaux ") + rng.choice("....ttbd") for _ in range(rng.randrange(7)))
        assert conversations.repair(turns) == best_repair(turns), turns


def repaired(spark, turns):
    table = spark.createDataFrame([(*t, 1, 1) for t in turns], TURNS)
    report, kept = conversations.repair_conversations(table)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(kept).collect()}
    texts = {}
    for r in sorted(kept.collect(), key=lambda r: r.turn):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}, texts


def test_faults_and_repaired_turns(spark):
    report, texts = repaired(spark, [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Bye."), (1, 4, "user", "Bye."),
        (1, 5, "assistant", "See you?\n"),
        (2, 3, "system", "Be brief."), (2, None, "user", " \t"), (2, 5, "user", "cut off"), (2, 6, "assistant", "Fine."),
        (3, None, None, None), (None, 1, "tool", "Odd."), (None, 2, "assistant", "Yes.")])
    assert report[1] == (2, 0, 1, 0, 1, 2, "KKKDK")
    assert texts[1] == ["user:Hello.", "assistant:Hi!", "user:Bye.", "assistant:See you?\n"]
    assert report[2] == (1, 1, 0, 1, 1, 5, "DRDK") and texts[2] == ["user:Be brief.", "assistant:Fine."]
    assert report[3] == (0, 1, 0, 0, 0, 2, "D") and 3 not in texts
    assert report[None] == (0, 0, 0, 0, 1, 1, "RK") and texts[None] == ["user:Odd.", "assistant:Yes."]


def test_long_conversation_and_empty_table(spark):
    turns = [(9, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(2500) if k != 1000]
    report, texts = repaired(spark, turns + [(9, 3000, "user", "x" * 200_000 + ".")])
    assert report[9][:5] == (501, 0, 0, 0, 1) and len(texts[9]) % 2 == 0
    assert repaired(spark, []) == ({}, {})
