import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from textbayes.llm import conversations
from textbayes.llm.conversations import repair, text_digests

SCHEMA = "conv_id long, turn int, role string, text string"


def in_order(rows):
    """Null turns first; messages of one turn by role and text."""
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "", row[2] or ""))


def by_hand(rows):
    """Counts, cost, audit and repaired lines of one conversation, trying every edit of every message in turn."""
    rows = [(turn, role or "", text or "") for turn, role, text in in_order(rows)]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        faults.append(fault)
        seen.add((role, text))

    def legal(letters):
        return re.fullmatch("s?(ua)*u?", letters)

    @lru_cache(None)
    def best(at, last, inserted):
        """Cheapest edits from a message on: cost, audit, lines.  ``last`` is all that later roles depend on."""
        found = []
        if at == len(rows) and last in ("", "ua"):
            found.append((0, "", ()))
        if inserted < 3:
            for role in ("user", "assistant"):
                if legal(last + role[0]):
                    cost, audit, lines = best(at, shorter(last + role[0]), inserted + 1)
                    found.append((cost + 3, "I" + audit, (f"{role}:", *lines)))
        if at < len(rows):
            _, role, text = rows[at]
            cost, audit, lines = best(at + 1, last, 0)
            found.append((cost + 4, "D" + audit, lines))
            if faults[at] in ("", "truncated"):
                more = 3 if faults[at] else 0
                for name, cost_here, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                    if name and legal(last + name[0]):
                        cost, audit, lines = best(at + 1, shorter(last + name[0]), 0)
                        found.append((cost + cost_here + more, edit + audit, (f"{name}:{text}", *lines)))
        return min(found, default=(10**9, "", ()), key=lambda x: x[:2])

    def shorter(letters):
        return "ua" if letters.endswith("a") else letters if letters in ("", "s") else "u"

    cost, audit, lines = best(0, "", 0)
    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None,
    }


@pytest.mark.parametrize("block_bits", [1, 10])
def test_repairs_equal_the_best_of_all_edits(spark, monkeypatch, block_bits):
    """Made-up chat turns with all kinds of faults; small blocks make long conversations of few messages."""
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    dice = random.Random(3)
    rows = [(5, 0, "user", "Hello."), (6, None, None, None), (7, 1, "", "Hm."), (None, 2, "assistant", "Nobody?")]
    for conv_id in range(10, 160):
        for _ in range(dice.randrange(1, 14)):
            turn, role = dice.choice([None, *range(9)]), dice.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conv_id, turn, role, dice.choice(["Yes.", "No", "Why? ", " \n", None, f"It is {dice.random()}.", "é!"])))
    rows += [(200, i // 3, "user", "Again and again.") for i in range(50)]
    reports, messages = repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    digests = {row.conv_id: row.sha256 for row in text_digests(messages).collect()}
    found = {row.conv_id: row.asDict() | {"sha256": digests.get(row.conv_id)} for row in reports.collect()}
    expected = defaultdict(list)
    for conv_id, *row in rows:
        expected[conv_id].append(tuple(row))
    assert found == {conv_id: {"conv_id": conv_id} | by_hand(group) for conv_id, group in expected.items()}


def test_repaired_messages(spark):
    rows = [(1, 0, "user", "Made-up question?"), (1, 1, "user", "An answer under the wrong role."), (1, 2, "user", " ")]
    reports, messages = repair(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(row) for row in messages.collect()] == [(1, "user", rows[0][3]), (1, "assistant", rows[1][3])]
    assert [(row.blank, row.illegal, row.cost, row.audit) for row in reports.collect()] == [(1, 2, 7, "KRD")]


def test_no_messages(spark):
    reports, messages = repair(spark.createDataFrame([], SCHEMA))
    assert reports.collect() == messages.collect() == text_digests(messages).collect() == []
