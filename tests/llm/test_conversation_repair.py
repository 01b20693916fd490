"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tenantcut.llm import conversation_repair
from tenantcut.llm.conversation_repair import PRICES, Turn, conversation_reports, repair, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Try all edits, with the deletion of everything as the price to beat."""
    best = 3 * len(turns), "D" * len(turns)

    def search(at: int, roles: str, cost: int, audit: str) -> None:
        nonlocal best
        if cost > best[0] or len(roles) > 2 * len(turns) + 2:
            return
        if at == len(turns):
            if SOUND.fullmatch(roles):
                best = min(best, (cost, audit))
        else:
            turn = turns[at]
            search(at + 1, roles, cost + 3, audit + "D")
            if turn.fault not in ("blank", "duplicate"):
                broken = turn.fault == "truncated"
                search(at + 1, roles + turn.role[0], cost + broken, audit + "K")
                for role in "ua":
                    search(at + 1, roles + role, cost + broken + 2, audit + "R")
        for role in "ua":
            search(at, roles + role, cost + 2, audit + "I")

    search(0, "", 0, "")
    return best


@pytest.mark.parametrize("stretch", [256, 2, 1])
def test_repairs_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(5)
    for _ in range(200):
        roles = rng.choices(["system", "user", "assistant", "user", "assistant", " "], k=rng.randint(0, 5))
        turns = [Turn(i, r, "x", rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for i, r in enumerate(roles)]
        done = list(repair(iter(turns)))
        cost = sum(PRICES[edit] + (fault == "truncated" and edit != "D") for *_, fault, edit, _ in done)
        assert (cost, "".join(edit for *_, edit, _ in done)) == cheapest(turns)
        assert SOUND.fullmatch("".join(role[0] for *_, edit, role in done if edit != "D"))
        assert [x[:4] for x in done if x[4] != "I"] == turns


def test_reports_of_odd_conversations(spark):
    rows = [
        (1, 4, "assistant", "Well."), (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Well."),
        (2, None, None, None), (2, 3, "user", " "), (3, 0, "user", "No end"), (None, 0, "user", "Lost?"),
    ]
    turns = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_reports(repaired_turns(turns)).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (2, 0, 1, 0, 1, 3, "KKKD", digest("system:Be brief.", "user:Hi!", "assistant:Well."))
    assert found[2] == (0, 1, 0, 1, 1, 6, "DD", digest())
    assert found[3] == (0, 0, 0, 1, 0, 3, "D", digest())
    assert found[None] == (0, 0, 0, 0, 0, 2, "KI", digest("user:Lost?", "assistant:"))
    assert repaired_turns(turns.limit(0)).count() == 0


def test_a_long_conversation_has_one_report(spark):
    turns = spark.range(3000).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "id || '.' AS text")
    (report,) = conversation_reports(repaired_turns(turns.where("turn <> 1001").repartition(4))).collect()
    # The missing answer is put back empty.
    assert (report.gaps, report.illegal, report.cost, report.audit) == (1, 1, 2, "K" * 1001 + "I" + "K" * 1998)
