import random
from collections import defaultdict

import pytest

from lotwise.llm import turn_repair
from lotwise.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def cheapest(turns):
    """The cheapest edits, first in the alphabet, and the repaired turns, by trying all of them from the end."""
    best = {"": (0, "", ()), "system": (6, "II", (("user", ""), ("assistant", ""))), "user": (3, "I", (("assistant", ""),)), "assistant": (0, "", ())}
    for role, text, fault in reversed(turns):
        here = {}
        for state in best:
            options = [(best[state][0] + 4, "D" + best[state][1], best[state][2])]
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                if role == NEXT[state] or (role == "system" and not state):
                    cost, edits, rest = best[role]
                    options.append((cost + extra, "K" + edits, ((role, text), *rest)))
                cost, edits, rest = best[NEXT[state]]
                options.append((cost + extra + 3, "R" + edits, ((NEXT[state], text), *rest)))
            here[state] = min(options)
        for _ in range(3):
            here = {s: min(o, (here[NEXT[s]][0] + 3, "I" + here[NEXT[s]][1], ((NEXT[s], ""), *here[NEXT[s]][2]))) for s, o in here.items()}
        best = here
    return best[""]


def brute_force(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    reports, repaired = {}, {}
    for conv, turns in conversations.items():
        turns.sort()
        seen, marked = set(), []
        for *_, role, text in turns:
            shown = text.strip()
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = {n for known, n, *_ in turns if known}
        faults = [m[2] for m in marked]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:])]
        cost, edits, repaired[conv] = cheapest(marked)
        reports[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits)
    return reports, repaired


def made_up_turns():
    """Made-up conversations with all kinds of damage, one of them long."""
    draw = random.Random(11)
    rows = []
    for conv in range(60):
        for turn in range(500 if conv == 7 else draw.randrange(1, 9)):
            role = draw.choice(("user", "assistant")) if draw.random() < 0.3 else ("user", "assistant")[turn % 2]
            role = draw.choice(("system", "tool", None, "")) if draw.random() < 0.1 else role
            text = draw.choice(("Yes.", "No", " ", None, "", "Why? \n")) if draw.random() < 0.3 else f"Text {draw.random()}."
            rows += [(conv, None if draw.random() < 0.03 else turn, role, text)] * (2 if draw.random() < 0.05 else 1)
    return rows + [(None, 1, "assistant", "Alone.")]


@pytest.mark.parametrize("block_turns", [turn_repair.BLOCK_TURNS, 4])
def test_repairs_equal_brute_force(spark, monkeypatch, block_turns):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block_turns)
    rows = made_up_turns()
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    reports, texts = brute_force(rows)
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == reports
    got = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        got[r["conv_id"]].append((r["role"], r["text"]))
    assert {c: tuple(t) for c, t in got.items()} == {c: t for c, t in texts.items() if t}


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and repaired.count() == 0
