import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from txnscope.llm.conversation_repair import repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, place int"
FULL = re.compile("(s?(ua)+)?")


def key(value):
    return (value is not None, value)


def repaired(rows):
    """Brute force: every script of edits, the cheapest first, then the least in ASCII."""
    rows = sorted(((turn, role or " ", text or " ") for turn, role, text in rows), key=lambda r: (key(r[0]), r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        core = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None

    def extend(at, cost, audit, turns):
        nonlocal best
        if best and cost > best[0]:
            return
        initials = "".join(role[0] for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials):
            return
        if at == len(rows) and FULL.fullmatch(initials) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, turns
        if len(audit) < len(rows) + 3:
            for role in ("user", "assistant"):
                extend(at, cost + 5, audit + "I", [*turns, (role, "")])
        if at < len(rows):
            _, role, text = rows[at]
            extend(at + 1, cost + 2, audit + "D", turns)
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                extend(at + 1, cost + extra, audit + "K", [*turns, (role, text)])
                for other in ("user", "assistant"):
                    extend(at + 1, cost + extra + 1, audit + "R", [*turns, (other, text)])

    extend(0, 0, "", [])
    numbers = {turn for turn, _, _ in rows if turn is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    report = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
              sum(pair not in ("su", "ua", "au") for pair in pairs), best[0], best[1],
              hashlib.sha256("\n".join(f"{role}:{text}" for role, text in best[2]).encode()).hexdigest())
    return report, best[2]


def conversations(seed, count):
    """Made-up chat turns with every fault, also without numbers, roles or texts."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(count):
        for _ in range(rng.randint(1, 6)):
            rows.append((None if conv_id == 3 else conv_id + 2**60, rng.choice([None, *range(7)]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                         rng.choice(["Yes.", "No!", "Why? \n", "And", "", " \t", None, f"{rng.random()}."])))
    return rows


@pytest.mark.parametrize("batch_rows", [3, 500])
def test_repairs_are_the_cheapest(spark, monkeypatch, batch_rows):
    monkeypatch.setattr("txnscope.llm.text.ROWS_PER_BATCH", batch_rows)
    rows = conversations(batch_rows, 150)
    turns = spark.createDataFrame([(*row, 1) for row in rows], TURNS)
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(row)
    expected = {conv_id: repaired(group) for conv_id, group in grouped.items()}
    assert {row.conv_id: tuple(row)[1:] for row in repair_report(turns).collect()} == {k: v[0] for k, v in expected.items()}
    found = defaultdict(list)
    for row in repaired_turns(turns).orderBy("conv_id", "place").collect():
        assert row.place == len(found[row.conv_id])
        found[row.conv_id].append((row.role, row.text))
    assert found == {k: v[1] for k, v in expected.items() if v[1]}


def test_long_conversation_and_no_rows(spark):
    rows = spark.range(60_000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    (report,) = repair_report(rows).collect()
    assert (report.audit, report.cost, report.gaps, report.illegal) == ("K" * 60_000, 0, 0, 0)
    assert repair_report(rows.where("false")).count() == 0
