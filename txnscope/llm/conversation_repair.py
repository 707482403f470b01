"""Repairs conversations whose turns are lost, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with an assistant's.  The cheapest edits
that make one are found by dynamic programming over the turns, in two passes over
rows dealt by conversation and sorted by turn.  The first runs from the last turn
to the first; for each turn it notes the best edit after every state a repaired
beginning can be in.  These notes travel with the rows through Spark's second sort,
which spills them where a conversation is long.  The second pass runs forward and
follows them.  Both carry a few numbers from one Arrow batch to the next, so memory
does not grow with a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.llm.text import use_text_batches

BLANKS = " \t\n\x0b\x0c\r"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# What a repaired beginning ends with: nothing yet, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # what may follow, but for a system turn at the start
ROLES = (None, "system", "user", "assistant")
# Costs of what is still missing after the last turn.
MISSING = (0, 2 * INSERT_COST, INSERT_COST, 0)

Cells = Iterator[tuple]


def _after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn whose role begins with ``initial``; None if it cannot stand there."""
    if initial == "s" and state == NOTHING:
        return SYSTEM
    return NEXT[state] if ROLES[NEXT[state]][0] == initial else None


def best_edits(initial: str, fault: str | None, later: tuple[int, ...]) -> tuple[str, tuple[int, ...]]:
    """For each state before a turn the first of the cheapest edits, and the costs from there on.

    ``later`` has the costs after the turn by state.  Edits are D(elete),
    I(nsert a turn before this one), K(eep) and R(ename the role); of equal costs
    the first letter wins.
    """
    best = []
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for state in range(4):
        options = [(DELETE_COST + later[state], "D")]
        if fault not in ("blank", "duplicate"):
            kept = _after_keeping(state, initial)
            if kept is not None:
                options.append((extra + later[kept], "K"))
            options.append((REROLE_COST + extra + later[NEXT[state]], "R"))
        best.append(min(options))
    for _ in range(2):  # a state is at most two insertions from any other that it can reach
        best = [min(best[state], (INSERT_COST + best[NEXT[state]][0], "I")) for state in range(4)]
    return "".join(edit for _, edit in best), tuple(cost for cost, _ in best)


def _by_conversation(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Cells]]:
    """Each conversation's id and its rows, read batch by batch."""
    rows = (row for batch in batches for row in zip(*(batch[name].array for name in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with the first ``fault`` that each has, dealt by conversation."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn",
                        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text")).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    core = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(core == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("copy", F.row_number().over(earlier)).withColumn("fault", fault)


def _with_edits(turns: DataFrame) -> DataFrame:
    """Turns in order, each with its best edit by state (``edits``)."""
    order = ["conv_id", "turn", "role", "text", "copy"]

    def backward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, costs = object(), MISSING
        for batch in batches:
            edits = []
            for conv_id, role, fault in zip(batch["conv_id"].array, batch["role"].array, batch["fault"].array):
                if conv_id != conversation:
                    conversation, costs = conv_id, MISSING
                edit, costs = best_edits(role[:1], fault, costs)
                edits.append(edit)
            yield batch.assign(edits=edits)

    # As text, a turn without a number stays apart from all numbers in pandas.
    faulty = _turns(turns).withColumn("number", F.col("turn").cast("string"))
    last_first = faulty.sortWithinPartitions("conv_id", *[F.desc_nulls_last(name) for name in order[1:]])
    columns = ["conv_id", "number", "role", "text", "copy", "fault"]
    noted = last_first.select(columns).mapInPandas(
        backward, "conv_id string, number string, role string, text string, copy int, fault string, edits string")
    return (noted.withColumn("turn", F.col("number").cast(turns.schema["turn"].dataType)).repartition("conv_id")
            .sortWithinPartitions("conv_id", *[F.asc_nulls_first(name) for name in order[1:]])
            .select("conv_id", "number", "role", "text", "fault", "edits"))


def _apply(rows: Cells) -> Iterator[tuple]:
    """(edit, role, text, row) of a conversation's edits in their order; ``row`` is None for insertions."""
    state = NOTHING
    for row in rows:
        _, _, role, text, _, edits = row
        while edits[state] == "I":
            state = NEXT[state]
            yield "I", ROLES[state], "", None
        edit = edits[state]
        if edit == "K":
            state = _after_keeping(state, role[:1])
        elif edit == "R":
            state = NEXT[state]
            role = ROLES[state]
        yield edit, role, text, row
    while MISSING[state]:
        state = NEXT[state]
        yield "I", ROLES[state], "", None


def _streamed(turns: DataFrame, one: Callable[[str | None, Cells], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``one`` makes of each conversation, a batch at a time."""
    use_text_batches(turns.sparkSession)
    names = [column.split()[0] for column in schema.split(", ")]

    def forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = []
        for conv_id, rows in _by_conversation(batches):
            for row in one(conv_id, rows):
                made.append((conv_id, *row))
                if len(made) == 1000:
                    yield pd.DataFrame(made, columns=names)
                    made = []
        yield pd.DataFrame(made, columns=names)

    return (_with_edits(turns).mapInPandas(forward, schema)
            .withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of each conversation after the cheapest repair.

    ``place`` counts from 0; ``edit`` is K for turns kept, R for those given
    another role and I for empty turns put in.  See :func:`repair_report` for
    what is read.
    """
    def kept(_, rows: Cells) -> Iterator[tuple]:
        left = (found for found in _apply(rows) if found[0] != "D")
        for place, (edit, role, text, _) in enumerate(left):
            yield place, edit, role, text

    return _streamed(turns, kept, "conv_id string, place long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Null roles and texts are
    read as one blank; turns without a number come first, equal ones by role and
    text.  ``gaps`` counts missing numbers; ``blank``, ``duplicate`` (role and
    text of an earlier turn) and ``truncated`` (no full stop, exclamation or
    question mark at the end) count turns by their first fault; ``illegal`` counts
    neighbours that may not follow each other.  ``audit`` has a letter per edit.
    """
    legal = {"su", "ua", "au"}

    def report(_, rows: Cells) -> Iterator[tuple]:
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        audit, digest = [], hashlib.sha256()
        first = last = previous = None
        numbers = illegal = cost = parts = 0
        for edit, role, text, row in _apply(rows):
            audit.append(edit)
            cost += {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}[edit]
            if edit != "D":
                digest.update((("\n" if parts else "") + f"{role}:{text}").encode())
                parts += 1
            if row is None:
                continue
            _, number, old_role, _, fault, _ = row
            if fault:
                faults[fault] += 1
                cost += TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
            if number is not None and number != last:
                first, last, numbers = first or number, number, numbers + 1
            illegal += previous is not None and previous + old_role[:1] not in legal
            previous = old_role[:1]
        gaps = int(last) - int(first) + 1 - numbers if numbers else 0
        yield gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    return _streamed(turns, report, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                    "cost long, audit string, repaired_sha256 string")
