"""Repair the structure of damaged conversations with as few changes as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, deleted, given the other role or inserted, each at a
cost. The cheapest repair is a shortest path through a lattice: a node is a number of turns
read and the state of the text written so far, an arc is an edit.

Paths are found by auction. Every node has a price. A path grows from its end node along
the cheapest arc, arc cost plus price at its far end, as long as the node's price covers
that. Otherwise the node raises its price to it and the path steps back. Nodes are started
from the last turn to the first, so paths soon meet nodes whose price is final, and prices
converge to the least cost of finishing. Arcs that cost just the difference of two prices
are tight: all cheapest repairs consist of them, and the first in the alphabet is followed.

Long conversations are cut into blocks. What each block costs from each state to each other
is enough to price the ends of all blocks, so no task holds more than a block of turns.

Defined results: turns are in order of number (nulls first), role and text. Null roles and
texts are empty. A turn's fault is the first that fits: no text, role and text of an earlier
turn, or a text that doesn't end a sentence. The first two must go; the last adds to
the cost where it stays. Rows without a conversation id form one conversation. Repeated
rows are repeated turns. Other columns are left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.steps import written
from lotwise.session import shuffle_partitions

KEEP, NEW_ROLE, DELETE, INSERT = "K", "R", "D", "I"
CHANGE_COST, DELETE_COST, UNFINISHED_COST = 3, 4, 3
#: Turns of one conversation that are repaired together, at most.
BLOCK_TURNS = 4096

#: What has been written so far: nothing, or what the last turn was.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: The only turn that may be inserted, or made of another, in each state.
_NEXT = (USER, USER, ASSISTANT, USER)
#: Inserts that complete a conversation that stops in each state.
_MISSING = (0, 2, 1, 0)
_END = tuple(float(CHANGE_COST * n) for n in _MISSING)
#: A turn as one character: by role, sound, unfinished and to be deleted.
_SOUND, _UNFINISHED, _DOOMED = "suax", "SUAX", "0123"
_ROLE_OF = str.maketrans(_UNFINISHED + _DOOMED, _SOUND * 2)


def _arcs(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits before or at a turn: letter, cost, turns read, next state."""
    arcs = [(DELETE, DELETE_COST, 1, state), (INSERT, CHANGE_COST, 0, _NEXT[state])]
    if turn in _DOOMED:
        return arcs
    role, extra = turn.lower(), UNFINISHED_COST if turn in _UNFINISHED else 0
    kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role)
    if kept == _NEXT[state] or (kept == SYSTEM and state == EMPTY):
        arcs.append((KEEP, extra, 1, kept))
    arcs.append((NEW_ROLE, CHANGE_COST + extra, 1, _NEXT[state]))
    return arcs


_ARCS = {(turn, state): _arcs(turn, state) for turn in _SOUND + _UNFINISHED + _DOOMED for state in range(4)}


def auction_prices(turns: str, ends: tuple[float, ...]) -> list[list[float]]:
    """The least cost from each number of turns read and state to the end; ``ends`` prices the states there."""
    prices = [[0.0] * 4 for _ in turns] + [list(ends)]
    never = [s for s in (USER, ASSISTANT) if min(ends[USER], ends[ASSISTANT]) == math.inf]
    for read in range(len(turns) - 1, -1, -1):
        here, ahead, final = prices[read], prices[read + 1], set(never)
        for state in never:
            here[state] = math.inf
        for origin in range(4):
            path = [origin]
            while path[-1] not in final:
                state = path[-1]
                price, step, onward = min((cost + (ahead if n else here)[to], n, to) for _, cost, n, to in _ARCS[turns[read], state])
                if here[state] < price:
                    here[state] = price
                    if len(path) > 1:
                        path.pop()
                elif step:
                    break  # at a node of final price
                else:
                    path.append(onward)
            final.update(path)
    return prices


def cheapest_edits(turns: str, prices: list[list[float]], state: int) -> Iterator[tuple[str, int, int]]:
    """The first cheapest edits in the alphabet, each with the number of turns read and the state after it."""
    read = 0
    while read < len(turns):
        edit, _, n, state = min(
            (letter, cost, n, to) for letter, cost, n, to in _ARCS[turns[read], state] if cost + prices[read + n][to] == prices[read][state])
        read += n
        yield edit, read, state


def crossing(turns: str | None) -> list[list[float]] | None:
    """The least cost of a block from each state before it to each state after it."""
    if turns is not None:
        columns = [auction_prices(turns, tuple(0.0 if s == end else math.inf for s in range(4)))[0] for end in range(4)]
        return [list(row) for row in zip(*columns)]


def block_ends(crossings: list[list[list[float]]]) -> list[list[float]]:
    """The prices of the states after each block; the first block's own costs don't matter."""
    ends = [list(_END)]
    for costs in reversed(crossings[1:]):
        ends.append([min(c + e for c, e in zip(row, ends[-1])) for row in costs])
    return ends[::-1]


@lru_cache(maxsize=2000)
def mend(turns: str, ends: tuple[float, ...], first: bool, last: bool) -> list[tuple]:
    """The repair of a block for each state that it can begin in.

    Cost to the end of the conversation, edits, state after the block, and the turns that remain:
    which one of the block (none if inserted), and its new role (none if kept).
    """
    prices, out = auction_prices(turns, ends), []
    for before in range(1 if first else 4):
        steps = list(cheapest_edits(turns, prices, before))
        state = steps[-1][2]
        for _ in range(_MISSING[state] if last else 0):
            steps.append((INSERT, len(turns), _NEXT[steps[-1][2]]))
        remain = [(None if edit == INSERT else read - 1, None if edit == KEEP else _ROLES[to]) for edit, read, to in steps if edit != DELETE]
        out.append((prices[0][before], "".join(edit for edit, _, _ in steps), state, remain))
    return out


def entries(after: list[list[int]]) -> list[int]:
    """The state before each block, given the state after it for each state before it."""
    out = [EMPTY]
    for states in after[:-1]:
        out.append(states[out[-1]])
    return out


def _misplaced(turns: str) -> int:
    """How many neighbouring turns don't follow each other in a sound conversation."""
    roles = turns.translate(_ROLE_OF)
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def find_faults(turns: DataFrame) -> DataFrame:
    """All turns with their ``place`` in a common order and their ``fault``."""
    clean = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text")]
    ordered = clean.repartitionByRange(shuffle_partitions(turns.sparkSession), *order).sortWithinPartitions(*order)
    placed = written(ordered.withColumn("place", F.monotonically_increasing_id()))
    said = placed.select("place", F.struct("conv_id", "role", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("said"))
    repeated = said.groupBy("said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("said", "first")
    copies = said.join(repeated, "said").where("place != first").select("place", F.lit(True).alias("copy"))
    visible = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    fault = (
        F.when(visible == "", "blank").when(F.col("copy"), "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return placed.join(copies, "place", "left").select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def _repaired_blocks(faults: DataFrame) -> DataFrame:
    """Per block of a conversation: its first ``place``, ``turns`` as characters and the fields of its repair."""
    column = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))) * (F.length("role") > 0).cast("int"), F.lit(0)), F.lit(4))
    row = F.when(F.col("fault").isin("blank", "duplicate"), _DOOMED).when(F.col("fault") == "truncated", _UNFINISHED).otherwise(_SOUND)
    turn = F.struct("place", F.substring(row, column, F.lit(1)).alias("turn"))
    whole = Window.partitionBy("conv_id")
    blocks = (
        faults.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS)).agg(F.array_sort(F.collect_list(turn)).alias("t"))
        .select("conv_id", F.col("t")[0]["place"].alias("place"), F.array_join("t.turn", "").alias("turns"))
        .withColumns({"first": F.col("place") == F.min("place").over(whole), "last": F.col("place") == F.max("place").over(whole)}).checkpoint())

    def by_conversation(rows: DataFrame, value: str, settle: Callable, to: str) -> DataFrame:
        """One value for each block from those of all blocks of its conversation."""
        lists = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", value))).alias("b"))
        settled = F.udf(settle, f"array<{to}>")(F.col(f"b.{value}"))
        return lists.select(F.explode(F.arrays_zip(F.col("b.place").alias("place"), settled.alias("settled"))).alias("s")).select("s.*")

    costs = F.udf(crossing, "array<array<double>>")(F.when(~F.col("first"), F.col("turns")))
    ends = by_conversation(blocks.select("conv_id", "place", costs.alias("costs")), "costs", block_ends, "array<double>")
    repair = F.udf(lambda turns, ends, first, last: mend(turns, tuple(ends), first, last), "array<struct<cost: double, edits: string, after: int, remain: array<struct<at: int, role: string>>>>")
    mended = blocks.join(ends, "place").withColumn("repairs", repair("turns", "settled", "first", "last")).drop("settled").checkpoint()
    begun = by_conversation(mended.select("conv_id", "place", F.col("repairs.after").alias("after")), "after", entries, "int")
    return mended.join(begun, "place").select("conv_id", "place", "turns", F.col("repairs")[F.col("settled")].alias("r")).select("conv_id", "place", "turns", "r.*")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of all repaired ones.

    The report counts faults, missing numbers (``gaps``) and neighbours of the wrong roles
    (``illegal``), and gives the edits as letters (``audit``) with their ``cost``. Repaired
    turns have a ``place`` of two numbers, which orders them.
    """
    faults = find_faults(turns)
    blocks = _repaired_blocks(faults).checkpoint()
    parts = F.array_sort(F.collect_list(F.struct("place", "cost", "edits", "turns", F.udf(_misplaced, "long")("turns").alias("illegal"))))
    seams = F.udf(lambda blocks: sum(_misplaced(a[-1] + b[0]) for a, b in zip(blocks, blocks[1:])), "long")
    edges = F.transform("p.turns", lambda t: F.concat(F.left(t, F.lit(1)), F.right(t, F.lit(1))))
    audits = blocks.groupBy("conv_id").agg(parts.alias("p")).select(
        "conv_id", F.col("p")[0]["cost"].cast("long").alias("cost"), F.array_join("p.edits", "").alias("audit"),
        (F.aggregate("p.illegal", F.lit(0).cast("long"), lambda n, i: n + i) + seams(edges)).alias("illegal"))
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    same = counts["conv_id"].eqNullSafe(audits["conv_id"])
    report = counts.join(audits, same).select(counts["*"], "illegal", "cost", "audit")

    kept = blocks.select("conv_id", F.col("place").alias("block"), F.posexplode("remain").alias("number", "t")).select(
        "conv_id", F.struct("block", "number").alias("at"), (F.col("block") + F.col("t.at")).alias("place"), F.col("t.role").alias("new_role"))
    texts = faults.select("place", "role", "text")
    repaired = kept.join(texts, "place", "left").select(
        "conv_id", F.col("at").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired
