"""Repair the structure of conversations: an optional system turn, then user and assistant in turn.

Every turn is kept, given the other role or deleted, and missing turns are inserted empty, at
the least total cost. What has been written so far is in one of four states (nothing, system,
user, assistant), so the cheapest edits are found by divide and conquer: the costs of reaching
each state from the front meet the costs of finishing from the back in the middle of the
conversation, the best crossing is fixed, and both halves are solved on their own. That keeps
four numbers in memory, not a table over all turns.

The edits depend only on each turn's class, one letter: who speaks and whether the text is
whole. Texts stay out of the search and are looked up again at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from vaxgrid.session import stage

KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
CHANGE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_END = (".", "!", "?")

# Letters for turns by the first letter of their role (system, user, assistant, other).
WHOLE, TRUNCATED, REMOVED = "suax", "SUAX", "1230"
FINISH = "$"
FIRST_LETTER = str.maketrans(TRUNCATED + REMOVED, WHOLE * 2)
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

# What stands last in the repaired conversation.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
NEVER = float("inf")

# Turns whose numbers lie in one such range are put in order together; longer conversations are put together from ranges.
TURNS_PER_BLOCK = 4096


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """States reachable by inserting up to two turns, with cost and edits; more would only go round."""
    for n in range(3):
        yield state, n * INSERT_COST, INSERT * n
        state = ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def _steps(turn: str) -> dict[tuple[int, int], tuple[float, str]]:
    """The cheapest way past a turn between two states: cost and edits, inserts before the turn included."""
    found: dict[tuple[int, int], tuple[float, str]] = {}

    def offer(start: int, end: int, cost: float, edits: str) -> None:
        found[start, end] = min(found.get((start, end), (NEVER, "")), (cost, edits))

    for start in STATES:
        for state, cost, edits in _inserted(start):
            if turn == FINISH:
                if state in (NOTHING, ASSISTANT):
                    offer(start, ASSISTANT, cost, edits)
                continue
            offer(start, state, cost + DELETE_COST, edits + DELETE)
            if turn in REMOVED:
                continue
            cost += TRUNCATED_COST * (turn in TRUNCATED)
            if state in FOLLOWS[turn.lower()]:
                offer(start, FOLLOWS[turn.lower()][state], cost, edits + KEEP)
            offer(start, ASSISTANT if state == USER else USER, cost + CHANGE_COST, edits + CHANGE_ROLE)
    return found


@lru_cache(maxsize=None)
def _forward(costs: tuple, ranks: tuple, turn: str) -> tuple[tuple, tuple]:
    """Costs of the states after a turn, less the smallest, and the alphabetical order of their edits so far."""
    best = [min(((costs[a] + step[0], ranks[a], step[1]) for (a, b), step in _steps(turn).items() if b == end),
                default=(NEVER, len(STATES), "")) for end in STATES]
    order = sorted({way[1:] for way in best})
    least = min(way[0] for way in best)
    return tuple(way[0] - least for way in best), tuple(order.index(way[1:]) for way in best)


@lru_cache(maxsize=None)
def _backward(costs: tuple, turn: str) -> tuple:
    """Costs of finishing from each state before a turn, less the smallest."""
    best = [min((step[0] + costs[b] for (a, b), step in _steps(turn).items() if a == start), default=NEVER) for start in STATES]
    return tuple(cost - min(best) for cost in best)


def _only(state: int) -> tuple:
    return tuple(0 if s == state else NEVER for s in STATES)


def _solve(turns: str, low: int, high: int, start: int, end: int, edits: list[tuple[float, str]]) -> None:
    """Append the cheapest edits, and of those the first in alphabetical order, for ``turns[low:high]``."""
    if high - low == 1:
        edits.append(_steps(turns[low])[start, end])
        return
    middle = (low + high) // 2
    front, ranks, back = _only(start), tuple(STATES), _only(end)
    for i in range(low, middle):
        front, ranks = _forward(front, ranks, turns[i])
    for i in range(high - 1, middle - 1, -1):
        back = _backward(back, turns[i])
    crossing = min(STATES, key=lambda s: (front[s] + back[s], ranks[s]))
    _solve(turns, low, middle, start, crossing, edits)
    _solve(turns, middle, high, crossing, end, edits)


def cheapest_edits(turns: str) -> tuple[int, list[str]]:
    """Total cost, and the edits at each turn of a conversation given by its turns' letters, with those after the last."""
    edits: list[tuple[float, str]] = []
    _solve(turns + FINISH, 0, len(turns) + 1, NOTHING, ASSISTANT, edits)
    return int(sum(cost for cost, _ in edits)), [letters for _, letters in edits]


@lru_cache(maxsize=10_000)
def _plan(parts: tuple[str, ...]) -> dict:
    """Cost, illegal neighbours, and per part its edits and the number of repaired turns before it."""
    turns = "".join(parts)
    cost, edits = cheapest_edits(turns)
    roles = turns.translate(FIRST_LETTER)
    written = next((roles[i] for i, e in enumerate(edits[:-1]) if e != DELETE), "")
    first = next((e for e in edits if e != DELETE), "")
    done, at, place = [], 0, 0
    for i, part in enumerate(parts):
        end = at + len(part)
        audit = "".join(edits[at:end if i < len(parts) - 1 else end + 1])
        done.append({"audit": audit, "place": place})
        at, place = end, place + len(audit) - audit.count(DELETE)
    return {"cost": cost, "illegal": sum(pair not in LEGAL_PAIRS for pair in zip(roles, roles[1:])),
            "system": int(first == KEEP and written == "s"), "parts": done}


PLAN = StructType([StructField("cost", LongType()), StructField("illegal", LongType()), StructField("system", LongType()),
                   StructField("parts", ArrayType(StructType([StructField("audit", StringType()), StructField("place", LongType())])))])


@F.arrow_udf(PLAN)
def _plans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("system", pa.int64()),
                      ("parts", pa.list_(pa.struct([("audit", pa.string()), ("place", pa.int64())])))])
    for batch in batches:
        yield pa.array([_plan(tuple(parts)) for parts in batch.to_pylist()], kind)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per repaired turn of a block: its place, edit and new role, and the keys of its text unless it is new."""
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            turns = (turn if copy == 0 else None for turn in block["turns"] for copy in range(len(turn["letters"])))
            place = block["place"]
            for edit in block["audit"]:
                turn = None if edit == INSERT else next(turns)
                if edit != DELETE:
                    role = None if edit == KEEP else ("user", "assistant")[(place - block["system"]) % 2]
                    keys = (turn["key_a"], turn["key_b"]) if turn else (None, None)
                    rows.append((block["conv_id"], place, edit, role, *keys))
                    place += 1
        names = ["conv_id", "place", "edit", "new_role", "key_a", "key_b"]
        kinds = [batch.column("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _read(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as empty ones, and two hashes that stand for conversation, role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.xxhash64("conv_id", role, text).alias("key_a"), F.xxhash64(text, role, "conv_id").alias("key_b"))


def _letter(role: Column, kinds: str) -> Column:
    return F.translate(F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("x"), WHOLE, kinds)


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of turns in order, with each turn's letter and the number of faults; texts are left out.

    Copies of a turn are counted before they are shuffled. The first turn with a role and text is found by a minimum,
    so no task has to see all repetitions of a common one.
    """
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    light = (turns.select("conv_id", "turn", "role", F.left("text", F.lit(32)).alias("start"), "key_a", "key_b", (said == "").alias("blank"),
                          F.right(said, F.lit(1)).isin(*SENTENCE_END).alias("whole"))
             .groupBy("conv_id", "turn", "role", "start", "key_a", "key_b", "blank", "whole").agg(F.count(F.lit(1)).alias("n")))
    seen = light.groupBy("key_a", "key_b").agg(F.min(F.struct("turn")).alias("first"))
    rows = light.join(seen, ["key_a", "key_b"]).withColumn("new", F.col("turn").eqNullSafe(F.col("first.turn")) & ~F.col("blank"))
    letter = F.when(~F.col("new"), _letter(F.col("role"), REMOVED)).when(F.col("whole"), _letter(F.col("role"), WHOLE)).otherwise(
        _letter(F.col("role"), TRUNCATED))
    letters = F.concat(letter, F.repeat(_letter(F.col("role"), REMOVED), (F.col("n") - 1).cast("int")))
    new = F.col("new").cast("long")
    return (rows.groupBy("conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "start", "key_a", "key_b", letters.alias("letters")))).alias("turns"),
                 F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
                 F.sum(F.when(F.col("blank"), 0).otherwise(F.col("n") - new)).alias("duplicate"),
                 F.sum(F.when(F.col("whole"), 0).otherwise(new)).alias("truncated"),
                 F.min("turn").alias("low"), F.max("turn").alias("high"))
            .withColumn("numbers", F.size(F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))))
            .withColumn("letters", F.array_join("turns.letters", "")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how to repair it, and the turns of the repaired conversations.

    The first table has conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and
    truncated turns (each turn counts for its first fault), illegal (neighbours that may not follow each other), cost
    and audit (the edits in order: K keep, R change role, D delete, I insert). The second has conv_id, place (from 0),
    edit, role and text; a conversation without turns left has no rows there.

    Turns are in order of ``turn``, NULL first; ties by role, then by text. NULL roles and texts are empty, and rows
    without a conv_id form a conversation of their own. Repeated rows are duplicates. Other columns are ignored. One
    letter per turn of a conversation has to fit in a task, as its audit does.
    """
    turns = _read(turns)
    blocks = stage(_blocks(turns), "conversation_blocks")
    part = F.struct("block", "letters")
    found = (blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "numbers")],
        F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("plan", _plans("parts.letters")))
    plans = stage(found, "conversation_plans")
    report = plans.select("conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"), "blank",
                          "duplicate", "truncated", "plan.illegal", "plan.cost", F.array_join("plan.parts.audit", "").alias("audit"))

    by_block = plans.select(F.col("conv_id").alias("_conv"), "plan.system", F.explode(F.arrays_zip("parts.block", "plan.parts")).alias("_part"))
    by_block = by_block.select("_conv", "system", F.col("_part.block").alias("_block"), "_part.parts.audit", "_part.parts.place")
    same = blocks["conv_id"].eqNullSafe(by_block["_conv"]) & blocks["block"].eqNullSafe(by_block["_block"])
    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = (blocks.join(by_block, same).select("conv_id", "turns", "audit", "place", "system")
             .mapInArrow(_edits, f"conv_id {kind}, place long, edit string, new_role string, key_a long, key_b long"))
    texts = turns.groupBy("key_a", "key_b").agg(F.first("role").alias("old_role"), F.first("text").alias("old_text"))
    return report, edits.join(texts, ["key_a", "key_b"], "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("old_text", F.lit("")).alias("text"))
