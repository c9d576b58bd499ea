"""Repairs conversations so that their roles alternate, with the cheapest edits.

A sound conversation is empty, or has a system turn or none and then pairs of a user and an assistant
turn. While rows are read from the end, the cost of repairing all that follows is a vector over
the states of that rule. Only few vectors occur once their least entry is taken off, so a table holds what
every block of four rows does to each of them. Conversations are worked through by lookup, block by block; then
the blocks are expanded again, the last looked up first, and among equally cheap edits the first in the alphabet is taken.

Rows are split over tasks by conversation and turn, so a task may hold a part of a long conversation. What such a
part does to any vector and state is one small table. From those the parts learn what comes before and
after them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar import runtime

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# States: at the start, after a system, a user or an assistant turn. The first and the last may end a conversation.
ALLOWED = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
END = (0, INSERT * 2, INSERT, 0)
FAULTS = ("blank", "duplicate", "truncated")
BLOCK = 4
_SPACE = " \t\n\x0b\x0c\r"
# A row's symbol: it must go, or its role's initial, and for each of those the same for truncated text; or no row.
_INITIALS = ("s", "u", "a", "")
SYMBOLS = 2 * len(_INITIALS) + 2
NO_ROW = SYMBOLS - 1


def symbol(role: str, fault: str | None) -> int:
    if fault in ("blank", "duplicate"):
        return 0
    initial = role[:1] if role[:1] in ("s", "u", "a") else ""
    return 1 + 2 * _INITIALS.index(initial) + (fault == "truncated")


def _choices(sign: int, after: tuple, state: int) -> Iterator[tuple[int, str, int]]:
    """Edits of one row: the cost from here to the end, the edit's initial and the next state."""
    yield DELETE + after[state], "D", state
    if sign:
        initial, extra = _INITIALS[(sign - 1) // 2], TRUNCATED * ((sign - 1) % 2)
        if initial in ALLOWED[state]:
            yield extra + after[ALLOWED[state][initial]], "K", ALLOWED[state][initial]
        yield extra + REROLE + after[WANTED[state][1]], "R", WANTED[state][1]


def _before(sign: int, after: tuple) -> tuple:
    """The cost vector before a row, from that after it."""
    if sign == NO_ROW:
        return after
    costs = [min(_choices(sign, after, state))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], INSERT + costs[WANTED[state][1]]) for state in range(4)]
    return tuple(costs)


def _edits(sign: int, after: tuple, state: int) -> tuple[str, int]:
    """The cheapest edits up to a row and at it, the first in the alphabet of several, and the state after them."""
    if sign == NO_ROW:
        return "", state
    before, edits = _before(sign, after), ""
    while True:
        options = [(e, s) for cost, e, s in _choices(sign, after, state) if cost == before[state]]
        if before[state] == INSERT + before[WANTED[state][1]]:
            options.append(("I", WANTED[state][1]))
        edit, state = min(options)
        edits += edit
        if edit != "I":
            return edits, state


class Tables(NamedTuple):
    """What symbols do to the vectors, which are numbered; the first one is that at a conversation's end.

    ``row[v, s]`` and ``block[v, b]`` are the vectors before a symbol or block with ``v`` behind it, ``state[v, b, q]`` is
    the state after the block when it is entered in state ``q``, and ``edits[v][s][q]`` has a row's edits and the state after it.
    """

    row: np.ndarray
    block: np.ndarray
    state: np.ndarray
    edits: list


@cache
def tables() -> Tables:
    vectors, rows = {END: 0}, []
    for vector in (queue := [END]):
        before = [_before(sign, vector) for sign in range(SYMBOLS)]
        before = [tuple(c - min(b) for c in b) for b in before]
        for new in before:
            if vectors.setdefault(new, len(vectors)) == len(queue):
                queue.append(new)
        rows.append([vectors[b] for b in before])
    row = np.array(rows)
    edits = [[[_edits(sign, vector, state) for state in range(4)] for sign in range(SYMBOLS)] for vector in queue]
    step = np.array([[[state for _, state in by_state] for by_state in by_sign] for by_sign in edits])
    signs = np.array(list(product(range(SYMBOLS), repeat=BLOCK)))
    block = np.repeat(np.arange(len(row))[:, None], len(signs), axis=1)
    state = np.broadcast_to(np.arange(4), (*block.shape, 4))
    for place in reversed(range(BLOCK)):
        state = np.take_along_axis(state, step[block, signs[:, place]], axis=2)
        block = row[block, signs[:, place]]
    return Tables(row, block, state, edits)


def _blocks(signs: np.ndarray) -> np.ndarray:
    """Numbers of the blocks of a run of symbols, filled up at its start."""
    filled = np.concatenate([np.full(-len(signs) % BLOCK, NO_ROW), signs]).reshape(-1, BLOCK)
    return filled @ SYMBOLS ** np.arange(BLOCK)[::-1]


def effect(signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a part of a conversation does: the vector before it for each one behind it, and the state after it for each before."""
    t = tables()
    every = np.arange(len(t.row))
    vector, state = every, np.broadcast_to(np.arange(4), (len(every), 4))
    for number in _blocks(signs)[::-1]:
        state = np.take_along_axis(state, t.state[vector, number], axis=1)
        vector = t.block[vector, number]
    return vector, state


def cheapest(signs: np.ndarray, state: int, vector: int) -> tuple[list[str], int]:
    """The edits up to and at each row of a part, entered in ``state`` and with ``vector`` behind it, and the state after it."""
    t, numbers, behind = tables(), _blocks(signs), []
    for number in numbers[::-1]:
        behind.append(vector)
        vector = t.block[vector, number]
    out: list[str] = []
    for end in range(len(signs) - BLOCK * (len(numbers) - 1), len(signs) + 1, BLOCK):
        vector, part = behind.pop(), signs[max(end - BLOCK, 0) : end]
        after = [vector]
        for sign in part[:0:-1]:
            after.append(t.row[after[-1], sign])
        for sign, vector in zip(part, reversed(after)):
            edits, state = t.edits[vector][sign][state]
            out.append(edits)
    return out, state


def _marked(turns: DataFrame) -> DataFrame:
    """Rows in order, split over tasks, with their first fault but for repeated rows of one turn."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("text_key", F.md5("text"))
    seen = rows.groupBy("conv_id", "role", "text_key").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    seen = seen.select(F.col("conv_id").alias("of"), F.col("role").alias("as"), F.col("text_key").alias("is"), "first")
    same = rows["conv_id"].eqNullSafe(seen["of"]) & (rows["role"] == seen["as"]) & (rows["text_key"] == seen["is"])
    end = F.rtrim(F.col("text"), F.lit(_SPACE))
    again = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    fault = F.when(end == "", "blank").when(again, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    order = ["conv_id", "turn"]
    found = rows.join(seen, same, "left").select("conv_id", "turn", "role", "text", fault.alias("fault"))
    placed = found.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
    return runtime.materialize(placed.withColumn("task", F.spark_partition_id()))


def _parts(rows: pa.Table) -> tuple[list[str | None], np.ndarray, list[tuple[int, int]]]:
    """Faults and symbols of a task's rows, and where the part of each conversation starts and ends."""
    ids, turns, roles, faults = (rows[c].to_pylist() for c in ("conv_id", "turn", "role", "fault"))
    texts = rows["text"]
    for i in range(1, len(ids)):
        # Equal rows of one turn stand side by side.
        if faults[i] in (None, "truncated") and ids[i] == ids[i - 1] and turns[i] == turns[i - 1] and roles[i] == roles[i - 1] and texts[i] == texts[i - 1]:
            faults[i] = "duplicate"
    starts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
    return faults, np.array([symbol(r, f) for r, f in zip(roles, faults)], dtype=np.int64), list(zip(starts, [*starts[1:], len(ids)]))


def _entries(rows: DataFrame) -> dict[int, dict]:
    """For each task the conversations that it shares with others: the state they enter it in, the vector behind, whether they end there.

    Only the first and the last conversation of a task can be shared, so there are two rows for each task at most.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (own := [b for b in batches if len(b)]):
            return
        table = pa.Table.from_batches(own)
        _, signs, parts = _parts(table)
        for start, stop in sorted({*parts[:1], *parts[-1:]}):
            vector, state = effect(signs[start:stop])
            yield pa.RecordBatch.from_arrays([table["conv_id"][start : start + 1].combine_chunks(), table["task"][start : start + 1].combine_chunks(),
                                              pa.array([vector.tolist()], pa.list_(pa.int32())), pa.array([state.ravel().tolist()], pa.list_(pa.int32()))], ["conv_id", "task", "vector", "state"])

    edges = runtime.materialize(rows.mapInArrow(summarise, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, task int, vector array<int>, state array<int>"))
    shared = edges.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("task", "vector", "state"))).alias("parts")).where(F.size("parts") > 1)
    out: dict[int, dict] = {}
    for conv_id, parts in shared.collect():
        behind = [0]
        for part in parts[:0:-1]:
            behind.append(part["vector"][behind[-1]])
        state = 0
        for part, vector in zip(parts, reversed(behind)):
            out.setdefault(part["task"], {})[conv_id] = (state, vector, part is parts[-1])
            state = part["state"][4 * vector + state]
    return out


def repair(turns: DataFrame) -> DataFrame:
    """Edits that repair the conversations of ``turns`` (conv_id, turn, role, text): (conv_id, place, turn, fault, edit, was, role, text).

    One row for each input row and each one put in, in order of ``place`` within a conversation. ``edit`` is K for a row that is
    kept, R for one that gets another role, D for one that goes and I for an empty one put in; ``was`` is the role before, ``role`` and
    ``text`` are null where the row goes. ``fault`` is blank, duplicate (role and text stand further up) or truncated
    (the text ends without ``.``, ``!`` or ``?``). Blank and duplicate rows go.

    Rows are taken by turn, null first, then by role and text. A null role or text counts as one space, a null conv_id as a
    conversation of its own. conv_id and turn are whole numbers or texts. Other columns are left out.
    """
    rows = _marked(turns)
    entries = _entries(rows)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (own := [b for b in batches if len(b)]):
            return
        table = pa.Table.from_batches(own)
        faults, signs, parts = _parts(table)
        shared = entries.get(table["task"][0].as_py(), {})
        ids, roles, source, letters, new_roles, owner = table["conv_id"], table["role"].to_pylist(), [], [], [], []
        for start, stop in parts:
            first, vector, last = shared.get(ids[start].as_py(), (0, 0, True))
            found, final = cheapest(signs[start:stop], first, vector)
            state = first
            for row, edits in enumerate([*found, "I" * (END[final] // INSERT) if last else ""], start):
                for letter in edits:
                    role, following = WANTED[state]
                    if letter == "K":
                        role, following = roles[row], ALLOWED[state][roles[row][0]]
                    state = state if letter == "D" else following
                    source.append(None if letter == "I" else row)
                    owner.append(start)
                    letters.append(letter)
                    new_roles.append(None if letter == "D" else role)
        taken, kept = pa.array(source, pa.int64()), np.array(letters)
        text = pa.compute.if_else(pa.array(kept == "I"), "", pa.compute.if_else(pa.array(kept == "D"), None, table["text"].take(taken)))
        place = (table["task"][0].as_py() << 40) + np.arange(len(letters))
        out = pa.table([ids.take(pa.array(owner)), pa.array(place), table["turn"].take(taken), pa.array(faults, pa.string()).take(taken), pa.array(letters),
                        table["role"].take(taken), pa.array(new_roles, pa.string()), text], ["conv_id", "place", "turn", "fault", "edit", "was", "role", "text"])
        yield from out.combine_chunks().to_batches(max_chunksize=10_000)

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return rows.mapInArrow(edit, f"conv_id {kinds['conv_id']}, place long, turn {kinds['turn']}, fault string, edit string, was string, role string, text string")


class _Tally:
    """Counts over the rows of one conversation, which come in order."""

    def __init__(self, conv_id):
        self.conv_id, self.faults, self.illegal, self.cost, self.audit = conv_id, dict.fromkeys(FAULTS, 0), 0, 0, []
        self.initial, self.low, self.turn, self.turns, self.digest, self.empty = None, None, None, 0, hashlib.sha256(), True

    def add(self, turn, fault, edit, was, role, text) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + was[:1] not in ("su", "ua", "au")
            self.initial = was[:1]
            if turn is not None and turn != self.turn:
                self.low, self.turn, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if edit != "D":
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.low + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summaries(repaired: DataFrame) -> DataFrame:
    """For each conversation of ``repair``: missing turns, faults, breaks in the order of roles, cost, edits and a digest of what it is now.

    Rows stream through in order, so of a conversation only its edits are held.
    """
    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, done = None, []
        for batch in batches:
            for conv_id, *row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "fault", "edit", "was", "role", "text"))):
                if tally is None or tally.conv_id != conv_id:
                    done += [tally.row()] if tally else []
                    tally = _Tally(conv_id)
                tally.add(*row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names)
                done = []
        if tally:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(tally.row(), types)], names)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    types = [pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32(), *[pa.int64()] * 6, pa.string(), pa.string()]
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in names[1:7]) + ", audit string, repaired_sha256 string")
