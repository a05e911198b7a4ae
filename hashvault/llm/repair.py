"""Repair of damaged chat conversations with the cheapest edits.

A repaired conversation is empty or alternates user and assistant, after an optional system
message, and ends with the assistant. Every row is kept, given another role or deleted, and
empty messages may be inserted; the sum of the edits' costs is least.

What a row costs depends only on its role and fault, so a conversation is a string of few
symbols. Equal neighbours are collapsed to runs. For each symbol a min-plus matrix holds the
cost from every state of the conversation to every other; its binary powers are cached and
take a whole run in a few steps. From the costs after each run the choices are then unrolled.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# States: nothing yet, after the system message, after the user, after the assistant.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
# The state after the next user or assistant message, and the costs to end in each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
_NEVER = 1 << 60

# Faults of rows by number.
FAULTS = (None, "blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

_EDITS = """conv_id long, step long, edit string, turn long, role string, text string,
old_role string, fault string"""


def _options(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits open to a row in a state, least letter first, with cost and next state.

    A symbol is a role's initial, in upper case if the text is truncated, or `-` for rows that
    have to go.
    """
    yield DELETE, COSTS[DELETE], state
    if symbol == "-":
        return
    extra = TRUNCATED_COST if symbol.isupper() else 0
    goal, initial = _NEXT[state], symbol.lower()
    if initial == "s" and state == _EMPTY:
        yield KEEP, extra, _SYSTEM
    elif initial == ("u" if goal == _USER else "a"):
        yield KEEP, extra, goal
    yield REROLE, COSTS[REROLE] + extra, goal


def _product(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in _STATES) for j in _STATES) for i in _STATES)


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> tuple:
    """Least costs from state to state over 2**exponent rows of a symbol, insertions included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    insert = [[0 if i == j else _NEVER for j in _STATES] for i in _STATES]
    row = [[_NEVER] * 4 for _ in _STATES]
    for state in _STATES:
        at = state
        for inserted in (1, 2):
            at = _NEXT[at]
            insert[state][at] = min(insert[state][at], inserted * COSTS[INSERT])
        for _, cost, goal in _options(symbol, state):
            row[state][goal] = min(row[state][goal], cost)
    return _product(insert, row)


def _before(symbol: str, count: int, after: tuple) -> tuple:
    """Least cost to the end from each state before `count` rows, given those after them."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            moves = _power(symbol, exponent)
            after = tuple(min(moves[i][j] + after[j] for j in _STATES) for i in _STATES)
    return after


@lru_cache(maxsize=1 << 14)
def _choices(symbol: str, count: int, after: tuple, state: int) -> tuple[str, int]:
    """The least string of cheapest edits for `count` rows, and the state they lead to. Only
    the differences between the costs after the rows count, so long runs repeat few cases."""
    if count > 1:
        later = 1 << (count - 1).bit_length() - 1
        middle = _before(symbol, later, after)
        first, state = _choices(symbol, count - later, _level(middle), state)
        second, state = _choices(symbol, later, after, state)
        return first + second, state
    edits, cost = "", _before(symbol, 1, after)
    while True:
        for edit, price, goal in sorted([*_options(symbol, state), (INSERT, COSTS[INSERT], _NEXT[state])]):
            if edit == INSERT and price + cost[goal] == cost[state]:
                edits, state = edits + edit, goal
                break
            if edit != INSERT and price + after[goal] == cost[state]:
                return edits + edit, goal


def _level(costs: tuple) -> tuple:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of several equally cheap ones
    the least string."""
    runs = [(symbol, len(list(group))) for symbol, group in groupby(symbols)]
    costs = [_END]
    for symbol, count in reversed(runs):
        costs.append(_before(symbol, count, costs[-1]))
    total, state, parts = costs.pop()[_EMPTY], _EMPTY, []
    for symbol, count in runs:
        edits, state = _choices(symbol, count, _level(costs.pop()), state)
        parts.append(edits)
    parts.append(INSERT * (_END[state] // COSTS[INSERT]))
    return total, "".join(parts)


class _Conversation:
    """A conversation on its way through a task. Its symbols come first, a few bytes a row;
    when the edits are decided, the texts pass by and nothing of them is held."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.seen = conv_id, []
        self.edits, self.faults, self.step, self.row, self.state = None, None, 0, 0, _EMPTY

    def decide(self) -> None:
        initials, faults, digests = (np.concatenate(parts) for parts in zip(*self.seen))
        self.seen = []
        again = np.ones(len(faults), dtype=bool)
        again[np.unique(digests, return_index=True)[1]] = False
        self.faults = np.where(again & (faults != BLANK), DUPLICATE, faults)
        symbols = np.where(self.faults == TRUNCATED, np.char.upper(initials), initials)
        symbols[(self.faults == BLANK) | (self.faults == DUPLICATE)] = "-"
        self.edits = cheapest_edits("".join(symbols.tolist()))[1]

    def inserted(self) -> Iterator[tuple]:
        """Messages to insert before the next row, or at the end."""
        while self.edits[self.step : self.step + 1] == INSERT:
            self.state = _NEXT[self.state]
            role = "user" if self.state == _USER else "assistant"
            yield self.conv_id, self.step, INSERT, None, role, "", None, None
            self.step += 1

    def edited(self, turn: int | None, role: str | None, text: str | None) -> tuple:
        edit, fault = self.edits[self.step], FAULTS[self.faults[self.row]]
        new = role
        if edit != DELETE:
            system = edit == KEEP and self.state == _EMPTY and role[:1] == "s"
            self.state = _SYSTEM if system else _NEXT[self.state]
            if edit == REROLE:
                new = "user" if self.state == _USER else "assistant"
        self.step, self.row = self.step + 1, self.row + 1
        return self.conv_id, self.step - 1, edit, turn, new, text, role, fault


_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64())]
    + [(name, pa.string()) for name in ("role", "text", "old_role", "fault")]
)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited rows from rows in order, each conversation's symbols before its texts."""
    now, out, size = None, [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _SCHEMA)], schema=_SCHEMA)

    for batch in batches:
        ids, told = batch.column("conv_id").to_pylist(), batch.column("told").to_numpy(zero_copy_only=False)
        initials = np.array(batch.column("initial").to_pylist(), dtype="U1")
        faults, digests = batch.column("fault").to_numpy(), batch.column("digest").to_numpy()
        texts = zip(*(batch.column(name).to_pylist() for name in ("turn", "role", "text")))
        begin = 0
        for (conv_id, telling), rows in groupby(zip(ids, told.tolist())):
            end = begin + sum(1 for _ in rows)
            if now is None or (not telling and now.edits is not None):
                out.extend(now.inserted() if now else ())
                now = _Conversation(conv_id)
            if not telling:
                now.seen.append((initials[begin:end], faults[begin:end], digests[begin:end]))
                for _ in range(begin, end):
                    next(texts)
            elif now.edits is None:
                now.decide()
            for _ in range(begin, end) if telling else ():
                out.extend(now.inserted())
                out.append(now.edited(*next(texts)))
                size += len(out[-1][5] or "") + 100
                if size > 4_000_000:
                    yield packed()
                    out, size = [], 0
            begin = end
    out.extend(now.inserted() if now else ())
    if out:
        yield packed()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation of `conversations` (conv_id, turn, role, text).

    One row per edit in the order of the repaired conversation: conv_id, step (from 0), edit,
    turn, role and text after it, old_role, fault. Edits are K (keep), R (make it a user or
    assistant message, cost 2), D (delete, 3) and I (insert an empty message, 2). Without the
    rows with edit D the conversation is repaired. Of equally cheap repairs the one whose
    letters come first is taken.

    Rows go by turn, those without one first; rows of one turn by role and text hash. fault is
    `blank` (a text that is null or has no visible character), `duplicate` (role and text were
    seen earlier), `truncated` (the text doesn't end in `.`, `!` or `?`) or null. Blank and
    duplicate rows must go, and a truncated one costs 1 if it stays. A role counts by its first
    letter: `s`, `u` or `a`; others, also null ones, can't be kept. Rows with a null conv_id
    are one conversation. Other columns are not used, and an empty table gives no rows.

    A conversation passes through one task in order, first as a few bytes a row, then with its
    texts; these are never held. Rows of a conversation follow one another in a partition, in
    order of their steps.
    """
    role, text = F.col("role").cast("string"), F.col("text").cast("string")
    end = F.right(F.rtrim(F.coalesce(text, F.lit("")), F.lit("\t\n\x0b\x0c\r ")), F.lit(1))
    initial = F.substring(role, 1, 1)
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(end == "", BLANK).when(end.isin(".", "!", "?"), 0).otherwise(TRUNCATED).cast("byte").alias("fault"),
        F.xxhash64(role, text).alias("digest"),
    )
    both = rows.withColumn("text", F.lit(None).cast("string")).withColumn("told", F.lit(False)).union(rows.withColumn("told", F.lit(True)))
    order = ["conv_id", "told", F.asc_nulls_first("turn"), "role", "digest"]
    return both.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repaired, _EDITS)


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of `repair_conversations`: conv_id, gaps
    (turns missing between the first and the last), the numbers of blank, duplicate and
    truncated rows, illegal (neighbouring rows whose old roles may not follow one another),
    cost, audit (the letters of the edits) and repaired_sha256 (of the repaired `role:text`
    lines). Texts are hashed as they pass by, without another shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, []
        for batch in batches:
            columns = batch.to_pydict()
            for conv_id, step, *row in zip(*(columns[name] for name in _SCHEMA.names)):
                if step == 0:
                    found.extend([now.row()] if now else [])
                    now = _Report(conv_id)
                now.add(*row)
            if len(found) > 1000:
                yield _reports(found)
                found = []
        found.extend([now.row()] if now else [])
        if found:
            yield _reports(found)

    return edits.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in _REPORT.items()))


_REPORT = dict.fromkeys(["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long")
_REPORT |= {"audit": "string", "repaired_sha256": "string"}


def _reports(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64() if kind == "long" else pa.string() for kind in _REPORT.values()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=list(_REPORT))


class _Report:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults = conv_id, dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.before = None
        self.audit, self.hash, self.lines = io.StringIO(), hashlib.sha256(), 0

    def add(self, edit, turn, role, text, old_role, fault) -> None:
        self.audit.write(edit)
        self.cost += COSTS.get(edit, 0) + (TRUNCATED_COST if fault == FAULTS[TRUNCATED] and edit != DELETE else 0)
        if edit != INSERT:
            self.faults[fault] += 1
            initial = (old_role or " ")[0]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != DELETE:
            self.hash.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        faults = [self.faults[name] for name in FAULTS[1:]]
        return self.conv_id, gaps, *faults, self.illegal, self.cost, self.audit.getvalue(), self.hash.hexdigest()
