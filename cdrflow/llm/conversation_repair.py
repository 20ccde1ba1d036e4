"""Repairing the structure of conversations with the fewest edits.

A repaired conversation has an optional system message and then user and
assistant messages in turn.  The cheapest edits are found by dynamic
programming over the messages.  What the messages after a point will cost
depends on the role before it alone, and up to a constant there are only a few
such cost vectors.  So their transitions are tabled once for every block of
``BLOCK`` messages, a conversation is worked through backwards by one lookup
for each block, and blocks are expanded message by message only to write down
the edits.

Conversations are dealt out in pieces of bounded size, however long they are.
Only the digest of a whole conversation needs its text in one task, which then
reads it piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrflow.llm.batches import map_rows
from cdrflow.workspace import materialize

RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; a message that is kept costs nothing, one that is cut off 1 more
BLOCK = 4
PIECE_MESSAGES, PIECE_CHARS, PIECE_ROWS = 1000, 1 << 20, 100

# Where a conversation stands: at its start, or after a message of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# What an added or retyped message leads to, and where a message may keep its role.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
    "o": {},
}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# A message is known by its role's initial ("o" for any other), as a capital if it is cut off; "x" has to go.
SYMBOLS = "xsuaoSUAO"
_CODES = bytes.maketrans(SYMBOLS.encode(), bytes(range(len(SYMBOLS))))
WHITE = " \t\n\v\f\r"


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


def costs_before(after: list[int], symbol: str) -> list[int]:
    """The least cost from before a message on, for each state, given the costs after it."""
    extra = CUT_OFF * symbol.isupper()
    costs = [DELETE + cost for cost in after]
    if symbol != "x":
        for state in range(4):
            kept = KEPT[symbol.lower()].get(state)
            ways = [costs[state], RETYPE + extra + after[NEXT[state]]]
            costs[state] = min(ways if kept is None else [*ways, extra + after[kept]])
    return _with_inserts(costs)


def _edits(before: list[int], after: list[int], symbol: str, state: int) -> tuple[str, int]:
    """The least letters among the cheapest edits up to and including a message, and the state then reached."""
    extra, letters = CUT_OFF * symbol.isupper(), ""
    while before[state] != DELETE + after[state]:
        if before[state] == INSERT + before[NEXT[state]]:
            letters, state = letters + "I", NEXT[state]
            continue
        kept = KEPT[symbol.lower()].get(state)
        if kept is not None and before[state] == extra + after[kept]:
            return letters + "K", kept
        return letters + "R", NEXT[state]
    return letters + "D", state


class Tables(NamedTuple):
    """Transitions between the possible cost vectors, numbered from 0, that of a conversation's end."""

    step: np.ndarray  # [vector after, symbol] -> vector before
    block: np.ndarray  # [vector after, block] -> vector before
    letters: list  # [vector after][symbol][state] -> edits
    reached: np.ndarray  # [vector after, symbol, state] -> state after the message


@cache
def tables() -> Tables:
    """All transitions, for single messages and for every block of ``BLOCK``."""
    vectors = [_with_inserts([0, 1 << 20, 1 << 20, 0])]
    step, letters, reached = [], [], []
    for after in vectors:  # grows while it is read
        step.append([])
        chosen = []
        for symbol in SYMBOLS:
            before = costs_before(after, symbol)
            chosen.append([_edits(before, after, symbol, state) for state in range(4)])
            vector = [cost - min(before) for cost in before]
            if vector not in vectors:
                vectors.append(vector)
            step[-1].append(vectors.index(vector))
        letters.append([[edit for edit, _ in states] for states in chosen])
        reached.append([[state for _, state in states] for states in chosen])
    single = np.array(step)
    block = single
    for _ in range(BLOCK - 1):
        # One more message in front of the block.
        block = single[block].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables(single, block, letters, np.array(reached))


def _vectors_after(codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cost vector behind every message, and the one before the first, for several vectors behind the last."""
    step, block = tables()[:2]
    head = len(codes) % BLOCK
    blocks = codes[head:].reshape(-1, BLOCK)
    found = np.empty((len(codes), len(after)), dtype=np.int64)
    ends = np.empty((len(blocks), len(after)), dtype=np.int64)
    for i, code in zip(range(len(blocks) - 1, -1, -1), (blocks @ len(SYMBOLS) ** np.arange(BLOCK)[::-1])[::-1]):
        ends[i] = after
        after = block[after, code]
    inside = found[head:].reshape(len(blocks), BLOCK, len(after))
    for place in range(BLOCK - 1, -1, -1):
        inside[:, place] = ends
        ends = step[ends, blocks[:, place, None]]
    for i in range(head - 1, -1, -1):
        found[i] = after
        after = step[after, codes[i]]
    return found, after


def _codes(symbols: str) -> np.ndarray:
    return np.frombuffer(symbols.encode().translate(_CODES), np.uint8).astype(np.int64)


def cheapest_edits(symbols: str, after: int | None = None, state: int = START) -> list[str]:
    """The edits for each message of a piece, and those behind its last one.

    D deletes the message, K keeps it, R gives it the role due and I adds an
    empty message with the role due.  Of equally cheap edits the first in
    alphabetical order are taken.  ``after`` is the cost vector behind the piece,
    none at the end of the conversation; ``state`` is where the piece begins.
    """
    codes, (_, _, letters, reached) = _codes(symbols), tables()
    behind, _ = _vectors_after(codes, np.array([after or 0]))
    edits = []
    for vector, code in zip(behind[:, 0].tolist(), codes.tolist()):
        edits.append(letters[vector][code][state])
        state = reached[vector, code, state]
    tail = {SYSTEM: "II", USER: "I"}.get(int(state), "") if after is None else ""
    return [*edits, tail]


def _summary(symbols: str) -> tuple[list[int], list[int]]:
    """For every cost vector behind a piece: the vector before it, and where each state before it leads."""
    codes, reached = _codes(symbols), tables().reached
    behind, before = _vectors_after(codes, np.arange(len(reached)))
    states = np.tile(np.arange(4), (len(reached), 1))
    for vectors, code in zip(behind, codes):
        states = reached[vectors[:, None], code, states]
    return before.tolist(), states.ravel().tolist()


def _places(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The cost vector behind each piece of a conversation and the state before it, from the pieces' summaries."""
    for _, pieces in groupby(rows, key=lambda row: row[0]):
        pieces = list(pieces)
        after, behind = 0, []
        for *_, before, _ in reversed(pieces):
            behind.append(after)
            after = before[after]
        state = START
        for (conv_id, part, piece, _, states), after in zip(pieces, reversed(behind)):
            yield conv_id, part, piece, None if piece == pieces[-1][2] and part == pieces[-1][1] else after, state
            state = states[4 * after + state]


def _fold_copies(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge equal rows of a task, a bounded number of characters at a time."""
    held, size = {}, 0
    for *row, copies in rows:
        key = tuple(row)
        if key not in held:
            size += len(row[-1]) + 100
        held[key] = held.get(key, 0) + copies
        if size > PIECE_CHARS:
            yield from ((*key, copies) for key, copies in held.items())
            held, size = {}, 0
    yield from ((*key, copies) for key, copies in held.items())


class _Piece:
    """Consecutive messages of one conversation."""

    def __init__(self, conv_id: int, number: int):
        self.conv_id, self.number, self.chars = conv_id, number, 0
        self.symbols, self.initials, self.roles, self.texts = [], [], [], []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, role: str, text: str, duplicate: bool) -> None:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if duplicate else "" if end in ".!?" else "truncated"
        if fault:
            self.faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        self.initials.append(initial)
        if fault in ("blank", "duplicate"):
            self.symbols.append("x")
            return
        self.symbols.append(initial.upper() if fault else initial)
        self.roles.append(role)
        self.texts.append(text)
        self.chars += len(text)

    def full(self) -> bool:
        return len(self.symbols) >= PIECE_MESSAGES or self.chars >= PIECE_CHARS

    def row(self, shared: bool) -> tuple:
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(self.initials, self.initials[1:]))
        edges = self.initials[0] + self.initials[-1]
        return (
            self.conv_id, TaskContext.get().partitionId(), self.number, shared, "".join(self.symbols), edges,
            *self.faults.values(), illegal, self.roles, self.texts,
        )


PIECE = (
    "conv_id long, part int, piece int, shared boolean, symbols string, edges string, blank long, duplicate long, "
    "truncated long, illegal long, roles array<string>, texts array<string>"
)


def _cut(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Cut a sorted partition into pieces; ``shared`` ones may have others of their conversation elsewhere."""
    piece, marked, last, first = None, None, None, True
    for conv_id, turn, role, digest, text, copies in rows:
        key = (conv_id, turn, role, digest)
        if text is None:  # says that the next row's message came up in an earlier turn
            marked = key
            continue
        if piece and piece.conv_id != conv_id:
            yield piece.row(first or piece.number > 0)
            piece, first = None, False
        piece = piece or _Piece(conv_id, 0)
        for copy in range(copies):
            if piece.full():
                yield piece.row(True)
                piece = _Piece(conv_id, piece.number + 1)
            piece.add(role, text, duplicate=copy > 0 or key in (marked, last))
        last = key
    if piece:
        yield piece.row(True)


def _pieces(conversations: DataFrame) -> DataFrame:
    """Conversations in the order of their turns, cut into pieces and written."""
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    message = ["conv_id", "role", "digest"]
    rows = rows.select("conv_id", "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"), "text", F.lit(1).alias("copies"))
    turns = rows.groupBy(*message, "turn").count()
    first = turns.groupBy(*message).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = turns.join(first, message).where(F.struct("turn") > F.col("first"))
    marks = later.select("conv_id", "turn", "role", "digest", F.lit(None).cast("string"), F.lit(0))

    columns = "conv_id long, turn long, role string, digest binary, text string, copies int"
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    ordered = map_rows(rows, _fold_copies, columns).union(marks).repartitionByRange(*order)
    return materialize(map_rows(ordered.sortWithinPartitions(*order, F.asc_nulls_first("text")), _cut, PIECE, PIECE_ROWS), "conversations")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *row, symbols, roles, texts, after, state in rows:
        messages, audit, cost = iter(zip(roles, texts)), [], 0
        new_roles, new_texts = [], []
        for symbol, edits in zip([*symbols, ""], cheapest_edits(symbols, after, state)):
            role, text = next(messages) if symbol not in ("", "x") else ("", "")
            for edit in edits:
                cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RETYPE}[edit]
                if edit == "D":
                    continue
                state = KEPT[symbol.lower()][state] if edit == "K" else NEXT[state]
                new_roles.append(role if edit == "K" else ROLE_NAMES[state])
                new_texts.append("" if edit == "I" else text)
            if symbol.isupper() and edits[-1] != "D":
                cost += CUT_OFF
            audit.append(edits)
        yield *row, cost, "".join(audit), new_roles, new_texts


REPORTED = ["conv_id", "part", "piece", "shared", "edges", "blank", "duplicate", "truncated", "illegal"]
REPAIRED = (
    "conv_id long, part int, piece int, shared boolean, edges string, blank long, duplicate long, truncated long, "
    "illegal long, cost long, audit string, roles array<string>, texts array<string>"
)


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, in pieces of at most ``PIECE_MESSAGES`` messages.

    Takes ``conv_id, turn, role, text``.  ``roles`` and ``texts`` are the repaired
    messages of a piece; ``part`` and ``piece`` give the order of the pieces.
    ``audit`` names the edits (see ``cheapest_edits``) and ``cost`` is their cost.
    Blank messages and those that repeat an earlier one in role and text are
    deleted.  ``blank, duplicate, truncated`` count the messages by their first
    fault, ``illegal`` neighbouring roles that don't follow each other.

    Messages come in the order of their turn, those without a turn first, equal
    turns by role and text digest.  A null role or text counts as one space.
    Rows without ``conv_id`` are left out.  Texts can have any length; other
    columns are ignored.
    """
    pieces = _pieces(conversations)
    columns = ["symbols", "roles", "texts"]
    # Most conversations lie in one piece.  The pieces of the others learn from summaries what surrounds them.
    shared = pieces.where("shared")
    key = ["conv_id", "part", "piece"]
    summaries = map_rows(
        shared.select(*key, "symbols"),
        lambda rows: ((*place, *_summary(symbols)) for *place, symbols in rows),
        "conv_id long, part int, piece int, before array<int>, states array<int>",
    )
    places = map_rows(
        summaries.repartition("conv_id").sortWithinPartitions(*key),
        _places,
        "conv_id long, part int, piece int, after int, state int",
    )
    whole = pieces.where("NOT shared").select(*REPORTED, *columns, F.lit(None).cast("int"), F.lit(START))
    joined = shared.join(places, key).select(*REPORTED, *columns, "after", "state")
    return map_rows(whole.union(joined), _repaired, REPAIRED, PIECE_ROWS)


def _reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation, from its pieces in order."""
    for conv_id, pieces in groupby(rows, key=lambda row: row[0]):
        totals, audit, digest, last, begun = [0] * 5, [], hashlib.sha256(), "", False
        for _, edges, *counts, edits, roles, texts in pieces:
            totals = [a + b for a, b in zip(totals, counts)]
            totals[3] += bool(last) and last + edges[0] not in ("su", "ua", "au")
            last = edges[-1]
            audit.append(edits)
            for role, text in zip(roles, texts):
                digest.update(f"{chr(10) * begun}{role}:{text}".encode("utf-8", "surrogatepass"))
                begun = True
        yield conv_id, *totals, "".join(audit), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its edits and a digest of the result.

    ``gaps`` counts the turns missing between its first and last.
    ``repaired_sha256`` is that of the repaired messages as ``role:text`` lines.
    """
    repaired = materialize(repair(conversations), "repaired-conversations")
    columns = ["conv_id", "edges", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "texts"]
    schema = (
        "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string"
    )
    joined = repaired.where("shared").repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    reports = map_rows(repaired.where("NOT shared").select(columns), _reports, schema).union(
        map_rows(joined.select(columns), _reports, schema)
    )
    turns = conversations.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    return turns.join(reports, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
