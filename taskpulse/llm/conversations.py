"""Finds faults in the turns of conversations, and repairs their structure with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
turn and an assistant turn.  The edits are found by iterative-deepening A*: a
depth-first search in the order of the edits' letters, with a bound on the cost
that rises until the first path fits.  A table keeps for each place and state
how much the rest costs at least, as learnt from searches that failed there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\x0b\x0c\r"
ENDS = ".!?"
#: Of a row: its first fault.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What the edited conversation ends with: nothing yet, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"  # in the order in which they are tried
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
BLOCK_ROWS = 64


def next_role(state: int) -> tuple[str, int]:
    """The role of an inserted or changed turn, and the state after it."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """The least cost of a repair, and the first by its letters of the repairs that cost so much.

    ``initials`` has the first letter of each turn's role; ``faults`` says what
    is wrong with it.  Long conversations are searched from their end, block by
    block, so that each search knows what the rest costs.
    """
    rows = len(initials)
    least = [0] * (4 * rows + 4)  # for each row and state: what the rest costs at least
    least[4 * rows + SYSTEM], least[4 * rows + USER] = 2 * COST[INSERT], COST[INSERT]

    def move(row: int, state: int, edit: str) -> tuple[int, int] | None:
        """The cost of an edit and where it leads, or None where it isn't allowed."""
        if edit == INSERT:
            return COST[edit], 4 * row + next_role(state)[1]
        if row == rows:
            return None
        if edit == DELETE:
            return COST[edit], 4 * row + 4 + state
        after = FOLLOWS.get((state, initials[row])) if edit == KEEP else next_role(state)[1]
        if after is None or faults[row] in (BLANK, DUPLICATE):
            return None
        return COST[edit] + (TRUNCATED_COST if faults[row] == TRUNCATED else 0), 4 * row + 4 + after

    def search(start: int, known: int) -> str:
        """The edits from ``start`` to the end, or to the row from which on all costs are ``known``."""
        while True:
            # Each frame: where, cost still allowed, edits tried, the least cost beyond it, the edit and cost that led here.
            path = [[start, least[start], 0, None, "", 0]]
            while path:
                frame = path[-1]
                at, allowed, tried, beyond, _, _ = frame
                row, state = divmod(at, 4)
                if row == known and (row < rows or state in (EMPTY, ASSISTANT)):
                    return "".join(x[4] for x in path)
                if tried == len(EDITS):
                    least[at] = max(least[at], beyond)
                    path.pop()
                    if path:
                        cost = frame[5] + least[at]
                        path[-1][3] = cost if path[-1][3] is None else min(path[-1][3], cost)
                    continue
                frame[2] += 1
                if found := move(row, state, EDITS[tried]):
                    cost, to = found
                    if cost + least[to] <= allowed:
                        path.append([to, allowed - cost, 0, None, EDITS[tried], cost])
                    elif beyond is None or cost + least[to] < beyond:
                        frame[3] = cost + least[to]

    known = rows
    while known:
        first = max(0, known - BLOCK_ROWS)
        rest = min(least[4 * known:4 * known + 4])
        for row in range(known - 1, first - 1, -1):
            rest += COST[DELETE] if faults[row] in (BLANK, DUPLICATE) else TRUNCATED_COST if faults[row] == TRUNCATED else 0
            least[4 * row:4 * row + 4] = [rest] * 4
        for state in range(4) if first else [EMPTY]:
            search(4 * first + state, known)
        known = first
    edits = search(EMPTY, rows)
    return least[EMPTY], edits


_short = lru_cache(1 << 16)(cheapest_edits)


def _rows(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def _fault(copy: Column) -> Column:
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    return (F.when(end == "", BLANK).when(copy, DUPLICATE).when(~F.substring(end, -1, 1).isin(*ENDS), TRUNCATED).otherwise(FINE))


def _order() -> list[Column]:
    return [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]


def _diagnose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One line for each conversation, from rows in order; a row is kept as two letters only."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    current, kind, initials, faults, turns = None, pa.int64(), [], bytearray(), [None, None, 0]

    def line() -> list:
        roles = "".join(initials)
        cost, audit = (_short if len(roles) <= 16 else cheapest_edits)(roles, bytes(faults))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        first, last, distinct = turns
        return [current, 0 if first is None else last - first + 1 - distinct, *[faults.count(x) for x in (BLANK, DUPLICATE, TRUNCATED)], illegal, cost, audit]

    lines = []
    for batch in batches:
        kind = batch.column("conv_id").type
        for conv, turn, initial, fault in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if initials and conv != current:
                lines.append(line())
                initials, faults, turns = [], bytearray(), [None, None, 0]
            current = conv
            initials.append(initial or "\0")
            faults.append(fault)
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        if len(lines) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind if k == 0 else None) for k, c in enumerate(zip(*lines, strict=True))], names)
            lines = []
    if initials:
        lines.append(line())
    if lines:
        yield pa.RecordBatch.from_arrays([pa.array(c, kind if k == 0 else None) for k, c in enumerate(zip(*lines, strict=True))], names)


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; ``gaps``, the number of turns missing between the
    first and the last; the number of ``blank``, ``duplicate`` and ``truncated``
    rows, each counted for its first fault; ``illegal``, pairs of roles that
    can't follow each other; the ``cost`` of the repair; and ``audit``, its
    edits: D deletes a row, I inserts an empty turn, K keeps a row, R gives it
    the role that is due.  Rows are taken by turn (null first), then role and
    text.  Null role or text counts as one space; rows without a conversation
    form one.
    """
    rows = _rows(turns).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    marked = rows.withColumn("copy", copy).sortWithinPartitions(*_order(), "copy")
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                           T.StructField("audit", T.StringType())])
    return marked.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), _fault(F.col("copy")).alias("fault")).mapInArrow(_diagnose, schema)


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's edits, which come first, to its rows."""
    edits, at, state, position, conv = "", 0, EMPTY, 0, None
    for batch in batches:
        out = []

        def insert() -> None:
            nonlocal at, state, position
            while edits[at:at + 1] == INSERT:
                role, state = next_role(state)
                out.append((conv, position, role, ""))
                at, position = at + 1, position + 1

        for conv_id, audit, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if audit is not None:
                edits, at, state, position, conv = audit, 0, EMPTY, 0, conv_id
            else:
                edit, at = edits[at], at + 1
                if edit != DELETE:
                    if edit == REROLE:
                        role, state = next_role(state)
                    else:
                        state = FOLLOWS[state, role[0]]
                    out.append((conv, position, role, text))
                    position += 1
            insert()
        columns = list(zip(*out, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (batch.column("conv_id").type, pa.int64(), pa.string(), pa.string()), strict=True)],
                                         ["conv_id", "position", "role", "text"])


def repair(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    ``diagnosis`` is what :func:`diagnose` found for the same ``turns``.  The
    turns of a conversation lie together, in order.  A conversation without any
    turn left has no rows.
    """
    rows = _rows(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(diagnosis.select("conv_id", "audit"), allowMissingColumns=True)
    first, *rest = _order()
    ordered = both.repartition("conv_id").sortWithinPartitions(first, F.desc_nulls_last("audit"), *rest)
    schema = T.StructType([turns.schema["conv_id"], T.StructField("position", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edit, schema)


def fingerprints(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of each conversation, from what :func:`repair` returns."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, kind, state = None, pa.int64(), None
        for batch in batches:
            kind, done = batch.column("conv_id").type, []
            for conv_id, position, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if position == 0:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], kind), pa.array([x for _, x in done], pa.string())], ["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, schema)
