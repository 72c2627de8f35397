"""Repairs the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in turns, and
ends with the assistant. Its rows are edited one by one: kept (K), given the role that is
due (R), deleted (D), or preceded by an inserted empty turn (I). Blank rows and repeats
have to go; keeping a row that breaks off in the middle of a sentence costs extra.

Dynamic programming gives the cost from every place, for each role that may stand before it.
Of all cheapest ways, the one whose letters come first in the alphabet is taken. It is found
by prefix doubling: places are ranked by the letters ahead of them, first one, then two, four
and so on, while pointers double their reach. The ranks choose between edits of equal cost,
and the pointers spell out the letters. Many conversations go through these steps at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: What stands before a place: nothing, or a turn of one of these roles.
ROLES = ["", "system", "user", "assistant"]
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that is due after each of them.
DUE = np.array([USER, USER, ASSISTANT, USER])
#: Whether a kept row of a role (first index) may stand after what is before it.
FITS = np.array([[0, 0, 0, 0], [1, 0, 0, 0], [1, 1, 0, 1], [0, 0, 1, 0]], bool)
END_COST = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])
NEVER = 1 << 40
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: Rows that are worked on together; a longer conversation is never cut.
ROWS_AT_ONCE = 1 << 16
NO_ID = np.iinfo(np.int64).min

_SPACE = " \t\n\x0b\x0c\r"
REPORT = "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _costs(roles: np.ndarray, faults: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The cost from each place on, by what stands before it. A conversation of n rows has
    n + 1 places; those of all conversations lie one after the other."""
    place = first + np.arange(len(first))
    cost = np.empty((len(roles) + len(first), 4), np.int64)
    cost[place + lengths] = END_COST
    order = np.argsort(-lengths, kind="stable")
    for back in range(1, int(lengths.max(initial=0)) + 1):
        own = order[: np.searchsorted(-lengths[order], -back, "right")]
        row, at = first[own] + lengths[own] - back, place[own] + lengths[own] - back
        ahead = cost[at + 1]
        stay = np.select([faults[row] == 0, faults[row] == TRUNCATED], [0, TRUNCATED_COST], NEVER)[:, None]
        kept = np.where(FITS[roles[row]], ahead[np.arange(len(own)), roles[row]][:, None], NEVER)
        best = np.minimum(np.minimum(kept, ahead[:, DUE] + ROLE_COST) + stay, ahead + DELETE_COST)
        best[:, [USER, ASSISTANT]] = np.minimum(best[:, [USER, ASSISTANT]], best[:, [ASSISTANT, USER]] + INSERT_COST)
        best[:, :USER] = np.minimum(best[:, :USER], best[:, [USER]] + INSERT_COST)
        cost[at] = best
    return cost


def _cheapest_edits(roles: np.ndarray, faults: np.ndarray, first: np.ndarray, lengths: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the four edits are part of a cheapest way, for each place and what stands
    before it, and where they lead."""
    rows_at = np.delete(np.arange(len(cost)), first + np.arange(len(first)) + lengths)
    here, ahead = np.arange(len(cost))[:, None] * 4, np.minimum(np.arange(len(cost)) + 1, len(cost) - 1)[:, None] * 4
    role, fault = np.zeros(len(cost), np.int64), np.full(len(cost), BLANK)
    role[rows_at], fault[rows_at] = roles, faults
    has_row = np.zeros(len(cost), bool)
    has_row[rows_at] = True
    stay = np.select([fault == 0, fault == TRUNCATED], [0, TRUNCATED_COST], NEVER)[:, None]
    to = np.stack([ahead + np.arange(4), here + DUE, np.broadcast_to(ahead + role[:, None], cost.shape), ahead + DUE], axis=2)
    price = np.stack([np.where(has_row, DELETE_COST, NEVER)[:, None].repeat(4, 1), np.full(cost.shape, INSERT_COST), np.where(FITS[role], stay, NEVER), np.broadcast_to(stay + ROLE_COST, cost.shape)], axis=2)
    return (price + cost.ravel()[to] == cost[:, :, None]).reshape(-1, 4), to.reshape(-1, 4)


def _least_audits(cheapest: np.ndarray, to: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least of the cheapest ways from each start: its letters, and the bounds of each
    start's letters."""
    nodes = np.arange(len(to))
    over = ~cheapest.any(axis=1)

    def doubled(choice: np.ndarray) -> list[np.ndarray]:
        jumps = [np.where(over, nodes, to[nodes, choice])]
        while not over[jumps[-1]].all():
            jumps.append(jumps[-1][jumps[-1]])
        return jumps

    # Rank places by the first letter (none comes first), then by twice as many each time.
    choice = cheapest.argmax(axis=1)
    rank = np.where(over, 0, choice + 1)
    for jump in doubled(choice):
        rank = np.unique(rank * (rank.max(initial=0) + 1) + rank[jump], return_inverse=True)[1]
    choice = np.where(cheapest, np.arange(4) * len(nodes) + rank[to], np.iinfo(np.int64).max).argmin(axis=1)

    jumps = doubled(choice)
    count, at = (~over[starts]).astype(np.int64), starts
    for k in reversed(range(len(jumps))):
        further = ~over[jumps[k][at]]
        count, at = count + (further << k), np.where(further, jumps[k][at], at)
    bounds = np.concatenate([[0], np.cumsum(count)])
    step, at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], count), np.repeat(starts, count)
    for k, jump in enumerate(jumps):
        at = np.where(step >> k & 1, jump[at], at)
    return LETTERS[choice[at]], bounds


def _report(ids: np.ndarray, turns: np.ndarray, known: np.ndarray, roles: np.ndarray, faults: np.ndarray, one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
    """A row for each conversation; its rows lie together, in order."""
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    lengths = np.diff(np.append(first, len(ids)))
    conversation = np.repeat(np.arange(len(first)), lengths)
    order = np.lexsort((two, one, conversation))  # equal rows stay in their order
    c, a, b = conversation[order], one[order], two[order]
    again = np.zeros(len(ids), bool)
    again[order[1:]] = (c[1:] == c[:-1]) & (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    faults = np.where(again & (faults != BLANK), DUPLICATE, faults)

    per = lambda rows: np.bincount(conversation[rows], minlength=len(first))
    same = conversation[1:] == conversation[:-1]
    legal = FITS[roles[1:], roles[:-1]] & (roles[:-1] != NOTHING)
    gaps = np.zeros(len(first), np.int64)
    # Turns ascend, those without a number first.
    new = known.copy()
    new[1:] &= ~(same & known[:-1] & (turns[1:] == turns[:-1]))
    some, last = per(known) > 0, first + lengths - 1
    gaps[some] = (turns[last] - turns[np.minimum(last, first + per(~known))] + 1 - per(new))[some]

    cost = _costs(roles, faults, first, lengths)
    starts = (first + np.arange(len(first))) * 4
    letters, bounds = _least_audits(*_cheapest_edits(roles, faults, first, lengths, cost), starts)
    audits = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(letters.tobytes())]).cast(pa.string())
    counts = [gaps, *(per(faults == f) for f in (BLANK, DUPLICATE, TRUNCATED)), per(np.concatenate([[False], same & ~legal])), cost.ravel()[starts]]
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return pa.RecordBatch.from_arrays([pa.array(ids[first], mask=ids[first] == NO_ID), *(pa.array(x.astype(np.int64)) for x in counts), audits], names)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Works on whole conversations, as many as come together. Of each row it holds a few
    numbers only."""
    held, size = [], 0
    for batch in batches:
        ids = batch.column("id").fill_null(NO_ID).to_numpy()
        turn = batch.column("turn")
        rows = [ids, turn.fill_null(0).to_numpy(), turn.is_valid().to_numpy(zero_copy_only=False), *(batch.column(c).to_numpy() for c in ("role", "fault", "one", "two"))]
        cut = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
        if size >= ROWS_AT_ONCE and (cut or held[-1][0][-1] != ids[0]):
            yield _report(*(np.concatenate(x) for x in zip(*held, [x[:cut] for x in rows], strict=True)))
            held, size, rows = [], 0, [x[cut:] for x in rows]
        held.append(rows)
        size += len(rows[0])
    if size:
        yield _report(*(np.concatenate(x) for x in zip(*held, strict=True)))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's audit, which comes first, to its rows."""
    audit, before, place, id_, out = iter(""), NOTHING, 0, None, []

    def add(role: str, text: str) -> None:
        nonlocal place
        place += 1
        out.append((id_, place, role, text))

    def insert() -> str:
        """Adds the turns that are due before the next row; its own letter, if any."""
        nonlocal before
        for letter in audit:
            if letter != "I":
                return letter
            before = DUE[before]
            add(ROLES[before], "")
        return ""

    def taken() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * 4
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], ["id", "place", "role", "text"])

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("id", "is_row", "code", "role", "text"))
        for key, is_row, code, role, text in zip(*columns, strict=True):
            if not is_row:
                insert()
                audit, before, place, id_ = iter(text), NOTHING, 0, key
                continue
            letter = insert()
            if letter == "K":
                before = code
                add(role, text)
            elif letter == "R":
                before = DUE[before]
                add(ROLES[before], text)
        yield taken()
    insert()
    yield taken()


def _rows(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    code = F.coalesce(*[F.when(F.substring("role", 1, 1) == ROLES[k][0], k) for k in (SYSTEM, USER, ASSISTANT)], F.lit(NOTHING))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumns({"code": code, "one": F.xxhash64("role", "text"), "two": F.xxhash64("text", "role", F.lit(1))})


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, in order of its turns. Rows with the same turn
    follow in an order that only depends on what they say."""
    return rows.repartition("id").sortWithinPartitions("id", *first, F.col("turn").asc_nulls_first(), "one", "two")


def _marked_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """What a check needs to know of each row, in order."""
    said = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    return _in_order(_rows(rows, *columns).select("id", "turn", F.col("code").cast("long").alias("role"), fault.cast("long").alias("fault"), "one", "two"))


def check_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and how to mend it: (id column, ``gaps``,
    ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``).

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow on
    each other. Each row counts for its first fault: blank, a repeat of an earlier row's
    role and text, or not ended by ``.``, ``!`` or ``?``. ``audit`` has a letter for each
    edit. Roles count by their first letter. A null role or text is one space; a null turn
    comes first; rows without an id are one conversation. Other columns don't matter.
    """
    return _marked_rows(rows, id_col, turn_col, role_col, text_col).mapInArrow(_reports, REPORT).withColumnRenamed("id", id_col)


def _rows_after_audits(rows: DataFrame, checked: DataFrame, id_col: str, *columns: str) -> DataFrame:
    rows = _rows(rows, id_col, *columns).withColumn("is_row", F.lit(True))
    audits = checked.select(F.col(id_col).alias("id"), F.col("audit").alias("text"), F.lit(False).alias("is_row"))
    both = _in_order(rows.unionByName(audits, allowMissingColumns=True), "is_row")
    return both.select("id", "is_row", "code", "role", "text")


def repair_conversations(rows: DataFrame, checked: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The conversations with the edits that ``check_conversations`` found: (id column,
    ``place`` from 1 on, role, text), each conversation's rows together and in order.

    Rows stream through their task one after the other, so the length of a conversation
    doesn't matter. A conversation of which nothing stays has no rows."""
    both = _rows_after_audits(rows, checked, id_col, turn_col, role_col, text_col)
    return both.mapInArrow(_repaired, "id long, place long, role string, text string").withColumnsRenamed({"id": id_col, "role": role_col, "text": text_col})


def digest_conversations(repaired: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id column, ``sha256``) of each conversation's ``role:text`` lines, from rows as
    ``repair_conversations`` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for id_, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 1:
                    done += [now] if now else []
                    now = (id_, hashlib.sha256())
                now[1].update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield taken(done)
        yield taken([now] if now else [])

    def taken(done: list) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1].hexdigest() for x in done], pa.string())], ["id", "sha256"])
        done.clear()
        return batch

    return repaired.select(id_col, "place", role_col, text_col).mapInArrow(run, "id long, sha256 string").withColumnRenamed("id", id_col)
