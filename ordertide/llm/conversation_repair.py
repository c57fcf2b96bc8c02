"""Repairing conversations so that user and assistant take turns.

A repaired conversation has the roles ``(system? (user assistant)+)?``. Each
turn is kept, given another role or deleted, and empty turns may be inserted;
the cheapest edits win. Costs are summed from the last turn back. Then the
nodes (a turn, and the role before it) on cheapest ways are ranked by the
letters of their next 1, 2, 4, ... edits, and pointers that double along with
them give each conversation's alphabetically least edits.

The edits are found from a few bytes per turn. Texts are streamed past them
afterwards, in order, and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.grouped import in_batches, streamed_rows
from ordertide.llm.staging import staged

# Edits in alphabetical order: delete, insert, keep, give another role.
EDITS = "DIKR"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\v\f\r"
BLOCK_TURNS = 1 << 15

# What came before: nothing, the system, a user, an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_MAY_END = (_START, _ASSISTANT)
# How a turn is described: its role's initial, times two, plus one if it is truncated.
_ROLES = {0: _SYSTEM, 1: _USER, 2: _ASSISTANT, 3: None}
_MUST_GO, _END = 8, 9
_FAR = 1 << 20


def _targets(turn: int, before: int) -> list[tuple[int, int, int] | None]:
    """For each edit of a turn its cost, how many turns on it leads, and what then came before."""
    insert = (INSERT, 0, _NEXT[before])
    if turn == _END:
        return [None, insert, None, None]
    delete = (DELETE, 1, before)
    if turn == _MUST_GO:
        return [delete, insert, None, None]
    role, extra = _ROLES[turn // 2], TRUNCATED * (turn % 2)
    fits = role == _NEXT[before] or (role == _SYSTEM and before == _START)
    return [delete, insert, (extra, 1, role) if fits else None, (REROLE + extra, 1, _NEXT[before])]


@lru_cache(maxsize=None)
def _costs(turn: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Least cost from each node of a turn on, given that from the next turn's nodes.

    Both are relative to their smallest, so that only few different ones exist;
    the first number is what was taken off.
    """
    costs = [0 if turn == _END and before in _MAY_END else _FAR for before in range(4)]
    for _ in range(3):  # two insertions in a row are the most that can help
        for before in range(4):
            for edit in filter(None, _targets(turn, before)):
                costs[before] = min(costs[before], edit[0] + (after if edit[1] else costs)[edit[2]])
    least = min(costs)
    return least, tuple(c - least for c in costs)


@lru_cache(maxsize=None)
def _cheapest(turn: int, after: tuple[int, ...]) -> np.ndarray:
    """Where the edits on cheapest ways lead, as ``4 * turns on + before``; -1 for all others."""
    taken, costs = _costs(turn, after)
    leads = np.full((4, 4), -1, np.int8)
    for before in range(4):
        for letter, edit in enumerate(_targets(turn, before)):
            if edit and costs[before] + taken == edit[0] + (after[edit[2]] if edit[1] else costs[edit[2]] + taken):
                leads[before, letter] = 4 * edit[1] + edit[2]
    return leads


def _least_paths(leads: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least edits from each start node: owners, letters, and the nodes where the paths end.

    ``leads`` holds the array of ``_cheapest`` for every turn in a row.
    """
    nodes = 4 * len(leads)
    base = np.repeat(np.arange(0, nodes, 4), 4)
    # Nodes beyond the last turn and those without an edit are ends.
    arcs = np.full((nodes + 4, 4), -1, np.int64)
    arcs[:nodes] = np.where(leads.reshape(-1, 4) < 0, -1, base[:, None] + leads.reshape(-1, 4))
    here = np.arange(nodes + 4)
    first = np.argmax(arcs >= 0, axis=1)
    ends = arcs[here, first] < 0
    jumps = [np.where(ends, here, arcs[here, first])]
    ranks = np.where(ends, 0, 1 + first)
    while not ends[jumps[-1][starts]].all():
        # The next 2n letters are the next n, then the n from where those lead.
        ranks = np.unique(ranks * (nodes + 5) + ranks[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    # Of the edits on cheapest ways, take the one whose letter and following letters rank least.
    order = np.where(arcs < 0, np.iinfo(np.int64).max, np.arange(4) * (nodes + 5) + ranks[arcs])
    letters = np.argmin(order, axis=1)
    found, owners, steps = starts, np.arange(len(starts)), np.zeros(len(starts), np.int64)
    alive = ~ends[found]
    found, owners, steps = found[alive], owners[alive], steps[alive]
    for level in range(len(jumps) - 1, -1, -1):
        further = jumps[level][found]
        alive = ~ends[further]
        found = np.r_[found, further[alive]]
        owners = np.r_[owners, owners[alive]]
        steps = np.r_[steps, steps[alive] + (1 << level)]
    order = np.lexsort((steps, owners))
    return owners[order], letters[found[order]], jumps[-1][starts]


def least_edits(turns: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and letters of the edits of conversations that lie in a row.

    ``turns`` describes every turn and ends each conversation with ``_END``;
    ``sizes`` counts them, the end included. A conversation of more than
    ``BLOCK_TURNS`` is walked block by block.
    """
    after, kinds, kind_of = (0,) * 4, {}, np.zeros(len(turns), np.int32)
    for i in range(len(turns) - 1, -1, -1):
        kind = int(turns[i]), after
        kind_of[i] = kinds.setdefault(kind, len(kinds))
        after = _costs(*kind)[1]
    cheapest = np.stack([_cheapest(*k) for k in kinds])
    taken, at_start = np.array([(_costs(*k)[0], _costs(*k)[1][_START]) for k in kinds], np.int64).T
    stops = np.cumsum(sizes)
    starts = stops - sizes
    costs = np.add.reduceat(taken[kind_of], starts) + at_start[kind_of[starts]]
    audits: list[str] = []
    first = 0
    while first < len(sizes):
        # Whole conversations up to a block, or one longer conversation in blocks of its own.
        end = max(first + 1, int(np.searchsorted(stops, starts[first] + BLOCK_TURNS, side="right")))
        low, high, before, parts = int(starts[first]), int(stops[end - 1]), 4 * (starts[first:end] - starts[first]), []
        while low < high:
            cut = min(low + BLOCK_TURNS, high) if end == first + 1 else high
            owners, letters, exits = _least_paths(cheapest[kind_of[low:cut]], before)
            text = np.frombuffer(EDITS.encode(), np.uint8)[letters].tobytes().decode()
            bounds = np.searchsorted(owners, np.arange(end - first + 1)).tolist()
            parts.append([text[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
            before, low = exits - 4 * (cut - low), cut
        audits += map("".join, zip(*parts))
        first = end
    return costs, audits


_AUDITS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults of each conversation and find its edits, from turns in order."""

    def judged(rows: list[np.ndarray]) -> pa.RecordBatch:
        ids, turn, known, copies, is_first, role, blank, truncated = (np.concatenate(c) for c in zip(*rows))
        # Every distinct turn may stand for several equal ones; all but the first are duplicates.
        own = np.repeat(np.arange(len(ids)), copies)
        blank, role, cut = blank[own], role[own], truncated[own]
        repeat = np.r_[False, own[1:] == own[:-1]][:len(own)] | ~is_first[own]
        duplicate = ~blank & repeat
        cut = cut & ~blank & ~repeat
        conversations, at = np.unique(ids, return_inverse=True)
        owner, count = at[own], len(conversations)
        pair = 4 * role[:-1] + role[1:]
        wrong = (owner[1:] == owner[:-1]) & ~np.isin(pair, (1, 6, 9))
        described = np.where(blank | duplicate, _MUST_GO, 2 * role + cut)
        sizes = np.bincount(owner, minlength=count) + 1
        turns = np.full(len(own) + count, _END, np.int64)
        turns[np.arange(len(own)) + owner] = described
        costs, audits = least_edits(turns, sizes)
        # Turns are in order, so a new number is one that differs from the row before.
        present = known & (copies > 0)
        numbers, holder = turn[present], at[present]
        new = np.r_[True, (numbers[1:] != numbers[:-1]) | (holder[1:] != holder[:-1])][:len(numbers)]
        gaps = -np.bincount(holder[new], minlength=count)
        first, last = (np.searchsorted(holder, np.arange(count), side=s) for s in ("left", "right"))
        has = last > first
        gaps[has] += numbers[last[has] - 1] - numbers[first[has]] + 1

        def per_conversation(flags: np.ndarray, owners: np.ndarray) -> np.ndarray:
            return np.bincount(owners[flags], minlength=count)

        return pa.RecordBatch.from_pydict({
            "conv_id": conversations, "gaps": gaps, "blank": per_conversation(blank, owner),
            "duplicate": per_conversation(duplicate, owner), "truncated": per_conversation(cut, owner),
            "illegal": per_conversation(wrong, owner[1:]), "cost": costs, "audit": audits,
        })

    waiting, held = [], 0
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not batch.num_rows:
            continue
        # Judge what is complete: all before the last conversation that this batch has reached.
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if held + cut >= BLOCK_TURNS and (cut or waiting[-1][0][-1] != columns[0][0]):
            yield judged([*waiting, [c[:cut] for c in columns]])
            waiting, held, columns = [], 0, [c[cut:] for c in columns]
        waiting.append(columns)
        held += len(columns[0])
    if waiting:
        yield judged(waiting)


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of conversations, with what puts equal turn numbers in order."""
    return turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", F.unhex(F.sha2("text", 256)).alias("text_id"), "text"
    )


def audited_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    ``turns`` has ``conv_id, turn, role, text``; turns go by ``turn``, nulls
    first, then by role and text digest. Returns ``conv_id``; ``gaps``, the turn
    numbers missing between the first and last; how many turns are ``blank``,
    ``duplicate`` (role and text seen earlier) or else ``truncated`` (no ``.``,
    ``!`` or ``?`` at the end); ``illegal``, neighbours whose roles may not
    follow each other; the edits' ``cost`` and their letters, ``audit``.

    Null text is blank, and a null role fits nowhere. Turns without a
    ``conv_id`` are ignored. Ids in ``conversations`` are returned even when
    they have no turns, with zeros and an empty audit.
    """
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.left("role", F.lit(1))
    rows = _in_order(turns).select(
        "conv_id", "turn", "role", "text_id", F.lit(1).alias("copies"), F.lit(False).alias("is_first"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("role_kind"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    # Marked by a union instead of a join, so that a text repeated over many turns gathers nowhere.
    nothing = [F.lit(3).alias("role_kind"), F.lit(False).alias("blank"), F.lit(False).alias("truncated")]
    firsts = (
        rows.groupBy("conv_id", "role", "text_id").agg(F.min("turn").alias("turn"), F.max(F.isnull("turn")).alias("unnumbered"))
        .select("conv_id", F.when(~F.col("unnumbered"), F.col("turn")).alias("turn"), "role", "text_id",
                F.lit(0).alias("copies"), F.lit(True).alias("is_first"), *nothing)
    )
    marked = rows.union(firsts)
    if conversations is not None:
        marked = marked.union(conversations.where("conv_id is not null").select(
            "conv_id", F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("binary"),
            F.lit(0), F.lit(False), *nothing,
        ).distinct())
    return (
        marked.repartition("conv_id").groupBy("conv_id", "turn", "role", "text_id")
        .agg(F.sum("copies").alias("copies"), F.max("is_first").alias("is_first"), F.min("role_kind").alias("role_kind"),
             F.max("blank").alias("blank"), F.max("truncated").alias("truncated"))
        .sortWithinPartitions("conv_id", "turn", "role", "text_id")
        .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.isnotnull("turn").alias("known"), "copies",
                "is_first", F.col("role_kind").cast("long").alias("role_kind"), "blank", "truncated")
        .mapInArrow(_audited, _AUDITS)
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of the conversations after the edits in ``audits``.

    Each conversation lies in one partition, in order of ``place``.
    """
    schema = "conv_id long, place long, role string, text string"

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in groupby(streamed_rows(batches), itemgetter(0)):
                place, expected = 0, "user"
                for letter in next(own)[3]:
                    role, text = (expected, "") if letter == "I" else next(own)[1:3]
                    if letter == "D":
                        continue
                    role = expected if letter == "R" else role
                    yield conv_id, place, role, text
                    place, expected = place + 1, "assistant" if role[0] == "u" else "user"

        yield from in_batches(rows(), schema)

    texts = _in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    # A conversation's edits sort before its turns.
    heads = audits.select(
        "conv_id", F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("binary"), F.lit(None).cast("string"), "audit"
    )
    return (
        texts.union(heads).repartition("conv_id")
        .sortWithinPartitions("conv_id", F.isnull("audit"), "turn", "role", "text_id")
        .select("conv_id", "role", "text", "audit").mapInArrow(edit, schema)
    )


def repaired_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The columns of ``audited_conversations`` and ``repaired_sha256``.

    The digest is that of the repaired turns as ``role:text``, joined by line
    feeds; it is that of an empty text when no turn is left.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in groupby(streamed_rows(batches), itemgetter(0)):
                total = hashlib.sha256()
                for _, place, role, text in own:
                    total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv_id, total.hexdigest()

        yield from in_batches(rows(), "conv_id long, repaired_sha256 string")

    audits = staged(audited_conversations(turns, conversations), "audits")
    digests = repaired_turns(turns, audits).mapInArrow(digest, "conv_id long, repaired_sha256 string")
    return audits.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    )
