import hashlib
import heapq
import random

import numpy as np
import pytest

from ordertide.llm import conversation_repair
from ordertide.llm.conversation_repair import repaired_digests

WHITE = " \t\n\v\f\r"


def text_order(row):
    return (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "",
            row[2] is not None, hashlib.sha256((row[2] or "").encode()).digest())


def repaired(rows):
    """One conversation repaired by a search over whole edit strings, cheapest and least first."""
    rows = sorted(rows, key=text_order)
    seen, faults = set(), []
    for _, role, text in rows:
        end = (text or "").rstrip(WHITE)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [(r[1] or " ")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        wanted = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, wanted[0], (*out, f"{wanted}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                if initials[at] == wanted[0] or (initials[at] == "s" and not last):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, initials[at], (*out, f"{role}:{text}")))
                heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, wanted[0], (*out, f"{wanted}:{text}")))
    counts = (faults.count(f) for f in ("blank", "duplicate", "truncated"))
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def check(spark, rows, extra=()):
    """``rows`` are ``conv_id, turn, role, text``."""
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    expected = spark.createDataFrame([(i,) for i in extra], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repaired_digests(turns, expected).collect()}
    ids = {r[0] for r in rows if r[0] is not None} | set(extra)
    assert got == {i: repaired([r[1:] for r in rows if r[0] == i]) for i in ids}


# All conversations here are made up.
def random_rows(seed, conversations, longest):
    draw = random.Random(seed)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", None, "One.\nTwo. ", "é", "Well. \n"]
    for conv_id in range(conversations):
        for turn in range(draw.randrange(longest + 1)):
            text = draw.choice(texts) if draw.random() < 0.5 else f"Turn {draw.randrange(90)}."
            yield conv_id, draw.choice([turn, turn, turn + 3, 1, None]), draw.choice(roles), text


def test_random_conversations_match_a_search(spark):
    check(spark, list(random_rows(1, 400, 9)), extra=[3, 1000])


def test_long_conversations_are_walked_in_blocks(spark, monkeypatch):
    rows = [(1, t, r, x) for _, t, r, x in random_rows(2, 60, 12)] + [(2, 0, "user", "Alone.")]
    turns = np.array([4, 2, 2, 3, 8, 4, 0, 9, 9, 2, 9])
    whole = conversation_repair.least_edits(turns, np.array([8, 1, 2]))
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 3)
    small = conversation_repair.least_edits(turns, np.array([8, 1, 2]))
    assert whole[0].tolist() == small[0].tolist() and whole[1] == small[1]
    check(spark, rows)


@pytest.mark.parametrize("rows", [
    [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")],
    [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"), (None, 3, "user", "Lost.")],
    [(1, 0, "user", "Hi.")] * 3 + [(1, 9, "assistant", "Hello.")],
])
def test_small_conversations(spark, rows):
    check(spark, rows)


def test_no_conversations(spark):
    check(spark, [])
