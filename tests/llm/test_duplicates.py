"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from ordertide.llm import near_duplicates, queries, repeated_passages
from ordertide.llm.components import connected_components
from ordertide.llm.suffixes import Fragments
from tests.conftest import data_dir
from tests.llm.conftest import ODD_DOCUMENTS, table


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    links += [tuple(map(int, rng.integers(1000, 1400, 2))) for _ in range(250)] + [(None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == smallest_reachable({n for pair in real for n in pair}, real)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def plain_groups(docs, size, percent=80):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    holders = defaultdict(list)
    for i, own in sets.items():
        for item in own:
            holders[item].append(i)
    shared = defaultdict(int)
    for ids in holders.values():
        for k, a in enumerate(ids):
            for b in ids[k + 1:]:
                shared[a, b] += 1
    links = [p for p, n in shared.items() if 100 * n >= percent * (len(sets[p[0]]) + len(sets[p[1]]) - n)]
    roots = smallest_reachable(sets, links)
    return {i: (len(sets[i]), roots[i], roots[i] == i) for i in sets}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_match_brute_force(spark, folder):
    docs = table(f"{data_dir()}/{folder}", "documents")
    expected = plain_groups([(i, t if isinstance(t, str) else None) for i, t in zip(docs.doc_id, docs.text)], 2)
    rows = queries.near_duplicate_documents(spark, f"{data_dir()}/{folder}").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


def test_near_duplicates_of_drifting_copies_and_odd_rows(spark, odd_documents, no_documents):
    # A made-up text that changes a little from copy to copy: ends are unlike, neighbours are alike.
    rng = np.random.default_rng(2)
    words = [f"w{k}" for k in range(200)]
    docs = []
    for i in range(60):
        docs.append((i, " ".join(words)))
        for k in rng.integers(0, 200, 8):
            words[k] = f"n{i}x{k}"
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for size in (2, 5):
        rows = near_duplicates.near_duplicates(frame, size).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_groups(docs, size)
    rows = near_duplicates.near_duplicates(odd_documents, 5).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_groups(ODD_DOCUMENTS, 5)
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    no_id = spark.createDataFrame([(None, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicates(no_id, 2).collect()} == {(None, 2, None, True), (1, 2, 1, True)}


def plain_passages(docs, length):
    raw = {i: (t or "").encode() for i, t in docs}
    starts = defaultdict(int)
    for text in raw.values():
        for k in range(len(text) - length + 1):
            starts[text[k:k + length]] += 1
    out = {}
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, np.int64)
        for k in range(len(text) - length + 1):
            if starts[text[k:k + length]] > 1:
                gone[k:k + length] = 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[i] = (len(text), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_passages_match_brute_force(spark, folder):
    docs = table(f"{data_dir()}/{folder}", "documents")
    expected = plain_passages([(i, t if isinstance(t, str) else None) for i, t in zip(docs.doc_id, docs.text)], 200)
    rows = queries.documents_without_repeated_passages(spark, f"{data_dir()}/{folder}").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


def test_repeated_passages_of_odd_rows_and_split_anchors(spark, odd_documents, no_documents):
    rng = np.random.default_rng(4)
    noise = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    passage = noise(90)
    docs = ODD_DOCUMENTS[:-3] + [(100 + i, noise(30) + passage[i % 7:90 - i % 5] + noise(30)) for i in range(120)]
    docs += [(300, passage), (301, "ab" * 100)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    expected = plain_passages(docs, 40)
    for shard_bytes in (2000, 1 << 23):
        rows = repeated_passages.remove_repeated_passages(frame, 40, shard_bytes).collect()
        assert {r.doc_id: (*tuple(r)[1:4], hashlib.sha256(r.kept).hexdigest()) for r in rows} == expected
    assert repeated_passages.remove_repeated_passages(no_documents).count() == 0


def test_windows_are_matched_within_and_across_suffix_arrays():
    rng = np.random.default_rng(9)
    texts = [bytes(rng.integers(0, 3, int(n)).astype(np.uint8)) for n in rng.integers(12, 40, 80)]
    once = np.ones(40, np.int64)
    a, b = Fragments(texts[:40], once, 12), Fragments(texts[40:], once, 12)
    windows = lambda f: {int(k): f.data[k:k + 12].tobytes() for k in np.flatnonzero(f.is_window)}
    in_a, in_b = windows(a), windows(b)
    counts = defaultdict(int)
    for w in in_a.values():
        counts[w] += 1
    assert np.flatnonzero(a.repeated()).tolist() == [k for k, w in in_a.items() if counts[w] > 1]
    mine, theirs = a.shared_with(b)
    assert np.flatnonzero(mine).tolist() == [k for k, w in in_a.items() if w in set(in_b.values())]
    assert np.flatnonzero(theirs).tolist() == [k for k, w in in_b.items() if w in counts]
