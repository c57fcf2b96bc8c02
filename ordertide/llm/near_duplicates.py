"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

Texts with equal shingle sets are one class from the start. Class
representatives that share a band of minima are compared with the band's
smallest member, first by signature and then on their full sets. What a band
still holds apart is compared across components, so no link depends on which
member leads.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.llm.grouped import sorted_groups
from ordertide.llm.hashing import mix, shingles, text_chunks, word_hashes
from ordertide.llm.staging import staged

BANDS, BAND_ROWS = 24, 4
# Equal signature bytes, of 96, that a pair must show. Pairs at the smallest
# similarity served (0.8) agree in 77 on average, in fewer than 56 once in a million.
MIN_SIGNATURE_MATCHES = 56
BLOCK_ROWS = 1000


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    return mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))[:, None] | np.uint64(1)


def _minima(items: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over a set."""
    a = _multipliers()
    best = np.full(len(a), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(items), 2048):
        best = np.minimum(best, (items[None, first:first + 2048] * a + (a >> np.uint64(7))).min(axis=1))
    return best


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_chunks(column):
        words, bounds = word_hashes(data, offsets)
        for first, end in zip(bounds[:-1], bounds[1:]):
            yield shingles(words[first:end], size)


def sketches(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands, signature`` of every text; sets that are equal share ``set_id``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            counts, sets, bands, signatures = [], [], [], []
            for items in _shingle_sets(batch.column("text"), words_per_shingle):
                counts.append(len(items))
                sets.append(np.array([items.sum(), mix(items).sum()], np.uint64).tobytes())
                if len(items):
                    minima = mix(_minima(items))
                    keys = order
                    for row in minima.reshape(BANDS, BAND_ROWS).T:
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
                    bands.append(keys.view(np.int64))
                    signatures.append(minima.astype(np.uint8).tobytes())
                else:
                    bands.append(np.zeros(0, np.int64))
                    signatures.append(b"")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()),
                "set_id": pa.array(sets, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())),
                "signature": pa.array(signatures, pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary"
    )


def _similar_signatures(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` whose signatures agree often enough."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * BAND_ROWS) for c in ("sa", "sb"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= MIN_SIGNATURE_MATCHES))

    return (
        pairs.join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b")
        .select("a", "b", "sa", "sb").mapInArrow(agree, "a long, b long")
    )


def _is_link(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _confirmed(pairs: DataFrame, texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, leader_set = None, None
        for batch in batches:
            keep = []
            ids = batch.column("a").to_pylist()
            for i, (a, own) in enumerate(zip(ids, _shingle_sets(batch.column("text_b"), words_per_shingle))):
                if a != leader:
                    leader, leader_set = a, next(_shingle_sets(batch.column("text_a").slice(i, 1), words_per_shingle))
                keep.append(_is_link(own, leader_set, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")
    )


def _links_across(members: DataFrame, texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links between components that share a band, enough to join all that belong together.

    ``members`` has ``key, doc_id, component``. A band with many members is
    compared in pairs of blocks, each a group of bounded size. A task compares
    two texts only while their components are apart, and so returns fewer
    links than it has members.
    """
    sizes = members.groupBy("key").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("n > 2 and low < high").select("key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    tasks = (
        members.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "doc_id", "component")
        .join(texts, "doc_id")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "task"):
            ids = rows.column("doc_id").to_numpy()
            parts = np.unique(rows.column("component").to_numpy(), return_inverse=True)[1]
            marks = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            sets: dict[int, np.ndarray] = {}

            def full(i: int) -> np.ndarray:
                if i not in sets:
                    text = rows.column("text").slice(i, 1).combine_chunks()
                    sets[i] = next(_shingle_sets(text, words_per_shingle))
                return sets[i]

            links = []
            for i in range(len(ids) - 1):
                apart = i + 1 + np.flatnonzero(parts[i + 1:] != parts[i])
                alike = (marks[apart] == marks[i]).sum(axis=1)
                likely = np.flatnonzero(alike >= MIN_SIGNATURE_MATCHES)
                for j in apart[likely[np.argsort(-alike[likely])]].tolist():
                    if parts[i] != parts[j] and _is_link(full(i), full(j), percent):
                        links.append((ids[i], ids[j]))
                        parts[parts == parts[j]] = parts[i]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` of their distinct shingles.

    Returns ``doc_id, n_shingles, component_id, kept``: the component is named
    by its smallest ``doc_id``, which alone is kept. A text shorter than a
    shingle counts as one shingle. Texts without words are linked with nothing,
    like rows without a ``doc_id``, whose component is null and which are kept.
    ``percent`` may be 80 or more; the bands are laid out for that.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    found = staged(sketches(docs, words_per_shingle), "sketches")
    with_words = found.where("n_shingles > 0 and doc_id is not null")
    classes = staged(with_words.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    heads = with_words.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keys = heads.select("doc_id", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = staged(keys.join(leaders, "key"), "shared-bands")
    signatures = heads.select("doc_id", "signature")
    candidates = signatures.join(shared.select("doc_id").distinct(), "doc_id")
    texts = staged(docs.select("doc_id", "text").join(candidates, "doc_id"), "candidate-texts")
    pairs = shared.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    likely = staged(_similar_signatures(pairs, signatures), "similar-pairs")
    links = staged(_confirmed(likely, texts, words_per_shingle, percent), "links")
    parts = connected_components(links)
    members = shared.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    more = staged(_links_across(members, texts, words_per_shingle, percent), "links-across")
    if not more.isEmpty():
        parts = connected_components(links.union(more))
    return (
        found.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("set_id")).alias("set_id"))
        .join(classes, "set_id", "left")
        .join(parts.withColumnRenamed("node", "first_id"), "first_id", "left")
        .withColumn("component_id", F.coalesce("component", "first_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))
    )
