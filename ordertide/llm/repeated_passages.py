"""Removing byte strings of a fixed length that stand more than once.

Every window of ``length`` bytes belongs to the anchor in it: the smallest of
its short-string hashes. Equal windows have equal anchors, so only stretches
around anchors that occur twice can repeat, and sending stretches to shards by
anchor brings all copies of a window together. Each shard sorts a suffix array
of its stretches. An anchor with more text than one shard should hold is split
over several, and their suffix arrays are matched by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.grouped import sorted_groups
from ordertide.llm.hashing import SpanHasher, text_chunks
from ordertide.llm.staging import staged
from ordertide.llm.suffixes import Fragments

SHARD_BYTES = 1 << 20


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: anchor hash, content hash, row, start and number."""
    short = length // 4
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hasher = SpanHasher(data)
    hashes = hasher.windows(short)
    position = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    least = hashes & ~position | np.arange(len(hashes), dtype=np.uint64)
    span, window = 1, length - short + 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if window > span:
        least = np.minimum(least[:span - window], least[window - span:])
    anchors = (least & position).astype(np.int64)
    inside = np.zeros(len(anchors), bool)
    for first, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - first >= length:
            inside[first:end - length + 1] = True
    starts = np.flatnonzero(inside)
    new = np.r_[True, (anchors[starts[1:]] != anchors[starts[:-1]])][:len(starts)]
    heads = np.flatnonzero(new)
    counts = np.diff(np.r_[heads, len(starts)])
    starts = starts[heads]
    content = hasher.spans(starts, starts + counts - 1 + length)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return hashes[anchors[starts]], content, rows, starts - offsets[rows], counts


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, _, data, offsets in text_chunks(batch.column("text")):
                anchor, content, rows, starts, counts = _stretches(data, offsets, length)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(anchor.view(np.int64)), "content": pa.array(content.view(np.int64)),
                    "doc_id": ids.take(pa.array(rows + first)), "start": pa.array(starts),
                    "size": pa.array((counts + length - 1).astype(np.int32)),
                })

    return docs.mapInArrow(run, "anchor long, content long, doc_id long, start long, size int")


def _cut_out(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes of each place: ``anchor, content, copies, text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column("text"), batch.column("places")):
                raw, own = text.as_buffer(), own.values
                starts, sizes = own.field("start").to_pylist(), own.field("size").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [own.field("anchor"), own.field("content"), own.field("copies"), pa.array([raw[s:s + n].to_pybytes() for s, n in zip(starts, sizes)], pa.binary())],
                    names=["anchor", "content", "copies", "text"],
                )

    grouped = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "copies", "start", "size")).alias("places"))
    return docs.join(grouped, "doc_id").select("text", "places").mapInArrow(cut, "anchor long, content long, copies long, text binary")


def _spans(rows: pa.Table, hits: np.ndarray, fragments: Fragments) -> pa.RecordBatch:
    """Runs of hit windows as byte spans within their fragment."""
    edges = np.diff(np.r_[0, hits.astype(np.int8), 0])
    firsts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # The last bytes of a fragment start no window, so a run never leaves it.
    own = np.searchsorted(fragments.starts, firsts, side="right") - 1
    picked = rows.take(pa.array(own))
    return pa.RecordBatch.from_pydict({
        "anchor": picked.column("anchor").combine_chunks(), "content": picked.column("content").combine_chunks(),
        "first": pa.array(firsts - fragments.starts[own]),
        "stop": pa.array(stops - 1 + fragments.length - fragments.starts[own]),
    })


def _repeats(stretches: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Spans of ``stretches`` that repeat: ``anchor, content, first, stop``."""
    sizes = stretches.groupBy("anchor").agg(F.sum(F.octet_length("text")).alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    shards = total // shard_bytes + 1
    large = sizes.where(F.col("bytes") > shard_bytes).select(
        "anchor", F.ceil(F.col("bytes") / shard_bytes).cast("int").alias("parts")
    )
    parts = stretches.join(large, "anchor", "left").withColumn("own", F.pmod(F.xxhash64("content"), F.col("parts")).cast("int"))
    whole = parts.where("parts is null").select(F.pmod("anchor", F.lit(shards)).alias("shard"), F.lit(0).alias("side"), "anchor", "content", "copies", "text")
    split = (
        parts.where("parts is not null").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("shard"),
            (F.col("own") > F.col("other")).cast("int").alias("side"), "anchor", "content", "copies", "text",
        )
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "shard"):
            side = rows.column("side").to_numpy()
            tables = [rows.filter(pa.array(side == k)) for k in (0, 1)]
            first, second = (Fragments(t.column("text").to_pylist(), t.column("copies").to_numpy(), length) for t in tables)
            if len(second.data):
                hits, others = first.shared_with(second)
                yield _spans(tables[1], others, second)
            else:
                hits = first.repeated()
            yield _spans(tables[0], hits, first)

    return (
        whole.union(split).repartition(int(min(shards, 100_000)), "shard").sortWithinPartitions("shard")
        .mapInArrow(match, "anchor long, content long, first long, stop long").distinct()
    )


def _whole_characters(raw: bytes, first: int, stop: int) -> tuple[int, int]:
    """A span of UTF-8 bytes, widened to the characters that it cuts in half."""
    while 0 < first < len(raw) and raw[first] & 0xC0 == 0x80:
        first -= 1
    while stop < len(raw) and raw[stop] & 0xC0 == 0x80:
        stop += 1
    return first, stop


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts anywhere else too.

    Texts are UTF-8 bytes, null counting as empty; strings never cross texts,
    may overlap, and are judged on the input. Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept`` and, if ``docs`` has a column ``carried``, that
    too. ``kept`` holds the remaining bytes, which may start or end inside a
    character; with ``whole_characters``, those cut in half are removed too. Rows without a ``doc_id`` are unchanged and
    give no copies.
    """
    carried = [f for f in docs.schema.fields if f.name == "carried"]
    docs = docs.select("doc_id", "text", *(f.name for f in carried))
    placed = staged(_anchored(docs.select("doc_id", "text").where("doc_id is not null"), length), "stretches")
    again = placed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # Read back as a table of its own, so that the join can split an anchor that very many stretches share.
    placed = staged(placed.join(staged(again, "anchors-seen-again"), "anchor"), "repeated-anchors")
    # One place of each content, weighted by its copies, shows the suffix array all of them.
    samples = (
        placed.groupBy("anchor", "content")
        .agg(F.min(F.struct("doc_id", "start", "size")).alias("place"), F.count("*").alias("copies"))
        .select("anchor", "content", "copies", "place.*")
    )
    spans = _repeats(staged(_cut_out(docs, samples), "shard-texts"), length, shard_bytes)
    removed = (
        placed.join(spans, ["anchor", "content"])
        .select("doc_id", F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("stop")).alias("stop")).alias("span"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, upto, runs, last = [], 0, 0, -1
                if spans.is_valid:
                    for first, stop in zip(spans.values.field("first").to_pylist(), spans.values.field("stop").to_pylist()):
                        if first > last:
                            runs += 1
                        last = max(last, stop)
                        if whole_characters:
                            first, stop = _whole_characters(raw, first, stop)
                        if first > upto:
                            kept.append(raw[upto:first])
                        upto = max(upto, stop)
                kept.append(raw[upto:])
                out = b"".join(kept)
                rows.append((len(raw), len(raw) - len(out), runs, out))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()])),
                    *(batch.column(f.name) for f in carried),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *(f.name for f in carried)],
            )

    return docs.join(removed, "doc_id", "left").mapInArrow(
        strip,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
        + "".join(f", carried {f.dataType.simpleString()}" for f in carried),
    )
