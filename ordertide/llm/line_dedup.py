"""Removing lines that many documents repeat.

Two Bloom filters of fixed size remember the line hashes seen in one document
and in a second one. Each task fills its own pair, the pairs are merged
segment by segment, and only lines that the second filter suspects are
shuffled. Exact counts on the line text then decide, so a crowded filter costs
time but never changes the result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.staging import staged

_EDGES = " \t\n\v\f\r"
_UPPER = re.compile("[A-Z]+")
_SEGMENT_BITS = 1 << 19
_PROBES = 3


def line_key(line: str) -> str:
    """What decides whether two lines are equal: ends stripped, A-Z lower-cased."""
    key = line.strip(_EDGES)
    return key.lower() if key.isascii() else _UPPER.sub(lambda m: m[0].lower(), key)


def _keys(text: str | None, min_chars: int) -> dict[str, None]:
    if not text:
        return {}
    return dict.fromkeys(k for k in map(line_key, text.split("\n")) if len(k) >= min_chars)


def _probes(keys: list[str], bits: int) -> np.ndarray:
    """Filter positions of each key, one row per key."""
    raw = b"".join(hashlib.blake2b(k.encode("utf-8", "surrogatepass"), digest_size=16).digest() for k in keys)
    pair = np.frombuffer(raw, np.uint64).reshape(-1, 2)
    steps = np.arange(_PROBES, dtype=np.uint64)
    return ((pair[:, :1] + steps * (pair[:, 1:] | np.uint64(1))) % np.uint64(bits)).astype(np.int64)


def _fill_filters(bits: int, min_chars: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                keys = list(_keys(text, min_chars))
                if keys:
                    at = _probes(keys, bits)
                    twice[at[once[at].all(axis=1)]] = True
                    once[at] = True
        for segment in range(0, bits, _SEGMENT_BITS):
            part = slice(segment, segment + _SEGMENT_BITS)
            if once[part].any():
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([segment // _SEGMENT_BITS], pa.int32()),
                    "once": pa.array([np.packbits(once[part]).tobytes()], pa.binary()),
                    "twice": pa.array([np.packbits(twice[part]).tobytes()], pa.binary()),
                })

    return fill


def _merge_segment(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    merged: dict[int, list[np.ndarray]] = {}
    for frame in parts:
        for segment, once, twice in frame.itertuples(index=False):
            once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
            if segment in merged:
                seen, again = merged[segment]
                merged[segment] = [seen | once, again | twice | (seen & once)]
            else:
                merged[segment] = [once, twice]
    for segment, (_, twice) in merged.items():
        yield pd.DataFrame({"segment": [segment], "twice": [twice.tobytes()]})


def repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, filter_bits: int = 1 << 25) -> DataFrame:
    """Lines to drop: one row ``(doc_id, key)`` per document and repeated line.

    A line key counts when it has at least ``min_chars`` code points and stands
    in at least ``min_docs`` documents; the document with the largest id keeps
    it. ``filter_bits`` sizes each Bloom filter, a fixed amount of memory per
    task. Rows without a ``doc_id`` take no part.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    parts = docs.select("text").mapInArrow(
        _fill_filters(filter_bits, min_chars), "segment int, once binary, twice binary"
    )
    merged = parts.repartition("segment").mapInPandas(_merge_segment, "segment int, twice binary")
    suspects_filter = np.zeros(filter_bits // 8, np.uint8)
    for segment, twice in merged.toLocalIterator():  # filter_bits / 8 bytes in all
        at = segment * _SEGMENT_BITS // 8
        suspects_filter[at:at + len(twice)] = np.frombuffer(twice, np.uint8)
    shared = spark.sparkContext.broadcast(suspects_filter)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = shared.value
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = list(_keys(text, min_chars))
                if own:
                    at = _probes(own, filter_bits)
                    found = ((packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
                    keys += [own[i] for i in np.flatnonzero(found)]
                    ids += [doc_id] * int(found.sum())
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.string())})

    # A document counts once, also when its row is repeated.
    found = staged(docs.mapInArrow(suspects, "doc_id long, key string"), "suspected-lines")
    found = found.withColumn("line_hash", F.xxhash64("key"))
    confirmed = (
        found.distinct().groupBy("line_hash", "key")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    # Read back as a table of its own, so that the join can split a line that very many documents hold.
    confirmed = staged(confirmed, "repeated-lines")
    return (
        found.join(confirmed, ["line_hash", "key"]).where("doc_id <> keeper").select("doc_id", "key").distinct()
    )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, filter_bits: int = 1 << 25) -> DataFrame:
    """Documents without the lines that ``repeated_lines`` names.

    Returns ``doc_id, text, n_lines, n_dropped`` and, if ``docs`` has a column
    ``carried``, that too. Texts are split at line feeds; null or empty text is
    one empty line and returns as empty text. A document whose lines all go
    keeps an empty text. Rows without an id are unchanged.
    """
    carried = [f for f in docs.schema.fields if f.name == "carried"]
    drops = (
        repeated_lines(docs, min_docs, min_chars, filter_bits)
        .groupBy("doc_id").agg(F.collect_list("key").alias("dropped_keys"))
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("dropped_keys").to_pylist()):
                lines = (text or "").split("\n")
                counts.append(len(lines))
                if keys:
                    gone = set(keys)
                    lines = [x for x in lines if line_key(x) not in gone]
                    text = "\n".join(lines)
                texts.append(text or "")
                dropped.append(counts[-1] - len(lines))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(counts, pa.int64()),
                "n_dropped": pa.array(dropped, pa.int64()),
                **{f.name: batch.column(f.name) for f in carried},
            })

    return docs.select("doc_id", "text", *(f.name for f in carried)).join(drops, "doc_id", "left").mapInArrow(
        strip, "doc_id long, text string, n_lines long, n_dropped long" + "".join(f", carried {f.dataType.simpleString()}" for f in carried)
    )
