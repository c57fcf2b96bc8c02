"""Token ids in ORC files, in ``doc_id`` order.

ORC stores the ids with integer run-length encoding, keeps minima and maxima
per row group and a Bloom filter on ``doc_id``. Stripes can be read in
parallel, and a lookup of one document skips the others from metadata alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.ranges import with_totals_before
from ordertide.llm.staging import staged
from ordertide.llm.word_tokens import word_tokens

TOKEN_FILE_SCHEMA = "doc_id long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, stripe_bytes: int = 64 << 20) -> None:
    """Encode every text of ``docs``, append ``end_id`` and write ORC files to ``path``.

    File names and the rows in them follow ``doc_id``. Null and empty texts
    store the end id alone; rows without a ``doc_id`` come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokens(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(t) + end for t in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(offsets), values)}
                )

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, TOKEN_FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 1000)
        .option("orc.stripe.size", stripe_bytes)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids`` as stored; a filter on ``doc_id`` skips stripes and row groups."""
    return spark.read.schema(TOKEN_FILE_SCHEMA).orc(path)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the whole corpus: ``doc_id, start, n_tokens, ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(np.diff(offsets).astype(np.int64)),
                "ids_crc32": pa.array([zlib.crc32(values[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64()),
            })

    measured = read_token_files(spark, path).mapInArrow(measure, "doc_id long, n_tokens long, ids_crc32 long")
    # The order names every column, so rows that share an id still get distinct places.
    return with_totals_before(staged(measured, "token-counts"), ["doc_id", "n_tokens", "ids_crc32"], {"start": "n_tokens"}).select(
        "doc_id", "start", "n_tokens", "ids_crc32", F.col("start_all").alias("corpus_tokens")
    )
