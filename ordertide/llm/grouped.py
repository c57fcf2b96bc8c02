"""Streaming the rows and groups of a sorted partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """Yield each group of rows that share integer ``key``; batches must be sorted by it."""
    waiting: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for first, end in zip(cuts[:-1], cuts[1:]):
            if first == end:
                continue
            if waiting and keys[first] != current:
                yield current, pa.Table.from_batches(waiting)
                waiting = []
            current = int(keys[first])
            waiting.append(batch.slice(first, end - first))
    if waiting:
        yield current, pa.Table.from_batches(waiting)


def streamed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows as tuples, a few at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, 500).columns))


def in_batches(rows: Iterable[tuple], schema: str, batch_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a Spark schema string, each of about ``batch_bytes`` of text and binary."""
    fields = [pa.field(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, schema.split(","))]
    wide = [i for i, f in enumerate(fields) if f.type in (pa.string(), pa.binary())]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), fields)], schema=pa.schema(fields))

    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 50 + sum(len(row[i]) for i in wide if row[i] is not None)
        if size >= batch_bytes:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()
