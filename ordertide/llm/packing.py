"""Packing token sequences into training sequences of fixed length.

Pieces are spread over tasks of bounded size. Each task places its pieces
best-fit, longest first, and then improves the result by local search: pieces
move into, or change places one-for-one or two-for-one with, pieces of fuller
sequences. Every exchange raises the sum of squared fills, so the emptiest
sequences drain until they vanish.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.staging import staged
from ordertide.llm.word_tokens import word_tokens

PIECES_PER_TASK = 50_000


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encode documents and cut those longer than ``capacity`` into pieces.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, on request,
    ``ids``. Every document ends with ``end_id``, so null and empty texts give
    one piece of one token.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokens(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own))
                    rows.append(row + (np.frombuffer(own, np.int32),) if with_ids else row)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(types) - (not with_ids)]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Bin of each piece, placing the longest first where the least room remains."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has room r
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = open_rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, own, count = capacity, count, count + 1
        bins[i] = own
        left = room - need
        if left:
            by_room[left].append(own)
            open_rooms |= 1 << left
    return bins, count


def _drain(lengths: np.ndarray, bins: np.ndarray, count: int, capacity: int) -> np.ndarray:
    """Empty as many bins as exchanges with fuller bins allow.

    A bin without an exchange is tried again once others have changed, so the
    search ends only where no bin has one.
    """
    fill = np.bincount(bins, weights=lengths, minlength=count).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    stuck, moved_since = np.zeros(count, bool), False
    while np.count_nonzero(fill) > fewest:
        candidates = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if not len(candidates):
            if not moved_since:
                break
            stuck[:], moved_since = False, False
            continue
        source = candidates[np.argmin(fill[candidates])]
        own = np.flatnonzero(bins == source)
        room = np.where((fill >= fill[source]) & (fill < capacity), capacity - fill, 0)
        room[source] = 0
        singles = [((int(i),), int(lengths[i])) for i in own]
        a, b = np.triu_indices(len(own), 1)
        sums, at = np.unique(lengths[own[a]] + lengths[own[b]], return_index=True)  # equal sums allow the same exchanges
        pairs = [((int(own[a[k]]), int(own[b[k]])), int(size)) for k, size in zip(at, sums)]
        open_pieces = np.flatnonzero(room[bins] > 0)
        open_lengths, open_rooms = lengths[open_pieces], room[bins[open_pieces]]
        best: tuple = (0,)
        for movers, size in singles + pairs:
            if len(movers) == 1:
                fits = np.flatnonzero(room >= size)
                if len(fits):
                    best = (capacity + size, movers, None, fits[np.argmin(room[fits])])
                    break
            gain = size - open_lengths
            gain[gain > open_rooms] = 0
            if len(gain) and (most := gain.max()) > best[0]:
                other = open_pieces[gain.argmax()]
                best = (most, movers, other, bins[other])
        if len(best) == 1:
            stuck[source] = True
            continue
        _, movers, other, target = best
        moved = int(lengths[list(movers)].sum()) - (int(lengths[other]) if other is not None else 0)
        bins[list(movers)] = target
        if other is not None:
            bins[other] = source
        fill[target] += moved
        fill[source] -= moved
        moved_since = True
    return bins


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; sequences are filled without gaps."""
    bins, count = _best_fit(lengths, capacity)
    bins = _drain(lengths, bins, count, capacity)
    order = np.argsort(bins, kind="stable")
    sums = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, np.diff(bins[order]) > 0] if len(order) else np.zeros(0, bool)
    offsets = np.zeros(len(lengths), np.int64)
    offsets[order] = sums - np.maximum.accumulate(np.where(first, sums, 0))
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Each task may leave one sequence partly filled, so larger tasks pack
    slightly tighter. Sequence numbers are unique but not gapless.
    """
    pieces = staged(pieces, "pieces")
    tasks = -(-pieces.count() // pieces_per_task) or 1
    fields = ["pack_task", *pieces.columns]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if rows is None:
            return
        task = rows.column("pack_task").to_numpy()
        for number in np.unique(task):
            own = rows.filter(pa.array(task == number)).drop_columns(["pack_task"])
            bins, offsets = pack_lengths(own.column("length").to_numpy(), capacity)
            own = own.append_column("sequence_id", pa.array(bins + (int(number) << 32)))
            yield from own.append_column("offset", pa.array(offsets)).combine_chunks().to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    spread = pieces.withColumn("pack_task", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)).cast("int"))
    return spread.select(fields).repartition(tasks, "pack_task").mapInArrow(
        pack, f"{schema}, sequence_id long, offset long"
    )


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode, cut and pack whole documents; see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(docs, tokenizer_file, end_id, capacity), capacity)
