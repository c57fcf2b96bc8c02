"""Rearranging documents so that a model learns to fill in their middle.

Documents are cut between lines into prefix, middle and suffix. Their pieces
are keyed by document and place in the output; sorting by that key within
partitions brings each output past a digest piece by piece. The output alone
is then cut at its marks and sorted back into the original text, in the same
partition. No step holds a whole output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.grouped import in_batches, streamed_rows
from ordertide.llm.hashing import text_chunks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The order that restores a text: what follows each mark in the output.
_SECTIONS = {PREFIX: 1, MIDDLE: 2, SUFFIX: 3}
PIECE_BYTES = 1 << 17
_KEY = "doc_id long, text_key long"
_FACTS = "n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"{_KEY}, place int, data binary, {_FACTS}"
_SORTED_BACK = f"{_KEY}, section int, place int, data binary, {_FACTS}, output_sha256 string, copies long"


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers fixed by seed and id; a missing id counts as empty text."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def _cut(text: bytes) -> Iterator[bytes]:
    """Pieces of whole lines; a line longer than a piece is cut further."""
    at = 0
    while at < len(text):
        end = len(text) if len(text) - at <= PIECE_BYTES else text.rfind(b"\n", at, at + PIECE_BYTES) + 1 or at + PIECE_BYTES
        yield text[at:end]
        at = end


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def output_pieces(docs: DataFrame, seed: int, rearranged_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """The outputs of all documents as pieces, in order within each partition.

    Pieces of a document share ``doc_id`` and ``text_key``. Place 0 has no data
    but the document's line count ``n``, its ``form`` (``plain``, ``psm`` or
    ``spm``) and the lengths of prefix and middle; the others follow in order.
    """

    def pieces(doc_id: int | None, text_key: int, data: np.ndarray) -> Iterator[tuple]:
        text = data.tobytes()
        ends = np.flatnonzero(data == 10) + 1
        if len(data) and (not len(ends) or ends[-1] < len(data)):
            ends = np.append(ends, len(data))
        n = len(ends)
        first, second, rearrange, suffix_first = _draws(seed, doc_id)
        low, high = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
        if not text or rearrange % 100 >= rearranged_percent or any(mark in text for mark in _SECTIONS):
            yield doc_id, text_key, 0, None, n, "plain", None, None
            output = [text]
        else:
            form = "spm" if suffix_first % 100 < suffix_first_percent else "psm"
            yield doc_id, text_key, 0, None, n, form, _characters(data[:low]), _characters(data[low:high])
            output = [PREFIX, text[:low], SUFFIX, text[high:]]
            output = [*(output[2:] + output[:2] if form == "spm" else output), MIDDLE, text[low:high]]
        for place, piece in enumerate((p for section in output for p in _cut(section)), 1):
            yield doc_id, text_key, place, piece, None, None, None, None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
                for start, end, data, offsets in text_chunks(batch.column("text")):
                    for i in range(start, end):
                        yield from pieces(ids[i], keys[i], data[offsets[i - start]:offsets[i - start + 1]])

        yield from in_batches(rows(), _PIECES)

    # Rows that share an id are told apart by their text.
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(cut, _PIECES).repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "place")


def _each_output(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, Iterator[tuple[int, bytes]]]]:
    """``(facts, copies, pieces)`` of each document; equal rows are one document with copies."""
    for _, rows in groupby(streamed_rows(batches), itemgetter(0, 1)):
        facts, copies, waiting = next(rows), 1, None
        for row in rows:
            if row[2]:
                waiting = row
                break
            copies += 1

        def pieces(row=waiting, rows=rows) -> Iterator[tuple[int, bytes]]:
            last = 0
            while row is not None:
                if row[2] != last:
                    yield row[2], row[3]
                last, row = row[2], next(rows, None)

        yield facts, copies, pieces()


def rearranged_documents(docs: DataFrame, seed: int, **shares: int) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output``: the rearranged text of every document.

    Null text counts as empty. Empty texts and those holding a mark stay plain,
    with null lengths. Every row returns, also repeated ones and those without an id.
    """
    schema = f"doc_id long, {_FACTS}, output string"

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for facts, copies, pieces in _each_output(batches):
                text = b"".join(data for _, data in pieces).decode("utf-8", "replace")
                for _ in range(copies):
                    yield facts[0], *facts[4:], text

        yield from in_batches(rows(), schema)

    return output_pieces(docs, seed, **shares).mapInArrow(assemble, schema)


def rearranged_digests(docs: DataFrame, seed: int, **shares: int) -> DataFrame:
    """Like ``rearranged_documents``, with digests in place of the output.

    ``output_sha256`` is that of the output, ``restored_sha256`` that of the
    text put back together from nothing but the output and its form.
    """

    def digest_and_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for facts, copies, pieces in _each_output(batches):
                key, form = facts[:2], facts[5]
                digest, section = hashlib.sha256(), 1
                for place, data in pieces:
                    digest.update(data)
                    if form != "plain" and data in _SECTIONS:
                        section = _SECTIONS[data]
                    else:
                        yield *key, section, place, data, None, None, None, None, None, None
                yield *key, 0, 0, None, *facts[4:], digest.hexdigest(), copies

        yield from in_batches(rows(), _SORTED_BACK)

    schema = f"doc_id long, {_FACTS}, output_sha256 string, restored_sha256 string"

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, pieces in groupby(streamed_rows(batches), itemgetter(0, 1)):
                facts, digest = next(pieces), hashlib.sha256()
                for piece in pieces:
                    digest.update(piece[4])
                for _ in range(facts[-1]):
                    yield facts[0], *facts[5:-1], digest.hexdigest()

        yield from in_batches(rows(), schema)

    outputs = output_pieces(docs, seed, **shares).mapInArrow(digest_and_cut, _SORTED_BACK)
    # A document's pieces are in one partition already, so this sorts without a shuffle.
    return outputs.sortWithinPartitions("doc_id", "text_key", "section", "place").mapInArrow(restore, schema)
