"""Encoding and decoding with a SentencePiece byte-pair vocabulary.

Spaces become marks first, and texts are cut wherever no piece holds the two
characters side by side. The parts lie in flat numpy symbol arrays. In each
round every part merges its best-ranked pair wherever it stands, from the
left, all parts at once, and the arrays are compacted; a part is done when none
of its pairs is in the vocabulary.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

# Words are remembered up to about this much memory, then forgotten together.
REMEMBERED_BYTES = 1 << 26
SPACE = "▁"
_NONE = np.iinfo(np.int32).max
_SPACED_WORD = re.compile("▁*[^▁]+|▁+")

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Ids of whole texts, equal to those of the ``sentencepiece`` library."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        bytes_ = {i for i in range(size) if model.is_byte(i)}
        pieces = {i: model.id_to_piece(i) for i in range(size) if i not in special and i not in bytes_}
        self._byte_ids = np.array(sorted(bytes_, key=model.id_to_piece), "<u4")
        # Symbols are piece ids; characters known only inside longer pieces, or not at all, follow.
        self._symbols = {p: i for i, p in pieces.items()}
        for piece in pieces.values():
            for char in piece:
                self._symbols.setdefault(char, size + len(self._symbols))
        self._pieces = size
        self._chars = {i: c for c, i in self._symbols.items() if i >= size}
        # Symbol of every code point; those no piece contains get a negative one.
        self._symbol_of = -1 - np.arange(0x110000, dtype=np.int64)
        for text, i in self._symbols.items():
            if len(text) == 1:
                self._symbol_of[ord(text)] = i
        ranked = sorted(pieces, key=lambda i: (-model.get_score(i), i))
        rank_of = {i: r for r, i in enumerate(ranked)}
        pairs = {}
        for i, piece in pieces.items():
            for cut in range(1, len(piece)):
                left, right = self._symbols.get(piece[:cut]), self._symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank_of[i]
        self._pair_keys = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[k] for k in self._pair_keys.tolist()], np.int32)
        self._by_rank = np.array(ranked, np.int64)
        self._raw = [b""] * size
        for i, piece in pieces.items():
            self._raw[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self._byte_ids.tolist()):
            self._raw[i] = bytes([value])
        for i in special:
            if model.is_unknown(i):
                self._raw[i] = " ⁇ ".encode()
        self._special = special
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        # Characters that stand side by side in some piece; nothing merges across other neighbours.
        self._neighbours = np.array(sorted({
            self._symbols[a] << 32 | self._symbols[b] for piece in pieces.values() for a, b in zip(piece, piece[1:])
        }), np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], _NONE)

    def _parts(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sizes of the parts that words fall into."""
        pairs = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self._neighbours, pairs), len(self._neighbours) - 1)
        cut = np.r_[self._neighbours[at] != pairs, True]
        cut[np.cumsum(sizes) - 1] = True
        return np.diff(np.r_[-1, np.flatnonzero(cut)])

    def _merge_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words in a row, and how many each word has."""
        words = np.repeat(np.arange(len(sizes)), sizes)
        parts = self._parts(symbols, sizes)
        word_of = words[np.cumsum(parts) - 1]
        owner = np.repeat(np.arange(len(parts)), parts)
        last = np.r_[owner[1:] != owner[:-1], True][:len(owner)]
        ranks = np.full(len(symbols), _NONE, np.int32)
        inner = np.flatnonzero(~last)
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done, owners = [symbols[:0]], [owner[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, last[:-1]])
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            finished = best == _NONE
            if finished.any():
                out = np.repeat(finished, sizes)
                done.append(symbols[out])
                owners.append(owner[out])
                symbols, owner, last, ranks = symbols[~out], owner[~out], last[~out], ranks[~out]
                best, sizes = best[~finished], sizes[~finished]
                if not len(symbols):
                    break
            at = self._merged_at(symbols, owner, last, np.flatnonzero(ranks == np.repeat(best, sizes)), ranks)
            symbols[at] = self._by_rank[ranks[at]]
            last[at] = last[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner, last, ranks = symbols[keep], owner[keep], last[keep], ranks[keep]
            at -= np.arange(len(at))
            left = at[at > 0] - 1
            for i in (left[~last[left]], at[~last[at]]):
                ranks[i] = self._ranks(symbols[i], symbols[i + 1])
            ranks[at[last[at]]] = _NONE
        all_owners = np.concatenate(owners)
        order = np.argsort(all_owners, kind="stable")
        return np.concatenate(done)[order], np.bincount(word_of[all_owners], minlength=words[-1] + 1)

    def _merged_at(
        self, symbols: np.ndarray, owner: np.ndarray, last: np.ndarray, hits: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Which of the best pairs, at ``hits``, can merge in one round.

        Of pairs that overlap every second one merges, from the left. Where a
        merge makes a still better pair, that one is next, so the part merges
        only its leftmost pair.
        """
        first = np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]
        if first.all():
            return hits
        new_run = first | np.r_[True, np.diff(hits) > 1]
        run_start = np.flatnonzero(new_run)
        place = np.arange(len(hits)) - np.repeat(run_start, np.diff(np.r_[run_start, len(hits)]))
        chosen = place % 2 == 0
        hits, first = hits[chosen], first[chosen]
        rank, made = ranks[hits], self._by_rank[ranks[hits]]
        better = np.zeros(len(hits), bool)
        after = np.flatnonzero(~last[hits + 1])
        better[after] = self._ranks(made[after], symbols[hits[after] + 2]) < rank[after]
        before = np.flatnonzero((hits > 0) & (owner[hits - 1] == owner[hits]))
        touching = np.r_[False, np.diff(hits) == 2] & ~first
        left = np.where(touching, np.r_[made[:1], made[:-1]], symbols[hits - 1])
        better[before] |= self._ranks(left[before], made[before]) < rank[before]
        part = np.cumsum(first) - 1
        return hits[first | ~np.bincount(part, better).astype(bool)[part]]

    def _spell(self, symbols: np.ndarray) -> bytes:
        """Ids of one word; characters outside the vocabulary become their bytes."""
        out = []
        for s in symbols.tolist():
            if 0 <= s < self._pieces:
                out.append(np.array([s], "<u4"))
            else:
                char = chr(-1 - s) if s < 0 else self._chars[s]
                out.append(self._byte_ids[list(char.encode())])
        return np.concatenate(out).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each including its leading space marks."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols, sizes = self._merge_rounds(self._symbol_of[characters], np.array([len(w) for w in words], np.int64))
        ids = symbols.astype("<u4").tobytes()
        ends = np.cumsum(sizes)
        self._known.update(zip(words, [ids[4 * a:4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]))
        unknown = np.flatnonzero((symbols < 0) | (symbols >= self._pieces))
        for i in np.unique(np.searchsorted(ends, unknown, side="right")).tolist():
            self._known[words[i]] = self._spell(symbols[ends[i] - sizes[i]:ends[i]])
        self._known_bytes += sum(300 + 4 * len(w) + len(self._known[w]) for w in words)

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids with begin and end ids, as little-endian unsigned 32-bit integers."""
        # No piece has a space mark after another character, so words are independent.
        split = [_SPACED_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        known = self._known
        new = {w for words in split for w in words if w not in known}
        if self._known_bytes > REMEMBERED_BYTES:
            known.clear()
            self._known_bytes = 0
            new = {w for words in split for w in words}
        if new:
            self._learn(list(new))
        return [self.begin + b"".join(map(known.__getitem__, words)) + self.end for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD each."""
        numbers = [i for i in np.frombuffer(ids, "<u4").tolist() if self._raw[i]]
        raw = b"".join(map(self._raw.__getitem__, numbers))
        if raw.startswith(b" ") and numbers[0] not in self._special:
            raw = raw[1:]
        return raw.decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=2)
def piece_codec(model_file: str) -> PieceCodec:
    """The worker's codec for a model file, shared by its tasks."""
    return PieceCodec(model_file)


def _map_texts(docs: DataFrame, schema: str, row) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                yield row(batch.slice(first, 500))

    return docs.mapInArrow(run, schema)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` of every whole text, the ids as little-endian 32-bit integers.

    Null and empty texts have only the begin and end ids.
    """

    def row(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = piece_codec(model_file).encode_batch(batch.column("text").to_pylist())
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    return _map_texts(docs.select("doc_id", "text"), "doc_id long, ids binary", row)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, text`` from the result of ``encode_pieces``; null ids give null text."""

    def row(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = piece_codec(model_file)
        texts = [None if i is None else codec.decode(i) for i in batch.column("ids").to_pylist()]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "text": pa.array(texts, pa.string()),
        })

    return _map_texts(encoded.select("doc_id", "ids"), "doc_id long, ids binary, text string", row)
