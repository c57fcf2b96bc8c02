"""Whole-table operators against plain single-process versions."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordertide.llm import line_dedup, packing, piece_codec, queries, sharding, token_files, word_tokens
from tests.conftest import data_dir
from tests.llm.conftest import ODD_DOCUMENTS, table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_line_dedup(docs):
    strip = " \t\n\v\f\r"
    fold = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(strip))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(fold(line)) >= 20:
                holders[fold(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(fold(x), ())) < 3 or max(holders[fold(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_dedup_matches_plain_version(spark, folder):
    docs = table(f"{data_dir()}/{folder}", "documents")
    texts = [(i, t if isinstance(t, str) else None) for i, t in zip(docs.doc_id, docs.text)]
    rows = queries.documents_without_repeated_lines(spark, f"{data_dir()}/{folder}").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_line_dedup(texts)


def test_line_dedup_of_odd_rows_and_a_crowded_filter(odd_documents, no_documents):
    expected = plain_line_dedup(ODD_DOCUMENTS)
    for bits in (1 << 19, 1 << 25):
        rows = line_dedup.drop_repeated_lines(odd_documents, filter_bits=bits).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, sha(r.text)) for r in rows} == expected
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def check_shards(rows, docs, shards=8):
    rows = sorted(rows, key=lambda r: r.doc_id)
    assert [(r.doc_id, r.size, r.text_crc32) for r in rows] == [
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in sorted(docs, key=lambda d: d[0])
    ]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    even = sum(sizes.values()) / shards
    assert all(abs(sizes[k] - even) <= max(r.size for r in rows) for k in range(shards))


def test_shards_are_contiguous_and_balanced(spark, odd_documents, no_documents):
    docs = table(f"{data_dir()}/sf0.01", "documents")
    check_shards(queries.balanced_shards(spark, f"{data_dir()}/sf0.01").collect(), list(zip(docs.doc_id, docs.text)))
    check_shards(sharding.balanced_shards(odd_documents, 8).collect(), ODD_DOCUMENTS)
    assert sharding.balanced_shards(no_documents, 8).count() == 0


def plain_ids(tokenizer_file, texts, end):
    encoder = Tokenizer.from_file(tokenizer_file)
    return [e.ids + [end] for e in encoder.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_every_id_in_order(spark, scratch, odd_documents, no_documents, vocabulary):
    file = vocabulary("word_bpe_49k.json")
    docs = table(f"{data_dir()}/sf0.01", "documents").sort_values("doc_id")
    ids = plain_ids(file, docs.text, 1)
    starts = np.cumsum([0, *map(len, ids)])
    rows = queries.token_files_round_trip(spark, f"{data_dir()}/sf0.01").collect()
    got = sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in rows)
    assert got == [(i, s, len(x), crc(x)) for i, s, x in zip(docs.doc_id, starts, ids)]
    token_files.write_token_files(odd_documents, f"{scratch}/odd", file, 1)
    stored = {r.doc_id: r.ids for r in token_files.read_token_files(spark, f"{scratch}/odd").collect()}
    assert stored == dict(zip([i for i, _ in ODD_DOCUMENTS], plain_ids(file, [t for _, t in ODD_DOCUMENTS], 1)))
    token_files.write_token_files(no_documents, f"{scratch}/none", file, 1)
    assert token_files.token_file_index(spark, f"{scratch}/none").count() == 0


def test_words_are_encoded_as_in_their_text(vocabulary):
    from ordertide.llm.word_tokens import WordTokens

    file = vocabulary("word_bpe_49k.json")
    texts = ["It's, DON'T. x_. '. ’s ΑΣ ΣΑΣ. İ", "<|endoftext|> <|ENDOFTEXT|> a", "a\x1cb a\x85b\xa0c", "É. ß, ²³. ½, 12,5. ... a... b,,",
             "a,'s b.'t", "a.% b", "%. b", "x_, y", "été, über. a.b", "µ. ª, º."]
    encoder = WordTokens(file)
    got = [np.frombuffer(encoder.encode(t), "<u4").tolist() + [0] for t in texts]
    assert got == plain_ids(file, texts, 0)


def check_packing(rows, ids, capacity):
    places, pieces = defaultdict(list), defaultdict(dict)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id][r.piece] = r
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= capacity
    for doc_id, all_ids in ids.items():
        cuts = [all_ids[k:k + capacity] for k in range(0, len(all_ids), capacity)]
        assert [(k * capacity, len(c), crc(c)) for k, c in enumerate(cuts)] == [
            (r.start, r.length, r.ids_crc32) for _, r in sorted(pieces[doc_id].items())
        ]
    return len(places)


def test_packing_wastes_little(spark, odd_documents, no_documents, vocabulary):
    file = vocabulary("word_bpe_49k.json")
    docs = table(f"{data_dir()}/sf0.01", "documents")
    ids = dict(zip(docs.doc_id, plain_ids(file, docs.text, 0)))
    used = check_packing(queries.packed_sequences(spark, f"{data_dir()}/sf0.01").collect(), ids, 2048)
    assert used <= -(-sum(map(len, ids.values())) // 2048) + 1
    odd = dict(zip([i for i, _ in ODD_DOCUMENTS], plain_ids(file, [t for _, t in ODD_DOCUMENTS], 0)))
    check_packing(packing.packed_documents(odd_documents, file, 0, 64).collect(), odd, 64)
    assert packing.packed_documents(no_documents, file, 0, 64).count() == 0


def test_exchanges_empty_sequences_that_best_fit_leaves():
    # Best fit puts 6 with 4 and 5 with 5, and needs a third sequence for the rest.
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    bins, offsets = packing.pack_lengths(lengths, 10)
    assert len(set(bins)) == 3 and (offsets + lengths).max() <= 10
    rng = np.random.default_rng(3)
    lengths = rng.integers(300, 1100, 3000)
    greedy = packing._best_fit(lengths, 2048)[1]
    assert len(set(packing.pack_lengths(lengths, 2048)[0].tolist())) < greedy


def has_exchange(lengths, bins, capacity):
    """Whether one or two pieces of a sequence could move to, or for a shorter piece of, one at least as full."""
    fill = np.bincount(bins, weights=lengths).astype(int)
    for source in np.flatnonzero((fill > 0) & (fill < capacity)):
        own = lengths[bins == source]
        room = np.where((fill >= fill[source]) & (np.arange(len(fill)) != source), capacity - fill, 0)
        sizes = np.unique(np.r_[own, [a + b for k, a in enumerate(own) for b in own[k + 1:]]].astype(int))
        gains = sizes[:, None] - lengths
        if (room >= own.min()).any() or ((gains > 0) & (gains <= room[bins])).any():
            return True
    return False


def test_packing_ends_where_no_exchange_is_left():
    for seed in range(40):
        lengths = np.random.default_rng(seed).integers(20, 70, 60)
        bins, _ = packing.pack_lengths(lengths, 100)
        fewest = -(-lengths.sum() // 100)
        assert len(set(bins.tolist())) == fewest or not has_exchange(lengths, bins, 100)


def test_pieces_equal_the_library(spark, odd_documents, no_documents, vocabulary):
    file = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    docs = table(f"{data_dir()}/odd", "documents")
    ids = [library.encode(t or "", add_bos=True, add_eos=True) for t in docs.text]
    rows = queries.piece_round_trip(spark, f"{data_dir()}/odd").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {
        i: (len(x), hashlib.sha256(np.array(x, "<u4").tobytes()).hexdigest(), sha(library.decode(x)))
        for i, x in zip(docs.doc_id, ids)
    }
    got = piece_codec.decode_pieces(piece_codec.encode_pieces(odd_documents, file), file).collect()
    assert {r.doc_id: r.text for r in got} == {i: t or "" for i, t in ODD_DOCUMENTS}
    assert piece_codec.encode_pieces(no_documents, file).count() == 0


def test_odd_words_and_ids_match_the_library(vocabulary):
    file = vocabulary("piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=file), piece_codec.PieceCodec(file)
    texts = ["  a  b ", "a" * 700, "ababab" * 100 + " x", "▁x ▁▁ y", "<s> a </s> <0x0A>", " " * 300 + "a", "日本 ﬁ½"]
    draw = random.Random(3)
    parts = ["▁", " ", "  ", "a", "aa", "the", "ing", "2%", "▇", "中", "国", "的", "\n", "=", "==", "é", "😀", "st", "tion"]
    texts += ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(5000)]
    texts += ["".join(chr(draw.randrange(0x4E00, 0x6000)) for _ in range(3000)), "=" * 3001, "whatstandstogether" * 500]
    for text, ids in zip(texts, codec.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    rng = np.random.default_rng(1)
    for top in [300, 32000] * 100:
        ids = rng.integers(0, top, 8)
        assert codec.decode(ids.astype("<u4").tobytes()) == library.decode(ids.tolist())


def test_encoders_remember_words_by_size(vocabulary, monkeypatch):
    """Texts without spaces are one long word each, which would fill the memory soon."""
    draw = random.Random(4)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x6000)) for _ in range(500)) for _ in range(60)]
    monkeypatch.setattr(piece_codec, "REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(word_tokens, "REMEMBERED_BYTES", 20_000)
    codec = piece_codec.PieceCodec(vocabulary("piece_bpe_32k.model"))
    words = word_tokens.WordTokens(vocabulary("word_bpe_49k.json"))
    fresh = piece_codec.PieceCodec(vocabulary("piece_bpe_32k.model")).encode_batch(texts)
    assert [codec.encode_batch([t])[0] for t in texts] == fresh
    for text in texts:
        assert len(words.encode(text)) % 4 == 0
    assert len(codec._known) < 15 and len(words._known) < 15
