"""Embedding operators against brute force, and held-out accuracy of the classifier chain."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordertide.llm import queries, toxicity, vector_dedup, vector_index
from tests.conftest import data_dir
from tests.llm.conftest import table
from tests.llm.test_duplicates import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


def usable(vector):
    if vector is None or any(x is None for x in vector):
        return False
    vector = np.asarray(vector, float)
    return len(vector) > 0 and bool(np.isfinite(vector).all() and vector.any())


def plain_links(rows, threshold):
    good = [(i, np.asarray(v, np.float32).astype(float), int(l)) for i, v, l in rows if usable(v) and l is not None and l == l]
    links = []
    if good:
        ids, labels = np.array([g[0] for g in good]), np.array([g[2] for g in good])
        units = np.stack([g[1] / np.linalg.norm(g[1]) for g in good])
        a, b = np.nonzero(np.triu(units @ units.T >= threshold, 1) & (labels[:, None] == labels))
        links = list(zip(ids[a].tolist(), ids[b].tolist()))
    roots = smallest_reachable([r[0] for r in rows], links)
    count = {r[0]: 0 for r in rows}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {i: (count[i], roots[i], roots[i] == i) for i in count}


def odd_vectors():
    """Invented vectors: a large group of near copies, exact copies, and unusable rows."""
    rng = np.random.default_rng(0)
    base = rng.standard_normal((6, 16))
    rows = [(i, (base[i % 6] + 0.1 * rng.standard_normal(16)).tolist(), i % 2) for i in range(900)]
    rows += [(1000 + i, base[0].tolist(), 1) for i in range(40)]
    return rows + [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1), (2004, base[0].tolist(), None), (2005, [], 0)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_near_duplicate_vectors_match_brute_force(spark, folder):
    rows = table(f"{data_dir()}/{folder}", "embeddings")
    expected = plain_links(list(zip(rows.vec_id, rows.embedding, rows.label)), 0.93)
    got = queries.near_duplicate_embeddings(spark, f"{data_dir()}/{folder}").collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == expected


def test_near_duplicate_vectors_of_large_groups_and_odd_rows(spark):
    rows = odd_vectors()
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert {r.id: tuple(r)[1:] for r in got} == plain_links(rows, 0.93)
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA), 0.93).count() == 0


def at_cosine(vectors, cosine, rng):
    """A random vector at the given cosine to each of the unit vectors."""
    other = rng.standard_normal(vectors.shape)
    other -= (other * vectors).sum(axis=1, keepdims=True) * vectors
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = np.reshape(cosine, (-1, 1))
    return cosine * vectors + np.sqrt(1 - cosine**2) * other


def unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def found_links(spark, vectors):
    rows = [(i, v, 1) for i, v in enumerate(vectors.tolist())]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    return {r.id: tuple(r)[1:] for r in got}


@pytest.mark.parametrize("spread", [0, 0.001])
def test_two_groups_of_copies_under_one_label_are_linked(spark, spread):
    rng = np.random.default_rng(1)
    one = unit_vectors(1, rng)
    vectors = np.repeat(np.concatenate([one, at_cosine(one, 0.95, rng)]), 40, axis=0)
    got = found_links(spark, vectors + spread * rng.standard_normal(vectors.shape))
    assert got == {i: (79, 0, i == 0) for i in range(80)}


@pytest.mark.parametrize("spread", [0, 0.001])
def test_a_large_group_of_copies_stays_whole(spark, spread):
    rng = np.random.default_rng(2)
    copies = np.repeat(unit_vectors(1, rng), 3000, axis=0)
    got = found_links(spark, np.concatenate([copies + spread * rng.standard_normal(copies.shape), unit_vectors(5000, rng)]))
    assert all(got[i] == (2999, 0, i == 0) for i in range(3000))


def test_separate_pairs_in_a_large_label_are_all_found(spark):
    rng = np.random.default_rng(3)
    vectors = unit_vectors(38_000, rng)
    pairs = at_cosine(vectors[:2000], rng.uniform(0.931, 0.96, 2000), rng)
    got = found_links(spark, np.concatenate([vectors, pairs]))
    assert all(got[i][0] >= 1 and got[i][1] == got[38_000 + i][1] for i in range(2000))


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(5)
    long, short = unit_vectors(60, rng), unit_vectors(40, rng)[:, :16]
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*long, *short, *short, np.ones(3)])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: tuple(r)[1:] for r in vector_dedup.near_duplicate_vectors(df, 0.93).collect()}
    alone = {i: (0, i, True) for i in [*range(60), 140]}
    assert got == alone | {i: (1, 60 + (i - 60) % 40, i < 100) for i in range(60, 140)}
    near = vector_index.nearest_neighbours(df, "id % 20 = 0", 5, visited_share=1.0).collect()
    assert {r.query_id for r in near} == {0, 20, 40, 60, 80, 100, 120}
    assert all((r.query_id < 60) == (r.id < 60) for r in near) and len(near) == 35


def check_neighbours(found, rows, k, least_recall):
    good = [(i, np.asarray(v, np.float32).astype(float)) for i, v, _ in rows if usable(v)]
    ids, vectors = np.array([g[0] for g in good]), np.stack([g[1] for g in good])
    by_query = {}
    for r in found:
        by_query.setdefault(r[0], []).append(tuple(r)[1:])
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        own = sorted(by_query[ids[i]])
        assert [r[0] for r in own] == list(range(1, len(order) + 1))
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
        place = {int(v): j for j, v in enumerate(ids)}
        assert all(abs(r[2] - scores[place[r[1]]]) < 1e-9 and r[1] != ids[i] for r in own)
        hits += len({r[1] for r in own} & set(ids[order].tolist()))
        total += len(order)
    assert len(by_query) == (ids % 20 == 0).sum() and hits >= least_recall * total


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_nearest_vectors_reach_their_recall(spark, folder):
    rows = table(f"{data_dir()}/{folder}", "embeddings")
    found = queries.nearest_embeddings(spark, f"{data_dir()}/{folder}").collect()
    check_neighbours(found, list(zip(rows.vec_id, rows.embedding, rows.label)), 20, 0.93)


@pytest.mark.parametrize("sigma", [0.7, 1])
def test_nearest_vectors_of_very_different_lengths(spark, sigma):
    rng = np.random.default_rng(4)
    vectors = unit_vectors(4000, rng) * rng.lognormal(0, sigma, (4000, 1))
    rows = [(i, v, 1) for i, v in enumerate(vectors.tolist())]
    found = vector_index.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0").collect()
    check_neighbours(found, rows, 20, 0.95)


def test_nearest_vectors_with_ties_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_index, "QUERY_ROWS", 10)
    rows = odd_vectors()
    found = vector_index.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0", 20, visited_share=1.0).collect()
    check_neighbours(found, rows, 20, 1.0)
    assert vector_index.nearest_neighbours(spark.createDataFrame([], SCHEMA), "id % 20 = 0").count() == 0


def test_queries_rank_no_more_entries_than_they_need(spark, monkeypatch):
    """Where vectors lie in clusters, a small share of the entries holds all neighbours."""
    rng = np.random.default_rng(7)
    centres = unit_vectors(50, rng)
    vectors = centres[rng.integers(0, 50, 6000)] + 0.05 * rng.standard_normal((6000, 32))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    shares = []
    measure = vector_index._share_needed
    monkeypatch.setattr(vector_index, "_share_needed", lambda *a: shares.append(measure(*a)) or shares[-1])
    found = vector_index.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0").collect()
    check_neighbours(found, rows, 20, 0.93)
    assert shares[0] < 0.2


def test_repeated_rows_are_one_query_and_one_neighbour(spark):
    rows = [(i, v.tolist(), 1) for i, v in enumerate(unit_vectors(60, np.random.default_rng(6)))]
    once = vector_index.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0", 20, visited_share=1.0)
    twice = vector_index.nearest_neighbours(spark.createDataFrame(rows + rows[:45], SCHEMA), "id % 20 = 0", 20, visited_share=1.0)
    assert once.count() == 60 and sorted(twice.collect()) == sorted(once.collect())


def test_toxic_documents_are_found_on_held_out_rows(spark):
    folder = f"{data_dir()}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    for_training = F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0
    found = toxicity.toxic_documents(docs, labels.where(for_training))
    tested = found.join(labels.where(~for_training).select("doc_id", F.col("toxic").alias("truth")), "doc_id").toPandas()
    caught, clean = tested[tested.truth == 1].toxic.mean(), 1 - tested[tested.truth == 0].toxic.mean()
    assert caught > 0.85 and clean > 0.99


def test_toxicity_of_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (8, 1, 1), (None, 1, 1), (9, None, 1)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in toxicity.toxic_documents(odd_documents, labels).collect()}
    assert len(rows) == odd_documents.count() and all(0 <= r.toxic_probability <= 1 for r in rows.values())
    assert toxicity.toxic_documents(no_documents, labels).count() == 0
    assert toxicity.toxic_documents(odd_documents, labels.limit(0)).count() == len(rows)


def test_each_category_builds_on_the_ones_before(spark):
    """Probabilities equal the chain worked out word by word for each text."""
    weights = [{"bad": 2.0, "hat": -1.0}, {"bad": 0.5, "pig": 3.0}, {"hat": 1.5}]
    earlier, bias = [[], [4.0], [-2.0, 1.0]], [-1.0, -3.0, 0.25]

    def hashed(word):  # Words of up to four letters are their own beginnings.
        (_, _, _, found), = toxicity._distinct_words(pa.array([word]))
        return found[0]

    models = []
    for own, before, base in zip(weights, earlier, bias):
        words = sorted((hashed(w), value) for w, value in own.items())
        models.append(toxicity.LinearModel(
            np.array([w for w, _ in words], np.uint64), np.array([v for _, v in words]), np.array(before), base
        ))
    texts = ["bad hat", "Bad, bad pig!", "pig", "", None, "other words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: r[1:] for r in map(tuple, toxicity.predict_chain(docs, models, ["a", "b", "c"]).collect())}
    for i, text in enumerate(texts):
        present = {w.strip(",!").lower() for w in (text or "").split()}
        chances = []
        for own, before, base in zip(weights, earlier, bias):
            margin = base + sum(v for w, v in own.items() if w in present) + sum(e * c for e, c in zip(before, chances))
            chances.append(1 / (1 + np.exp(-margin)))
        assert found[i] == pytest.approx(chances)
