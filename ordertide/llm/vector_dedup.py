"""Near-duplicate embeddings by NN-descent.

Identical vectors are searched as one and counted by their number. A first
neighbour graph comes from vectors on the same side of random planes. Each
round then compares the neighbours of every vector with one another. Vectors
linked within a comparison are joined at once, and a list full of links is
enlarged by places for vectors not linked, so no link is lost for want of room.
Members of a component are finally compared with all of it to count links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.llm.grouped import sorted_groups
from ordertide.llm.staging import staged
from ordertide.llm.vectors import by_length, matrix, usable_vectors

NEIGHBOURS = 8
BLOCK_ROWS = 500
MISSED_SHARE = 1e-5
AUDIT_ROWS = 200
ROUNDING = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """The first row that each row reaches over links."""
    reached = np.arange(len(linked))
    while True:
        lower = np.minimum(reached, np.where(linked, reached, len(reached)).min(axis=1, initial=len(reached)))
        lower = lower[lower]
        if (lower == reached).all():
            return reached
        reached = lower


def _compare_groups(tasks: DataFrame, keep: int, threshold: float) -> DataFrame:
    """Compare all rows of each ``task``: ``id, other, cosine, linked``.

    Gives the ``keep`` most similar linked and unlinked others of each row, and
    joins all rows that links connect, with a null ``cosine``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "task"):
            ids, units = rows.column("id").to_numpy(), _unit(matrix(rows.column("vector")))
            if len(ids) < 2:
                continue
            cosines = units @ units.T
            np.fill_diagonal(cosines, -2)
            places = min(keep, len(ids) - 1)
            linked = cosines >= threshold
            some = np.flatnonzero(linked.any(axis=1))
            found = []
            for own, scores in ((np.arange(len(ids)), np.where(linked, -2, cosines)), (some, np.where(linked[some], cosines[some], -2))):
                best = np.argpartition(-scores, places - 1, axis=1)[:, :places]
                values = np.take_along_axis(scores, best, axis=1)
                row, column = np.nonzero(values > -2)
                found.append((ids[own[row]], ids[best[row, column]], values[row, column]))
            joined = ids[some[_first_reached(linked[np.ix_(some, some)])]]
            found.append((ids[some], joined, np.full(len(some), np.nan)))
            one, other, cosine = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(one), "other": pa.array(other), "cosine": pa.array(cosine, from_pandas=True),
                "linked": pa.array(~(cosine < threshold)),
            })

    return tasks.select("task", "id", "vector").repartition("task").sortWithinPartitions("task").mapInArrow(
        compare, "id long, other long, cosine double, linked boolean"
    )


def _nearest(graph: DataFrame) -> DataFrame:
    """The best linked and as many unlinked neighbours of each vector."""
    place = F.row_number().over(Window.partitionBy("id", "linked").orderBy(F.desc("cosine"), "other"))
    best = graph.where("cosine is not null").groupBy("id", "other", "linked").agg(F.max("cosine").alias("cosine"))
    best = best.withColumn("place", place).where(F.col("place") <= NEIGHBOURS)
    return staged(best.select("id", "other", "cosine", "linked"), "neighbours")


def _compare_sides(rows: DataFrame, dimension: int, threshold: float, turn: int) -> DataFrame:
    """Compare vectors with equal labels on the same side of random planes.

    There are as many tables of planes as it takes for a pair at the threshold
    to meet in one of them but for a share of ``MISSED_SHARE``.
    """
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0]
    planes = max(0, int(np.ceil(np.log2(max(largest / BLOCK_ROWS, 1)))))
    together = (1 - np.arccos(np.clip(threshold, -0.99, 1)) / np.pi) ** planes
    tables = 1 if together == 1 else int(np.ceil(np.log(MISSED_SHARE) / np.log1p(-together)))
    normals = np.random.default_rng(turn).standard_normal((dimension, tables * planes))
    weights = (1 << np.arange(planes, dtype=np.int64))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = (matrix(batch.column("vector")) @ normals > 0).reshape(batch.num_rows, tables, planes)
                yield batch.append_column("sides", pa.array(list((signs @ weights).astype(np.int64)), pa.list_(pa.int64())))

    schema = f"id long, vector {rows.schema['vector'].dataType.simpleString()}, label int, sides array<long>"
    placed = staged(rows.select("id", "vector", "label").mapInArrow(sides, schema), "plane-sides").select(
        "id", "vector", "label", F.posexplode("sides").alias("table", "side")
    )
    sizes = placed.groupBy("label", "table", "side").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    # A crowded side is dealt into blocks, and every two blocks meet in a task.
    tasks = (
        placed.join(sizes, ["label", "table", "side"])
        .withColumn("own", F.pmod(F.xxhash64("id", "table", F.lit(turn)), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("with <> own or blocks = 1")
        .withColumn("task", F.xxhash64("label", "table", "side", F.least("own", "with"), F.greatest("own", "with")))
    )
    return staged(_compare_groups(tasks, NEIGHBOURS, threshold), "compared-sides")


def _compare_neighbours(graph: DataFrame, vectors: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Compare the neighbours of every vector, either way, with one another."""
    both = graph.select("id", "other").union(graph.select("other", "id")).distinct()
    popular = both.groupBy("id").count()
    part = F.pmod(F.xxhash64("other", "id", F.lit(turn)), F.ceil(F.col("count") / 64))
    lists = both.join(popular, "id").withColumn("part", part)
    tasks = lists.select(F.xxhash64("id", "part").alias("task"), F.col("other").alias("id")).join(vectors, "id")
    return staged(_compare_groups(tasks, NEIGHBOURS // 2, threshold), "compared-neighbours")


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Links of each member to all others of its component, in pairs of bounded blocks.

    A member stands for ``copies`` identical vectors, which are linked too.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    tasks = (
        members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
            "id", "vector", "copies", (F.col("own") > F.col("other")).alias("second"), (F.col("own") == F.col("other")).alias("same"),
        )
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "task"):
            ids, units = rows.column("id").to_numpy(), _unit(matrix(rows.column("vector")))
            linked = units @ units.T >= threshold
            np.fill_diagonal(linked, False)
            if not rows.column("same")[0].as_py():
                second = rows.column("second").to_numpy()
                linked &= second[:, None] != second[None, :]
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "links": pa.array(linked @ rows.column("copies").to_numpy())})

    return (
        tasks.repartition("task").sortWithinPartitions("task").mapInArrow(count, "id long, links long")
        .groupBy("id").agg(F.sum("links").alias("links")).join(members.select("id", "component", "copies"), "id")
        .select("id", "component", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    )


def _audit(vectors: DataFrame, parts: DataFrame, threshold: float, turn: int) -> bool:
    """Whether the components hold all links of a bounded sample, found by brute force."""
    sample = vectors.orderBy(F.xxhash64("id", F.lit(turn)), "id").limit(AUDIT_ROWS).toArrow()
    ids, labels, units = sample.column("id").to_numpy(), sample.column("label").to_numpy(), _unit(matrix(sample.column("vector")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("id").to_numpy()
                hit = _unit(matrix(batch.column("vector"))) @ units.T >= threshold + ROUNDING
                hit &= (batch.column("label").to_numpy()[:, None] == labels) & (own[:, None] != ids)
                row, column = np.nonzero(hit)
                yield pa.RecordBatch.from_pydict({"id": pa.array(own[row]), "other": pa.array(ids[column])})

    links = vectors.select("id", "vector", "label").mapInArrow(search, "id long, other long")
    return not _between_parts(links, parts).count()


def _between_parts(links: DataFrame, parts: DataFrame) -> DataFrame:
    """Links whose ends are not in one component yet."""
    placed = links.join(parts.toDF("id", "a"), "id", "left").join(parts.toDF("other", "b"), "other", "left")
    return placed.where("id <> other and coalesce(a, id) <> coalesce(b, other)").select("id", "other")


def _components(vectors: DataFrame, dimension: int, threshold: float) -> DataFrame:
    """``node, component`` of linked vectors, searched until an audit misses none of its links."""
    graph = parts = None
    for turn in count():
        found = _compare_sides(vectors, dimension, threshold, turn)
        while True:
            links = _same_label(found.where("linked"), vectors)
            if parts is not None:
                links = staged(_between_parts(links, parts), "new-links")
                if links.isEmpty():
                    break
                links = links.union(parts)
            parts = staged(connected_components(links), "components")
            graph = _nearest(found if graph is None else graph.union(found))
            found = _compare_neighbours(graph, vectors, threshold, turn)
        if _audit(vectors, parts, threshold, turn):
            return parts


def _linked_vectors(rows: DataFrame, dimension: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """``id, first`` of copies, and ``first, component, n_links`` of distinct vectors with links."""
    vectors = staged(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    parts = _components(vectors, dimension, threshold)
    members = (
        vectors.join(parts.toDF("id", "component"), "id", "left").where("component is not null or copies > 1")
        .withColumn("component", F.coalesce("component", "id"))
    )
    repeated = vectors.where("copies > 1").select("label", "vector", F.col("id").alias("first"))
    copies = rows.join(repeated, ["label", "vector"]).select("id", "first")
    return copies, _count_links(members, threshold).withColumnRenamed("id", "first")


def near_duplicate_vectors(df: DataFrame, threshold: float, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``threshold``.

    Returns ``id, n_links, component_id, kept`` for every row: how many others
    it is linked with, the smallest id it reaches, and whether that is its own.
    Vectors of each length are searched by themselves. Those that are null,
    zero or not finite, and rows without a label, have no links. The search goes on with new planes until a
    brute-force audit of ``AUDIT_ROWS`` vectors misses none of their links.
    """
    every = df.select(F.col(id_column).alias("id"))
    rows = staged(usable_vectors(df, id_column, vector_column).where("label is not null").withColumn("label", F.col("label").cast("int")), "vectors")
    found = [_linked_vectors(own, length, threshold) for length, own in by_length(rows)]
    if not found:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    copies, linked = (reduce(DataFrame.union, tables) for tables in zip(*found))
    copies = copies.groupBy("id").agg(F.min("first").alias("first"))
    linked = linked.groupBy("first").agg(F.min("component").alias("component"), F.max("n_links").alias("n_links"))
    return every.join(copies, "id", "left").withColumn("first", F.coalesce("first", "id")).join(linked, "first", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.expr("id = component"), F.lit(True)).alias("kept"),
    )


def _same_label(links: DataFrame, vectors: DataFrame) -> DataFrame:
    labels = vectors.select("id", "label")
    return (
        links.select("id", "other").join(labels, "id").join(labels.toDF("other", "other_label"), "other")
        .where("label = other_label").select("id", "other")
    )
