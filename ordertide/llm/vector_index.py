"""Nearest neighbours by inner product through an inverted multi-index.

Both halves of the vectors are quantised separately, which gives a fine grid
of cells from few centroids. A query visits centroid pairs in order of the
summed inner products that their cells can reach, kept in a heap, until the
visited cells hold enough entries, and ranks those by the exact measure. How
many are enough is measured: a few queries are answered by brute force, which
shows the share of entries that finds their neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.grouped import sorted_groups
from ordertide.llm.staging import staged
from ordertide.llm.vectors import by_length, matrix, usable_vectors

# Centroids per half: at least this many, growing with the fourth root of the table.
CENTROIDS = 32
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 256
BLOCK_ROWS, QUERY_ROWS = 20_000, 4_000


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = points[nearest == k].mean(axis=0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances without the points' own norms, which do not change an order."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _spreads(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Typical deviation from each centre in any one direction."""
    nearest = _distances(points, centres).argmin(axis=1)
    squares = ((points - centres[nearest]) ** 2).mean(axis=1) if points.shape[1] else np.zeros(len(points))
    sizes = np.bincount(nearest, minlength=len(centres))
    return np.sqrt(np.bincount(nearest, weights=squares, minlength=len(centres)) / np.maximum(sizes, 1))


def _reach(queries: np.ndarray, centres: np.ndarray, spreads: np.ndarray) -> np.ndarray:
    """Negative inner products that entries near each centre reach, two deviations above its own.

    Distances would put long vectors last, which have the largest products.
    """
    return -(queries @ centres.T) - 2 * np.linalg.norm(queries, axis=1, keepdims=True) * spreads


def _visited(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> np.ndarray:
    """Cells in order of the summed halves until they hold ``enough`` entries."""
    a, b = np.argsort(first), np.argsort(second)
    near, far = first[a], second[b]
    heap, out, held = [(near[0] + far[0], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if sizes[cell]:
            out.append(cell)
            held += sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
    return np.array(out, np.int32)


def _best(scores: np.ndarray, query: np.ndarray, entries: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best entries, ties to the smaller id; equal vectors get equal scores."""
    allowed = np.flatnonzero(np.isfinite(scores))
    if len(allowed) > k:
        least = np.partition(scores[allowed], len(allowed) - k)[len(allowed) - k]
        allowed = allowed[scores[allowed] >= least - 1e-9 * max(1.0, abs(least))]
    exact = (entries[allowed] * query).sum(axis=1)
    order = np.lexsort((ids[allowed], -exact))[:k]
    return ids[allowed[order]], exact[order]


def _layout(sizes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First block of each cell, and over how many blocks of at most ``rows`` it is dealt; small cells share one."""
    parts = np.maximum(1, -(-sizes // rows))
    first, filled, block = np.zeros(len(sizes), np.int64), 0, 0
    for cell in np.flatnonzero(sizes):
        if filled and filled + sizes[cell] > rows:
            filled, block = 0, block + 1
        first[cell] = block
        filled += sizes[cell]
        if parts[cell] > 1:
            filled, block = 0, block + int(parts[cell])
    return first, parts


def _share_needed(index: DataFrame, queries: DataFrame, order, sizes: np.ndarray, k: int, recall: float) -> float:
    """Share of entries that sampled queries must rank to find ``recall`` of their ``k`` nearest."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).toArrow()
    if not sample.num_rows:
        return 1.0
    ids, wanted = sample.column("id").to_numpy(), matrix(sample.column("vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = wanted @ matrix(batch.column("vector")).T
                scores[ids[:, None] == batch.column("id").to_numpy()] = -np.inf
                places = min(k, batch.num_rows)
                best = np.argpartition(-scores, places - 1, axis=1)[:, :places]
                yield pa.RecordBatch.from_pydict({
                    "query": np.repeat(np.arange(len(ids)), places), "cell": batch.column("cell").to_numpy()[best.ravel()],
                    "score": np.take_along_axis(scores, best, axis=1).ravel(),
                })

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    nearest = (
        index.mapInArrow(search, "query long, cell int, score double").withColumn("place", place).where(F.col("place") <= k)
        .select("query", "cell").toPandas()  # at most k rows for each sampled query
    )
    needed = []
    for i, cells in nearest.groupby("query")["cell"]:
        visited = order(wanted[i:i + 1])[0]
        held = np.zeros(len(sizes))
        held[visited] = np.cumsum(sizes[visited])
        needed.append(held[cells.to_numpy()])
    return float(np.quantile(np.concatenate(needed), recall)) / sizes.sum()


def nearest_neighbours(
    df: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
    visited_share: float | None = None, recall: float = 0.96,
) -> DataFrame:
    """The ``k`` largest inner products of every query with the other rows.

    ``is_query`` is a SQL condition on ``id``. Returns ``query_id, rank, id,
    score``. Centroids are fitted on at most ``SAMPLE_ROWS`` rows, and every
    row is indexed. A query ranks the share of entries that found ``recall`` of
    the neighbours of ``SAMPLE_QUERIES`` queries, or ``visited_share`` if given. Vectors of each length are searched by themselves. Those
    that are null, zero or not finite take no part; a lone one has no neighbours.
    Repeated rows count once.
    """
    rows = usable_vectors(df, id_column, vector_column).select("id", "vector")
    found = [_nearest_of_one_length(own, is_query, k, visited_share, recall) for _, own in by_length(rows)]
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    return reduce(DataFrame.union, found)


def _nearest_of_one_length(rows: DataFrame, is_query: str, k: int, visited_share: float | None, recall: float) -> DataFrame:
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    points = matrix(sample.column("vector"))
    half = max(points.shape[1] // 2, 1)
    count = max(CENTROIDS, round(2 * rows.count() ** 0.25))
    left, right = _centroids(points[:, :half], count), _centroids(points[:, half:], count)
    left_spreads, right_spreads = _spreads(points[:, :half], left), _spreads(points[:, half:], right)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch.column("vector"))
                cells = _distances(own[:, :half], left).argmin(axis=1) * len(right) + _distances(own[:, half:], right).argmin(axis=1)
                yield batch.append_column("cell", pa.array(cells.astype(np.int32)))

    kind = rows.schema["vector"].dataType.simpleString()
    # A repeated row is one entry and asks once.
    index = staged(rows.mapInArrow(assign, f"id long, vector {kind}, cell int").dropDuplicates(["id", "vector"]), "vector-index")
    sizes = np.zeros(len(left) * len(right), np.int64)
    for cell, held in index.groupBy("cell").count().collect():  # one row per pair of centroids at most
        sizes[cell] = held
    first_block, parts = _layout(sizes, BLOCK_ROWS)
    queries = index.where(is_query)

    def order(wanted: np.ndarray, enough: float = np.inf) -> list[np.ndarray]:
        near, far = _reach(wanted[:, :half], left, left_spreads), _reach(wanted[:, half:], right, right_spreads)
        return [_visited(a, b, sizes, enough) for a, b in zip(near, far)]

    if visited_share is None:
        visited_share = _share_needed(index, queries, order, sizes, k, recall)
    enough = max(visited_share * sizes.sum(), k + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = order(matrix(batch.column("vector")), enough)
            blocks = [np.unique(np.concatenate([first_block[c] + p for p in range(int(parts[c].max()))])) for c in cells]
            yield batch.select(["id", "vector"]).append_column("cells", pa.array(cells, pa.list_(pa.int32()))).append_column(
                "blocks", pa.array(blocks, pa.list_(pa.int64()))
            )

    visits = staged(queries.mapInArrow(visit, f"id long, vector {kind}, cells array<int>, blocks array<long>"), "visited-cells")
    # Queries that start in neighbouring cells form groups, which visit much the same blocks.
    starts = np.zeros(len(sizes), np.int64)
    for cell, held in visits.groupBy(F.col("cells")[0]).count().collect():
        starts[cell] = held
    first_group, shares = _layout(starts, QUERY_ROWS)
    layout = F.broadcast(rows.sparkSession.createDataFrame(
        [(int(c), *(int(x[c]) for x in (first_block, parts, first_group, shares))) for c in np.flatnonzero(sizes)],
        "cell int, first_block long, parts long, first_group long, shares long",
    ))
    asked = staged(
        visits.withColumn("cell", F.col("cells")[0]).join(layout, "cell").select(
            F.explode("blocks").alias("block"), (F.col("first_group") + F.pmod(F.xxhash64("id"), "shares")).alias("group"),
            "id", "vector", "cells",
        ), "asked-blocks",
    )
    task = F.xxhash64("block", "group").alias("task")
    # An entry goes only to the groups that visit its block.
    entries = (
        index.join(layout, "cell").withColumn("block", F.col("first_block") + F.pmod(F.xxhash64("id"), "parts"))
        .join(asked.select("block", "group").distinct(), "block")
        .select(task, "id", "vector", F.array("cell").alias("cells"), F.lit(False).alias("asks"))
    )
    asked = asked.select(task, "id", "vector", "cells")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in sorted_groups(batches, "task"):
            asks = group.column("asks").to_numpy()
            mine, theirs = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
            if not mine.num_rows or not theirs.num_rows:
                continue
            ids, stored = theirs.column("id").to_numpy(), matrix(theirs.column("vector"))
            cells = theirs.column("cells").combine_chunks().flatten().to_numpy()
            wanted, asked_ids = matrix(mine.column("vector")), mine.column("id").to_numpy()
            out = []
            for first in range(0, len(wanted), 256):
                scores = wanted[first:first + 256] @ stored.T
                for i, row in enumerate(scores, first):
                    open_cells = np.zeros(len(sizes), bool)
                    open_cells[mine.column("cells")[i].values.to_numpy()] = True
                    row[~open_cells[cells] | (ids == asked_ids[i])] = -np.inf
                    found, exact = _best(row, wanted[i], stored, ids, k)
                    out += zip([int(asked_ids[i])] * len(found), found.tolist(), exact.tolist())
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64()])], names=["query_id", "id", "score"]
            )

    found = (
        entries.union(asked.withColumn("asks", F.lit(True))).repartition("task").sortWithinPartitions("task")
        .mapInArrow(rank, "query_id long, id long, score double")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
