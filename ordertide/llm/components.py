"""Connected components of a link table, without gathering any component.

Alternating large-star and small-star steps: each node hands its neighbours
its smallest neighbour, first to the larger ones and then to the smaller
ones, until every node points straight at the smallest of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.staging import staged


def _star_step(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over ``(node, smaller)`` edges."""
    both = edges.union(edges.select("smaller", "node"))
    smallest = both.groupBy("node").agg(F.least(F.min("smaller"), F.col("node")).alias("root"))
    large = both.join(smallest, "node").where("smaller > node").select(F.col("smaller").alias("node"), "root").distinct()
    smallest = large.groupBy("node").agg(F.min("root").alias("least"))
    small = large.join(smallest, "node")
    return (
        small.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("smaller"))
        .union(smallest.select("node", "least"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (its first two columns).

    A component is named by its smallest node. Links may repeat, run either way
    or join a node to itself; links with a null end are ignored. Nodes without
    a link to another node are not returned.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller")).distinct()
    edges, before = staged(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "smaller").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        edges, before = staged(_star_step(edges), "stars"), state
    roots = edges.select(F.col("smaller").alias("node"), F.col("smaller").alias("component")).distinct()
    return edges.select("node", F.col("smaller").alias("component")).union(roots)
