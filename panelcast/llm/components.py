"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import stored


def _toward_minimum(near: DataFrame, keep: str) -> DataFrame:
    """Links every neighbour ``v`` of ``u`` that passes ``keep`` to u's smallest neighbour.

    The minimum is a partial aggregate joined back, so a node with very many links
    neither gathers in one task nor yields pairs of its neighbours.
    """
    least = near.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("u", "m").alias("m"))
    return near.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links (a, b)``, named by its smallest node.

    Returns ``node, component`` with one row per node that has a link to another one.
    Null ends, self-links and repeated links are ignored. Alternates between linking
    larger and smaller neighbours to the local minimum until every node points straight
    at the smallest node of its component; the rounds grow with the logarithm of the
    longest chain. Each round is stored, so a lost executor repeats one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if tuple(state) == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = tuple(state)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both, "v > u").distinct()
        small = _toward_minimum(large, "v <> m").union(
            large.groupBy("u").agg(F.min("v").alias("v"))
        )
        edges = stored(small.where("u <> v").distinct(), "links")
