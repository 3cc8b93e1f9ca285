"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.materialize import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b), as (node, component), where
    a component is named by its smallest node.

    Alternates large-star and small-star steps until no edge changes: the first links a
    node's larger neighbours to its smallest one, the second its smaller neighbours. Both
    are a minimum per node joined back to the edges, so that a node with very many edges is
    summed up before the shuffle and its join can be split. Each round is written to the
    shared checkpoint folder. Edges with a null end and edges from a node to itself are ignored.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("large"), F.least("a", "b").alias("small"))
                        .filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    state = None
    while True:
        links = materialize(_small_star(_large_star(links)))
        found = links.agg(F.count("*"), F.sum(F.xxhash64("large", "small") % (1 << 40))).first()
        if found == state or not found[0]:
            break
        state = found
    roots = links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return links.select(F.col("large").alias("node"), F.col("small").alias("component")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    around = links.union(links.select("small", "large")).toDF("node", "other")
    least = around.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    return (around.filter("other > node").join(least, "node")
            .select(F.col("other").alias("large"), F.col("least").alias("small")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("large").agg(F.min("small").alias("least"))
    moved = (links.join(least, "large").filter("small <> least")
             .select(F.col("small").alias("large"), F.col("least").alias("small")))
    return least.select("large", F.col("least").alias("small")).union(moved).distinct()
