"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014). Each round is a group-by and a join over the edge
list; the number of rounds grows with log^2 of the vertex count, not with the graph's
diameter, and edges never multiply. The joins keep a vertex with very many neighbours
spread over tasks. Lineage is cut after each round with a reliable checkpoint in the
session's checkpoint folder, so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.skew import join_groups
from ledgerflow.session import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).dropDuplicates(["src", "dst"])


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    # For each vertex u: link every larger neighbour v to m(u) = min(N(u) + u).
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"), F.count("dst").alias("degree"))
    linked = join_groups(both.where(F.col("dst") > F.col("src")), mins, "src", 2 * total, "degree")
    return _canonical(linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    # Orient every edge from the larger to the smaller end; for each vertex u link u and
    # its smaller neighbours to m = min(smaller neighbours + u).
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    mins = oriented.groupBy("src").agg(F.min("dst").alias("m"), F.count("dst").alias("degree"))
    linked = join_groups(oriented, mins, "src", total, "degree")
    out = linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        mins.select("src", F.col("m").alias("dst"))
    )
    return _canonical(out)


def _unsettled_edges(edges: DataFrame) -> int:
    """The number of edges, or 0 once every edge joins a vertex to the smallest of its component.

    Edges point to the smaller end. They form such stars when no vertex has two edges out,
    or one out and one in.
    """
    ends = edges.select(F.col("src").alias("vertex"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("dst").alias("vertex"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    roles = ends.groupBy("vertex").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    unsettled, total = roles.agg(F.count_if((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("into") == 1))), F.sum("out")).first()
    return total if unsettled else 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex with an edge; component is the smallest vertex.

    ``edges`` has columns ``src`` and ``dst`` (any orientation, repeats allowed; NULLs dropped).
    Rounds go on until the edges form a star around the smallest vertex of each component.
    """
    checkpoint_root(edges.sparkSession)
    current = _canonical(
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        )
    ).checkpoint()
    while total := _unsettled_edges(current):
        current = _small_star(_large_star(current, total), total).checkpoint()
    # In the converged star every edge joins a vertex to its component's minimum.
    oriented = current.select(F.greatest("src", "dst").alias("vertex"), F.least("src", "dst").alias("component"))
    roots = oriented.select(F.col("component").alias("vertex"), "component")
    return oriented.unionByName(roots).groupBy("vertex").agg(F.min("component").alias("component"))
