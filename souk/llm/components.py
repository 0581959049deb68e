"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import ensure_checkpoint_dir


def _toward_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, and each node, to its least neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a long, b long) with the least node of its component, as ``node, root``.

    Neighbours are relinked to the least neighbour of their node, first along all
    edges and then along those to smaller nodes, until every component is a star.
    Each round is a few joins and sums of the edge table and is checkpointed. Edges
    may repeat or point either way; nodes without an edge to another are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        linked = _toward_least(both).select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a > b")
        # A node's own link: it takes part in the next step with its least neighbour.
        own = both.groupBy("a").agg(F.min("b").alias("b")).where("a > b")
        linked = linked.unionByName(own).distinct()
        edges = _toward_least(linked).select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("e")).select("e.a", "e.b").where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
