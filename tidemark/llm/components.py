"""Connected components of a graph held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import discard, stored


def _are_stars(links: DataFrame) -> bool:
    """Whether each node of ``links`` (a, and a smaller b) has one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionAll(
        links.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller > 1 or (smaller = 1 and larger = 1)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with: node, component.

    Alternates two steps until every component is a star: each node links its larger neighbours to
    its smallest one, then its smaller neighbours likewise. Both keep the components as they are; the
    number of rounds grows with the logarithm of their size. Each step needs a minimum per node and a
    join, so no node's neighbours are gathered.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "components",
    )
    while not _are_stars(links):
        before = links
        both = before.unionAll(before.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Larger neighbours go to the smallest one.
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # Then the smaller neighbours and the node itself.
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = stored(
            links.join(least, "a")
            .select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
            .distinct(),
            "components",
        )
        discard(before)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
