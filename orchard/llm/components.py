"""Connected components of a link table by alternating star contractions.

Each pass moves links towards the smallest neighbour with one aggregation and
one join per half, so a node with very many links is never gathered in a task
and no link ever reaches the Spark driver; the passes grow with the logarithm
of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node in its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours (links run from a down to b) to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(least.withColumnRenamed("low", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b) as (node, root); the root is the smallest node.

    Roots and nodes without links have no row.  Loops, repeated links and an
    empty table are fine; links with a null end are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = stored(_hang_smaller(_towards_smallest(links).distinct()).distinct(), "links")
