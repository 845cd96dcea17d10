"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``links`` (columns ``a`` and ``b``).

    Alternates two steps until all components are stars: every node hands its
    larger neighbours to its smallest one, then its smaller ones.  Both keep the
    components and flatten them into stars within about log(n) rounds, and no
    node ever gathers its neighbours in memory.  Each step is stored and joined
    by sorting, so the driver holds neither broadcasts nor plans that grow.
    """
    links = stored(links.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    while not stars(links):
        links = stored(smaller_to_smallest(stored(larger_to_smallest(links), "links")), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())


def stars(links: DataFrame) -> bool:
    """Whether every larger id ``a`` has one link only, to an id ``b`` that has no smaller neighbour."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()


def larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.filter("b > a").join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    handed = links.join(smallest.hint("merge"), "a").filter("b != low").select("b", "low")
    return smallest.union(handed).toDF("a", "b").distinct()
