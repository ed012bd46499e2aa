"""Connected components of a graph given as a table of links.

The star algorithm of Kiveris et al. ("Connected Components in MapReduce and Beyond"):
every node's larger neighbours are linked to the smallest node it knows, then the same
for its smaller neighbours, until each component is one star around its smallest node.
Chains shorten by a constant factor each round, so long chains take logarithmically many
rounds, and no step puts a node's neighbours into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.staging import Stage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
                .select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("_m"))
    moved = links.join(least, "a").where(F.col("b") > F.col("_m")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("_m", "b")).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or only links to larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where(F.col("down") + F.col("up") > 1).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Links may repeat, run either way or join a node to itself; those with a null end are
    ignored. A node linked to itself only is its own component.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    alone = links.where(F.col("a") == F.col("b")).select("a").distinct()
    down = (links.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone, now = Stage(alone, "nodes"), Stage(down, "links")
    while not _all_stars(now.df):
        after = Stage(_small_star(_large_star(now.df)), "links")
        now.remove()
        now = after
    members = now.df.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.df.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return (members.unionByName(roots)
                   .unionByName(alone.df.select(F.col("a").alias("node"), F.col("a").alias("component")))
                   .groupBy("node").agg(F.min("component").alias("component")))
