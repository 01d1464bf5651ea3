"""Connected components of a large graph as alternating joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions.hot_keys import join_per_key
from receivo.llm.common import staged


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per node `u` its number of neighbours and the smallest of them and itself."""
    return pairs.groupBy("u").agg(F.count("*").alias("n"), F.least(F.min("v"), F.col("u")).alias("m"))


def _stamp(links: DataFrame) -> tuple:
    """Count and hash sum of the links, equal for equal sets."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Takes columns `u` and `v` (long) and returns one row per node that occurs
    in a link between two different nodes: `node`, `component`. Repeated links,
    self links and links in either direction are fine; rows with a null end are
    ignored. An empty table gives an empty table.

    Each round points every neighbour that is larger than a node, then every
    neighbour that is smaller, at the smallest node around, until nothing moves;
    the number of rounds grows with the logarithm of the longest chain. Rounds
    are written to the shared folder, and a node with very many links is joined
    apart (`join_per_key`), so neither a component nor a node has to fit a task.
    """
    ends = [F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")]
    links = staged(links.where("u != v").select(*ends).distinct(), "links")
    before, now = None, _stamp(links)
    while now != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = join_per_key(both, _smallest(both), "u", "n").where("v > u")
        links = stars.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = staged(links, "links")
        stars = join_per_key(links, _smallest(links), "u", "n")
        moved = stars.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = staged(moved.unionByName(stars.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, now = now, _stamp(links)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
