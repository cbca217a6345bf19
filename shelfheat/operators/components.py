"""Connected components of a graph given as a table of links.

Alternating star operations: every node first points its larger neighbours to its smallest
neighbour, then its smaller neighbours too. The number of rounds grows with the logarithm
of a component's size, not with its longest path. Each round is written to the session's
checkpoint folder, so its lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfheat.sources import storage


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links, but for a chance of about 2^-64."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def _star(links: DataFrame, centres: DataFrame) -> DataFrame:
    """Link every `high` of a centre's links to the centre's smallest neighbour."""
    return links.join(centres, "centre").where("high != smallest").select("high", F.col("smallest").alias("low")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of a link to another; a component is its smallest node.

    Links may repeat, point either way and join a node to itself; those with a null end are
    ignored. Nodes without a link to another node are not in the result.
    """
    storage.ensure_checkpoint_dir(links.sparkSession)
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = links.distinct().checkpoint()
    before, state = None, _state(links)
    while state != before:
        both = links.select(F.col("high").alias("centre"), F.col("low").alias("high")).union(
            links.select(F.col("low").alias("centre"), "high")
        )
        centres = both.groupBy("centre").agg(F.least("centre", F.min("high")).alias("smallest"))
        links = _star(both.where("high > centre"), centres)
        own = links.select(F.col("high").alias("centre"), F.col("low").alias("high"))
        centres = own.groupBy("centre").agg(F.min("high").alias("smallest"))
        links = _star(own, centres).union(centres.select(F.col("centre").alias("high"), F.col("smallest").alias("low")))
        links = links.distinct().checkpoint()
        before, state = state, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
