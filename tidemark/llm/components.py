"""Connected components of a link table, by alternating star contractions.

Each half-step points every node at the smallest node among its neighbours, so long chains and
wide hubs both shrink within a logarithmic number of rounds. Hubs are reduced by map-side
aggregation and joined back under adaptive skew handling; no task collects a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step over links (node, root) with node > root."""
    near = links.select(F.col("node").alias("u"), F.col("root").alias("v"))
    if both_ways:
        near = near.union(near.select("v", "u"))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = near.join(least, "u")
    if both_ways:
        stars = moved.where("v > u").select(F.col("v").alias("node"), F.col("m").alias("root"))
    else:
        stars = moved.select(F.col("v").alias("node"), F.col("m").alias("root")).union(least.select("u", "m")).where("node > root")
    return stars.distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    ``a`` and ``b`` are columns of one ordered type. Repeated links, links to oneself and an
    empty table are fine.
    """
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = stored(ends.where("node > root").distinct(), "links")
    state = None
    while True:
        # Equal size and checksum: the step changed nothing, every node points at its root.
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state or not now[0]:
            return stars
        state = now
        stars = stored(_contract(_contract(stars, True), False), "links")
