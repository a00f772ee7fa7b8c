"""Connected components of a large graph, by alternating stars.

Each round points every node's larger neighbours at its smallest one, then
every node's smaller neighbours likewise, until each node points at the
smallest node of its component. Minima are aggregated before they are
shuffled and joined back, so a node with very many neighbours is no single
task, and each round's links are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import Scratch


def connected_components(links: DataFrame, space: Scratch, name: str = "components") -> DataFrame:
    """Map each linked node to the smallest node it reaches.

    ``links`` has two columns of one ordered type, a link per row, in any
    direction; repeated links, links to itself and nulls are allowed and
    change nothing. Returns ``node, root`` for every node except the roots;
    an empty input gives an empty result.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links = space.keep(links, name)
    before = None
    while True:
        links = space.keep(_small_star(_large_star(links)), name)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if state == before or not state[0]:
            return links
        before = state


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    least = links.groupBy("node").agg(F.min("root").alias("low"))
    # A node without smaller neighbours is its own minimum: its links stay.
    pointed = links.join(least.withColumnRenamed("node", "root"), "root", "left")
    return pointed.select("node", F.coalesce("low", "root").alias("root")).union(
        least.select("node", F.col("low").alias("root"))
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("low"))
    joined = links.join(least, "node")
    neighbours = joined.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return neighbours.union(least.select("node", F.col("low").alias("root"))).distinct()
