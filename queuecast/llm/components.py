"""Connected components of a graph given as links, without gathering any group.

Alternating large-star and small-star rounds point every node at the smallest
node it can see, until each component is one star around its smallest node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.rows import checkpointed


def _is_settled(stars: DataFrame) -> bool:
    """Whether every node has one root and no root has a root of its own."""
    ends = (stars.select("node", F.lit(1).alias("links"), F.lit(0).alias("is_root"))
            .unionByName(stars.select(F.col("root").alias("node"), F.lit(0).alias("links"),
                                      F.lit(1).alias("is_root"))))
    return (ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("is_root").alias("is_root"))
            .where("links + is_root > 1").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (columns a, b, both long).

    ``root`` is the component's smallest node. Repeated links and links of a
    node to itself are allowed; an empty graph gives no rows.
    """
    stars = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while not _is_settled(stars):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # Written out before the join, so that a node with very many links can
        # be split over tasks when it is joined back.
        least = checkpointed(both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least")))
        larger = checkpointed(both.join(least, "node").where("root > node")
                              .select(F.col("root").alias("node"), F.col("least").alias("root"))
                              .distinct())
        least = checkpointed(larger.groupBy("node").agg(F.min("root").alias("least")))
        joined = larger.join(least, "node")
        stars = checkpointed(
            joined.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(least.select("node", F.col("least").alias("root"))).distinct())
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of positions ``a[i]`` and ``b[i]``; labels point at a group's first position."""
    while True:
        left, right = labels[a], labels[b]
        differs = left != right
        if not differs.any():
            return labels
        a, b = a[differs], b[differs]
        np.minimum.at(labels, np.maximum(left, right)[differs], np.minimum(left, right)[differs])
        while not np.array_equal(labels, closer := labels[labels]):
            labels = closer
