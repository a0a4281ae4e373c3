"""Giving the clusters of a new fit the numbers of the clusters that they replace."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_numbering(shared: np.ndarray) -> list[int]:
    """A column for each row, every one once, with the largest possible total of ``shared``.

    Rows are placed one by one. Each takes the column that gains most once the
    rows already placed have made way for it, as far as that pays.
    """
    holders: dict[int, int] = {}
    for row in range(len(shared)):
        gain, came_from = shared[row].copy(), np.full(len(shared), -1)
        improved = True
        while improved:
            improved = False
            for column, holder in holders.items():
                moved = gain[column] - shared[holder, column] + shared[holder]
                better = moved > gain
                gain[better], came_from[better] = moved[better], column
                improved |= bool(better.any())
        column = max((c for c in range(len(shared)) if c not in holders), key=lambda c: gain[c])
        while (previous := int(came_from[column])) >= 0:
            holders[column], column = holders[previous], previous
        holders[column] = row
    return sorted(holders, key=lambda column: holders[column])


def renumbered(centroids: DataFrame, both: DataFrame, k: int) -> DataFrame:
    """The new ``centroids`` (clusters 0 to k - 1) so numbered that most places keep their number.

    ``both`` holds each place's old_cluster and new_cluster; k * k counts come to the driver.
    """
    shared = np.zeros((k, k), dtype=np.int64)
    for row in both.groupBy("new_cluster", "old_cluster").count().collect():
        shared[row["new_cluster"], row["old_cluster"]] = row["count"]
    numbers = F.array(*[F.lit(number) for number in best_numbering(shared)])
    return centroids.select(F.get(numbers, F.col("cluster")).alias("cluster"), "center")
