"""Positions in a total order without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.session import ensure_checkpoint_dir


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    A window with no partition key would move every row into one task. This
    instead range-partitions by the order (the sampled bounds split even long
    runs of tied scores, since ``order`` ends in a unique key), sorts each
    range locally, numbers rows inside each range from their monotonically
    increasing id, and adds the row count of all earlier ranges. Only one
    row per range reaches the small offsets table, which is broadcast back.
    The ranges are written out once: each evaluation samples its own range
    bounds, so counts and rows must come from the same one.

    ``order`` must be total (end in a unique column) for positions to be stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_row_id", F.monotonically_increasing_id()))
    # The id is (partition index << 33) + row index within the partition.
    ranged = ranged.withColumn(
        "_local", F.col("_row_id") - F.shiftleft(F.col("_range").cast("long"), 33) + 1)
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_row_id", "_local", "_offset"))
