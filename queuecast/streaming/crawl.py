"""Crawl rows as a stream: raw place history, rating history and per-trigger rescoring.

Each micro-batch appends its crawl rows to the raw history. The winner per
(place, crawl day) - latest load, then highest rating, then smallest name -
depends only on row content, so reading the history resolves it and replays
or batch boundaries cannot change the result. The rating history of each
place the batch touches is recomputed from its earliest new crawl day on,
seeded with the place's previous kept crawl; superseded rows are withdrawn.
Optionally every trigger also rescores the day's places into a new version
of the realtime table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.time import ts_literal
from queuecast.operators import history as H
from queuecast.operators import places, scoring
from queuecast.schemas import CRAWL_SNAPSHOTS
from queuecast.streaming.changelog import (ChangeLog, RowLog, compact_periodically,
                                             read_stream, run_available)

RATING_SCHEMA = ("rating_history_id string, restaurant_id bigint, prev_rating decimal(3,2), "
                 "new_rating decimal(3,2), changed_at date, rating_diff decimal(4,2)")
REALTIME_SCHEMA = ("id bigint, current_visitors double, waiting int, rec_quality double, "
                   "rec_balanced double, rec_convenience double, calculation_timestamp timestamp, "
                   "version bigint")


class CrawlHistory:
    """State folders of the crawl stream: raw rows, rating history, realtime versions."""

    def __init__(self, spark: SparkSession, state: str, rescore: dict | None = None,
                 compact_every: int = 100):
        self.spark = spark
        self.raw = RowLog(spark, f"{state}/raw", CRAWL_SNAPSHOTS, "update_time")
        self.ratings = ChangeLog(spark, f"{state}/hist_rating", ["rating_history_id"],
                                 RATING_SCHEMA)
        self.realtime = RowLog(spark, f"{state}/realtime", REALTIME_SCHEMA)
        self.rescore = rescore
        self.checkpoint = f"{state}/_checkpoint"
        self.compact_every = compact_every

    def history(self) -> DataFrame:
        """The raw place history: one winning row per (place, crawl day)."""
        return places.kept_crawls(self.raw.rows())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        self.raw.append(batch)
        starts = batch.groupBy("id").agg(F.min("update_time").alias("_from"))
        kept = H.kept_crawl_rows(self.raw.rows().join(starts, "id"))
        window = kept.filter(F.col("update_time") >= F.col("_from"))
        seeds = kept.filter(F.col("update_time") < F.col("_from")).groupBy("id").agg(
            F.max_by(F.struct("update_time", "rating2", "place_name"), "update_time")
            .alias("_s")).select("id", "_s.update_time", "_s.rating2", "_s.place_name")
        rows = window.select("id", "update_time", "rating2", "place_name",
                             F.lit(False).alias("_seed")) \
            .unionByName(seeds.withColumn("_seed", F.lit(True)))
        fresh = H.rating_rows(H._with_previous_crawl(rows).filter(~F.col("_seed")))
        old = self.ratings.current().join(starts.withColumnRenamed("id", "restaurant_id"),
                                          "restaurant_id") \
            .filter(F.col("changed_at") >= F.col("_from")).drop("_from")
        gone = old.join(fresh.select("rating_history_id"), "rating_history_id", "left_anti")
        self.ratings.append(fresh, batch_id)
        self.ratings.append(gone.select(*fresh.columns), batch_id, deleted=True)
        if self.rescore is not None:
            self._rescore(batch_id)
        compact_periodically(batch_id, self.compact_every, self.ratings)

    def _rescore(self, batch_id: int) -> None:
        p = self.rescore
        day = places.with_place_fields(places.days_places(self.raw.rows(), p["crawl_date"]))
        scored = scoring.with_recommendations(day, p["as_of"], p["seed"])
        out = scored.select("id", "current_visitors", "waiting", "rec_quality", "rec_balanced",
                            "rec_convenience", ts_literal(p["as_of"]).alias("calculation_timestamp"),
                            F.lit(batch_id).cast("long").alias("version"))
        self.realtime.append(out)

    def latest_realtime(self) -> DataFrame:
        """The realtime table as of the last trigger (replaced whole on each trigger)."""
        rows = self.realtime.rows()
        last = rows.agg(F.max("version").alias("v")).scalar()
        return rows.filter(F.col("version") == last).drop("version").dropDuplicates(["id"])

    def run(self, source: str, files_per_trigger: int = 1) -> None:
        stream = read_stream(self.spark, source, CRAWL_SNAPSHOTS, files_per_trigger)
        run_available(stream, self.process, self.checkpoint, "crawl_history")
