"""Change history: queue change events, daily queue summaries, rating and name history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.keys import surrogate_key
from queuecast.functions.text import normalized_name
from queuecast.functions.time import local_day, utc_text
from queuecast.operators.changes import changed_observations
from queuecast.operators.dedup import keep_first, observation_winner_order, \
    snapshot_precedence

EVENT_COLUMNS = ["event_id", "restaurant_id", "waiting_count", "measured_at"]
DAILY_COLUMNS = ["snapshot_date", "restaurant_id", "avg_waiting", "max_waiting",
                 "waiting_event_count"]
RATING_COLUMNS = ["rating_history_id", "restaurant_id", "prev_rating", "new_rating",
                  "changed_at", "rating_diff"]
NAME_COLUMNS = ["name_history_id", "restaurant_id", "prev_name", "new_name", "changed_at"]


def kept_observations(observations: DataFrame) -> DataFrame:
    """One observation per (place, instant): latest arrival, then larger waiting (NULL lowest)."""
    return keep_first(observations.select("id", "waiting", "calculation_timestamp",
                                          "ingested_at"),
                      ["id", "calculation_timestamp"], observation_winner_order())


def _winner_order() -> Column:
    """Precedence of observations of one place as one orderable value (larger wins).

    Latest instant first; within an instant the kept row (latest arrival,
    then larger waiting, NULL lowest) - so ``max_by`` over raw rows picks the
    kept observation of the latest instant without a dedup shuffle.
    """
    return F.struct("calculation_timestamp", "ingested_at",
                    F.col("waiting").isNotNull().alias("_has"), "waiting")


def change_events(observations: DataFrame) -> DataFrame:
    """Queue change events: a row whenever waiting differs from the previous observation.

    An observation is an event when the place has no previous observation,
    when the previous waiting is NULL, or when both are non-NULL and differ.
    """
    return changed_observations(observations).select(
        surrogate_key(F.col("id"), utc_text(F.col("calculation_timestamp"))).alias("event_id"),
        F.col("id").alias("restaurant_id"),
        F.col("waiting").alias("waiting_count"),
        F.col("calculation_timestamp").alias("measured_at"))


def last_observations(observations: DataFrame) -> DataFrame:
    """Per place, its kept observation at its latest instant.

    An aggregate, so map-side partial aggregation absorbs skewed places.
    """
    best = observations.groupBy("id").agg(F.max_by(
        F.struct("waiting", "calculation_timestamp", "ingested_at"), _winner_order()).alias("_b"))
    return best.select("id", "_b.waiting", "_b.calculation_timestamp", "_b.ingested_at")


def day_borders(observations: DataFrame) -> DataFrame:
    """Per place and Seoul day its first and its last kept observation, as structs ``first`` and ``last``."""
    # Of one instant's observations the later arrival counts, so earlier times come with larger stamps.
    earliest = F.struct((-F.unix_micros("calculation_timestamp")).alias("_before"), "ingested_at",
                        F.col("waiting").isNotNull().alias("_has"), "waiting")
    # The largest values hold all fields of their rows, so the rows need not be shuffled beside them.
    borders = observations.groupBy("id", local_day(F.col("calculation_timestamp")).alias("day")).agg(
        F.max(earliest).alias("f"), F.max(_winner_order()).alias("l"))
    return borders.select(
        "id", "day",
        F.struct("f.waiting", F.timestamp_micros(-F.col("f._before")).alias("calculation_timestamp"),
                 "f.ingested_at").alias("first"),
        F.struct("l.waiting", "l.calculation_timestamp", "l.ingested_at").alias("last"))


def border_observations(borders: DataFrame, *which: str) -> DataFrame:
    """The observations in columns ``which`` of ``day_borders``, as rows."""
    rows = borders.select("id", F.explode(F.array(*which)).alias("row")).where("row is not null")
    return rows.select("id", "row.waiting", "row.calculation_timestamp", "row.ingested_at")


def neighbour_borders(borders: DataFrame, slices: DataFrame) -> DataFrame:
    """For each place's day in ``slices`` (id, day): the last observation before it and the first one after."""
    days = borders.join(slices.select("id").distinct(), "id", "left_semi").unionByName(
        slices, allowMissingColumns=True).groupBy("id", "day").agg(F.max("first").alias("first"),
                                                                   F.max("last").alias("last"))
    by_day = Window.partitionBy("id").orderBy("day")
    return (days.withColumns({
        "before": F.last("last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.first("first", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))})
        .join(slices, ["id", "day"], "left_semi").select("id", "day", "before", "after"))


def events_in_slices(events: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Events on the days of ``neighbour_borders``, or at the first observation after one of them."""
    days = neighbours.select(F.col("id").alias("restaurant_id"), F.col("day").alias("_day"), F.lit(True).alias("_inside"))
    firsts = neighbours.where("after is not null").select(
        F.col("id").alias("restaurant_id"), F.col("after.calculation_timestamp").alias("measured_at"),
        F.lit(True).alias("_next")).distinct()
    return (events.withColumn("_day", local_day(F.col("measured_at")))
            .join(days, ["restaurant_id", "_day"], "left").join(firsts, ["restaurant_id", "measured_at"], "left")
            .where("_inside or _next").select(*EVENT_COLUMNS))


def daily_waiting(events: DataFrame) -> DataFrame:
    """Per Seoul day and place: mean and max of non-NULL queue values and the event count."""
    return events.groupBy(local_day(F.col("measured_at")).alias("snapshot_date"),
                          "restaurant_id").agg(
        F.avg(F.col("waiting_count").cast("double")).alias("avg_waiting"),
        F.max("waiting_count").alias("max_waiting"),
        F.count(F.lit(1)).alias("waiting_event_count"))


def busiest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per Seoul day, the ``k`` places with the longest queue (top-k, partial before shuffle)."""
    w = Window.partitionBy("snapshot_date").orderBy(
        F.col("max_waiting").desc(), F.col("avg_waiting").desc(), F.col("restaurant_id"))
    return (daily.filter(F.col("max_waiting").isNotNull())
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("snapshot_date", "rank", "restaurant_id", "max_waiting", "avg_waiting"))


def kept_crawl_rows(snapshots: DataFrame) -> DataFrame:
    """One crawl row per (place, crawl day), rating as decimal(3,2)."""
    rows = snapshots.select("id", "place_name", "rating", "update_time", "loaded_at")
    kept = keep_first(rows, ["id", "update_time"], snapshot_precedence())
    return kept.select("id", "place_name", "rating", "update_time", "loaded_at",
                       F.round("rating", 2).cast("decimal(3,2)").alias("rating2"))


def rating_rows(kept: DataFrame) -> DataFrame:
    """Rating history rows from kept crawl rows with ``prev_rating`` already attached."""
    return kept.select(
        surrogate_key(F.col("id"), F.col("rating2"),
                      F.date_format("update_time", "yyyy-MM-dd")).alias("rating_history_id"),
        F.col("id").alias("restaurant_id"),
        F.col("prev_rating"),
        F.col("rating2").alias("new_rating"),
        F.col("update_time").alias("changed_at"),
        (F.col("rating2") - F.col("prev_rating")).cast("decimal(4,2)").alias("rating_diff"))


def name_rows(kept: DataFrame) -> DataFrame:
    return kept.select(
        surrogate_key(F.col("id"), F.col("place_name"),
                      F.date_format("update_time", "yyyy-MM-dd")).alias("name_history_id"),
        F.col("id").alias("restaurant_id"),
        F.col("prev_name"),
        F.col("place_name").alias("new_name"),
        F.col("update_time").alias("changed_at"))


def _with_previous_crawl(kept: DataFrame) -> DataFrame:
    # A place has one row per weekly crawl, so a per-place window stays small.
    w = Window.partitionBy("id").orderBy("update_time")
    return kept.withColumns({"prev_rating": F.lag("rating2").over(w),
                             "prev_name": F.lag("place_name").over(w)})


def rating_history(snapshots: DataFrame) -> DataFrame:
    """Every kept crawl's rating with the previous crawl's rating and the difference."""
    return rating_rows(_with_previous_crawl(kept_crawl_rows(snapshots)))


def name_history(snapshots: DataFrame) -> DataFrame:
    """Every kept crawl's place name with the previous crawl's name."""
    return name_rows(_with_previous_crawl(kept_crawl_rows(snapshots)))


def crawl_rows_after(snapshots: DataFrame, mark: Column, seeds: DataFrame) -> DataFrame:
    """Kept crawl rows later than ``mark`` with previous values, seeded from stored rows.

    ``seeds`` holds each place's last stored history row as
    (id, update_time, rating2, place_name); seeds are dropped from the output.
    """
    new = kept_crawl_rows(snapshots.filter(F.col("update_time") > mark)).select(
        "id", "update_time", "rating2", "place_name", F.lit(False).alias("_seed"))
    rows = new.unionByName(seeds.withColumn("_seed", F.lit(True)))
    return _with_previous_crawl(rows).filter(~F.col("_seed")).drop("_seed")


def rating_change_summary(history: DataFrame) -> DataFrame:
    """Per place: crawls, rating changes, first and last rating, net change, last change day."""
    changed = F.col("rating_diff").isNotNull() & (F.col("rating_diff") != 0)
    s = history.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count(F.when(changed, 1)).alias("n_changes"),
        F.min_by("new_rating", "changed_at").alias("first_rating"),
        F.max_by("new_rating", "changed_at").alias("last_rating"),
        F.max(F.when(changed, F.col("changed_at"))).alias("last_changed_at"))
    return s.select("restaurant_id", "n_snapshots", "n_changes", "first_rating", "last_rating",
                    (F.col("last_rating") - F.col("first_rating")).cast("decimal(4,2)")
                    .alias("net_change"), "last_changed_at")


def name_change_feed(history: DataFrame) -> DataFrame:
    """Real renames: names differing after NFC, trimming, white-space folding and lower case."""
    # Equal texts are never renames; only differing pairs reach the Python NFC step.
    both = history.filter(F.col("prev_name").isNotNull() & F.col("new_name").isNotNull()
                          & (F.col("prev_name") != F.col("new_name")))
    return both.filter(normalized_name(F.col("prev_name")) != normalized_name(F.col("new_name"))) \
        .select("restaurant_id", "changed_at", "prev_name", "new_name")


VERSIONED_TEXTS = ["place_name", "category_name", "address_name", "road_address_name", "phone"]


def place_versions(kept: DataFrame) -> DataFrame:
    """Every version of a place's texts with its period, from one row per (id, update_time).

    A crawl starts a new version when a text differs from the crawl before,
    regardless of case, white space and Unicode form; NULL equals empty text.
    valid_to is the start of the next version, NULL for the current one.
    """
    by_crawl = Window.partitionBy("id").orderBy("update_time")  # at most one row per crawl day
    texts = F.struct(*VERSIONED_TEXTS)
    rows = kept.select("id", "update_time", texts.alias("_texts")).withColumn(
        "_previous", F.lag("_texts").over(by_crawl))

    def compared(column: str, name: str) -> Column:
        # Only texts that differ as stored reach the Python normaliser.
        differs = ~F.col(f"_texts.{name}").eqNullSafe(F.col(f"_previous.{name}"))
        return F.coalesce(normalized_name(F.when(differs, F.col(f"{column}.{name}"))), F.lit(""))

    changed = F.col("_previous").isNull()
    for name in VERSIONED_TEXTS:
        changed |= compared("_texts", name) != compared("_previous", name)
    versions = (rows.withColumn("_changed", changed)
                .withColumn("_version", F.count_if("_changed").over(by_crawl))
                .groupBy("id", "_version").agg(
                    F.min("update_time").alias("valid_from"), F.count(F.lit(1)).alias("crawls"),
                    F.max_by("_texts", "update_time").alias("_texts")))
    return versions.select(
        "id", "valid_from", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")).alias("valid_to"),
        "crawls", "_texts.*")


def event_diff(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Repair rows turning ``incremental`` events into ``full``: insert, delete or update."""
    # Matched by what event_id is made from: its text is several times as long, and is made again at the end.
    f = full.select("restaurant_id", "measured_at", "waiting_count", F.lit(True).alias("_in")).alias("f")
    i = incremental.select("restaurant_id", "measured_at", "waiting_count", F.lit(True).alias("_in")).alias("i")
    j = f.join(i, F.col("f.restaurant_id").eqNullSafe(F.col("i.restaurant_id"))
               & F.col("f.measured_at").eqNullSafe(F.col("i.measured_at")), "full_outer")
    action = (F.when(F.col("i._in").isNull(), F.lit("insert"))
              .when(F.col("f._in").isNull(), F.lit("delete"))
              .when(~F.col("f.waiting_count").eqNullSafe(F.col("i.waiting_count")), F.lit("update")))
    changed = j.select(action.alias("action"), *[
        F.when(F.col("f._in").isNotNull(), F.col(f"f.{c}")).otherwise(F.col(f"i.{c}")).alias(c)
        for c in EVENT_COLUMNS[1:]]).filter(F.col("action").isNotNull())
    event_id = surrogate_key(F.col("restaurant_id"), utc_text(F.col("measured_at")))
    return changed.select(event_id.alias("event_id"), "action", *EVENT_COLUMNS[1:])


def apply_event_repair(events: DataFrame, repair: DataFrame) -> DataFrame:
    """Apply repair rows: drop deleted and updated ids, add inserted and updated rows."""
    untouched = events.join(repair.select("event_id"), "event_id", "left_anti")
    added = repair.filter(F.col("action") != "delete").select(*EVENT_COLUMNS)
    return untouched.select(*EVENT_COLUMNS).unionByName(added)


def daily_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Daily summaries that differ between two versions, with old and new values.

    Averages within 1e-9 of each other, relatively, are equal.
    """
    key = ["snapshot_date", "restaurant_id"]
    figures = {"avg_waiting": "avg_waiting", "max_waiting": "max_waiting",
               "waiting_event_count": "event_count"}

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, *[F.col(c).alias(f"{name}_{short}") for c, short in figures.items()])

    a, b = F.col("old_avg_waiting"), F.col("new_avg_waiting")
    same_average = a.eqNullSafe(b) | F.coalesce(
        F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    same = (same_average & F.col("old_max_waiting").eqNullSafe(F.col("new_max_waiting"))
            & F.col("old_event_count").eqNullSafe(F.col("new_event_count")))
    action = (F.when(F.col("old_event_count").isNull(), "insert")
              .when(F.col("new_event_count").isNull(), "delete").otherwise("update"))
    return side(old, "old").join(side(new, "new"), key, "full_outer").filter(~same).select(
        *key, action.alias("action"),
        *[f"{name}_{short}" for short in figures.values() for name in ("old", "new")])
