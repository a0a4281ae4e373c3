"""History jobs: queue change events, daily queue summaries, rating and name history.

``refresh_history`` advances the four history tables incrementally: each
table keeps a high-water mark (its latest stored time), a run adds only
rows later than the mark and merges them on the table's unique key.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.time import local_day, local_midnight, ts_literal
from queuecast.operators import history as H
from queuecast.operators.places import kept_crawls
from queuecast.plans.common import TIEBREAK_SQL, load
from queuecast.session import ensure_checkpoint_dir, fresh_folder
from queuecast.sources.store import TableStore

# Marks used before a table has any rows.
EVENT_FLOOR = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
DATE_FLOOR = dt.date(1900, 1, 1)
# Cut between the first and second run of the late-arrival comparison.
LATE_REPAIR_CUT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

# Per-place last queue observation seen, the seed of the next incremental run.
LAST_OBSERVATION_TABLE = "waiting_last_observation"
# Each place's first and last observation of every day: what a repaired day is compared with.
DAY_BORDER_TABLE = "waiting_day_borders"
OBSERVATION_COLUMNS = ["id", "waiting", "calculation_timestamp", "ingested_at"]

# Keys of each history table, and the date by which it is stored.
HISTORY_TABLES = {
    "fact_waiting_event": (["event_id"], "measured_on"),
    "fact_waiting_daily_snapshot": (["snapshot_date", "restaurant_id"], "snapshot_date"),
    "hist_rating": (["rating_history_id"], "changed_at"),
    "hist_restaurant_name": (["name_history_id"], "changed_at"),
}


def waiting_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Queue change events of every place over all observations."""
    return H.change_events(load(spark, root, "waiting_observations"))


def waiting_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per Seoul day and place: average and maximum queue and number of change events."""
    return H.daily_waiting(waiting_change_events(spark, root))


def busiest_places_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per Seoul day, the ten places with the longest queue."""
    return H.busiest_days(waiting_daily_snapshot(spark, root), k)


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Every crawl's rating per place with the previous crawl's rating and the change."""
    return H.rating_history(load(spark, root, "crawl_snapshots"))


def name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every crawl's place name per place with the previous crawl's name."""
    return H.name_history(load(spark, root, "crawl_snapshots"))


def rating_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per place: how often and how much its rating changed across all crawls."""
    return H.rating_change_summary(rating_history(spark, root))


def name_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Real renames of places, ignoring case, white space and Unicode form."""
    return H.name_change_feed(name_history(spark, root))


def _event_mark(store: TableStore) -> dt.datetime:
    """When the latest stored event was measured; only the last day with events is read."""
    day = store.last_day("fact_waiting_event", "measured_on")
    if day is None:
        return EVENT_FLOOR
    return (store.read("fact_waiting_event").where(F.col("measured_on") == F.lit(day))
            .agg(F.max("measured_at")).first()[0])


def _by_day(events: DataFrame) -> DataFrame:
    """Events with the Seoul day they are stored under."""
    return events.withColumn("measured_on", local_day(F.col("measured_at")))


def _merge(store: TableStore, rows: DataFrame, table: str) -> bool:
    return store.merge_days(rows, table, *HISTORY_TABLES[table])


def store_queue_history(store: TableStore, events: DataFrame) -> None:
    """Store change events, and the daily summaries of the days they fall on."""
    _merge(store, _by_day(events), "fact_waiting_event")
    _merge(store, H.daily_waiting(store.read("fact_waiting_event")), "fact_waiting_daily_snapshot")


def refresh_history(spark: SparkSession, store: TableStore, observations: DataFrame,
                    snapshots: DataFrame) -> dict[str, bool]:
    """Advance the four history tables past their high-water marks; returns tables changed.

    Queue events: observations later than the latest stored ``measured_at``,
    each place seeded with its last observation up to then (kept in
    ``waiting_last_observation``), so old observations are never rescanned and
    late ones after that event still count; events are merged on ``event_id``. Daily summary:
    whole Seoul days from the last stored day on, recomputed from the stored
    events. Rating and name history: crawl days later than the stored maximum
    ``changed_at``, each place seeded with its last stored row, so increments
    equal one full build when crawls arrive in time order.
    """
    changed = {}
    read_mark = ts_literal(_event_mark(store))
    new = observations.select(*OBSERVATION_COLUMNS) \
        .filter(F.col("calculation_timestamp") > read_mark)
    rows = new.unionByName(store.read(LAST_OBSERVATION_TABLE).select(*OBSERVATION_COLUMNS)) \
        if store.exists(LAST_OBSERVATION_TABLE) else new
    events = H.change_events(rows).filter(F.col("measured_at") > read_mark)
    changed["fact_waiting_event"] = _merge(store, _by_day(events), "fact_waiting_event")
    if changed["fact_waiting_event"]:
        stored = ts_literal(_event_mark(store))
        seeds = rows.filter(F.col("calculation_timestamp") <= stored)
        store.publish(H.last_observations(seeds), LAST_OBSERVATION_TABLE)
        _extend_day_borders(store, new)

    changed["fact_waiting_daily_snapshot"] = False
    daily_missing = not store.exists("fact_waiting_daily_snapshot")
    if store.exists("fact_waiting_event") and (changed["fact_waiting_event"] or daily_missing):
        day_mark = store.last_day("fact_waiting_daily_snapshot", "snapshot_date") or DATE_FLOOR
        recent = store.read("fact_waiting_event").filter(F.col("measured_on") >= F.lit(day_mark))
        changed["fact_waiting_daily_snapshot"] = _merge(
            store, H.daily_waiting(recent), "fact_waiting_daily_snapshot")

    for table, build in (("hist_rating", H.rating_rows), ("hist_restaurant_name", H.name_rows)):
        mark = store.last_day(table, "changed_at") or DATE_FLOOR
        seeds = _history_seeds(spark, store, table)
        rows = build(H.crawl_rows_after(snapshots, F.lit(mark), seeds))
        changed[table] = _merge(store, rows, table)
    return changed


def _extend_day_borders(store: TableStore, observations: DataFrame) -> None:
    """Take observations into the stored first and last ones of their days."""
    found = H.day_borders(observations)
    if store.exists(DAY_BORDER_TABLE):
        stored = store.read(DAY_BORDER_TABLE).join(found.select("id", "day"), ["id", "day"], "left_semi")
        found = H.day_borders(H.border_observations(found.unionByName(stored), "first", "last"))
    store.merge_days(found, DAY_BORDER_TABLE, ["id", "day"], "day")


def repair_late_arrivals(store: TableStore, observations: DataFrame, since: dt.datetime) -> bool:
    """Correct stored queue events that observations arriving from ``since`` on made wrong; True if any was.

    Late observations touch single days of single places. Only these days'
    observations and stored events are read; the observations next to them come from
    the stored borders of each day. ``repair_waiting_history`` compares everything.
    """
    ensure_checkpoint_dir(store.spark)
    mark = ts_literal(_event_mark(store))
    known = observations.select(*OBSERVATION_COLUMNS, local_day(F.col("calculation_timestamp")).alias("day")) \
        .where(F.col("calculation_timestamp") <= mark)
    slices = known.where(F.col("ingested_at") >= ts_literal(since)).select("id", "day").distinct().checkpoint()
    days = [row[0] for row in slices.select("day").distinct().collect()]  # at most one per calendar day
    if not days:
        return False
    # The range reaches the scan, so files and row groups of other times are skipped.
    touched = (known.where((F.col("calculation_timestamp") >= local_midnight(F.lit(min(days))))
                           & (F.col("calculation_timestamp") < local_midnight(F.lit(max(days) + dt.timedelta(1)))))
               .join(slices, ["id", "day"], "left_semi").select(*OBSERVATION_COLUMNS))
    near = H.neighbour_borders(store.read(DAY_BORDER_TABLE), slices).checkpoint()
    events = H.change_events(touched.unionByName(H.border_observations(near, "before", "after")))
    after = near.select(local_day(F.col("after.calculation_timestamp"))).where("after is not null").distinct()
    stored = store.read("fact_waiting_event").where(F.col("measured_on").isin(days + [row[0] for row in after.collect()]))
    repair = H.event_diff(H.events_in_slices(events, near).where(F.col("measured_at") <= mark),
                          H.events_in_slices(stored, near)).checkpoint()
    _extend_day_borders(store, touched)
    store.publish(H.last_observations(store.read(LAST_OBSERVATION_TABLE).unionByName(touched)), LAST_OBSERVATION_TABLE)
    return _apply_repair(store, repair)


def _apply_repair(store: TableStore, repair: DataFrame) -> bool:
    """Change the stored events by repair rows and summarise their Seoul days anew; False without any."""
    # At most one row per calendar day.
    days = [row[0] for row in repair.select(local_day(F.col("measured_at"))).distinct().collect()]
    if not days:
        return False
    touched = F.col("measured_on").isin(days)
    repaired = H.apply_event_repair(store.read("fact_waiting_event").where(touched), repair)
    store.replace_days(_by_day(repaired), "fact_waiting_event", "measured_on", days)
    store.replace_days(H.daily_waiting(store.read("fact_waiting_event").where(touched)),
                       "fact_waiting_daily_snapshot", "snapshot_date", days)
    return True


def repair_waiting_history(store: TableStore, observations: DataFrame) -> bool:
    """Correct stored queue events that late observations made wrong; True if any was.

    Compares the stored events with those of all observations, applies the
    difference, summarises the touched Seoul days anew, and renews each place's
    last observation, from which ``refresh_history`` goes on.
    """
    ensure_checkpoint_dir(store.spark)
    repair = H.event_diff(H.change_events(observations), store.read("fact_waiting_event")).checkpoint()
    if not _apply_repair(store, repair):
        return False
    stored = ts_literal(_event_mark(store))
    seeds = observations.select(*OBSERVATION_COLUMNS).filter(F.col("calculation_timestamp") <= stored)
    store.publish(H.last_observations(seeds), LAST_OBSERVATION_TABLE)
    _extend_day_borders(store, seeds)
    return True


def repair_with_report(store: TableStore, observations: DataFrame) -> DataFrame:
    """Repair both stored queue tables and return the daily summaries that were wrong."""
    ensure_checkpoint_dir(store.spark)
    before = store.read("fact_waiting_daily_snapshot").checkpoint()  # the repair replaces its files
    repair_waiting_history(store, observations)
    return H.daily_changes(before, store.read("fact_waiting_daily_snapshot"))


def _history_seeds(spark: SparkSession, store: TableStore, table: str) -> DataFrame:
    """Each place's last stored history row as (id, update_time, rating2, place_name)."""
    schema = "id bigint, update_time date, rating2 decimal(3,2), place_name string"
    if not store.exists(table):
        return spark.createDataFrame([], schema)
    hist = store.read(table)
    value = "new_rating" if table == "hist_rating" else "new_name"
    last = hist.groupBy("restaurant_id").agg(
        F.max_by(F.struct(F.col(value).alias("v"), "changed_at"), "changed_at").alias("_l"))
    if table == "hist_rating":
        return last.select(F.col("restaurant_id").alias("id"),
                           F.col("_l.changed_at").alias("update_time"),
                           F.col("_l.v").alias("rating2"),
                           F.lit(None).cast("string").alias("place_name"))
    return last.select(F.col("restaurant_id").alias("id"),
                       F.col("_l.changed_at").alias("update_time"),
                       F.lit(None).cast("decimal(3,2)").alias("rating2"),
                       F.col("_l.v").alias("place_name"))


def history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the four history tables from empty targets and report their row counts."""
    database = f"history_{uuid.uuid4().hex[:12]}"
    store = TableStore(spark, database, fresh_folder(spark, database))
    refresh_history(spark, store, load(spark, root, "waiting_observations"),
                    load(spark, root, "crawl_snapshots"))
    counts = None
    for table in HISTORY_TABLES:
        n = store.read(table).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(table).alias("table_name"), "row_count")
        counts = n if counts is None else counts.unionByName(n)
    return counts


def store_place_versions(spark: SparkSession, root: str, store: TableStore) -> None:
    """Write every version of every place, with its period, as table ``place_versions``."""
    versions = H.place_versions(kept_crawls(load(spark, root, "crawl_snapshots")))
    store.publish(versions, "place_versions", skip_empty=False)


def place_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of place versions, and return it."""
    store = TableStore(spark, f"versions_{uuid.uuid4().hex[:12]}", fresh_folder(spark, "place-versions"))
    store_place_versions(spark, root, store)
    return store.read("place_versions")


def waiting_events_late_repair(spark: SparkSession, root: str,
                               cut: dt.datetime = LATE_REPAIR_CUT) -> DataFrame:
    """Repair rows for events an incremental build missed or got wrong due to late rows.

    Run 1 sees observations that arrived before ``cut``; run 2 sees all rows
    but adds only events after run 1's latest event. The full build uses all
    rows; the difference is the repair.
    """
    obs = load(spark, root, "waiting_observations")
    return H.event_diff(H.change_events(obs), incremental_events(obs, cut))


def incremental_events(obs: DataFrame, cut: dt.datetime = LATE_REPAIR_CUT) -> DataFrame:
    """The events two runs store: one before ``cut``, one over all rows but only after the first's last event."""
    first = H.change_events(obs.filter(F.col("ingested_at") < ts_literal(cut)))
    mark = first.agg(F.max("measured_at").alias("m")).scalar()
    second = H.change_events(obs).filter(F.col("measured_at") > F.coalesce(mark, ts_literal(EVENT_FLOOR)))
    return first.unionByName(second)


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the history queries return; the tests compare the jobs with it.
KEPT_OBSERVATIONS_SQL = """
SELECT id, waiting, calculation_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY id, calculation_timestamp
                               ORDER BY ingested_at DESC, waiting DESC NULLS LAST) AS rn
  FROM waiting_observations) WHERE rn = 1"""

WAITING_CHANGE_EVENTS_SQL = f"""
WITH kept AS ({KEPT_OBSERVATIONS_SQL}),
lagged AS (SELECT *, lag(waiting) OVER (PARTITION BY id ORDER BY calculation_timestamp) AS prev
           FROM kept)
SELECT md5(CAST(id AS VARCHAR) || '-' ||
           strftime(timezone('UTC', calculation_timestamp), '%Y-%m-%d %H:%M:%S.%f')) AS event_id,
       id AS restaurant_id, waiting AS waiting_count, calculation_timestamp AS measured_at
FROM lagged WHERE prev IS NULL OR (waiting IS NOT NULL AND waiting <> prev)"""

WAITING_DAILY_SNAPSHOT_SQL = f"""
WITH events AS ({WAITING_CHANGE_EVENTS_SQL})
SELECT CAST(timezone('UTC', measured_at) + INTERVAL 9 HOUR AS DATE) AS snapshot_date,
       restaurant_id, CAST(avg(waiting_count) AS DOUBLE) AS avg_waiting,
       max(waiting_count) AS max_waiting, count(*) AS waiting_event_count
FROM events GROUP BY 1, 2"""

BUSIEST_PLACES_DAILY_SQL = f"""
WITH daily AS ({WAITING_DAILY_SNAPSHOT_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date
             ORDER BY max_waiting DESC, avg_waiting DESC, restaurant_id) AS rank
           FROM daily WHERE max_waiting IS NOT NULL)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, restaurant_id, max_waiting, avg_waiting
FROM ranked WHERE rank <= 10"""

KEPT_CRAWLS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id, update_time
                               ORDER BY loaded_at DESC, rating DESC NULLS LAST, place_name,
                                   {TIEBREAK_SQL}) AS rn
  FROM crawl_snapshots) WHERE rn = 1"""

RATING_HISTORY_SQL = f"""
WITH kept AS ({KEPT_CRAWLS_SQL}),
r AS (SELECT id, update_time, CAST(round(rating, 2) AS DECIMAL(3,2)) AS rating2 FROM kept),
l AS (SELECT *, lag(rating2) OVER (PARTITION BY id ORDER BY update_time) AS prev FROM r)
SELECT md5(CAST(id AS VARCHAR) || '-' || coalesce(CAST(rating2 AS VARCHAR), '_null_') || '-' ||
           strftime(update_time, '%Y-%m-%d')) AS rating_history_id,
       id AS restaurant_id, prev AS prev_rating, rating2 AS new_rating, update_time AS changed_at,
       CAST(rating2 - prev AS DECIMAL(4,2)) AS rating_diff
FROM l"""

NAME_HISTORY_SQL = f"""
WITH kept AS ({KEPT_CRAWLS_SQL}),
l AS (SELECT *, lag(place_name) OVER (PARTITION BY id ORDER BY update_time) AS prev FROM kept)
SELECT md5(CAST(id AS VARCHAR) || '-' || coalesce(place_name, '_null_') || '-' ||
           strftime(update_time, '%Y-%m-%d')) AS name_history_id,
       id AS restaurant_id, prev AS prev_name, place_name AS new_name, update_time AS changed_at
FROM l"""

RATING_CHANGE_SUMMARY_SQL = f"""
WITH h AS ({RATING_HISTORY_SQL})
SELECT restaurant_id, count(*) AS n_snapshots,
       count(*) FILTER (WHERE rating_diff IS NOT NULL AND rating_diff <> 0) AS n_changes,
       arg_min_null(new_rating, changed_at) AS first_rating,
       arg_max_null(new_rating, changed_at) AS last_rating,
       CAST(arg_max_null(new_rating, changed_at) - arg_min_null(new_rating, changed_at)
            AS DECIMAL(4,2)) AS net_change,
       max(changed_at) FILTER (WHERE rating_diff IS NOT NULL AND rating_diff <> 0)
           AS last_changed_at
FROM h GROUP BY restaurant_id"""

PLACE_VERSION_HISTORY_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, update_time
                                 ORDER BY loaded_at DESC, rating DESC NULLS LAST, place_name, {TIEBREAK_SQL}) AS rn
    FROM crawl_snapshots) WHERE rn = 1),
compared AS (
  SELECT *, [lower(trim(regexp_replace(nfc_normalize(coalesce(t, '')), '[\\s\\p{{Z}}]+', ' ', 'g')))
             for t in [place_name, category_name, address_name, road_address_name, phone]] AS texts
  FROM kept),
numbered AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY id ORDER BY update_time) AS version FROM (
    SELECT *, texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY id ORDER BY update_time) AS changed
    FROM compared)),
versions AS (
  SELECT id, min(update_time) AS valid_from, count(*) AS crawls,
         arg_max(struct_pack(place_name, category_name, address_name, road_address_name, phone), update_time) AS t
  FROM numbered GROUP BY id, version)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, crawls,
       t.place_name, t.category_name, t.address_name, t.road_address_name, t.phone
FROM versions"""
