"""Ingest jobs: search replies, place pages and charts into the dated place snapshot."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.operators import charts as C
from queuecast.operators import ingest as I
from queuecast.operators import pages as P
from queuecast.operators import search as S
from queuecast.plans.common import CRAWL_DATE, load
from queuecast.schemas import PLACE_ROW
from queuecast.session import fresh_folder
from queuecast.sources import csv_snapshot
from queuecast.sources.store import TableStore


def keyword_request_grid(spark: SparkSession, root: str, pages: int = 1) -> DataFrame:
    """The search request table: district x category x page with the query text."""
    return S.request_grid(load(spark, root, "search_keywords"), pages)


def search_response_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per document of every stored search reply."""
    return S.flatten(load(spark, root, "search_responses"))


def search_page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """The stored replies a paging client would have read."""
    responses = load(spark, root, "search_responses")
    return S.page_cutoff(responses).select(*responses.columns)


def restaurant_listing_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run: restaurant documents of kept pages, one per place in arrival order."""
    return S.restaurant_listings(load(spark, root, "search_responses"))


def district_document_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run and district: documents on kept pages, zero included."""
    return S.district_document_counts(load(spark, root, "search_responses"),
                                      load(spark, root, "search_keywords"))


def district_distinct_places_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct places per search district over all runs."""
    return S.district_distinct_places(load(spark, root, "search_responses"))


def search_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run: the district-category queries that found no restaurant on any kept page."""
    return S.coverage_gaps(load(spark, root, "search_responses"))


def search_response_validate(spark: SparkSession, root: str) -> DataFrame:
    """Per stored reply: quarantine reason, document count and documents without an id."""
    return S.validate_responses(load(spark, root, "search_responses"))


def page_rating_extract(spark: SparkSession, root: str) -> DataFrame:
    """Star rating of each fetched page."""
    return P.page_rating(load(spark, root, "place_pages"))


def page_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Review and blog-post counts of each fetched page."""
    return P.page_counts(load(spark, root, "place_pages"))


def page_first_image(spark: SparkSession, root: str) -> DataFrame:
    """First absolute photo address of each fetched page."""
    return P.page_image(load(spark, root, "place_pages"))


def chart_color_mask(spark: SparkSession, root: str) -> DataFrame:
    """Chart pixels whose colour is the visitor-bar blue."""
    return C.color_mask(load(spark, root, "chart_images"))


def chart_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per chart and hour: the visitor percentage read from the bar height."""
    tops = C.profile_values(C.bar_tops(load(spark, root, "chart_images")))
    return C.explode_hours(tops, "profile")


def hourly_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Per chart and hour: the visitor percentage with missing hours filled linearly."""
    tops = C.profile_values(C.bar_tops(load(spark, root, "chart_images")))
    filled = tops.select("fetch_id", "id", F.arrays_zip(
        C.gap_filled(F.col("profile")).alias("value"),
        F.transform("profile", lambda v: v.isNull()).alias("filled")).alias("_z"))
    return filled.select("fetch_id", "id", F.posexplode("_z").alias("hour", "_h")).select(
        "fetch_id", "id", F.col("hour").cast("int").alias("hour"),
        F.col("_h.value").alias("value"), F.col("_h.filled").alias("filled"))


def chart_image_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every chart image failing a shape or page check, with the reason."""
    return C.validate_charts(load(spark, root, "chart_images"), load(spark, root, "place_pages"))


def place_detail_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run and place: rating, counts, photo and 24-hour profile of its latest fetch."""
    return I.place_details(load(spark, root, "place_pages"), load(spark, root, "chart_images"))


def place_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The dated place snapshot of every crawl run."""
    return I.ingest_places(load(spark, root, "search_responses"),
                           load(spark, root, "place_pages"), load(spark, root, "chart_images"))


def listing_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run: places fetched, restaurants, distinct restaurants and joined with details."""
    responses = load(spark, root, "search_responses")
    return I.funnel_counts(responses, I.places_per_run(place_ingest(spark, root)))


def run_place_ingest(spark: SparkSession, root: str, snapshot_root: str, store: TableStore,
                     more_replies: Sequence[str] = ()) -> DataFrame:
    """Write each run's dated CSV snapshot, the rejected replies and the funnel counts.

    Files land in ``snapshot_root/crawl_date=YYYY-MM-DD/run_id=N/`` with the
    columns that ``load_place_snapshot`` reads; rerunning a run replaces its
    folder only, and a run without rows writes nothing. Replies with a
    quarantine reason go to ``search_responses_quarantine`` and count as empty
    pages; funnel counts go to ``listing_funnel_counts``. ``more_replies`` names
    further folders with search replies, where requests were shared out among crawlers.
    """
    replies = S.concat_batches(*[load(spark, folder, "search_responses") for folder in (root, *more_replies)])
    rejected = S.with_reason(replies).filter(F.col("reason").isNotNull())
    store.publish(rejected.drop("_body"), "search_responses_quarantine", skip_empty=False)
    responses = S.without_rejected(replies)
    snapshot = I.ingest_places(responses, load(spark, root, "place_pages"),
                               load(spark, root, "chart_images"))
    columns = StructType.fromDDL(PLACE_ROW).names
    # Rows are counted as they are written, so pages and charts are read once. The other
    # figures lie before shuffles, where rows of a lost executor would be counted again.
    runs = [row.run_id for row in replies.select("run_id").distinct().collect()]  # one per weekly crawl
    written = Observation("places per run")
    counted = snapshot.observe(written, F.count(F.lit(1)).alias("all"),
                               *[F.count_if(F.col("run_id") == run).alias(str(run)) for run in runs])
    csv_snapshot.write_snapshot(counted.select(*columns, F.col("update_time").alias("crawl_date"), "run_id"),
                                snapshot_root, ["crawl_date", "run_id"])
    joined = spark.createDataFrame([(run, written.get[str(run)]) for run in runs], "run_id long, after_join long")
    store.publish(I.funnel_counts(responses, joined), "listing_funnel_counts", skip_empty=False)
    return snapshot


def place_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The stored place history, with gaps filled by places rebuilt from archived replies and pages."""
    return I.backfilled(I.stored_history(load(spark, root, "crawl_snapshots")), place_ingest(spark, root))


def store_history_backfill(spark: SparkSession, root: str, store: TableStore, table: str = "place_history") -> bool:
    """Add the rebuilt places that the stored history lacks to it; False if it lacks none.

    A missing table is first filled from the crawl rows. Stored rows are never
    changed, and only days that gain rows are written.
    """
    keys = ["id", "update_time"]
    if not store.exists(table):
        store.merge_days(I.stored_history(load(spark, root, "crawl_snapshots")), table, keys, "update_time")
    history = store.read(table).select(*I.HISTORY_COLUMNS)
    filled = I.backfilled(history, place_ingest(spark, root))
    return store.merge_days(filled.join(history.select(*keys), keys, "left_anti"), table, keys, "update_time")


class SnapshotLoadFailed(RuntimeError):
    """The dated snapshot could not be loaded; the published table is unchanged."""


def load_place_snapshot(spark: SparkSession, snapshot_path: str, store: TableStore,
                        table: str = "raw_places") -> bool:
    """Load one dated CSV snapshot into the raw place table by staged swap.

    Columns are read by position with declared types; a malformed line fails
    the whole load and the previous table stays. An empty file keeps it too.
    A file is read in one task; its rows are spread, so that later steps share the work.
    """
    try:
        loaded = csv_snapshot.read_snapshot(spark, snapshot_path, PLACE_ROW)
        return store.publish(loaded.repartition("id"), table)
    except Exception as err:
        raise SnapshotLoadFailed(f"loading {snapshot_path} failed: {err}") from err


def place_snapshot_load(spark: SparkSession, root: str,
                        crawl_date: str | dt.date = CRAWL_DATE) -> DataFrame:
    """Write one crawl day's rows as a dated CSV, load it back, and return the raw table."""
    crawl_date = dt.date.fromisoformat(crawl_date) if isinstance(crawl_date, str) else crawl_date
    snapshots = load(spark, root, "crawl_snapshots")
    day = snapshots.filter(F.col("update_time") == F.lit(crawl_date)).drop("loaded_at")
    folder = fresh_folder(spark, "place-snapshot")
    path = f"{folder}/{crawl_date.strftime('%Y%m%d')}"
    csv_snapshot.write_snapshot(day, path)
    database = f"raw_{uuid.uuid4().hex[:12]}"
    store = TableStore(spark, database, f"{folder}/warehouse")
    if not load_place_snapshot(spark, path, store):
        return spark.createDataFrame([], PLACE_ROW)
    return store.read("raw_places")


# Reference SQL (DuckDB dialect) for the default single page per query.
KEYWORD_REQUEST_GRID_SQL = """
SELECT d.term AS district, d.idx AS district_idx, c.term AS category, c.idx AS category_idx,
       1 AS page, d.term || ' ' || c.term AS query, 6 AS size
FROM search_keywords d JOIN search_keywords c ON d.kind = 'district' AND c.kind = 'category'"""
