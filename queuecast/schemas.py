"""Declared schemas of the input tables; tables are read with them, never inferred."""

from __future__ import annotations

SEARCH_KEYWORDS = "term_id int, kind string, idx int, term string"

SEARCH_RESPONSES = (
    "response_id bigint, run_id bigint, requested_at timestamp, district string, "
    "district_idx int, category string, category_idx int, page int, query string, body string")

PLACE_PAGES = (
    "fetch_id bigint, run_id bigint, id bigint, url string, status string, html string, "
    "fetched_at timestamp")

CHART_IMAGES = "fetch_id bigint, id bigint, height int, width int, n_channels int, data binary"

# Columns of a crawl row, in file order, without the arrival stamp.
PLACE_ROW = (
    "id bigint, place_name string, category_name string, category_group_code string, "
    "address_name string, road_address_name string, phone string, x double, y double, "
    "rating double, review_count int, blog_count int, hourly_visit string, img_url string, "
    "update_time date")

CRAWL_SNAPSHOTS = PLACE_ROW + ", loaded_at timestamp"

WAITING_OBSERVATIONS = (
    "id bigint, waiting int, calculation_timestamp timestamp, ingested_at timestamp")

DAG_RUN = (
    "id bigint, dag_id string, run_id string, run_type string, state string, "
    "logical_date timestamp, start_date timestamp, end_date timestamp, queued_at timestamp")

TASK_INSTANCE = (
    "id string, dag_id string, task_id string, run_id string, map_index int, try_number int, "
    "state string, start_date timestamp, end_date timestamp, duration double, "
    "hostname string, operator string")

SCORE_HISTORY = (
    "id bigint, cluster int, rec_quality double, rec_balanced double, rec_convenience double, "
    "calculation_timestamp timestamp")

MODEL_FEATURES = "position int, name string, offset double, scale double"

MODEL_CENTROIDS = "cluster int, center array<double>"

TABLES = {
    "search_keywords": SEARCH_KEYWORDS,
    "search_responses": SEARCH_RESPONSES,
    "place_pages": PLACE_PAGES,
    "chart_images": CHART_IMAGES,
    "crawl_snapshots": CRAWL_SNAPSHOTS,
    "waiting_observations": WAITING_OBSERVATIONS,
    "dag_run": DAG_RUN,
    "task_instance": TASK_INSTANCE,
    "score_history": SCORE_HISTORY,
    "model_features": MODEL_FEATURES,
    "model_centroids": MODEL_CENTROIDS,
}

# Fields of one place document in a search reply; every value is text.
SEARCH_DOCUMENT_FIELDS = [
    "id", "place_name", "category_name", "category_group_code", "category_group_name",
    "address_name", "road_address_name", "phone", "x", "y", "distance", "place_url",
]

SEARCH_BODY = (
    "documents array<struct<" + ", ".join(f"{f}: string" for f in SEARCH_DOCUMENT_FIELDS)
    + ">>, meta struct<is_end: boolean, pageable_count: bigint, total_count: bigint>, "
    "_corrupt string")

# Output tables of the feature, scoring and search jobs.
HOUR_COLUMNS = [f"time{h}" for h in range(24)]

SERVING_COLUMNS = [
    "id", "name", "region", "city", "category", "x", "y", "waiting", "rating", "phone",
    "image_url", "address", "rec_quality", "rec_balanced", "rec_convenience", "cluster",
]
