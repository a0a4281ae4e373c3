"""Model input vectors, scaling and nearest-centre assignment of places.

The fitted model is two tables: ``model_features`` (position, name, offset,
scale) and ``model_centroids`` (cluster, center). What all places share is
attached to every row as an uncorrelated scalar subquery; what depends on a
place's category is joined by its name. ``model_checks`` validates the model
before use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven numeric model inputs, in the order a fit lays them out.
NUMERIC_FEATURES = ["base_population", "quality_score", "breakfast", "lunch", "dinner",
                    "late_night", "over_night"]
CATEGORY_PREFIX = "category_"


def feature_layout(model_features: DataFrame) -> Column:
    """array<struct<position, name, offset, scale>> sorted by position (scalar subquery)."""
    return model_features.agg(F.sort_array(F.collect_list(
        F.struct("position", "name", "offset", "scale"))).alias("layout")).scalar()


def centre_list(model_centroids: DataFrame) -> Column:
    """array<struct<cluster, center>> sorted by cluster (scalar subquery)."""
    return model_centroids.agg(F.sort_array(F.collect_list(
        F.struct("cluster", "center"))).alias("centres")).scalar()


# Place-row column holding each numeric model input.
FEATURE_SOURCES = {"base_population": "base_population_raw",
                   "quality_score": "quality_score_raw", "breakfast": "breakfast",
                   "lunch": "lunch", "dinner": "dinner", "late_night": "late_night",
                   "over_night": "over_night"}


def model_vector(layout: str = "_layout") -> Column:
    """The unscaled input vector in the model's feature order.

    ``layout`` names an array<struct<name, ...>> column. Numeric inputs come
    from the place fields; ``category_<C>`` is 1 when ``level2`` is exactly C.
    """
    cases = " ".join(f"WHEN '{n}' THEN CAST({c} AS DOUBLE)" for n, c in FEATURE_SOURCES.items())
    return F.expr(f"transform(`{layout}`, f -> CASE f.name {cases} "
                  f"ELSE IF(f.name = concat('{CATEGORY_PREFIX}', level2), 1.0D, 0.0D) END)")


def _model_columns(model_features: DataFrame, model_centroids: DataFrame) -> DataFrame:
    """Model features with ``scale`` never 0 and ``at``, their value in each centre.

    A centre whose length is not the number of features stops the job.
    """
    f = model_features.withColumns({"_centres": centre_list(model_centroids),
                                    "_size": model_features.agg(F.count(F.lit(1))).scalar()})
    return f.select(
        "name", "offset", F.expr("IF(scale = 0, 1.0D, scale)").alias("scale"),
        F.expr("transform(_centres, c -> IF(size(c.center) = _size, get(c.center, position), "
               "CAST(raise_error('a cluster centre does not match the model features') AS DOUBLE)))").alias("at"))


def squared_distances(places: DataFrame, model_features: DataFrame, model_centroids: DataFrame) -> DataFrame:
    """Add ``_dist``, the squared distance of each place's scaled vector to every centre.

    A place has one category at most. So the share of all category features is that of a
    place without any, summed once for the model, and a correction for the place's own
    category, joined by name. The work per place doesn't grow with the categories.
    """
    columns = _model_columns(model_features, model_centroids)
    is_number = F.col("name").isin(NUMERIC_FEATURES)

    def share(value: str) -> str:
        return f"transform(at, a -> pow(({value} - offset) / scale - a, 2))"

    categories = columns.where(~is_number).select("name", F.expr(share("0.0D")).alias("without"),
                                                  F.expr(share("1.0D")).alias("with"))
    own = categories.select(F.col("name").alias("_name"), F.expr(
        "zip_with(`with`, without, (a, b) -> a - b)").alias("_own"))
    nothing = categories.agg(F.expr(
        "aggregate(collect_list(without), CAST(NULL AS ARRAY<DOUBLE>), "
        "(total, w) -> IF(total IS NULL, w, zip_with(total, w, (a, b) -> a + b)))")).scalar()
    numbers = columns.where(is_number).agg(F.collect_list(F.struct("name", "offset", "scale", "at"))).scalar()

    values = " ".join(f"WHEN '{n}' THEN CAST({c} AS DOUBLE)" for n, c in FEATURE_SOURCES.items())
    df = places.withColumns({"_nothing": nothing, "_numbers": numbers,
                             "_name": F.concat(F.lit(CATEGORY_PREFIX), F.col("level2"))})
    df = df.join(own, "_name", "left").withColumn("_scaled", F.expr(
        f"transform(_numbers, f -> (CASE f.name {values} END - f.offset) / f.scale)"))
    return df.withColumn("_dist", F.expr(
        "transform(_centres, (c, i) -> coalesce(get(_nothing, i), 0.0D) + coalesce(get(_own, i), 0.0D) + "
        "aggregate(zip_with(_numbers, _scaled, (f, x) -> pow(x - get(f.at, i), 2)), 0.0D, (total, v) -> total + v))")) \
        .drop("_nothing", "_numbers", "_name", "_own", "_scaled")


def nearest_centre(distances: str, centres: str) -> tuple[Column, Column]:
    """(cluster, squared distance) of the nearest centre; ties go to the lowest cluster."""
    best = f"array_min(`{distances}`)"
    cluster = F.expr(f"get(`{centres}`, CAST(array_position(`{distances}`, {best}) - 1 AS INT))"
                     f".cluster")
    return cluster, F.expr(best)


def assign_clusters(places: DataFrame, model_features: DataFrame,
                    model_centroids: DataFrame) -> DataFrame:
    """Add ``cluster`` and ``distance`` to places with place fields."""
    df = squared_distances(places.withColumn("_centres", centre_list(model_centroids.select(
        "cluster", F.array().cast("array<double>").alias("center")))), model_features, model_centroids)
    cluster, dist = nearest_centre("_dist", "_centres")
    return df.withColumns({"cluster": cluster, "distance": dist}).drop("_dist", "_centres")


KNOWN_NAMES = NUMERIC_FEATURES


def model_checks(model_features: DataFrame, model_centroids: DataFrame) -> DataFrame:
    """One row per model-table check: (check, passed, detail)."""
    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    f = model_features.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("position").alias("n_pos"),
        F.min("position").alias("min_pos"),
        F.max("position").alias("max_pos"),
        F.count_distinct("position").alias("distinct_pos"),
        F.count_distinct("name").alias("distinct_names"),
        F.count("name").alias("n_names"),
        F.sum(F.when(~(F.col("name").isin(*KNOWN_NAMES)
                       | F.col("name").startswith(CATEGORY_PREFIX)), 1).otherwise(0))
        .alias("unknown_names"),
        F.sum(F.when(finite(F.col("offset")) & finite(F.col("scale")), 0).otherwise(1))
        .alias("bad_values"),
    )
    c = model_centroids.agg(F.struct(
        F.count(F.lit(1)).alias("k"),
        F.count("cluster").alias("n_cluster"),
        F.min("cluster").alias("min_cluster"),
        F.max("cluster").alias("max_cluster"),
        F.count_distinct("cluster").alias("distinct_cluster"),
        F.collect_set(F.coalesce(F.size("center"), F.lit(-1))).alias("lengths"),
        F.sum(F.when(F.col("center").isNotNull()
                     & F.forall("center", finite), 0).otherwise(1)).alias("bad_centres"),
    ).alias("c")).scalar()
    f = f.withColumn("c", c)
    c = F.col("c")

    n = F.col("n")
    checks = [
        ("positions_contiguous",
         (F.col("n_pos") == n) & (F.col("distinct_pos") == n)
         & ((n == 0) | ((F.col("min_pos") == 0) & (F.col("max_pos") == n - 1))),
         F.format_string("%d rows, positions %s..%s, %d distinct", n,
                         F.col("min_pos").cast("string"), F.col("max_pos").cast("string"),
                         F.col("distinct_pos"))),
        ("names_unique", (F.col("distinct_names") == F.col("n_names")) & (F.col("n_names") == n),
         F.format_string("%d names, %d distinct", F.col("n_names"), F.col("distinct_names"))),
        ("names_known", F.col("unknown_names") == 0,
         F.format_string("%d unknown feature names", F.col("unknown_names"))),
        ("centers_present", c["k"] > 0, F.lit("model_centroids has no rows")),
        ("center_lengths",
         F.forall(c["lengths"], lambda x: x == n),
         F.format_string("center lengths %s, expected %d",
                         F.array_join(F.sort_array(c["lengths"]).cast("array<string>"), ","), n)),
        ("values_finite", (F.col("bad_values") == 0) & (F.coalesce(c["bad_centres"], F.lit(0)) == 0),
         F.format_string("%d feature rows and %d centres with missing or non-finite values",
                         F.col("bad_values"), F.coalesce(c["bad_centres"], F.lit(0)))),
        ("clusters_contiguous",
         (c["n_cluster"] == c["k"]) & (c["distinct_cluster"] == c["k"])
         & ((c["k"] == 0) | ((c["min_cluster"] == 0) & (c["max_cluster"] == c["k"] - 1))),
         F.format_string("%d centres, clusters %s..%s", c["k"],
                         c["min_cluster"].cast("string"), c["max_cluster"].cast("string"))),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("check"),
                              F.coalesce(ok, F.lit(False)).alias("passed"),
                              F.when(F.coalesce(ok, F.lit(False)), F.lit(None).cast("string"))
                              .otherwise(detail).alias("detail"))
                     for name, ok, detail in checks])
    return f.select(F.inline(rows))


class ModelCheckFailed(RuntimeError):
    """Raised when a fitted model table fails a check; the job reading it stops."""


def require_valid_model(model_features: DataFrame, model_centroids: DataFrame) -> None:
    """Run the model checks (seven summary rows) and stop when any fails."""
    failed = [r for r in model_checks(model_features, model_centroids).collect()
              if not r["passed"]]
    if failed:
        raise ModelCheckFailed("; ".join(f"{r['check']}: {r['detail']}" for r in failed))
