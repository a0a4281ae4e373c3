"""Fitting the place clustering: a standard scaler and k-means centres.

The feature layout is the seven numeric features followed by one
``category_<level2>`` column per distinct level-2 category in the data,
sorted by code point. Offsets are means and scales population standard
deviations. Places stay sparse: seven numbers and the position of their
category, so the work does not grow with places times categories. Only the
model itself (one row per feature, one number per feature and centre) and
counts of that size pass through the driver.

K-means runs in ``pyspark.ml`` for several seeds, and the lowest within-cluster
sum of squares wins. It ignores shifts, so category columns are divided by
their scale but not centred, which keeps them sparse. The winner is polished
with Lloyd steps until every centre is the mean of the places nearest to it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.clustering import CATEGORY_PREFIX, FEATURE_SOURCES, NUMERIC_FEATURES

N_NUMERIC = len(NUMERIC_FEATURES)
SETTLED = 1e-9  # largest move of a settled centre, in scaled units


@dataclass
class FittedModel:
    features: DataFrame   # position, name, offset, scale
    centroids: DataFrame  # cluster, center
    sizes: DataFrame      # cluster, center, size
    wcss: float


@dataclass
class Scaler:
    """Offset and scale of every feature; a zero scale divides by 1."""

    categories: list[str]
    offset: np.ndarray
    scale: np.ndarray

    @property
    def divisor(self) -> np.ndarray:
        return np.where(self.scale == 0, 1.0, self.scale)

    def table(self, spark) -> DataFrame:
        names = [*NUMERIC_FEATURES, *(CATEGORY_PREFIX + c for c in self.categories)]
        return spark.createDataFrame(
            list(zip(range(len(names)), names, self.offset.tolist(), self.scale.tolist(), strict=True)),
            "position int, name string, offset double, scale double")


def fit_scaler(places: DataFrame) -> Scaler:
    """Means and population standard deviations, from the places' numbers and category counts."""
    numbers = [F.col(FEATURE_SOURCES[name]).cast("double") for name in NUMERIC_FEATURES]
    stats = places.agg(F.count(F.lit(1)), *map(F.avg, numbers), *map(F.stddev_pop, numbers)).first()
    counts = sorted((r["level2"], r["count"]) for r in
                    places.where("level2 is not null").groupBy("level2").count().collect())
    share = np.array([count for _, count in counts], dtype=float) / max(stats[0], 1)
    return Scaler([name for name, _ in counts],
                  np.concatenate([stats[1:1 + N_NUMERIC], share]),
                  np.concatenate([stats[1 + N_NUMERIC:], np.sqrt(share * (1 - share))]))


def sparse_places(places: DataFrame, scaler: Scaler) -> DataFrame:
    """Per place: scaled ``numbers``, ``category`` position (-1 for none) and the k-means vector ``v``."""
    spark = places.sparkSession
    numbers = F.array(*[
        (F.col(FEATURE_SOURCES[name]).cast("double") - float(offset)) / float(divisor)
        for name, offset, divisor in zip(NUMERIC_FEATURES, scaler.offset, scaler.divisor)])
    positions = spark.createDataFrame(list(zip(scaler.categories, range(len(scaler.categories)))),
                                      "level2 string, category int")
    rows = places.join(positions, "level2", "left").select(
        numbers.alias("numbers"), F.coalesce("category", F.lit(-1)).alias("category"))
    rows = rows.withColumn("dense", array_to_vector("numbers"))
    if not scaler.categories:
        return rows.withColumnRenamed("dense", "v")
    # Places without a category take the encoder's extra position, which it leaves out.
    n = len(scaler.categories)
    rows = rows.withColumn("index", F.when(F.col("category") < 0, n).otherwise(F.col("category")).cast("double"))
    encoder = OneHotEncoder(inputCol="index", outputCol="one_hot", handleInvalid="keep").fit(
        spark.createDataFrame([(float(n - 1),)], "index double"))
    scaled = ElementwiseProduct(inputCol="one_hot", outputCol="scaled",
                                scalingVec=Vectors.dense(1 / scaler.divisor[N_NUMERIC:]))
    joined = VectorAssembler(inputCols=["dense", "scaled"], outputCol="v")
    return joined.transform(scaled.transform(encoder.transform(rows))).select("numbers", "category", "v")


def _cluster_counts(rows: DataFrame, centres: np.ndarray, scaler: Scaler) -> list:
    """Rows nearest to each centre, by category: count, sums of the numbers, sum of squared distances.

    Of a place's category columns only one is not zero, so its squared distance
    to a centre is that of the numbers, plus the centre's squared category
    part, plus a correction for the place's own category.
    """
    unit, parts = 1 / scaler.divisor[N_NUMERIC:], centres[:, N_NUMERIC:]
    own = rows.sparkSession.createDataFrame(
        list(zip(range(len(unit)), (unit * (unit - 2 * parts)).T.tolist())), "category int, own array<double>")
    distances = []
    for i, centre in enumerate(centres):
        numbers = F.array(*[F.lit(float(x)) for x in centre[:N_NUMERIC]])
        apart = F.aggregate(F.zip_with("numbers", numbers, lambda a, b: (a - b) * (a - b)),
                            F.lit(0.0), lambda total, x: total + x)
        distances.append(apart + float(parts[i] @ parts[i]) + F.coalesce(F.get("own", F.lit(i)), F.lit(0.0)))
    near = rows.join(own, "category", "left").withColumn("distances", F.array(*distances))
    near = near.withColumn("distance", F.array_min("distances"))
    return near.groupBy((F.array_position("distances", F.col("distance")) - 1).alias("cluster"), "category").agg(
        F.count(F.lit(1)), F.sum("distance"), *[F.sum(F.get("numbers", F.lit(i))) for i in range(N_NUMERIC)]).collect()


def _means(counts: list, centres: np.ndarray, scaler: Scaler) -> tuple[np.ndarray, np.ndarray, float]:
    """(means, sizes, sum of squares) of the clusters; an empty cluster keeps its centre."""
    sums, sizes, squares = np.zeros_like(centres), np.zeros(len(centres), dtype=np.int64), 0.0
    for cluster, category, count, distance, *numbers in counts:
        sizes[cluster] += count
        squares += distance
        sums[cluster, :N_NUMERIC] += numbers
        if category >= 0:
            sums[cluster, N_NUMERIC + category] = count / scaler.divisor[N_NUMERIC + category]
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres), sizes, squares


def fit_clusters(places: DataFrame, k: int = 5, seeds: tuple[int, ...] = (1, 2, 3),
                 max_iter: int = 100, polish_steps: int = 200) -> FittedModel:
    """Fit scaler and k-means centres over ``places`` (rows with place fields).

    The sparse places are persisted for the iterative fit (k-means makes
    several passes) and released before returning.
    """
    spark = places.sparkSession
    scaler = fit_scaler(places)
    rows = sparse_places(places, scaler).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(seed: int) -> tuple[float, np.ndarray]:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="v").fit(rows)
        return model.summary.trainingCost, np.array(model.clusterCenters())

    # The seeds are independent small jobs; submitting them together overlaps
    # their scheduling overhead. Ties in cost go to the earliest seed.
    with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
        centres = min(pool.map(fit, seeds), key=lambda f: f[0])[1]
    for _ in range(polish_steps):
        means, sizes, squares = _means(_cluster_counts(rows, centres, scaler), centres, scaler)
        settled = np.abs(means - centres).max() < SETTLED
        centres = means
        if settled:
            break
    else:
        raise RuntimeError(f"cluster centres still move after {polish_steps} steps")
    rows.unpersist()
    centres[:, N_NUMERIC:] -= (scaler.offset / scaler.divisor)[N_NUMERIC:]
    fitted = [(i, centre.tolist(), int(size)) for i, (centre, size) in enumerate(zip(centres, sizes))]
    sizes_table = spark.createDataFrame(fitted, "cluster int, center array<double>, size bigint")
    return FittedModel(scaler.table(spark), sizes_table.drop("size"), sizes_table, float(squares))
