"""Market segmentation using k-means on standardised log price, bedrooms and bathrooms.

Listings are aggregated in one pass into weighted grid cells of width 0.01 in log price, which MLlib trains on.
Cells are partitioned and sorted deterministically, so the same listings always produce the same segments.
"""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.sources.folders import materialize

SEGMENT_FEATURES = ("price_gbp", "beds", "baths")

_FEATURE_INDICES = range(len(SEGMENT_FEATURES))
_CELLS_PER_LOG_UNIT = 100
_CELL_PARTITIONS = 4
_MODEL_SCHEMA = pa.schema(
    {
        "segment": pa.int32(),
        **dict.fromkeys(("centre", "mean", "scale"), pa.list_(pa.float64())),
    }
)


def _grid_cell() -> Column:
    return F.array(
        F.rint(F.log("price_gbp") * _CELLS_PER_LOG_UNIT) / _CELLS_PER_LOG_UNIT,
        "beds",
        "baths",
    )


def _compute_scaling(cells_df: DataFrame) -> tuple[list[float], list[float]]:
    """Return each feature's mean and inverse standard deviation. Constant features get a scale of 0."""

    def compute_moments(power: int) -> Column:
        sums = [
            F.sum(F.col("cell")[i] ** power * F.col("listings"))
            for i in _FEATURE_INDICES
        ]
        return F.array(*[F.round(total / F.sum("listings"), 10) for total in sums])

    means, mean_squares = cells_df.agg(compute_moments(1), compute_moments(2)).first()
    variances = [
        mean_square - mean**2 for mean, mean_square in zip(means, mean_squares)
    ]
    return means, [variance**-0.5 if variance > 1e-8 else 0.0 for variance in variances]


def _standardise(cell: Column, mean: list[float], scale: list[float]) -> Column:
    return F.array(*[(cell[i] - mean[i]) * scale[i] for i in _FEATURE_INDICES])


def _find_nearest_centroid(features: Column, centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to a feature vector."""
    distances = F.array(
        *[
            sum((features[i] - centroid[i]) ** 2 for i in _FEATURE_INDICES)
            for centroid in centroids
        ]
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_segments(listings_df: DataFrame, n_segments: int) -> DataFrame:
    """Fit segments, numbered by ascending price. Each row has its ``centre`` and the feature ``mean`` and ``scale``."""
    counts_df = listings_df.groupBy(_grid_cell().alias("cell")).agg(
        F.count("*").alias("listings"), F.sum(F.log("price_gbp")).alias("log_prices")
    )
    cells_df = materialize(
        counts_df.repartition(_CELL_PARTITIONS, "cell").sortWithinPartitions("cell")
    )
    rows = []
    if n_cells := cells_df.count():
        mean, scale = _compute_scaling(cells_df)
        features = _standardise(F.col("cell"), mean, scale)
        if n_cells <= n_segments:
            centroids = [
                centroid for (centroid,) in cells_df.select(features).collect()
            ]
        else:
            k_means = KMeans(
                k=n_segments, weightCol="listings", seed=0, maxIter=100, tol=1e-3
            )
            model = k_means.fit(
                cells_df.withColumn("features", array_to_vector(features))
            )
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        mean_log_prices = (
            cells_df.groupBy(_find_nearest_centroid(features, centroids))
            .agg(F.sum("log_prices") / F.sum("listings"))
            .collect()
        )
        sorted_centroids = [
            centroids[cluster_id - 1]
            for cluster_id, _ in sorted(
                mean_log_prices, key=lambda row: (row[1], row[0])
            )
        ]
        rows = [
            dict(segment=rank, centre=centroid, mean=mean, scale=scale)
            for rank, centroid in enumerate(sorted_centroids, 1)
        ]
    return listings_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _MODEL_SCHEMA)
    )


def with_segment(listings_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid, or null if the model was fitted on empty input."""
    segments = model_df.orderBy("segment").collect()
    if not segments:
        return listings_df.withColumn("segment", F.lit(None).cast("int"))
    features = _standardise(_grid_cell(), segments[0].mean, segments[0].scale)
    return listings_df.withColumn(
        "segment",
        _find_nearest_centroid(features, [segment.centre for segment in segments]),
    )
