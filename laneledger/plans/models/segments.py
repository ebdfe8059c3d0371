"""Segment shippers by shipping behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    stddev_pop,
)

from laneledger.functions.charges import is_return
from laneledger.functions.numbers import safe_divide
from laneledger.sources.tables import read_shipments
from laneledger.workspace import materialize

# Standard deviations below this threshold are treated as floating-point noise.
_EPSILON = 1e-12


def shipper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shippers by volume, weight, returns and cash on delivery."""
    return segment_shippers(read_shipments(spark, data_dir))


def build_shipper_profiles(parcels: DataFrame) -> DataFrame:
    """Return one row per shipper with the four clustering features."""
    row_count = count("*")
    return (
        parcels.filter(col("shipper_id").isNotNull())
        .groupBy("shipper_id")
        .agg(
            row_count.alias("parcel_rows"),
            coalesce(safe_divide(F.sum("weight"), count("weight")), lit(0.0)).alias(
                "mean_weight"
            ),
            (count_if(is_return()) / row_count).alias("return_share"),
            (count_if(col("cod_value") > 0) / row_count).alias("cod_share"),
        )
    )


def segment_shippers(
    parcels: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each shipper profile a ``segment`` using k-means on standardised features.

    Volume is log-transformed so that a few very large shippers do not dominate the clusters.
    """
    profiles = materialize(build_shipper_profiles(parcels))
    features = [
        ln("parcel_rows"),
        *map(col, ("mean_weight", "return_share", "cod_share")),
    ]
    means, stddevs = profiles.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not any(stddev and stddev > _EPSILON for stddev in stddevs):
        return profiles.withColumn("segment", lit(0))
    scaled_features = (
        (feature - mean) / stddev if stddev > _EPSILON else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    )
    featurized = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.02, seed=seed
    )
    return kmeans.fit(featurized).transform(featurized).drop("features")
