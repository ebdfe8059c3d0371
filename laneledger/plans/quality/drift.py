"""Measure distribution drift between new billing files and previously loaded months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    when,
)

from laneledger.functions.numbers import safe_divide, sum_or_zero
from laneledger.functions.weights import weight_band
from laneledger.operators.joins import broadcast_if_small, null_safe_join
from laneledger.operators.reshaping import explode_variants
from laneledger.sources.extract import accepted_records, align_records
from laneledger.sources.tables import read_billing_files, read_shipments
from laneledger.terms import STANDARD_POLICY, BillingPolicy
from laneledger.workspace import materialize


def new_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each billing file with loaded shipments to detect swapped columns or unit changes."""
    records = accepted_records(align_records(read_billing_files(spark, data_dir)))
    return compute_drift(records, read_shipments(spark, data_dir))


def compute_drift(
    records: DataFrame, baseline: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return drift metrics per feature and file, plus rollup rows with a null ``file_name``.

    ``distance`` is the total variation distance from the baseline distribution, or null if the
    baseline is empty. It is computed as 1 minus the overlap of the two distributions, so each
    file only needs to be joined to the baseline values that it contains.
    """
    group_keys = ["file_name", "feature"]
    per_file = _count_feature_values(records, ["file_name"], policy)
    counts = materialize(
        per_file.withColumn("file_name", explode(array("file_name", lit(None))))
        .groupBy(*group_keys, "value")
        .agg(F.sum("count").alias("rows"))
    )
    group_totals = counts.groupBy(*group_keys).agg(F.sum("rows").alias("row_count"))
    baseline_histogram = _count_feature_values(baseline, [], policy).withColumnRenamed(
        "count", "known_rows"
    )
    with_totals = null_safe_join(
        counts, broadcast_if_small(group_totals, [counts]), group_keys
    )
    baseline_total = baseline.select(count("*")).scalar()
    value_count = col("rows")
    baseline_count = coalesce("known_rows", lit(0))
    overlap = least(
        safe_divide(value_count, col("row_count")),
        safe_divide(baseline_count, baseline_total),
    )
    return (
        null_safe_join(with_totals, baseline_histogram, ["feature", "value"], "left")
        .withColumn("in_common", when(baseline_total > 0, overlap))
        .groupBy(*group_keys, "row_count")
        .agg(
            sum_or_zero(when(isnull("value"), value_count)).alias("null_rows"),
            sum_or_zero(when(baseline_count == 0, value_count)).alias("unseen_rows"),
            F.abs(1 - F.sum("in_common")).alias("distance"),
        )
    )


def _count_feature_values(
    df: DataFrame, group_keys: Sequence[str], policy: BillingPolicy
) -> DataFrame:
    features = {name: col(name) for name in ("status", "origin", "dest")}
    features["weight_band"] = weight_band(col("weight"), policy).cast("string")
    feature_values = (
        {"feature": lit(name), "value": value} for name, value in features.items()
    )
    return (
        df.select(*group_keys, explode_variants(feature_values))
        .groupBy(*group_keys, "feature", "value")
        .count()
    )
