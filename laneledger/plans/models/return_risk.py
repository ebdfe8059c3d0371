"""Predict a parcel's return probability from features available at creation time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, ln, when

from laneledger.functions.charges import is_return
from laneledger.operators.joins import broadcast_if_small, null_safe_join, skew_join
from laneledger.operators.months import get_latest_month
from laneledger.operators.reshaping import stack
from laneledger.sinks.tables import write_table
from laneledger.sources.tables import read_shipments
from laneledger.terms import COMPLETED, RETURNED
from laneledger.workspace import materialize, resolve_output_path

_CATEGORICAL_FEATURES = ["service_level", "delivery_type", "to_zone", "parcel_size_id"]
_FEATURES = ["has_cod", "cod_size", *_CATEGORICAL_FEATURES]

# Prior variance of each effect on the log odds.
_EFFECT_VARIANCE = 0.1

# Cash on delivery has a much larger effect than that, so scale it up to weaken its L2 penalty.
_COD_SCALE = 3.0
_TYPICAL_COD_VALUE = 100_000

_MIN_PROBABILITY = 1e-6


def return_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier months, save the model, and score the latest month's finished parcels."""
    parcels = read_shipments(spark, data_dir)
    month = col("billing_month")
    latest_month = get_latest_month(parcels)
    model = ReturnRiskModel.fit(parcels.filter(month < latest_month))
    saved_model = model.save(
        resolve_output_path(spark, output_dir, "return_risk_model")
    )
    scored = saved_model.score(
        get_finished_parcels(parcels.filter(month == latest_month))
    )
    return scored.select("row_id", "returned", "return_probability")


def get_finished_parcels(parcels: DataFrame) -> DataFrame:
    """Filter to delivered or returned parcels and add the ``returned`` label."""
    finished = parcels.filter(col("status").isin(COMPLETED, RETURNED))
    return finished.withColumn("returned", is_return())


@dataclass(frozen=True)
class ReturnRiskModel:
    """A logistic regression on parcel features, with a per-shipper effect based on past returns.

    Attributes:
        shipper_effects: Log-odds offset for each shipper. Stored as a table because shipper
            cardinality is too high for regression coefficients.
    """

    regression: PipelineModel
    shipper_effects: DataFrame

    @classmethod
    def fit(cls, parcels: DataFrame) -> ReturnRiskModel:
        """Fit the regression on counts per feature combination, then estimate shipper effects."""
        examples = _with_features(get_finished_parcels(parcels))
        counts = materialize(examples.groupBy(*_FEATURES, "returned").count())
        regression = _fit_regression(counts)
        probability = _log_odds_to_probability(col("log_odds"))
        residual_sum = F.sum(col("returned").cast("int") - probability)
        posterior_precision = (
            F.sum(probability * (1 - probability)) + 1 / _EFFECT_VARIANCE
        )
        shipper_effects = (
            null_safe_join(
                examples, _score_distinct_features(counts, regression), _FEATURES
            )
            .groupBy("shipper_id")
            .agg((residual_sum / posterior_precision).alias("shipper_effect"))
        )
        return cls(regression, shipper_effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReturnRiskModel:
        """Load a saved model."""
        regression = PipelineModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/shipper_effects"))

    def save(self, path: str) -> ReturnRiskModel:
        """Save the model and return a copy backed by the saved shipper effects table."""
        self.regression.write().overwrite().save(f"{path}/regression")
        saved_effects = write_table(self.shipper_effects, f"{path}/shipper_effects")
        return ReturnRiskModel(self.regression, saved_effects)

    def score(self, parcels: DataFrame) -> DataFrame:
        """Add ``return_probability``. Null and unseen feature values have no effect."""
        log_odds = col("log_odds") + coalesce("shipper_effect", lit(0.0))
        featurized = _with_features(parcels)
        feature_scores = _score_distinct_features(featurized, self.regression)
        with_log_odds = null_safe_join(featurized, feature_scores, _FEATURES)
        scored = skew_join(
            with_log_odds, self.shipper_effects, ["shipper_id"], "left", "row_id"
        )
        return scored.select(
            *parcels.columns,
            _log_odds_to_probability(log_odds).alias("return_probability"),
        )


def _with_features(parcels: DataFrame) -> DataFrame:
    cod_value = col("cod_value")
    binned_log_cod = F.round(2 * ln(cod_value / _TYPICAL_COD_VALUE)) / 2
    return parcels.withColumns(
        {
            "has_cod": when(cod_value > 0, _COD_SCALE).otherwise(0.0),
            "cod_size": when(cod_value > 0, binned_log_cod).otherwise(0.0),
        }
    )


def _fit_regression(counts: DataFrame) -> PipelineModel:
    # Add one pseudo-observation per class to keep the fit finite when a class is missing.
    pseudo_observations = counts.sparkSession.tvf.explode(lit([False, True])).toDF(
        "returned"
    )
    examples = stack([counts, pseudo_observations.withColumn("count", lit(1))])
    sample_count = examples.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=2**12,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (_EFFECT_VARIANCE * sample_count),
        standardization=False,
    )
    labelled = examples.withColumn("label", col("returned").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def _score_distinct_features(df: DataFrame, regression: PipelineModel) -> DataFrame:
    """Compute log odds once per distinct feature combination instead of once per parcel."""
    predictions = regression.transform(df.select(*_FEATURES).distinct())
    log_odds = vector_to_array(col("rawPrediction"))[1].alias("log_odds")
    return broadcast_if_small(materialize(predictions.select(*_FEATURES, log_odds)))


def _log_odds_to_probability(log_odds: Column) -> Column:
    return _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) / (1 + exp(-log_odds))
