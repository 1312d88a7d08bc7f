"""Predict volatility for unlabelled listings, which otherwise default to the medium tier."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, lit, when

from tallyhouse.functions.numbers import finite_double
from tallyhouse.functions.text import normalize_label
from tallyhouse.plans.models.training import (
    ModelStore,
    fit_weighted_examples,
    log_bucket,
    with_feature_vector,
)
from tallyhouse.schemas import GAME_CATALOG
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize_with_metrics, create_scratch_dir

LABELS = ("very low", "low", "medium", "high", "very high")
FEATURES = ("multiplier_band", "win_band", "game_category", "bonus_buy_available")
TEST_YEAR = "2025"


class VolatilityModel:
    """A naive Bayes classifier, stored under `location` and evaluated on games from `test_year`.

    Features are the game's maximum payout, category and bonus buy availability.
    """

    def __init__(self, spark: SparkSession, location: str, test_year: str = TEST_YEAR):
        self.store = ModelStore(spark, f"{location}/volatility_model", NaiveBayesModel)
        self._test_year = test_year

    def train(self, catalog: DataFrame) -> None:
        listings = self._listings(catalog).filter(col("subset") == "train")
        weighted_df = listings.groupBy(*FEATURES, "label").agg(
            count("*").alias("weight")
        )
        label_indices = [float(index) for index in range(len(LABELS))]
        self.store.save(
            fit_weighted_examples(
                NaiveBayes(smoothing=0.01), weighted_df, FEATURES, label_indices
            )
        )

    def score(self, catalog: DataFrame) -> DataFrame:
        """Score test and unlabelled rows with the saved model; `is_right` flags correct labels."""
        listings = self._listings(catalog).filter(col("subset") != "train")
        predicted_label = lit(list(LABELS))[col("prediction").cast("int")]
        return (
            self.store.load()
            .transform(with_feature_vector(listings, FEATURES))
            .select(
                "row_no",
                "subset",
                predicted_label.alias("predicted_volatility"),
                (col("prediction") == col("label")).alias("is_right"),
            )
        )

    def train_and_test(self, catalog: DataFrame) -> DataFrame:
        """Train the model, report its test accuracy and return the predictions."""
        self.train(catalog)
        predictions, metrics = materialize_with_metrics(
            self.score(catalog),
            test_rows=count("is_right"),
            accuracy=avg(col("is_right").cast("int")),
        )
        self.store.report_quality(metrics)
        return predictions.drop("is_right")

    def _listings(self, catalog: DataFrame) -> DataFrame:
        label_position = array_position(
            lit(list(LABELS)), normalize_label(col("volatility"))
        )
        multiplier_band = log_bucket(finite_double(col("max_multiplier")), 3)
        # `max_win` is largely redundant with the multiplier, so use it only when that is missing.
        max_win = finite_double(col("max_win"))
        min_bet = finite_double(col("min_bet"))
        win_band = log_bucket(max_win) - log_bucket(min_bet)
        subset = (
            when(label_position == 0, "unlabelled")
            .when(col("release_year").contains(self._test_year), "test")
            .otherwise("train")
        )
        return catalog.select(
            "row_no",
            subset.alias("subset"),
            when(label_position > 0, label_position - 1.0).alias("label"),
            multiplier_band.alias("multiplier_band"),
            when(multiplier_band.isNull(), win_band).alias("win_band"),
            *[normalize_label(col(name)).alias(name) for name in FEATURES[2:]],
        )


def volatility_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a volatility label for each unlabelled listing and each held-out test listing."""
    model = VolatilityModel(spark, output or create_scratch_dir(spark, "models"))
    return model.train_and_test(read_table(spark, data_dir, GAME_CATALOG))
