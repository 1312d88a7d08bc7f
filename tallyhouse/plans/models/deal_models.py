"""Predict an open deal's win probability and its value if won.

Both models use only agent, product and account features, never a deal's own stage, dates or value.
They are trained on deals closed before a cutoff date and tested on those closed on or after it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    when,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.sketches import compute_count_and_median
from tallyhouse.plans.crm.reports import LOST, OPEN_STAGES, WON, is_won
from tallyhouse.plans.models.training import (
    ModelStore,
    fit_weighted_examples,
    log_bucket,
    with_feature_vector,
)
from tallyhouse.schemas import ACCOUNTS, DEALS, PRODUCTS, SALES_TEAMS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_crm
from tallyhouse.workspace import (
    materialize,
    materialize_with_metrics,
    create_scratch_dir,
)

TEST_START_DATE = date(2025, 1, 1)
FEATURES = ("known_agent", "manager", "known_product", "series", "sector", "size_band")
# Values beyond this factor of the list price are treated as data entry errors and clipped.
PLAUSIBLE_PRICE_FACTOR = 2.0
RIDGE_PARAMS = {"regParam": 0.01, "maxIter": 10}

CrmTables = Mapping[str, DataFrame]


def _build_deal_features(
    crm: CrmTables, has_outcome: Column, test_from: date, *subsets: str
) -> DataFrame:
    """Return deals in the given subsets ('train', 'test', 'open') with `FEATURES` and `price`."""
    subset = (
        when(col("deal_stage").isin(*OPEN_STAGES), "open")
        .when(has_outcome & (col("close_date") < test_from), "train")
        .when(has_outcome & (col("close_date") >= test_from), "test")
    )
    deals = (
        crm[DEALS.name]
        .withColumn("subset", subset)
        .filter(col("subset").isin(*subsets))
    )
    size_band = log_bucket(col("employees")).alias("size_band")
    for dimension in (
        crm[ACCOUNTS.name].select("account", "sector", size_band),
        crm[PRODUCTS.name].withColumn("known_product", col("product")),
        crm[SALES_TEAMS.name].withColumn("known_agent", col("sales_agent")),
    ):
        deals = join_lookup(deals, dimension, dimension.columns[:1], "left")
    # Values are modelled relative to the price, so floor it at one cent to handle free products.
    return deals.withColumn(
        "price", greatest(col("sales_price").cast("double"), lit(0.01))
    )


class WinModel:
    """Logistic regression that classifies deals as won or lost, stored under `location`."""

    def __init__(
        self, spark: SparkSession, location: str, test_from: date = TEST_START_DATE
    ):
        self.store = ModelStore(spark, f"{location}/win_model", LogisticRegressionModel)
        self._test_from = test_from

    def train(self, crm: CrmTables) -> None:
        deals = self._deals(crm, "train")
        examples = deals.groupBy(*FEATURES, "label").agg(F.count("*").alias("weight"))
        estimator = LogisticRegression(**RIDGE_PARAMS)
        self.store.save(
            fit_weighted_examples(
                estimator, examples, FEATURES, prior_labels=[0.0, 1.0]
            )
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add `win_probability` using the saved model. Requires a feature vector column."""
        probability = vector_to_array(col("probability"))[1].alias("win_probability")
        return self.store.load().transform(df).select(*df.columns, probability)

    def score(self, crm: CrmTables) -> DataFrame:
        """Return `win_probability` and `label` for the test and open deals."""
        features = with_feature_vector(self._deals(crm, "test", "open"), FEATURES)
        return self.with_probability(features).select(
            DEALS.key, "subset", "win_probability", "label"
        )

    def train_and_test(self, crm: CrmTables) -> DataFrame:
        """Train, score, and report ROC AUC and calibration metrics on the test deals."""
        self.train(crm)
        is_test = col("subset") == "test"
        scores, metrics = materialize_with_metrics(
            self.score(crm),
            test_rows=count_if(is_test),
            won_share=avg(when(is_test, col("label"))),
            mean_probability=avg(when(is_test, col("win_probability"))),
        )
        if metrics["test_rows"]:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="win_probability"
            )
            metrics["area_under_roc"] = evaluator.evaluate(scores.filter(is_test))
        self.store.report_quality(metrics)
        return scores.drop("label")

    def _deals(self, crm: CrmTables, *subsets: str) -> DataFrame:
        is_closed = col("deal_stage").isin(WON, LOST)
        deals = _build_deal_features(crm, is_closed, self._test_from, *subsets)
        return deals.withColumn("label", is_won().cast("double"))


class ValueModel:
    """Linear regression that predicts log(value / list price), stored under `location`."""

    def __init__(
        self, spark: SparkSession, location: str, test_from: date = TEST_START_DATE
    ):
        self.store = ModelStore(spark, f"{location}/value_model", LinearRegressionModel)
        self._test_from = test_from

    def train(self, crm: CrmTables) -> None:
        limit = lit(math.log(PLAUSIBLE_PRICE_FACTOR))
        log_ratio = least(greatest(log(col("value") / col("price")), -limit), limit)
        examples = (
            self._deals(crm, "train")
            .groupBy(*FEATURES)
            .agg(avg(log_ratio).alias("label"), F.count("*").alias("weight"))
        )
        estimator = LinearRegression(**RIDGE_PARAMS)
        self.store.save(
            fit_weighted_examples(estimator, examples, FEATURES, prior_labels=[0.0])
        )

    def with_value(self, df: DataFrame) -> DataFrame:
        """Add `predicted_value` using the saved model. Requires a feature vector and `price`."""
        predicted = (col("price") * exp("prediction")).alias("predicted_value")
        return self.store.load().transform(df).select(*df.columns, predicted)

    def score(self, crm: CrmTables) -> DataFrame:
        """Return `predicted_value` and the actual `value` for the test and open deals."""
        features = with_feature_vector(self._deals(crm, "test", "open"), FEATURES)
        return self.with_value(features).select(
            DEALS.key, "subset", "predicted_value", "value"
        )

    def train_and_test(self, crm: CrmTables) -> DataFrame:
        """Train, score, and report the median relative error on the test deals."""
        self.train(crm)
        scores = materialize(self.score(crm))
        relative_error = F.abs(col("predicted_value") / col("value") - 1)
        count, median = compute_count_and_median(
            scores.filter(col("subset") == "test"), relative_error
        )
        self.store.report_quality({"test_rows": count, "median_relative_error": median})
        return scores.drop("value")

    def _deals(self, crm: CrmTables, *subsets: str) -> DataFrame:
        has_revenue = is_won() & (col("close_value") > 0)
        return (
            _build_deal_features(crm, has_revenue, self._test_from, *subsets)
            .filter(isnotnull("known_product"))
            .withColumn("value", col("close_value").cast("double"))
        )


def expected_revenue(
    crm: CrmTables, win_model: WinModel, value_model: ValueModel
) -> DataFrame:
    """Compute expected revenue from open deals for known products, by regional office and stage."""
    open_deals = _build_deal_features(crm, lit(False), TEST_START_DATE, "open").dropna(
        subset="known_product"
    )
    scored = value_model.with_value(
        win_model.with_probability(with_feature_vector(open_deals, FEATURES))
    )
    return scored.groupBy("regional_office", "deal_stage").agg(
        F.count("*").alias("open_deals"),
        F.sum("win_probability").alias("expected_wins"),
        F.sum(col("win_probability") * col("predicted_value")).alias(
            "expected_revenue"
        ),
    )


def deal_win_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the win model and predict the win probability of each open or held-out test deal."""
    model = WinModel(spark, output or create_scratch_dir(spark, "models"))
    return model.train_and_test(read_crm(spark, data_dir))


def deal_value_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the value model and predict the value, if won, of each open or held-out test deal."""
    model = ValueModel(spark, output or create_scratch_dir(spark, "models"))
    return model.train_and_test(read_crm(spark, data_dir))


def revenue_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train both models on all closed deals and forecast revenue from the open deals."""
    crm = read_crm(spark, data_dir)
    location = output or create_scratch_dir(spark, "models")
    models = WinModel(spark, location, date.max), ValueModel(spark, location, date.max)
    run_concurrently(spark, lambda model: model.train(crm), models)
    return expected_revenue(crm, *models)
