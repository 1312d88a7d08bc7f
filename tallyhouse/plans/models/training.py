"""Shared training utilities: categorical feature hashing and versioned model storage.

All features are categorical with bounded cardinality; numeric values are bucketed. Rows with
identical features are aggregated into weighted examples before fitting, so every row contributes
but the cost of each training iteration does not grow with the input row count.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

from tallyhouse import files
from tallyhouse.operators.frames import constant_rows
from tallyhouse.sources.versions import Version, VersionStore
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 2**13


def log_bucket(value: Column, buckets_per_log_unit: int = 1) -> Column:
    """Bucket a value on a natural log scale. Return null for non-positive values."""
    return floor(F.log(when(value > 0, value)) * buckets_per_log_unit)


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a hashed `features` vector. Hashing needs no fitted vocabulary and ignores nulls."""
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
    )
    return hasher.transform(df)


def fit_weighted_examples(
    estimator: Estimator,
    weighted_df: DataFrame,
    feature_cols: Sequence[str],
    prior_labels: Sequence[float],
) -> Model:
    """Fit the estimator on a DataFrame containing `feature_cols`, `label` and `weight`.

    One example with null features is added per prior label, so that fitting succeeds even if
    some or all labels are missing from the training data.
    """
    prior_df = constant_rows(
        weighted_df.sparkSession, [{"label": x, "weight": 1.0} for x in prior_labels]
    )
    examples = materialize(weighted_df).unionByName(prior_df, allowMissingColumns=True)
    return estimator.setWeightCol("weight").fit(
        with_feature_vector(examples, feature_cols)
    )


class ModelStore:
    """Versioned storage for one model and its evaluation metrics under `location`."""

    def __init__(self, spark: SparkSession, location: str, kind: type[Model]):
        self._spark = spark
        self._location = location
        self._kind = kind
        self._versions = VersionStore(spark, location)

    def save(self, model: Model) -> None:
        version_dir = self._versions.new_folder()
        model.save(f"{version_dir}/model")
        self._versions.publish(Version(version_dir, {}))

    def load(self) -> Model:
        return self._kind.load(f"{self._current().folder}/model")

    def report_quality(self, metrics: Mapping[str, Any]) -> None:
        """Log evaluation metrics and save them alongside the current model version."""
        log.info("quality of the model in %s: %s", self._location, metrics)
        files.create_json(
            self._spark, f"{self._current().folder}/quality.json", dict(metrics)
        )

    def quality(self) -> dict[str, Any]:
        return files.read_json(self._spark, f"{self._current().folder}/quality.json")

    def _current(self) -> Version:
        version = self._versions.current()
        if version is None:
            raise LookupError(f"no model has been saved in {self._location}")
        return version
