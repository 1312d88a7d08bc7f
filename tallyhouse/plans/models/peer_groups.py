"""Cluster accounts into peer groups by size and age, as an alternative to reporting by sector."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.schemas import ACCOUNTS
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import Version, VersionStore
from tallyhouse.workspace import create_scratch_dir

NUM_CLUSTERS = 4

Scaling = Mapping[str, Mapping[str, float]]


def _has_valid_features() -> Column:
    has_size = (col("employees") > 0) & (col("revenue") > 0)
    return coalesce(has_size & isnotnull("year_established"), lit(False))


def _build_features() -> dict[str, Column]:
    return {
        "log_employees": log("employees"),
        "log_revenue": log("revenue"),
        "year_established": col("year_established").cast("double"),
    }


def _standardise_features(scaling: Scaling) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    return [
        (
            (feature - scaling[name]["mean"]) / scaling[name]["deviation"]
            if scaling[name]["deviation"]
            else lit(0.0)
        )
        for name, feature in _build_features().items()
    ]


class PeerGroupModel:
    """A k-means model whose centroids and scaling parameters are stored under `location`."""

    def __init__(self, spark: SparkSession, location: str, groups: int = NUM_CLUSTERS):
        self._fits = VersionStore(spark, f"{location}/peer_groups")
        self._groups = groups

    def train(self, accounts: DataFrame) -> None:
        valid_accounts = accounts.filter(_has_valid_features())
        feature_stats = [
            struct(
                avg(feature).alias("mean"), stddev_pop(feature).alias("deviation")
            ).alias(name)
            for name, feature in _build_features().items()
        ]
        scaling = valid_accounts.agg(*feature_stats).first().asDict(recursive=True)
        model_params = {
            "scaling": scaling,
            "centres": self._centres(valid_accounts, scaling),
        }
        self._fits.publish(Version(self._fits.new_folder(), model_params))

    def assign(self, accounts: DataFrame) -> DataFrame:
        """Assign `cluster_no` by nearest saved centroid, or null if the features are invalid."""
        model_version = self._fits.current()
        if model_version is None:
            raise LookupError("the peer groups have not been trained")
        features = _standardise_features(model_version.facts["scaling"])
        distances = [
            struct(
                sum(
                    (feature - coord) ** 2 for feature, coord in zip(features, centroid)
                ).alias("distance"),
                lit(cluster_no).alias("number"),
            )
            for cluster_no, centroid in enumerate(model_version.facts["centres"])
        ]
        nearest = when(_has_valid_features(), array_min(array(*distances))["number"])
        return accounts.select(
            "account",
            _has_valid_features().alias("usable"),
            nearest.alias("cluster_no"),
        )

    def _centres(
        self, valid_accounts: DataFrame, scaling: Scaling
    ) -> list[list[float]]:
        """Fit centroids, sorted by employee count. Return just one if all features are constant."""
        if not any(stats["deviation"] for stats in scaling.values()):
            return [[0.0] * len(scaling)]
        features_df = valid_accounts.select(
            array_to_vector(array(*_standardise_features(scaling))).alias("features")
        )
        model = KMeans(k=self._groups, seed=0, tol=1e-3, maxIter=100).fit(features_df)
        return sorted(centroid.tolist() for centroid in model.clusterCenters())


def account_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the accounts into four clusters of similar size and age."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    model = PeerGroupModel(spark, output or create_scratch_dir(spark, "models"))
    model.train(accounts)
    return model.assign(accounts)
