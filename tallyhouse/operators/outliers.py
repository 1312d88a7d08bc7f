"""Per-group outlier detection using z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sqrt, when

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators import moments
from tallyhouse.operators.joins import join_lookup
from tallyhouse.schemas import WIDE_INTEGER
from tallyhouse.workspace import materialize

_BORDERLINE_TOLERANCE = 1e-6


def find_z_score_outliers(
    df: DataFrame, column: str, by: Sequence[str], threshold: int
) -> DataFrame:
    """Return rows whose integer `column` has an absolute z-score greater than `threshold`.

    Adds the group's `mean` and the row's `z_score`, both based on population statistics. Rows
    exactly at the threshold are excluded; borderline cases are decided with exact integer
    arithmetic to avoid floating-point error.
    """
    stats = moments.with_central_moments(moments.states(df, column, by)).filter(
        col("variance") > 0
    )
    stats = materialize(
        stats.select(*by, "n", "centre", "drift", "scatter", "mean", "variance")
    )
    deviation = col(column) - col("centre")
    z_score = (deviation - col("drift") / col("n")) / sqrt("variance")
    excess = F.abs(z_score) - threshold
    exact_check = when(
        F.abs(excess) < _BORDERLINE_TOLERANCE, _exceeds_threshold(deviation, threshold)
    )
    return (
        join_lookup(df, stats, by)
        .filter(coalesce(exact_check, excess > 0))
        .select(*df.columns, "mean", z_score.alias("z_score"))
    )


def _exceeds_threshold(deviation: Column, threshold: int) -> Column:
    """Test (deviation - drift/n)^2 > threshold^2 * variance, scaled by n to use only integers."""
    deviation = deviation.cast(WIDE_INTEGER)
    drift = col("drift").cast(WIDE_INTEGER)
    n = col("n")
    threshold_sq = threshold**2
    correction = integer_divide(drift * drift * (threshold_sq + 1) + n - 1, n)
    return (
        deviation * (deviation * n - drift * 2) + correction
        > col("scatter") * threshold_sq
    )
