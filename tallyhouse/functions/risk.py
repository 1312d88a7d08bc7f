"""Risk tier classification of games by return to player (RTP) and volatility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from tallyhouse.functions.text import normalize_label

# RTP thresholds in percent, and the labels that count as low or high volatility.
LOW_RTP_THRESHOLD = 95.0
HIGH_RTP_THRESHOLD = 97.0
LOW_VOLATILITY_LABELS = ("low", "very low")
HIGH_VOLATILITY_LABELS = ("high", "very high")


def risk_tier(rtp: Column, volatility: Column) -> Column:
    """Classify risk as 'low', 'medium' or 'high', or 'unknown' for a null RTP. Never returns null.

    A game is high risk if it has low RTP or high volatility, and low risk if it has both high RTP
    and low volatility. NaN meets neither threshold, although Spark orders it above every number.
    """
    label = normalize_label(volatility)
    is_high_rtp = (rtp >= HIGH_RTP_THRESHOLD) & ~isnan(rtp)
    return (
        when(rtp.isNull(), "unknown")
        .when((rtp < LOW_RTP_THRESHOLD) | label.isin(*HIGH_VOLATILITY_LABELS), "high")
        .when(is_high_rtp & label.isin(*LOW_VOLATILITY_LABELS), "low")
        .otherwise("medium")
    )
