"""Queries over the game catalogue, whose fields are still raw CSV strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    max_by,
    split,
    transform,
    trim,
    upper,
)

from tallyhouse.functions.numbers import finite_double, lenient_double, percent
from tallyhouse.functions.risk import risk_tier
from tallyhouse.functions.text import empty_to_null, normalize_label
from tallyhouse.operators.overlap import compute_pairwise_overlap
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.plans.games.messages import (
    CATALOG_PARSERS,
    get_rejection_reason,
    cast_fields,
)
from tallyhouse.schemas import GAME_CATALOG, GAME_FIELDS
from tallyhouse.sources.tables import read_table

LISTING_KEY = ("casino", "game")
TOP_GAMES_LIMIT = 10
MAX_VALID_RTP = 100.0


def nullify_empty_fields(catalog: DataFrame) -> DataFrame:
    """Replace empty strings in the game fields with null, as the feed's producer does."""
    return catalog.withColumns({name: empty_to_null(col(name)) for name in GAME_FIELDS})


def with_risk_tiers(catalog: DataFrame) -> DataFrame:
    """Parse `rtp` as a double and add the `volatility_label` and `risk_tier` columns."""
    return catalog.withColumn("rtp", lenient_double(col("rtp"))).withColumns(
        {
            "volatility_label": normalize_label(col("volatility")),
            "risk_tier": risk_tier(col("rtp"), col("volatility")),
        }
    )


def filter_named_listings(df: DataFrame) -> DataFrame:
    """Keep rows where both `casino` and `game` are non-empty."""
    return df.filter((col("casino") != "") & (col("game") != ""))


def _get_comparable_listings(catalog: DataFrame) -> DataFrame:
    listings = filter_named_listings(catalog).withColumn(
        "rtp", finite_double(col("rtp"))
    )
    return listings.filter(isnotnull("rtp"))


def rank_games_by_rtp(catalog: DataFrame, limit: int = TOP_GAMES_LIMIT) -> DataFrame:
    """Return the top games per category by best RTP, with the number of casinos offering it."""
    is_valid = (col("game_category") != "") & (col("rtp") <= MAX_VALID_RTP)
    games = (
        _get_comparable_listings(catalog)
        .filter(is_valid)
        .groupBy("game_category", "game", "rtp")
        .agg(count_distinct("casino").alias("casinos"))
        .groupBy("game_category", "game")
        .agg(F.max("rtp").alias("best_rtp"), max_by("casinos", "rtp").alias("casinos"))
    )
    order_by = [desc("best_rtp"), asc("game")]
    return get_top_n_per_group(
        games, ["game_category"], order_by, limit, "game_rank"
    ).select("game_category", "game_rank", "game", "best_rtp", "casinos")


def compare_casinos(catalog: DataFrame) -> DataFrame:
    """Compare casinos pairwise on their shared games, using each listing's latest RTP."""
    latest_rtp = (
        _get_comparable_listings(catalog)
        .groupBy(col("casino").alias("owner"), col("game").alias("item"))
        .agg(max_by("rtp", "row_no").alias("score"))
    )
    return compute_pairwise_overlap(latest_rtp).withColumnsRenamed(
        {"owner_a": "casino_a", "owner_b": "casino_b", "shared": "shared_games"}
    )


def risk_mix_by_country(catalog: DataFrame) -> DataFrame:
    """Count listings by country and risk tier, with each tier's share of the country total."""
    codes = transform(
        split(upper("country_availability"), ","), lambda code: trim(code)
    )
    country = explode(array_distinct(array_remove(codes, ""))).alias("country")
    # Each window partition holds only one row per tier.
    country_total = F.sum("listings").over(Window.partitionBy("country"))
    return (
        with_risk_tiers(catalog)
        .select(country, "risk_tier")
        .groupBy("country", "risk_tier")
        .agg(count("*").alias("listings"))
        .withColumn("pct", percent(col("listings"), country_total))
    )


def catalog_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each listing's numeric and boolean fields; unparseable values become null."""
    catalog = nullify_empty_fields(read_table(spark, data_dir, GAME_CATALOG))
    typed = cast_fields(catalog, CATALOG_PARSERS)
    return typed.select("row_no", *LISTING_KEY, "jackpot", *CATALOG_PARSERS)


def catalog_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk tier of every listing, including those that the feed filters out."""
    tiers = with_risk_tiers(read_table(spark, data_dir, GAME_CATALOG))
    return tiers.select("row_no", "rtp", "volatility_label", "risk_tier")


def provider_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by provider and risk tier."""
    tiers = with_risk_tiers(
        nullify_empty_fields(read_table(spark, data_dir, GAME_CATALOG))
    )
    return tiers.groupBy("provider", "risk_tier").agg(count("*").alias("listings"))


def listings_for_the_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that will pass feed validation once published."""
    typed = cast_fields(nullify_empty_fields(read_table(spark, data_dir, GAME_CATALOG)))
    return typed.filter(get_rejection_reason().isNull()).select(
        "row_no", *LISTING_KEY, "game_category", "rtp"
    )


def top_games_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten games with the highest return to player (RTP) in each category."""
    return rank_games_by_rtp(read_table(spark, data_dir, GAME_CATALOG))


def casino_rtp_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalogue overlap and RTP for each pair of casinos."""
    return compare_casinos(read_table(spark, data_dir, GAME_CATALOG))


def country_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of risk tiers available in each country."""
    return risk_mix_by_country(read_table(spark, data_dir, GAME_CATALOG))
