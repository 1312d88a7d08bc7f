"""Profile the catalogue's raw field values and how the feed parses them.

The feed silently converts unparseable values to null. These reports show which values are lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tallyhouse.functions.numbers import lenient_double, lenient_int
from tallyhouse.functions.text import flag, normalize_label
from tallyhouse.operators.frames import inline_records
from tallyhouse.plans.games.catalog import nullify_empty_fields
from tallyhouse.schemas import GAME_CATALOG, GAME_FIELDS
from tallyhouse.sources.tables import read_table

NUMBER_FIELDS = ("rtp", "min_bet", "max_win", "max_multiplier")
FLAG_FIELDS = ("mobile_compatible", "free_spins_feature", "bonus_buy_available")


def profile_raw_values(
    df: DataFrame, fields: Sequence[str], parse: Callable[[Column], Column]
) -> DataFrame:
    """Count `listings` per field and raw value (`spelling`), with the parsed value in `read_as`."""
    return (
        df.unpivot([], list(fields), "field_name", "spelling")
        .groupBy("field_name", "spelling")
        .agg(count("*").alias("listings"))
        .withColumn("read_as", parse(col("spelling")))
    )


def number_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values of the four numeric fields, each with its parsed number or null."""
    return profile_raw_values(
        read_table(spark, data_dir, GAME_CATALOG), NUMBER_FIELDS, lenient_double
    )


def year_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw `release_year` values, each with its parsed year or null."""
    return profile_raw_values(
        read_table(spark, data_dir, GAME_CATALOG), ["release_year"], lenient_int
    )


def flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values of the three boolean fields and whether each parses as true."""
    return profile_raw_values(
        read_table(spark, data_dir, GAME_CATALOG), FLAG_FIELDS, flag
    )


def volatility_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw `volatility` values, each with the label used to derive the risk tier."""
    return profile_raw_values(
        read_table(spark, data_dir, GAME_CATALOG), ["volatility"], normalize_label
    )


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's empty or missing values, which are published as null."""
    null_counts = (
        {"field_name": name, "missing": count_if(isnull(name))} for name in GAME_FIELDS
    )
    return nullify_empty_fields(read_table(spark, data_dir, GAME_CATALOG)).select(
        inline_records(null_counts)
    )
