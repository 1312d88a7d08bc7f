"""Build one master record per game from the most frequent values across casino listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from tallyhouse.functions.numbers import any_double, finite_or_null, lenient_int
from tallyhouse.functions.text import empty_to_null, normalize_label
from tallyhouse.operators.frames import inline_records
from tallyhouse.operators.ranking import get_latest_rows
from tallyhouse.plans.games.catalog import LISTING_KEY, filter_named_listings
from tallyhouse.schemas import GAME_CATALOG
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import materialize, create_scratch_dir

MASTER_TABLE = "game_master"


def build_master_records(catalog: DataFrame) -> DataFrame:
    """Return each field's mode per game, using the latest listing from each casino.

    Ties resolve to the greatest value; missing and unparseable values are ignored.
    `disputed_fields` counts fields with conflicting values, and `reduced_casinos` counts casinos
    offering less than the master RTP. Values are pre-aggregated before grouping by game to avoid
    skew: even a game listed by every casino contributes only one row per distinct field value.
    """
    value_counts = materialize(_count_field_values(catalog))
    has_value = isnotnull("text") | isnotnull("number")
    field_modes = value_counts.groupBy("game", "field").agg(
        F.sum("votes").alias("casinos"),
        F.max(when(has_value, struct("votes", "text", "number"))).alias("winner"),
        (count_if(has_value) > 1).alias("is_disputed"),
    )

    def get_mode(field: str, value_type: str) -> Column:
        return F.max(when(col("field") == field, col("winner")[value_type])).alias(
            field
        )

    games = field_modes.groupBy("game").agg(
        F.max("casinos").alias("casinos"),
        *[
            get_mode(field, "text")
            for field in ("provider", "game_category", "volatility_label")
        ],
        get_mode("release_year", "number").cast("int").alias("release_year"),
        get_mode("rtp", "number"),
        count_if("is_disputed").cast("int").alias("disputed_fields"),
    )
    rtp_counts = value_counts.filter(col("field") == "rtp").select(
        "game", "number", "votes"
    )
    reduced_count = F.sum(when(col("number") < col("rtp"), col("votes")).otherwise(0))
    return (
        games.join(rtp_counts, "game")
        .groupBy(*games.columns)
        .agg(reduced_count.alias("reduced_casinos"))
    )


def _count_field_values(catalog: DataFrame) -> DataFrame:
    """Count casinos as `votes` per game, `field` and value (`text`, `number`, or both null)."""
    text_fields = {
        "provider": col("provider"),
        "game_category": col("game_category"),
        "volatility_label": normalize_label(col("volatility")),
    }
    numeric_fields = {
        "release_year": lenient_int(col("release_year")).cast("double"),
        "rtp": finite_or_null(any_double(col("rtp"))),
    }
    records = [
        {"field": n, "text": empty_to_null(v), "number": None}
        for n, v in text_fields.items()
    ]
    records += [
        {"field": n, "text": None, "number": v} for n, v in numeric_fields.items()
    ]
    source_columns = ["provider", "game_category", "volatility", *numeric_fields]
    listings = filter_named_listings(catalog).select(
        *LISTING_KEY, "row_no", *source_columns
    )
    unpivoted = get_latest_rows(listings, LISTING_KEY, ["row_no"]).select(
        "game", inline_records(records)
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("votes"))


def catalog_game_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the master table with one record per game and return it."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))
    records = build_master_records(read_table(spark, data_dir, GAME_CATALOG))
    warehouse.replace(MASTER_TABLE, records, "game")
    return warehouse.scan(MASTER_TABLE)
