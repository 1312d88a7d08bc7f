"""Explicit table schemas. No job uses schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(14, 2)
MONEY_SUM = DecimalType(24, 2)
WIDE_INTEGER = DecimalType(38, 0)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and required (non-null) columns."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The first column, which is the primary key of each CRM table."""
        return self.schema[0].name


ACCOUNTS = TableSpec(
    "accounts",
    columns(
        account=TEXT,
        sector=TEXT,
        year_established=INT,
        revenue=MONEY,
        employees=INT,
        office_location=TEXT,
        subsidiary_of=TEXT,
    ),
    required=("account", "sector"),
)

PRODUCTS = TableSpec(
    "products",
    columns(product=TEXT, series=TEXT, sales_price=MONEY),
    required=("product", "series", "sales_price"),
)

SALES_TEAMS = TableSpec(
    "sales_teams",
    columns(sales_agent=TEXT, manager=TEXT, regional_office=TEXT),
    required=("sales_agent", "manager", "regional_office"),
)

DEALS = TableSpec(
    "deals",
    columns(
        opportunity_id=TEXT,
        sales_agent=TEXT,
        product=TEXT,
        account=TEXT,
        deal_stage=TEXT,
        engage_date=DATE,
        close_date=DATE,
        close_value=MONEY,
    ),
    required=("opportunity_id", "sales_agent", "product", "deal_stage"),
)

DIMENSIONS = (ACCOUNTS, PRODUCTS, SALES_TEAMS)
CRM_TABLES = (DEALS, *DIMENSIONS)

DEAL_CHANGES = TableSpec(
    "deal_changes",
    StructType([*columns(change_id=LONG, changed_at=TIMESTAMP_NTZ), *DEALS.schema]),
    required=("change_id", "changed_at"),
)

CRM_CSV_LINES = TableSpec(
    "crm_csv_lines",
    columns(file_name=TEXT, target_table=TEXT, line_no=LONG, line_text=TEXT),
    required=("file_name", "target_table", "line_no", "line_text"),
)

# The string fields of a game listing, in the order used by the catalogue file and by messages.
GAME_FIELDS = (
    "casino",
    "game",
    "provider",
    "rtp",
    "volatility",
    "jackpot",
    "country_availability",
    "min_bet",
    "max_win",
    "game_type",
    "game_category",
    "license_jurisdiction",
    "release_year",
    "currency",
    "mobile_compatible",
    "free_spins_feature",
    "bonus_buy_available",
    "max_multiplier",
    "languages",
    "last_updated",
)

GAME_CATALOG = TableSpec(
    "game_catalog",
    columns(row_no=LONG, **dict.fromkeys(GAME_FIELDS, TEXT)),
    required=("row_no",),
)

GAME_MESSAGES = TableSpec(
    "game_messages",
    columns(
        kafka_offset=LONG,
        kafka_partition=INT,
        sent_at=TIMESTAMP_NTZ,
        message_key=BYTES,
        message_value=BYTES,
    ),
    required=("kafka_offset", "kafka_partition", "sent_at"),
)

ARRAY_VALUES = TableSpec(
    "array_values",
    columns(value_id=LONG, array_id=LONG, load_date=DATE, x=LONG),
    required=("value_id", "array_id", "load_date"),
)

INPUT_TABLES = (
    *CRM_TABLES,
    DEAL_CHANGES,
    CRM_CSV_LINES,
    GAME_CATALOG,
    GAME_MESSAGES,
    ARRAY_VALUES,
)
