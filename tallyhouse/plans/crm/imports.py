"""Validated loading of CRM CSV files. A single bad record rejects the whole file.

The input has one row per CSV record (`CRM_CSV_LINES`), so a large file is validated in parallel.
`read_import_folder` builds those rows from a directory of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    regexp_extract,
    transform,
    when,
)

from tallyhouse.functions.csv_fields import (
    malformed_reason,
    split_fields,
    parse_typed_row,
    unquote,
)
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.crm.reports import money_sum
from tallyhouse.schemas import ACCOUNTS, CRM_CSV_LINES, CRM_TABLES, MONEY, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv_records
from tallyhouse.sources.external import declare_view
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import materialize, create_scratch_dir

FILE_KEY_COLUMNS = ("target_table", "file_name")
QUARANTINE_TABLE = "csv_quarantine"
CSV_ACCOUNTS_TABLE = "accounts_from_csv"
REJECTED_FILES_TABLE = "refused_account_files"


def read_import_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the CSV files under `path`.

    The target table is inferred from the file name or its parent directory: `deals_0042.csv` or
    `deals/part-0042.csv`.
    """
    table_pattern = "|".join(table.name for table in CRM_TABLES)
    table_from_file = regexp_extract(
        "file_name", rf"/({table_pattern})(?![A-Za-z])[^/]*\z", 1
    )
    table_from_dir = regexp_extract("file_name", rf"/({table_pattern})/[^/]*\z", 1)
    target_table = coalesce(empty_to_null(table_from_file), table_from_dir)
    return materialize(
        read_csv_records(spark, path).withColumn("target_table", target_table)
    )


def _parse_typed_row(table: TableSpec) -> Column:
    return when(
        col("target_table") == table.name, parse_typed_row(col("fields"), table.schema)
    )


def _get_rejection_reason(table: TableSpec) -> Column:
    missing_required = expr(
        " OR ".join(f"{table.name}.{name} IS NULL" for name in table.required)
    )
    parse_error = malformed_reason(
        col("line_text"), col("fields"), col(table.name), table.schema
    )
    return parse_error.when(missing_required, "required")


def _is_well_formed() -> Column:
    return col("reason").isNull() | (col("reason") == "required")


def parse_records(
    lines: DataFrame, tables: tuple[TableSpec, ...] = CRM_TABLES
) -> DataFrame:
    """Parse and validate each record, skipping file headers.

    Adds a typed struct named after the record's table, its `key`, and a rejection `reason`: the
    first that applies of 'unknown_target', 'quoting', 'field_count', 'bad_value' and 'required'.
    """
    reason = lit("unknown_target")
    for table in tables:
        reason = when(
            col("target_table") == table.name, _get_rejection_reason(table)
        ).otherwise(reason)
    fields = transform(split_fields(col("line_text")), unquote)
    return (
        lines.filter(col("line_no") != 1)
        # Wrap the split in a generator so that pushed-down filters do not each re-evaluate it.
        .withColumn("fields", explode(array(fields)))
        .withColumns({table.name: _parse_typed_row(table) for table in tables})
        .withColumns({"key": get("fields", 0), "reason": reason})
        .drop("fields")
    )


def flag_duplicate_keys(records: DataFrame) -> DataFrame:
    """Flag otherwise valid records as 'repeated_key' if their key is duplicated in any file."""
    duplicate_keys = materialize(
        records.filter(_is_well_formed() & col("key").isNotNull())
        .groupBy("target_table", "key")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    reason = coalesce("reason", when(col("holders").isNotNull(), "repeated_key"))
    return (
        join_lookup(records, duplicate_keys, ["target_table", "key"], "left")
        .withColumn("reason", reason)
        .drop("holders")
    )


def bad_records(lines: DataFrame) -> DataFrame:
    """Return every record that would cause its file to be rejected, with the reason."""
    position_cols = [
        name for name in ("line_no", "last_line_no") if name in lines.columns
    ]
    output_cols = ["file_name", *position_cols, "target_table", "reason", "line_text"]
    records = materialize(parse_records(lines).select(*output_cols, "key"))
    return (
        flag_duplicate_keys(records)
        .filter(col("reason").isNotNull())
        .select(*output_cols)
    )


def load_csv(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the four CRM tables with rows from the valid files; return a per-file report."""
    records = materialize(parse_records(lines).drop("line_text"))
    report = materialize(_build_file_report(lines, flag_duplicate_keys(records)))
    rejected_files = report.filter(col("bad_records") > 0).select(*FILE_KEY_COLUMNS)

    def load_table(table: TableSpec) -> None:
        table_records = records.filter(col("target_table") == table.name)
        accepted = join_lookup(
            table_records, rejected_files, FILE_KEY_COLUMNS, "left_anti"
        )
        warehouse.replace(
            table.name, accepted.select(f"{table.name}.*"), None, table.schema
        )

    run_concurrently(warehouse.spark, load_table, CRM_TABLES)
    return report


def describe_rejected_files(report: DataFrame, max_names: int = 10) -> str | None:
    """Format the count and first names of rejected files in a `load_csv` report; None if none."""
    rejected_files = report.filter(col("bad_records") > 0)
    names = [
        row.file_name for row in rejected_files.orderBy("file_name").take(max_names)
    ]
    return (
        f"{rejected_files.count()} refused for bad records: {', '.join(names)}"
        if names
        else None
    )


def load_csv_or_raise(lines: DataFrame, warehouse: Warehouse) -> None:
    """Run `load_csv` and raise if any file is rejected, for callers that don't check the report."""
    if error_message := describe_rejected_files(load_csv(lines, warehouse)):
        raise ValueError(error_message)


def _build_file_report(lines: DataFrame, records: DataFrame) -> DataFrame:
    amounts = [
        col(table.name)[field.name]
        for table in CRM_TABLES
        for field in table.schema
        if field.dataType == MONEY
    ]
    headers = lines.filter(col("line_no") == 1).select(*FILE_KEY_COLUMNS)
    is_valid = count("reason") == 0
    return (
        records.select(
            *FILE_KEY_COLUMNS, "line_no", "reason", coalesce(*amounts).alias("amount")
        )
        .unionByName(headers, allowMissingColumns=True)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            count("line_no").alias("records"),
            count("reason").alias("bad_records"),
            when(is_valid, count("line_no")).otherwise(0).alias("loaded_rows"),
            when(is_valid, money_sum("amount")).alias("amount"),
        )
    )


def load_accounts_unchecked(lines: DataFrame, warehouse: Warehouse) -> None:
    """Load the account files into `CSV_ACCOUNTS_TABLE` without unique or not-null constraints.

    Only files with a malformed record are rejected; they are listed in `REJECTED_FILES_TABLE`.
    The records remain queryable in place through the `external_account_records` view.
    """
    records = parse_records(
        lines.filter(col("target_table") == ACCOUNTS.name), (ACCOUNTS,)
    )
    external_view = declare_view(
        "external_account_records",
        records.select(
            "file_name", _is_well_formed().alias("readable"), f"{ACCOUNTS.name}.*"
        ),
    )
    malformed_by_file = external_view.filter(~col("readable")).groupBy("file_name")
    warehouse.replace(
        REJECTED_FILES_TABLE,
        malformed_by_file.agg(count("*").alias("bad_records")),
        None,
    )
    rejected_files = warehouse.scan(REJECTED_FILES_TABLE)
    accepted = join_lookup(external_view, rejected_files, ["file_name"], "left_anti")
    accounts = accepted.select(*ACCOUNTS.columns)
    warehouse.replace(CSV_ACCOUNTS_TABLE, accounts, ACCOUNTS.key, ACCOUNTS.schema)


def crm_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the four source tables from the CSV files, and return a per-file load report."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "source"))
    return load_csv(read_table(spark, data_dir, CRM_CSV_LINES), warehouse)


def crm_csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write bad records to the quarantine table so that the rejected files can be fixed."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "source"))
    warehouse.replace(
        QUARANTINE_TABLE, bad_records(read_table(spark, data_dir, CRM_CSV_LINES)), None
    )
    return warehouse.scan(QUARANTINE_TABLE)


def accounts_external_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the well-formed account files into a distributed table, and return it."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))
    load_accounts_unchecked(read_table(spark, data_dir, CRM_CSV_LINES), warehouse)
    return warehouse.scan(CSV_ACCOUNTS_TABLE)
