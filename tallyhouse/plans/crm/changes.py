"""Change data capture (CDC) for deals: validate and upsert staged changes, and build history.

Each change contains the full deal record. Changes may be duplicated or arrive late, so they are
ordered by event time, with `change_id` used only as a tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
)

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.constraints import ConstraintError, Constraints
from tallyhouse.operators.ordering import (
    RangePartitionedWindow,
    lead_value,
    lag_value,
    row_number,
    sample_for_range_bounds,
)
from tallyhouse.operators.ranking import get_latest_rows
from tallyhouse.operators.reconcile import reconcile
from tallyhouse.schemas import DEAL_CHANGES, DEALS
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import materialize, create_scratch_dir

CHANGE_ORDER = ("changed_at", "change_id")
QUARANTINE_TABLE = "incomplete_deal_changes"
STAGING_RULES = Constraints(
    required=DEALS.required,
    unique={
        "repeated_key": (DEALS.key,),
        "repeated_composite_key": (DEALS.key, "changed_at"),
    },
)


def is_complete() -> Column:
    """Return a predicate that is true when all required deal columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in DEALS.required))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest complete change for each deal."""
    return get_latest_rows(changes.filter(is_complete()), [DEALS.key], CHANGE_ORDER)


def deals_to_changes(deals: DataFrame) -> DataFrame:
    """Convert deals to the change schema. A deal that was never changed sorts before any change."""
    missing_cols = {
        name: lit(None) for name in CHANGE_ORDER if name not in deals.columns
    }
    return deals.withColumns(missing_cols).to(DEAL_CHANGES.schema)


def validate_and_load(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    key: str,
    constraints: Constraints,
) -> None:
    """Overwrite a table with `df`, or raise `ConstraintError` and leave the table unchanged."""
    constraints.enforce(df)
    warehouse.replace(table_name, df, key)


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert a batch of changes into the warehouse's deals table.

    Each stored deal records the change that produced it, so batches can be replayed or arrive out
    of order. Versions are compared only for deals in the batch. The rest are kept by an anti join
    against just those IDs, which Spark broadcasts if their materialized size allows. Incomplete
    changes are written to `QUARANTINE_TABLE`.
    """
    incomplete = changes.filter(~is_complete())
    if warehouse.exists(QUARANTINE_TABLE):
        incomplete = incomplete.unionByName(warehouse.scan(QUARANTINE_TABLE))
    warehouse.replace(QUARANTINE_TABLE, incomplete.distinct(), None)

    existing = deals_to_changes(warehouse.scan(DEALS.name))
    staged = materialize(get_latest_changes(changes))
    staged_keys = staged.select(DEALS.key)
    matched = existing.filter(isnotnull("change_id")).join(
        staged_keys, DEALS.key, "left_semi"
    )
    latest = get_latest_rows(staged.unionByName(matched), [DEALS.key], CHANGE_ORDER)
    merged = existing.join(staged_keys, DEALS.key, "left_anti").unionByName(latest)
    distribution_key = warehouse.distribution_key(DEALS.name)
    warehouse.replace(
        DEALS.name, merged.select(*DEALS.columns, *CHANGE_ORDER), distribution_key
    )


def build_deal_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per deal version and its validity interval.

    For changes with the same timestamp, the highest `change_id` is kept. No-op changes do not
    create a new version.
    """
    complete = changes.filter(is_complete())
    deal_window = RangePartitionedWindow(
        sample_for_range_bounds(changes), [DEALS.key], ["changed_at"]
    )
    attributes = struct(*DEALS.columns[1:])
    deduplicated = get_latest_rows(complete, [DEALS.key, "changed_at"], ["change_id"])
    versions = materialize(
        deal_window.scan(deduplicated, before=lag_value(attributes))
        .filter(~attributes.eqNullSafe(col("before")))
        .select(*DEALS.columns, "changed_at")
    )
    return deal_window.scan(
        versions, version_no=row_number(), valid_to=lead_value("changed_at")
    ).select(
        *DEALS.columns, "version_no", col("changed_at").alias("valid_from"), "valid_to"
    )


def summarise_stage_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions between deal stages and average the time spent in the previous stage."""
    stage = col("deal_stage")
    events = (
        changes.filter(is_complete()).select(DEALS.key, *CHANGE_ORDER, stage).distinct()
    )
    deal_window = RangePartitionedWindow(
        sample_for_range_bounds(changes), [DEALS.key], CHANGE_ORDER
    )
    with_previous = deal_window.scan(events, from_stage=lag_value(stage))
    stage_entries = materialize(
        with_previous.filter(~stage.eqNullSafe(col("from_stage")))
    )
    seconds_in_stage = seconds_between(col("since"), col("changed_at"))
    return (
        deal_window.scan(stage_entries, since=lag_value("changed_at"))
        .filter(col("from_stage").isNotNull())
        .groupBy("from_stage", stage.alias("to_stage"))
        .agg(
            count("*").alias("moves"),
            count_distinct(DEALS.key).alias("deals"),
            ratio(F.sum(seconds_in_stage), count("*")).alias("avg_seconds"),
        )
    )


def compare_with_staged(deals: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile each deal with its latest staged change, even if that change is incomplete."""
    staged = get_latest_rows(
        changes.dropna(subset=[DEALS.key]), [DEALS.key], CHANGE_ORDER
    )
    return reconcile(deals, staged, [DEALS.key]).drop("left", "right")


def constraint_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Try to load the staged changes as a keyed table, and return any constraint violations."""
    changes = read_table(spark, data_dir, DEAL_CHANGES)
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))
    try:
        validate_and_load(
            warehouse, DEAL_CHANGES.name, changes, DEALS.key, STAGING_RULES
        )
    except ConstraintError as error:
        return error.violations
    return STAGING_RULES.violations(changes).filter(lit(False))


def deals_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the staged changes into the deals table, loading it first if it does not exist."""
    deals, changes = read_tables(spark, data_dir, DEALS, DEAL_CHANGES)
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))
    if not warehouse.exists(DEALS.name):
        warehouse.replace(DEALS.name, deals, DEALS.key)
    merge_changes(warehouse, changes)
    return warehouse.scan(DEALS.name).select(*DEALS.columns, "change_id")


def deal_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of all changed deals, and return the stored table."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))
    warehouse.replace(
        "deal_history",
        build_deal_history(read_table(spark, data_dir, DEAL_CHANGES)),
        None,
    )
    return warehouse.scan("deal_history")


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the transitions between funnel stages."""
    return summarise_stage_transitions(read_table(spark, data_dir, DEAL_CHANGES))


def reconcile_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deals the staged changes would insert or update, and which columns differ."""
    return compare_with_staged(*read_tables(spark, data_dir, DEALS, DEAL_CHANGES))
