import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.segments import segment_for_key
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.plans.crm import changes
from tallyhouse.plans.crm.extracts import deals_sorted_export
from tallyhouse.plans.crm.layouts import warehouse_restore_layout
from tallyhouse.plans.crm.loading import (
    copy_tables,
    crm_end_to_end,
    build_warehouse_reports,
)
from tallyhouse.plans.crm.reports import top_groups
from tallyhouse.plans.crm.upkeep import (
    inspect_warehouse,
    warehouse_inspect,
    read_with_segments,
)
from tallyhouse.schemas import ACCOUNTS, CRM_TABLES, DEAL_CHANGES, DEALS, SALES_TEAMS
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.warehouse import Warehouse
from tests.building import make_change, deal, make_df
from tests.comparing import assert_matches_sql, assert_rows, collect_tuples

ROWS = [
    (f"id {number}", None if number % 3 == 0 else number % 7) for number in range(60)
]
EXPECTED_STATISTICS = [("id", 60, 0, "id 0", "id 9"), ("kind", 60, 20, "0", "6")]


@pytest.fixture
def rows(spark):
    return make_df(spark, "id string, kind int", ROWS)


def assert_segmented_by_key(warehouse, table_name, key, num_segments):
    segmented_df = read_with_segments(warehouse, table_name)
    assert (warehouse.distribution_key(table_name), warehouse.segments(table_name)) == (
        key,
        num_segments,
    )
    assert (
        segmented_df.filter(
            col("segment") != segment_for_key(key, num_segments)
        ).count()
        == 0
    )


@pytest.mark.parametrize("segments", [4, 20])
def test_redistribute_preserves_rows_and_segment_count(spark, folder, rows, segments):
    Warehouse(spark, folder, segments).replace("things", rows, "id")
    warehouse = Warehouse(spark, folder)
    assert_segmented_by_key(warehouse, "things", "id", segments)
    warehouse.redistribute({"things": "kind"})
    warehouse.redistribute({"things": "kind"})
    assert_segmented_by_key(warehouse, "things", "kind", segments)
    assert_rows(warehouse.table("things"), ROWS)
    assert len(warehouse.superseded_folders("things")) == 1
    assert_rows(warehouse.statistics("things"), EXPECTED_STATISTICS)


def test_statistics_update_on_every_write_without_catalog(spark, folder, rows):
    warehouse = Warehouse(spark, folder)
    warehouse.replace("things", rows.limit(0), "id")
    assert_rows(
        warehouse.statistics("things"),
        [(name, 0, 0, None, None) for name in rows.columns],
    )
    warehouse.insert("things", rows)
    warehouse.insert(
        "things", make_df(spark, "id string, kind int", [("id 5", 10), ("", None)])
    )
    expected = [("id", 62, 0, "", "id 9"), ("kind", 62, 21, "0", "10")]
    assert spark.catalog.listTables(warehouse.database, "things") == []
    stats_df = Warehouse(spark.newSession(), folder).statistics("things")
    assert_rows(stats_df, expected)
    assert stats_df.inputFiles() == [] and warehouse.superseded_folders("things") == []
    warehouse.analyze("things")
    assert_rows(warehouse.statistics("things"), expected)


def test_stored_statistics_prevent_broadcast_of_large_compressed_table(
    spark, folder, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "50000")
    warehouse = Warehouse(spark, folder, segments=1)
    crm_dfs = {table.name: make_df(spark, table, []) for table in CRM_TABLES}
    crm_dfs["deals"] = make_df(spark, DEALS, [deal("A")])

    def count_broadcast_hints(sector):
        crm_dfs["accounts"] = make_df(
            spark, ACCOUNTS, [{"account": "Acme", "sector": sector}]
        )
        copy_tables(crm_dfs, warehouse)
        plan = build_warehouse_reports(warehouse)._jdf.queryExecution().analyzed()
        return plan.toString().count("=broadcast")

    assert (count_broadcast_hints("retail"), count_broadcast_hints("x" * 60_000)) == (
        4,
        2,
    )


def test_inspect_reports_stored_layout_without_modifying_files(spark, tmp_path, rows):
    location = str(tmp_path / "warehouse")
    with pytest.raises(LookupError, match="no table"):
        inspect_warehouse(spark, location)
    assert not Path(location).exists()
    warehouse = Warehouse(spark, location)
    warehouse.replace("nulls", rows.filter("kind IS NULL"), "kind")
    warehouse.replace("plain", rows, None)
    Warehouse(spark, location, 1).create("empty", rows.schema, "id")
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert collect_tuples(
        warehouse_inspect(spark, "no sources are read", location)
    ) == [
        ("empty", 0, "id", 0, None, None),
        *[("nulls", n, "kind", 20 * (n == 2), 100 * (n == 2), 1.0) for n in range(4)],
        ("plain", 0, None, 60, 100, 1.0),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_restore_layout_restores_all_three_tables(spark, awkward_dir, folder):
    warehouse_restore_layout(spark, awkward_dir, folder)
    for table in (DEALS, ACCOUNTS, SALES_TEAMS):
        assert_segmented_by_key(Warehouse(spark, folder), table.name, table.key, 4)
        source_rows = collect_tuples(*read_tables(spark, awkward_dir, table))
        assert_rows(Warehouse(spark, folder).scan(table.name), source_rows)


def test_failed_or_unpublished_write_leaves_table_unchanged(spark, folder, rows):
    warehouse = Warehouse(spark, folder)
    warehouse.replace("things", rows, "id")
    warehouse.stage("things", rows.limit(1), "kind")
    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('lost'), 1) AS kind"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("things", failing_df, "kind")
    assert_segmented_by_key(warehouse, "things", "id", 4)
    assert_rows(warehouse.table("things"), ROWS)


def test_sql_resolves_tables_missing_from_catalog(spark, tmp_path, rows):
    location = str(tmp_path / "it's a folder")
    warehouse = Warehouse(spark, location)
    warehouse.replace("things", rows, "id")
    spark.sql(f"DROP TABLE {warehouse.catalog_name('things')}")
    assert_rows(Warehouse(spark, location).sql("SELECT * FROM things"), ROWS)
    assert spark.catalog.currentDatabase() == "default"


def test_relative_path_resolves_to_same_warehouse(spark, folder, rows):
    Warehouse(spark, os.path.relpath(folder)).replace("things", rows, "id")
    assert_rows(Warehouse(spark, folder).scan("things"), ROWS)


def test_insert_is_positional_and_create_if_absent_preserves_table(spark, folder, rows):
    warehouse = Warehouse(spark, folder)
    warehouse.create("things", rows.schema, "id")
    warehouse.insert("things", rows.toDF("kind", "id"))
    warehouse.create("things", rows.schema, "id", if_absent=True)
    assert_rows(warehouse.table("things"), ROWS)
    warehouse.create("things", rows.schema, "id")
    assert warehouse.table("things").count() == 0


def test_rejects_unknown_and_unsafe_identifiers(spark, folder, rows):
    warehouse = Warehouse(spark, folder)
    with pytest.raises(LookupError):
        warehouse.scan("absent")
    with pytest.raises(ValueError, match="identifier"):
        warehouse.replace("../elsewhere", rows, "id")
    with pytest.raises(ValueError, match="no column"):
        warehouse.replace("things", rows, "absent")


def test_constraint_violation_leaves_target_table_unchanged(spark, folder):
    warehouse = Warehouse(spark, folder)

    def load_changes(*records):
        changes_df = make_df(spark, DEAL_CHANGES, records)
        changes.validate_and_load(
            warehouse, "staged", changes_df, DEALS.key, changes.STAGING_RULES
        )

    load_changes(make_change(1, 0, "A"))
    with pytest.raises(ConstraintError):
        load_changes(make_change(2, 0, "B"), make_change(3, 1, "B"))
    assert_rows(warehouse.scan("staged").select(DEALS.key), [("A",)])


@pytest.mark.parametrize("limit", ["-1", "1m"], ids=["shuffled", "broadcast"])
def test_merge_is_independent_of_batch_order(
    spark, awkward_dir, folder, configure, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    num_segments = 2
    deals_df, changes_df = read_tables(spark, awkward_dir, DEALS, DEAL_CHANGES)
    warehouse = Warehouse(spark, folder, num_segments)
    warehouse.replace(DEALS.name, deals_df, DEALS.key)
    for batch_filter in ("change_id % 2 = 0", "change_id % 2 = 1", "change_id < 12"):
        changes.merge_changes(warehouse, changes_df.filter(batch_filter))
    assert_matches_sql(
        warehouse.table(DEALS.name).drop("changed_at"), awkward_dir, "deals_upsert"
    )
    assert_segmented_by_key(warehouse, DEALS.name, DEALS.key, num_segments)
    assert_rows(
        warehouse.scan(changes.QUARANTINE_TABLE).select("change_id"),
        zip([10, 11, 12, 13]),
    )


def test_end_to_end_job_can_rerun_after_failed_publish(
    spark, awkward_dir, folder, monkeypatch
):
    original_publish = Warehouse.publish

    def fail_on_deals_publish(warehouse, name, staged):
        if warehouse.location.endswith("warehouse") and name == DEALS.name:
            raise RuntimeError("stopped")
        original_publish(warehouse, name, staged)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Warehouse, "publish", fail_on_deals_publish)
        crm_end_to_end(spark, awkward_dir, folder)
    assert_matches_sql(
        crm_end_to_end(spark, awkward_dir, folder), awkward_dir, "crm_end_to_end"
    )


def test_export_is_globally_sorted_across_files(spark, sample_dir, folder):
    row_count = deals_sorted_export(spark, sample_dir, folder).count()
    files = sorted(Path(folder).glob("*/*.parquet"))
    sequence_numbers = [
        n for file in files for n in pq.read_table(file)["seq_no"].to_pylist()
    ]
    assert len(files) > 1
    assert sequence_numbers == list(range(1, row_count + 1))


def test_top_groups_can_count_distinct_ids(spark):
    deals_df = make_df(
        spark, DEALS, [deal("A", value=1), deal("A", value=2, account="Sub"), deal("B")]
    )
    account_rows = [{"account": "Acme"}, {"account": "Sub", "subsidiary_of": "Acme"}]
    accounts_df = make_df(spark, ACCOUNTS, account_rows)
    assert collect_tuples(top_groups(deals_df, accounts_df, ids_repeat=True)) == [
        ("Acme", 2, 3)
    ]
