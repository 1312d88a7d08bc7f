"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyhouse.plans.arrays.spread import approx_array_histogram
from tallyhouse.plans.arrays.statistics import single_scan_statistics
from tallyhouse.plans.crm import reports
from tallyhouse.plans.crm.changes import reconcile_deals
from tallyhouse.plans.crm.key_choice import approx_hot_keys
from tallyhouse.plans.crm.layouts import colocated_join, aggregate_by_account
from tallyhouse.plans.crm.table_statistics import approx_column_distincts
from tallyhouse.plans.games.catalog import (
    casino_rtp_comparison,
    catalog_risk_tiers,
    top_games_per_category,
)
from tallyhouse.plans.games.previews import detail_rows
from tallyhouse.schemas import DEALS
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import get_executed_plan, get_shuffle_columns


def test_top_company_groups_uses_pushdown_pruning_broadcast_and_top_k(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(reports.top_company_groups(spark, sample_dir))
    assert "EqualTo(deal_stage,Won)" in plan
    assert "struct<account:string,deal_stage:string,close_value:decimal(14,2)>" in plan
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("report", [reports.sales_funnel, reports.top_company_groups])
def test_aggregates_before_joining_large_accounts_table(
    spark, sample_dir, nothing_is_small, report
):
    plan = get_executed_plan(report(spark, sample_dir))
    assert "Broadcast" not in plan
    assert re.search(r"SortMergeJoin.*HashAggregate\(keys=\[account#", plan, re.DOTALL)


def test_bucketed_join_avoids_shuffle(spark, sample_dir):
    plan = get_executed_plan(colocated_join(spark, sample_dir))
    assert plan.count("Bucketed: true") == 2
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_hot_account_is_aggregated_across_multiple_tasks(spark, folder):
    warehouse = Warehouse(spark, folder, segments=2)
    account_expr = "if(id % 3 = 0, 'Hot', string(id)) AS account"
    deal_exprs = [account_expr, "'Won' AS deal_stage", "1.0 AS close_value"]
    warehouse.replace(
        "deals", spark.range(600, numPartitions=6).selectExpr(*deal_exprs), "account"
    )
    deals_df = warehouse.scan("deals")
    assert (
        deals_df.filter("account = 'Hot'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )
    plan = get_executed_plan(aggregate_by_account(deals_df))
    assert (
        re.search(r"Exchange.*partial_count", plan, re.DOTALL)
        and "Bucketed: true" not in plan
    )


def test_reconcile_deals_shuffles_flat_columns_once_per_table(spark, awkward_dir):
    shuffles = get_shuffle_columns(reconcile_deals(spark, awkward_dir))
    assert len(shuffles) == 2 and DEALS.columns in shuffles


@pytest.mark.parametrize(
    "job", [approx_array_histogram, approx_column_distincts, approx_hot_keys]
)
def test_sketches_scan_at_full_parallelism_and_merge_in_two_stages(
    spark, sample_dir, job
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert "Coalesce" not in plan and "hashpartitioning(_lane" in plan


def test_casino_comparison_joins_on_game_and_tiles_without_rescanning_catalog(
    spark, sample_dir
):
    comparison_df = casino_rtp_comparison(spark, sample_dir)
    plan = get_executed_plan(comparison_df)
    assert "Window" not in plan and re.search(
        r"SortMergeJoin \[item#\d+, tile_a#\w+, tile_b", plan
    )
    assert not any("game_catalog" in path for path in comparison_df.inputFiles())


def test_statistics_scan_single_column_once(spark, sample_dir):
    plan = get_executed_plan(single_scan_statistics(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("ReadSchema: struct<x:bigint>") == 1
    assert plan.count("Exchange") == 1


def test_message_json_is_parsed_once(spark, sample_dir):
    assert get_executed_plan(detail_rows(spark, sample_dir)).count("from_json") == 1


@pytest.mark.parametrize("job", [detail_rows, catalog_risk_tiers])
def test_plan_has_no_python_udfs(spark, sample_dir, job):
    assert "Python" not in get_executed_plan(job(spark, sample_dir))


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(top_games_per_category(spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
