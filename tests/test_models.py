"""Tests that evaluate the models on held-out data using independently computed metrics."""

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from tallyhouse.equivalent_sql import load_sql
from tallyhouse.plans.models import deal_models, peer_groups, volatility
from tallyhouse.schemas import ACCOUNTS, GAME_CATALOG
from tallyhouse.sources.tables import read_crm, read_table
from tests.building import make_df
from tests.comparing import assert_rows, query_duckdb, collect_tuples

IS_OPEN = "deal_stage IN ('Prospecting', 'Engaging')"
IS_RECENT = "close_date >= DATE '2025-01-01'"


def join_with_expected(scores_df, data_dir, sql):
    """Join the scores to the expected rows, asserting a one-to-one match on key and subset."""
    expected = query_duckdb(data_dir, sql).to_pandas()
    joined = scores_df.toPandas().merge(
        expected, how="outer", validate="1:1", indicator=True
    )
    assert (joined["_merge"] == "both").all()
    return joined


def win_scores(spark, data_dir, folder):
    sql = f"""
        SELECT opportunity_id, if({IS_OPEN}, 'open', 'test') AS subset, deal_stage = 'Won' AS won
        FROM deals WHERE {IS_OPEN} OR deal_stage IN ('Won', 'Lost') AND {IS_RECENT}
    """
    scores = join_with_expected(
        deal_models.deal_win_model(spark, data_dir, folder), data_dir, sql
    )
    assert scores.win_probability.between(0, 1).all()
    return scores


def value_scores(spark, data_dir, folder):
    sql = f"""
        SELECT opportunity_id, if({IS_OPEN}, 'open', 'test') AS subset,
               close_value::DOUBLE AS paid, sales_price::DOUBLE AS price
        FROM deals JOIN products USING (product)
        WHERE {IS_OPEN} OR deal_stage = 'Won' AND close_value > 0 AND {IS_RECENT}
    """
    scores = join_with_expected(
        deal_models.deal_value_model(spark, data_dir, folder), data_dir, sql
    )
    assert ((scores.predicted_value > 0) & np.isfinite(scores.predicted_value)).all()
    return scores


def volatility_scores(spark, data_dir, folder):
    sql = f"""
        SELECT row_no, volatility_label,
               if(volatility_label IN {volatility.LABELS}, 'test', 'unlabelled') AS subset
        FROM ({load_sql("catalog_risk_tiers")}) JOIN game_catalog USING (row_no)
        WHERE subset = 'unlabelled' OR contains(release_year, '2025')
    """
    scores = join_with_expected(
        volatility.volatility_model(spark, data_dir, folder), data_dir, sql
    )
    assert scores.predicted_volatility.isin(volatility.LABELS).all()
    return scores


def test_win_model_meets_auc_and_calibration_thresholds(spark, sample_dir, folder):
    holdout = win_scores(spark, sample_dir, folder).query("subset == 'test'")
    n_won = holdout.won.sum()
    n_lost = (~holdout.won).sum()
    auc = (
        holdout.win_probability.rank()[holdout.won].sum() - n_won * (n_won + 1) / 2
    ) / (n_won * n_lost)
    assert auc >= 0.7
    assert holdout.win_probability.mean() == pytest.approx(holdout.won.mean(), abs=0.03)
    metrics = deal_models.WinModel(spark, folder).store.quality()
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_value_model_beats_list_price_baseline(spark, sample_dir, folder):
    holdout = value_scores(spark, sample_dir, folder).query("subset == 'test'")
    median_error = (holdout.predicted_value / holdout.paid - 1).abs().median()
    assert median_error <= 0.06 < (holdout.price / holdout.paid - 1).abs().median()
    metrics = deal_models.ValueModel(spark, folder).store.quality()
    assert metrics["median_relative_error"] == pytest.approx(median_error, abs=0.002)


def test_volatility_model_meets_accuracy_threshold(spark, sample_dir, folder):
    holdout = volatility_scores(spark, sample_dir, folder).query("subset == 'test'")
    accuracy = (holdout.predicted_volatility == holdout.volatility_label).mean()
    assert accuracy >= 0.7
    metrics = volatility.VolatilityModel(spark, folder).store.quality()
    assert metrics["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("scores", [win_scores, value_scores, volatility_scores])
def test_models_score_all_edge_case_rows(spark, awkward_dir, folder, scores):
    assert len(scores(spark, awkward_dir, folder)) > 0


@pytest.mark.parametrize("kind", [deal_models.WinModel, deal_models.ValueModel])
def test_holdout_labels_do_not_leak_into_deal_models(spark, awkward_dir, folder, kind):
    crm = read_crm(spark, awkward_dir)
    model = kind(spark, folder)
    model.train(crm)
    scores = collect_tuples(model.score(crm))
    model.train({**crm, "deals": crm["deals"].where(f"NOT {IS_RECENT}")})
    assert_rows(model.score(crm), scores)


def test_model_trained_on_empty_input_still_scores(spark, awkward_dir, folder):
    catalog_df = read_table(spark, awkward_dir, GAME_CATALOG)
    model = volatility.VolatilityModel(spark, folder)
    with pytest.raises(LookupError):
        model.score(catalog_df)
    model.train(catalog_df.limit(0))
    assert model.score(catalog_df).where(isnull("predicted_volatility")).count() == 0


def test_forecast_covers_all_open_deals_with_known_products(spark, sample_dir):
    sql = f"""
        SELECT regional_office, deal_stage, count(*) AS open_deals,
               sum(sales_price)::DOUBLE AS at_list_price
        FROM deals JOIN products USING (product) LEFT JOIN sales_teams USING (sales_agent)
        WHERE {IS_OPEN} GROUP BY ALL
    """
    forecast = join_with_expected(
        deal_models.revenue_forecast(spark, sample_dir), sample_dir, sql
    )
    history_sql = """
        SELECT avg((deal_stage = 'Won')::INT),
               sum(least(close_value, 2 * sales_price)) / sum(sales_price)
        FROM deals JOIN products USING (product)
        WHERE deal_stage IN ('Won', 'Lost') AND close_value >= 0
    """
    ((win_rate, revenue_ratio),) = collect_tuples(query_duckdb(sample_dir, history_sql))
    totals = forecast.sum(numeric_only=True)
    assert totals.expected_wins / totals.open_deals == pytest.approx(win_rate, abs=0.03)
    assert totals.expected_revenue / totals.at_list_price == pytest.approx(
        revenue_ratio, abs=0.05
    )


def test_account_clusters_are_compact(spark, sample_dir):
    sql = """
        SELECT account, (employees > 0 AND revenue > 0 AND year_established IS NOT NULL) IS TRUE
            AS usable, employees, revenue::DOUBLE AS revenue, year_established
        FROM accounts
    """
    accounts = join_with_expected(
        peer_groups.account_clusters(spark, sample_dir), sample_dir, sql
    )
    assert (accounts.cluster_no.notna() == accounts.usable).all()
    usable = accounts[accounts.usable]
    features = np.c_[
        np.log(usable.employees), np.log(usable.revenue), usable.year_established
    ]
    features, labels = (features - features.mean(0)) / features.std(
        0
    ), usable.cluster_no.to_numpy(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == cluster].mean(0) for cluster in range(4)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("usable", [0, 3])
def test_clustering_handles_few_or_identical_accounts(spark, folder, usable):
    identical_rows = [(f"same {i}", "retail", 2000, 5, 5) for i in range(usable)]
    accounts_df = make_df(
        spark, ACCOUNTS, [*identical_rows, ("no staff", "retail", 2000, 5, 0)]
    )
    model = peer_groups.PeerGroupModel(spark, folder)
    model.train(accounts_df)
    expected = [(name, True, 0) for name, *_ in identical_rows] + [
        ("no staff", False, None)
    ]
    assert_rows(model.assign(accounts_df), expected)
