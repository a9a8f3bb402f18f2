"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.models import conversion, forecast, segments
from tallybook.queries import predictions, sales
from tallybook.queries.sales_sql import INVOICES_WITH_STATE, LEADS
from tallybook.queries.sql_terms import STORED_DOCUMENTS
from tallybook.sources.tables import DataFolder
from tests.support import (
    sort_rows,
    collect_sorted_rows,
    connect_duckdb,
    table,
    collect_sorted_values,
)


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_approx_active_clients_are_within_five_percent(spark, data_dir):
    periods_expr = (
        "unnest([strftime(date_issued, '%Y-%m'), strftime(date_issued, '%Y'), 'all'])"
    )
    activity_sql = f"SELECT {periods_expr} AS period, full_name FROM {STORED_DOCUMENTS} WHERE date_issued IS NOT NULL"
    counts_sql = f"SELECT period, count(*), count(DISTINCT full_name) FROM ({activity_sql}) WHERE full_name IS NOT NULL GROUP BY 1"
    actual = collect_sorted_rows(sales.approx_active_clients(spark, data_dir))
    expected = sort_rows(run_reference_query(data_dir, counts_sql))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(approx[2] - exact[2]) <= max(2, 0.05 * exact[2])
        for approx, exact in zip(actual, expected)
    )


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    totals = defaultdict(list)
    for day, total in run_reference_query(
        data_dir, "SELECT date_issued, total FROM stored_invoices ORDER BY total"
    ):
        if day and total is not None:
            totals[f"{day:%Y-%m}"].append(total)
            totals["all"].append(total)
    actual = collect_sorted_rows(sales.approx_invoice_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (month, len(values)) for month, values in totals.items()
    )
    for month, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.ceil((probability - 0.01) * count - 1)
            max_rank = math.floor((probability + 0.01) * count + 1)
            assert value in totals[month][max(min_rank, 1) - 1 : max_rank]


def assert_heavy_hitters(approx_counts, exact_counts):
    total_rows = exact_counts.total()
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= set(approx_counts)
    assert all(
        exact_counts[name] >= 0.0025 * total_rows
        and abs(approx_counts[name] - exact_counts[name]) <= 0.001 * total_rows
        for name in approx_counts
    )


def test_approx_busiest_clients_finds_heavy_hitters(spark, data_dir):
    counts_sql = "SELECT full_name, count(*) FROM stored_estimates WHERE full_name IS NOT NULL GROUP BY 1"
    assert_heavy_hitters(
        dict(collect_sorted_rows(sales.approx_busiest_clients(spark, data_dir))),
        Counter(dict(run_reference_query(data_dir, counts_sql))),
    )


class TestLeadConversion:
    def test_scores_every_lead_in_holdout_year(self, spark, data_dir):
        scored_rows = collect_sorted_rows(
            predictions.lead_conversion_model(spark, data_dir)
        )
        leads_sql = f"SELECT full_name, start_date, coalesce(days <= 90, false) FROM {LEADS} WHERE year(start_date) = 2024"
        assert [row[:3] for row in scored_rows] == sort_rows(
            run_reference_query(data_dir, leads_sql)
        )
        converted, probability = (
            np.array([row[column] for row in scored_rows]) for column in (2, 3)
        )
        assert ((probability >= 0) & (probability <= 1)).all()
        if len(scored_rows) >= 1000:
            roc_auc = (probability[converted, None] > probability[~converted]).mean()
            assert roc_auc > 0.65
            assert abs(probability.mean() - converted.mean()) < 0.04

    def test_holdout_labels_do_not_leak_into_training(self, spark, sample_dir):
        data = DataFolder(spark, sample_dir)
        holdout_period = (date(2024, 1, 1), date(2024, 12, 31))
        leads = conversion.build_lead_features(
            data.clients, data.estimates, data.invoices
        )
        flipped_labels_df = leads.withColumn(
            "converted",
            F.col("converted") != (F.col("start_date") >= holdout_period[0]),
        )
        baseline_scores, flipped_label_scores = (
            dict(
                collect_sorted_rows(
                    conversion.predict_conversion(df, *holdout_period),
                    "full_name",
                    "probability",
                )
            )
            for df in (leads, flipped_labels_df)
        )
        assert baseline_scores == pytest.approx(flipped_label_scores, abs=1e-6)


class TestForecast:
    def test_reports_actuals_and_beats_seasonal_naive_baseline(self, spark, data_dir):
        forecast_rows = collect_sorted_rows(
            predictions.monthly_value_forecast(spark, data_dir)
        )
        totals_sql = f"SELECT state, strftime(date_issued, '%Y-%m'), sum(total) FROM {INVOICES_WITH_STATE} GROUP BY ALL"
        totals = Counter(
            {
                (state, month): total or 0
                for state, month, total in run_reference_query(data_dir, totals_sql)
            }
        )
        assert [row[:4] for row in forecast_rows] == [
            (
                state,
                f"2025-0{month_number}",
                totals[state, f"2025-0{month_number}"],
                totals[state, f"2024-0{month_number}"],
            )
            for state in sorted({state for state, month in totals if month < "2025"})
            for month_number in range(1, 7)
        ]
        actual, last_year, predicted = np.array(
            [row[2:] for row in forecast_rows], dtype=float
        ).T
        assert np.isfinite(predicted).all()
        if data_dir.endswith("sf0.1"):
            assert (
                np.abs(predicted - actual).sum()
                < 0.8 * np.abs(last_year - actual).sum()
            )

    def test_future_invoices_do_not_leak_into_forecast(self, spark, sample_dir):
        data = DataFolder(spark, sample_dir)
        start = date(2025, 1, 1)
        with_future, without_future = (
            collect_sorted_rows(
                forecast.forecast_by_state(invoices, data.clients, start),
                "state",
                "month",
                "forecast",
            )
            for invoices in (
                data.invoices,
                data.invoices.filter(F.col("date_issued") < start),
            )
        )
        assert with_future == without_future

    def test_uses_full_invoice_history(self, spark, sample_dir):
        data = DataFolder(spark, sample_dir)
        start = date(2025, 1, 1)
        full_history_total, recent_history_total = (
            collect_sorted_rows(
                forecast.forecast_by_state(invoices, data.clients, start).agg(
                    F.sum("forecast")
                )
            )[0][0]
            for invoices in (
                data.invoices,
                data.invoices.filter("date_issued >= '2020-01-01'"),
            )
        )
        assert full_history_total != pytest.approx(
            recent_history_total
        ) and full_history_total == pytest.approx(recent_history_total, rel=0.1)

    def test_extrapolates_trend_and_seasonality(self):
        time = np.arange(54)
        series = (100 + 5 * time) * (1 + 0.3 * np.sin(time * np.pi / 6))
        assert forecast.forecast_series(series[:48], 6) == pytest.approx(
            series[48:], rel=1e-3
        )

    @pytest.mark.parametrize("history", [[0] * 48, [-5] * 48, [7], [0] * 47 + [1]])
    def test_degenerate_histories_give_finite_values(self, history):
        assert np.isfinite(
            forecast.forecast_series(np.array(history, dtype=float), 6)
        ).all()


class TestClusters:
    def test_clusters_are_compact_and_assigned_by_nearest_centroid(
        self, spark, data_dir
    ):
        actual = collect_sorted_rows(
            predictions.customer_value_clusters(spark, data_dir)
        )
        rfm_sql = """SELECT full_name, DATE '2025-06-30' - max(date_issued), count(*), coalesce(sum(total), 0)
            FROM stored_invoices WHERE full_name IS NOT NULL AND date_issued <= DATE '2025-06-30' GROUP BY 1"""
        assert [row[:4] for row in actual] == sort_rows(
            run_reference_query(data_dir, rfm_sql)
        )

        recency, frequency, monetary, labels = np.array(
            [row[1:] for row in actual], dtype=float
        ).T
        features = np.column_stack(
            [recency, np.log1p(frequency), np.log1p(monetary.clip(0))]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            squared_distances[np.arange(len(features)), labels.astype(int)].sum()
            <= 0.4 * (features**2).sum()
        )
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95

    @pytest.mark.parametrize(
        ("totals", "clusters"), [([5], 1), ([5, 5, 5], 1), ([5, 5, 900], 2)]
    )
    def test_fewer_distinct_customers_than_clusters(self, spark, totals, clusters):
        day = date(2025, 1, 1)
        rows = [
            {"full_name": str(n), "total": Decimal(total), "date_issued": day}
            for n, total in enumerate(totals)
        ]
        clustered_df = segments.cluster_by_rfm(
            table(spark, "stored_invoices", rows), day
        )
        assert len(set(collect_sorted_values(clustered_df, "cluster"))) == clusters
