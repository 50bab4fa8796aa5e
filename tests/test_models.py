"""Test that the models outperform their baselines on held-out days without data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from adloom.models import anomalies, click_rate, spend_forecast
from adloom.queries import learned
from adloom.queries.definitions import render_sql
from adloom.sources.landing import Landing
from tests.builders import make_stored_row
from tests.support import make_df, collect_rows, query_duckdb, values_of


def log_loss(rows: list[dict]) -> float:
    likelihoods = [
        row["click_probability"] if row["clicked"] else 1 - row["click_probability"]
        for row in rows
    ]
    return -sum(map(math.log, likelihoods)) / len(rows)


def test_click_model_beats_network_baseline_and_is_deterministic(
    spark, data_dir, warehouse, tmp_path
):
    baseline = query_duckdb(data_dir, render_sql("baseline_click_rates"))
    repartitioned_df = Landing(spark, data_dir)["ad_events"].repartition(5)

    scores = collect_rows(
        learned.learned_click_rate(spark, data_dir).orderBy("event_id")
    )
    rerun_df = click_rate.run(
        repartitioned_df, warehouse, date(2024, 3, 27), str(tmp_path / "model")
    )

    assert [(row["event_id"], row["clicked"]) for row in scores] == [
        (r["event_id"], r["clicked"]) for r in baseline
    ]
    assert log_loss(scores) < log_loss(baseline)
    assert collect_rows(rerun_df.select(*scores[0]).orderBy("event_id")) == scores
    losses = warehouse.read(click_rate.LOSSES_TABLE).first()
    assert (losses.model_log_loss, losses.baseline_log_loss) == pytest.approx(
        (log_loss(scores), log_loss(baseline))
    )


def test_click_model_scores_null_and_unseen_values_without_training_data(
    land, warehouse, tmp_path
):
    impression = {"event_type": "impression", "event_time": datetime(2024, 4, 1)}
    landing = land(
        ad_events=[
            impression | {"event_id": 1},
            impression | {"event_id": 2, "network": "new"},
        ]
    )

    scores_df = click_rate.run(
        landing["ad_events"], warehouse, date(2024, 3, 27), str(tmp_path / "model")
    )

    assert values_of(scores_df, "click_probability") == pytest.approx([0.5, 0.5])


def test_spend_forecast_beats_naive_baseline(spark, data_dir):
    expected = query_duckdb(data_dir, render_sql("held_out_spend"))

    rows = collect_rows(
        learned.learned_spend_forecast(spark, data_dir).orderBy(
            "adset_id", "date_start"
        )
    )

    forecasts = [row.pop("forecast") for row in rows]
    assert rows == expected
    assert all(0 <= forecast < math.inf for forecast in forecasts)
    absolute_error = sum(
        abs(forecast - row["actual"])
        for forecast, row in zip(forecasts, rows, strict=True)
    )
    assert absolute_error < sum(abs(row["last_spend"] - row["actual"]) for row in rows)


def test_spend_forecast_does_not_leak_same_day_or_future_data(
    spark, data_dir, warehouse
):
    history_df = Landing(spark, data_dir)["stored_insights"]
    perturbed_df = history_df.withColumn(
        "spend", expr("spend * if(date_start >= DATE '2024-03-25', 50, 1)")
    )

    before_df = spend_forecast.run(history_df, warehouse, date(2024, 3, 20)).filter(
        "date_start <= DATE '2024-03-25'"
    )
    model = spend_forecast.load_model(warehouse)
    after_df = spend_forecast.run(perturbed_df, warehouse, date(2024, 3, 20)).filter(
        "date_start <= DATE '2024-03-25'"
    )

    assert spend_forecast.load_model(warehouse) == model
    assert max(model.weekday_factors[5:]) < min(model.weekday_factors[:5])
    columns = ("adset_id", "date_start", "forecast")
    assert values_of(after_df, *columns) == values_of(before_df, *columns)


def test_forecasts_stay_finite_after_invalid_spend_and_skip_paused_ad_sets(
    land, warehouse
):
    spends = {
        17: [-5.0],
        18: [math.inf],
        19: [math.nan],
        20: [2.0, 4.0, 4.0],
        21: [None],
        27: [0.0],
        35: [1.0],
    }
    rows = [
        make_stored_row(date(2024, 2, 29) + timedelta(day), spend=spend)
        for day in spends
        for spend in spends[day]
    ]

    forecasts_df = spend_forecast.run(
        land(stored_insights=rows)["stored_insights"], warehouse, date(2024, 3, 20)
    )

    assert values_of(forecasts_df, "date_start", "actual") == [
        (date(2024, 3, 20), 4.0),
        (date(2024, 3, 27), 0.0),
    ]
    assert all(
        0 <= forecast < math.inf for forecast in values_of(forecasts_df, "forecast")
    )


def test_detects_injected_anomalies_and_ignores_weekend_seasonality(spark, warehouse):
    # Synthetic delivery data with lower weekend volume. Each account has six ad groups and its own
    # injected anomalies; None marks a missing row.
    rng = random.Random(7)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(56)]
    anomaly_factors = {
        0: {},
        1: {(0, 10): 8, (1, 23): 0.05} | {(group, 30): None for group in range(4)},
        2: {(group, 55): None for group in range(5)},
        3: {(group, 17): 0.5 for group in range(6)},
        4: {(2, day): None for day in range(45, 56)},
        5: {(3, day): None for day in range(50)} | {(3, 53): 9},
    }
    rows = [
        (
            account,
            f"g{group}",
            day,
            int(
                1000
                * (0.4 if day.weekday() > 4 else 1)
                * rng.uniform(0.9, 1.1)
                * factor
            ),
        )
        for account, factors in anomaly_factors.items()
        for group in range(6)
        for offset, day in enumerate(days)
        if (factor := factors.get((group, offset), 1)) is not None
    ]
    rows += [
        (6, "alone", day, 400 if day.weekday() > 4 else 1000)
        for day in days
        if day != days[20]
    ]
    rows += [
        (1, None, days[0], 5),
        (7, "short", days[0], 10**6),
        (7, "blank", days[1], None),
    ]
    main_report_df = make_df(
        spark,
        "account_id BIGINT, ad_group_id STRING, date DATE, impressions BIGINT",
        rows,
    )

    alerts_df = anomalies.run(main_report_df, warehouse, days[-1] + timedelta(1))

    assert values_of(alerts_df, "account_id", "date", "ad_group_id", "alert") == [
        (1, days[10], "g0", "spike"),
        (1, days[23], "g1", "drop"),
        (1, days[30], None, "half_loaded"),
        (2, days[55], None, "half_loaded"),
        (3, days[17], None, "half_loaded"),
        (4, days[45], "g2", "stopped"),
        (5, days[53], "g3", "spike"),
        (6, days[20], None, "half_loaded"),
    ]
    fallback_baselines_df = warehouse.read(anomalies.BASELINES_TABLE).filter(
        "basis <> 'own'"
    )
    assert values_of(fallback_baselines_df, "ad_group_id", "basis") == [
        ("blank", "no_figures"),
        ("g3", "account"),
        ("short", "too_few_days"),
    ]


def test_main_report_anomalies_deviate_strongly_from_expected(spark, data_dir):
    alerts = [
        row
        for row in collect_rows(learned.learned_delivery_anomalies(spark, data_dir))
        if row["ad_group_id"]
    ]

    assert {row["alert"] for row in alerts} == {"spike", "drop", "stopped"}
    assert all(
        not 0.5 < (row["impressions"] or 0) / row["expected_impressions"] < 2
        for row in alerts
    )
