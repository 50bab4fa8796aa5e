"""Validate sketch estimates against exact results and the Markov model against value iteration."""

from collections import Counter, defaultdict
from itertools import pairwise, takewhile

import pytest
from pyspark.sql.functions import length

from adloom.plans import sketches
from adloom.queries import delivery, event_streams
from adloom.queries.definitions import render_sql
from tests import odd_rows
from tests.support import collect_rows, query_duckdb


@pytest.fixture(scope="module", params=["given log", "odd log"])
def data_dir(request, data_dir, land) -> str:
    if request.param == "given log":
        return data_dir
    return land(
        ad_events=odd_rows.make_events(), ad_accounts=odd_rows.make_accounts()
    ).root


def index_by_key(rows: list[dict], *keys: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_close(
    estimates: dict, exact: dict, column: str, scale: str | None = None
) -> None:
    """Assert that at least 95% of estimates are within max(5%, 2) of the exact value, and all within max(15%, 5)."""
    assert exact and estimates.keys() == exact.keys()
    errors = [
        (abs(estimates[key][column] - row[column]), row[scale or column])
        for key, row in exact.items()
    ]
    assert all(error <= max(0.15 * size, 5) for error, size in errors)
    assert sum(error <= max(0.05 * size, 2) for error, size in errors) >= 0.95 * len(
        errors
    )


def test_reach_by_level_is_within_tolerance(spark, data_dir):
    exact_sql = render_sql("exact_reach_levels")
    estimates = index_by_key(
        collect_rows(delivery.approx_reach_levels(spark, data_dir)), "scope", "scope_id"
    )

    assert_close(
        estimates,
        index_by_key(query_duckdb(data_dir, exact_sql), "scope", "scope_id"),
        "reach",
    )


def test_trailing_reach_is_within_tolerance(spark, data_dir):
    exact_sql = render_sql("exact_trailing_reach")
    estimates = index_by_key(
        collect_rows(delivery.approx_reach_trailing(spark, data_dir)),
        "account_id",
        "date",
    )

    for column in ("reach_1d", "reach_14d", "reach_90d"):
        assert_close(
            estimates,
            index_by_key(query_duckdb(data_dir, exact_sql), "account_id", "date"),
            column,
        )


def test_audience_overlap_is_within_tolerance(spark, data_dir):
    exact_sql = render_sql("exact_audience_overlap")
    keys = ("account_id", "network_a", "network_b")
    estimates = index_by_key(
        collect_rows(delivery.approx_audience_overlap(spark, data_dir)), *keys
    )

    for column in ("reach_either", "reach_both"):
        assert_close(
            estimates,
            index_by_key(query_duckdb(data_dir, exact_sql), *keys),
            column,
            scale="reach_either",
        )
    assert all(
        0 <= row["reach_both"] <= row["reach_either"] for row in estimates.values()
    )


def test_streaming_campaign_reach_is_within_tolerance(spark, data_dir):
    exact_sql = render_sql("exact_campaign_reach")
    keys = ("campaign_id", "first_date", "last_date")
    estimates = index_by_key(
        collect_rows(event_streams.stream_campaign_reach(spark, data_dir)), *keys
    )

    assert_close(
        estimates, index_by_key(query_duckdb(data_dir, exact_sql), *keys), "reach"
    )


def test_sketches_stay_small_and_accurate_for_large_audiences(spark):
    events_df = spark.range(600_000).selectExpr(
        "'impression' AS event_type",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS event_time",
        *[f"1L AS {name}" for name in ("account_id", "campaign_id", "ad_group_id")],
        "if(id < 300000, 'search', 'video') AS network",
        "if(id < 300000, id, id - 100000) AS user_id",
    )

    overlap = sketches.estimate_audience_overlap(events_df).first()

    assert overlap.reach_either == pytest.approx(500_000, rel=0.05)
    assert overlap.reach_both == pytest.approx(100_000, rel=0.1)
    assert [
        row.reach for row in sketches.estimate_reach_by_level(events_df).collect()
    ] == pytest.approx([500_000] * 4, rel=0.05)
    assert (
        sketches.build_daily_sketches(events_df).select(length("users")).first()[0]
        < 10_000
    )


def test_cpm_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    keys = ("currency_code", "network", "country", "device_platform")
    exact = index_by_key(query_duckdb(data_dir, render_sql("impression_prices")), *keys)
    estimates = index_by_key(
        collect_rows(delivery.approx_cpm_quantiles(spark, data_dir)), *keys
    )

    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        prices = exact[key]["prices"]
        assert row["impressions"] == len(prices)
        for percentile in (50, 90, 99):
            value = row[f"cpm_p{percentile}"]
            assert value in prices
            assert (
                sum(price < value for price in prices) / len(prices)
                <= percentile / 100 + 0.005
            )
            assert (
                sum(price <= value for price in prices) / len(prices)
                >= percentile / 100 - 0.005
            )


def test_removal_effects_match_value_iteration(spark, data_dir):
    chains = defaultdict(lambda: defaultdict(Counter))
    for journey in query_duckdb(data_dir, render_sql("user_journeys")):
        pre_conversion_steps = list(
            takewhile(lambda step: step[0] != "conversion", journey["steps"])
        )
        path = [
            network
            for event_type, network in pre_conversion_steps
            if event_type in ("impression", "click") and network is not None
        ]
        for source, destination in pairwise(
            [None, *path, len(pre_conversion_steps) < len(journey["steps"])]
            if path
            else []
        ):
            chains[journey["account_id"]][source][destination] += 1

    actual = index_by_key(
        collect_rows(delivery.attribution_removal_effect(spark, data_dir)),
        "account_id",
        "network",
    )

    assert actual.keys() == {
        (account, state)
        for account, chain in chains.items()
        for state in chain
        if state
    }
    for (account, network), row in actual.items():
        p_convert = _conversion_probability(chains[account])
        p_without = _conversion_probability(chains[account], removed=network)
        assert row["paths"] == chains[account][None].total()
        assert (row["p_convert"], row["p_without"]) == pytest.approx(
            (p_convert, p_without), abs=1e-7
        )
        assert row["removal_effect"] == (
            pytest.approx(1 - p_without / p_convert, abs=1e-5) if p_convert else None
        )


def _conversion_probability(
    chain: dict[str | None, Counter], removed: str = ""
) -> float:
    """Return the probability of reaching conversion (True) from the start state (None), iterating to convergence."""
    probabilities = defaultdict(float, {True: 1.0})
    max_delta = 1.0
    while max_delta > 1e-13:
        updated = {
            state: sum(
                count * probabilities[target] for target, count in transitions.items()
            )
            / transitions.total()
            for state, transitions in chain.items()
            if state != removed
        }
        max_delta = max(
            abs(probabilities[state] - value) for state, value in updated.items()
        )
        probabilities.update(updated)
    return probabilities[None]
