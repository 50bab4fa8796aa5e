"""Test that exact reach scales its partition count with event volume, so no task holds a fixed share of all users."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from adloom.functions.dates import DateRange
from adloom.plans import delivery, metrics
from adloom.sinks.scratch import materialise
from tests.builders import make_event

MARCH = DateRange(date(2024, 3, 1), date(2024, 3, 31))


@pytest.fixture
def events(land, settings, monkeypatch) -> DataFrame:
    """Land 300 impressions over two days, each twice: 100 with a null user, 100 from one user, 100 from distinct users."""
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(metrics, "EVENTS_PER_TASK", 20)
    rows = [
        make_event(
            n,
            "impression",
            datetime(2024, 3, 1 + n % 2),
            user_id=(None, 1000, n)[n % 3],
            cost_micros=10_000,
        )
        | {"device_platform": ("mobile", None)[n % 2]}
        for n in range(300)
    ]
    return land(ad_events=rows * 2)["ad_events"]


def min_user_shuffle_partitions(report_df: DataFrame, capsys) -> int:
    report_df.explain()
    return min(
        map(
            int,
            re.findall(
                r"hashpartitioning\(.*user_id.*?, (\d+)\)", capsys.readouterr().out
            ),
        )
    )


def test_insights_levels_count_distinct_users_across_partitions(events, capsys):
    report_df = delivery.aggregate_insights_levels(events, MARCH)

    assert min_user_shuffle_partitions(report_df, capsys) >= 30
    assert sorted(
        report_df.select("target", "impressions", "reach", "spend").collect()
    ) == [
        *[("adset_daily", 150, 51, 1.5)] * 2,
        ("adset_total", 300, 101, 3.0),
        *[("campaign_daily", 150, 51, 1.5)] * 2,
        ("campaign_total", 300, 101, 3.0),
    ]


@pytest.mark.parametrize("dimensions", [[], ["account_id"]])
def test_reach_metric_scales_shuffle_partitions(events, capsys, dimensions):
    report_df = metrics.compute_metrics(events, dimensions, ["impressions", "reach"])

    assert min_user_shuffle_partitions(report_df, capsys) >= 30
    assert report_df.select("impressions", "reach").collect() == [(300, 101)]


def test_breakdowns_count_distinct_users_across_partitions(events, capsys):
    report_df = delivery.aggregate_breakdowns(events, MARCH)

    assert min_user_shuffle_partitions(report_df, capsys) >= 30
    assert sorted(
        report_df.select("breakdown", "impressions", "reach", "spend").collect()
    ) == [
        ("demography", 300, 101, 3.0),
        *[("device", 150, 51, 1.5)] * 2,
        ("geo", 300, 101, 3.0),
    ]


def test_breakdowns_shuffle_events_once_and_handle_edge_cases(land, capsys):
    event_time = datetime(2024, 3, 1)
    dimensions = {"device_platform": "mobile", "campaign_id": 7}
    rows = [
        *[
            make_event(1, "impression", event_time, user_id=1, cost_micros=2_000_000)
            | dimensions
        ]
        * 2,
        # A row with the same event ID but different values is not a duplicate.
        make_event(1, "impression", event_time, user_id=2, cost_micros=None)
        | dimensions,
        *[
            make_event(2, "impression", event_time, user_id=None, cost_micros=-500_000)
            | dimensions
        ]
        * 3,
        make_event(3, "impression", event_time, user_id=1, cost_micros=None)
        | dimensions,
        make_event(4, "click", event_time, user_id=3, cost_micros=None)
        | dimensions
        | {"device_platform": None},
        make_event(5, "impression", event_time, user_id=4)
        | dimensions
        | {"campaign_id": None},
    ]
    events_df = land(ad_events=rows)["ad_events"]

    report_df = delivery.aggregate_breakdowns(events_df, MARCH)

    report_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert report_df.filter("breakdown = 'device'").orderBy("segment_1").collect() == [
        ("device", 7, None, None, 0, 0, 1, 0.0),
        ("device", 7, "mobile", None, 4, 2, 0, 1.5),
    ]
    assert delivery.aggregate_breakdowns(events_df.limit(0), MARCH).collect() == []


@pytest.mark.parametrize(("user", "reach"), [("NULL", 16_000), ("-1", 16_001)])
def test_hot_or_null_user_id_does_not_skew_partitions(spark, monkeypatch, user, reach):
    monkeypatch.setattr(metrics, "EVENTS_PER_TASK", 2_000)
    events_df = spark.range(20_000).selectExpr(
        "id AS event_id",
        "'impression' AS event_type",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-01') AS event_time",
        f"if(id % 5 = 0, {user}, id) AS user_id",
    )

    facts_df = metrics.build_user_facts(
        materialise(events_df), ["date"], ["reach"], ["date"]
    )

    assert (
        max(
            row["count"]
            for row in facts_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2_000
    )
    assert metrics.aggregate_facts(
        facts_df, ["date"], ["impressions", "reach"]
    ).collect() == [(MARCH.first, 20_000, reach)]
