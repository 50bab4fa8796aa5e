"""Tests for the daily load entry point and the dashboard jobs."""

import csv
from datetime import date, datetime, timedelta

import pytest

from adloom.jobs import daily, dashboards
from adloom.plans import declared, sketches
from adloom.plans.declared import ReportSpec
from adloom.sinks.warehouse import Write
from adloom.sources.landing import Landing
from adloom.sources.schemas import SCHEMAS
from tests.builders import RUN_DAY, YESTERDAY, make_event
from tests.support import make_df, values_of, write_parquet


def test_failed_load_is_isolated_and_restart_skips_completed_loads(
    spark, land, warehouse, monkeypatch
):
    attempts = []

    def make_load(job: str, failures: int) -> daily.DailyLoad:
        def run(_, target_warehouse, run_day) -> None:
            attempts.append(job)
            if attempts.count(job) <= failures:
                raise OSError("the landing area is away")
            target_warehouse.load(job, run_day, [Write(f"{job}.rows", spark.range(3))])

        return daily.DailyLoad(run, [job])

    monkeypatch.setattr(
        daily,
        "LOADS",
        {"shaky": make_load("shaky", 1), "steady": make_load("steady", 0)},
    )

    with pytest.raises(ExceptionGroup, match="1 of the loads"):
        daily.run(land(), warehouse, RUN_DAY, ["shaky", "steady"])
    assert values_of(warehouse.read(daily.AUDIT_TABLE), "job") == ["steady"]
    audit_df = daily.run(land(), warehouse, RUN_DAY, ["shaky", "steady"])

    assert sorted(attempts) == ["shaky", "shaky", "steady"]
    assert values_of(audit_df, "job", "table_name", "row_count") == [
        ("shaky", "rows", 3),
        ("steady", "rows", 3),
    ]


def test_combine_channels_casts_to_common_types_and_counts_excluded_rows(
    spark, warehouse
):
    rows = [
        ("20", "2024/04/01", 4.0),
        ("20.0", "2024-04-01", 2.5),
        ("20", "April", 1.0),
        (None, "2024-04-01", 1.0),
    ]
    mail_df = make_df(spark, "campaign_id STRING, date STRING, clicks DOUBLE", rows)
    warehouse.load("mail", RUN_DAY, [Write("cm_morning.cm_delivery", mail_df)])

    dashboards.combine_channels(warehouse, RUN_DAY)

    combined_df = warehouse.read(dashboards.CHANNELS_TABLE)
    assert values_of(
        combined_df, "channel", "campaign_id", "source_rows", "clicks", "spend"
    ) == [("cm", 20, 2, 4, None)]
    assert values_of(warehouse.read(dashboards.EXCLUDED_TABLE)) == [("cm", 2)]


def test_reach_sketches_merge_late_events_incrementally(land, warehouse):
    event_time = datetime(2024, 4, 1)
    initial_events = [
        make_event(user, "impression", event_time, user_id=user) for user in (1, 2)
    ]
    late_events = [
        make_event(
            10 + user,
            "impression",
            event_time,
            timedelta(days=8, hours=12),
            user_id=user,
        )
        for user in (2, 3)
    ]
    dashboards.store_reach_sketches(
        land(ad_events=initial_events), warehouse, YESTERDAY
    )

    dashboards.store_reach_sketches(land(ad_events=late_events), warehouse, RUN_DAY)

    assert values_of(
        sketches.estimate_trailing_reach(warehouse.read(dashboards.SKETCHES_TABLE)),
        "reach_1d",
    ) == [3]


def test_reach_sketches_include_backfilled_files(spark, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path))
    for user, day in enumerate([datetime(2024, 4, 9), datetime(2024, 4, 1)]):
        rows = [make_event(user, "impression", day, user_id=user)]
        write_parquet(
            tmp_path / f"ad_events.parquet/{user}.parquet", SCHEMAS["ad_events"], rows
        )
        dashboards.store_reach_sketches(landing, warehouse, RUN_DAY)

    assert values_of(warehouse.read(dashboards.SKETCHES_TABLE), "date") == [
        date(2024, 4, 1),
        YESTERDAY,
    ]
    assert dashboards.store_reach_sketches(landing, warehouse, RUN_DAY) == []


@pytest.mark.parametrize(
    "date_range, first, last",
    [
        ("previous_day", "2024-12-31", "2024-12-31"),
        ("previous_week", "2024-12-23", "2024-12-29"),
        ("week_to_date", "2024-12-30", "2024-12-31"),
        ("month_to_date", "2024-12-01", "2024-12-31"),
        ("previous_quarter", "2024-10-01", "2024-12-31"),
        ("previous_year", "2024-01-01", "2024-12-31"),
        (["2024-02-29", "2024-02-29"], "2024-02-29", "2024-02-29"),
    ],
)
def test_date_ranges_resolve_on_new_years_day(date_range, first, last):
    period = ReportSpec("any", [], ["clicks"], date_range).period(date(2025, 1, 1))

    assert (str(period.first), str(period.last)) == (first, last)


def test_report_day_boundaries_respect_daylight_saving_time(land):
    times = [
        datetime(2024, 3, day, hour, 30) for day in (30, 31) for hour in (20, 21, 22)
    ]
    events_df = land(
        ad_events=[
            make_event(event_id, "click", time) for event_id, time in enumerate(times)
        ]
    )["ad_events"]
    report = ReportSpec(
        "local", ["hour"], ["clicks"], ["2024-03-31"] * 2, time_zone="Europe/Kiev"
    )

    assert values_of(declared.run_report(events_df, report, RUN_DAY)) == [
        (0, 1),
        (23, 1),
    ]


def test_declared_report_is_exported_as_csv_with_header(land, warehouse, tmp_path):
    countries = ["Côte d'Ivoire", "Côte d'Ivoire", "NA"]
    events = [
        make_event(event_id, "click", datetime(2024, 4, 9, 23), country=name)
        for event_id, name in enumerate(countries)
    ]
    report = ReportSpec(
        "by_hour",
        ["hour"],
        ["clicks", "unique_clicks"],
        "last_1d",
        {"country": countries[:1]},
    )

    dashboards.run_declared_reports(
        land(ad_events=events), warehouse, RUN_DAY, [report], str(tmp_path / "csv")
    )

    (csv_path,) = (tmp_path / "csv/by_hour").glob("*.csv")
    assert list(csv.DictReader(csv_path.open())) == [
        {"hour": "23", "clicks": "2", "unique_clicks": "1"}
    ]


@pytest.mark.parametrize(
    "fault",
    [
        {"title": "../elsewhere"},
        {"dimensions": ["planet"]},
        {"metrics": ["joy"]},
        {"metrics": []},
        {"filters": {"planet": ["Mars"]}},
        {"filters": {"network": "social"}},
        {"date_range": "last_year"},
        {"date_range": ["2024-03-02", "2024-03-01"]},
        {"date_range": ["2024-02-30", "2024-03-01"]},
    ],
)
def test_invalid_report_spec_raises_on_construction(fault):
    with pytest.raises(ValueError):
        ReportSpec(
            **{
                "title": "ok",
                "dimensions": ["date"],
                "metrics": ["spend"],
                "date_range": "last_7d",
            }
            | fault
        )
