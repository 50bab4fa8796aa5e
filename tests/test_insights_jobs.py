"""Tests for the social insights loads across multiple runs. The truncated JSON line is synthetic."""

from datetime import date

import pytest

from adloom.jobs import insights_refresh
from adloom.jobs.insights_refresh import HISTORY_TABLE
from adloom.plans import insights
from adloom.sources.landing import Landing
from tests.builders import (
    RUN_DAY,
    YESTERDAY,
    make_insight_line,
    payload,
    make_stored_row,
)
from tests.support import values_of

OLD_DAY = date(2024, 3, 26)
PULLED_DAY = date(2024, 4, 1)
DROPPED_DAY = date(2024, 4, 2)
TRUNCATED_JSON = '{"account_id": "1", "camp'


@pytest.fixture(scope="module")
def landing(land) -> Landing:
    lines = [
        make_insight_line(1, payload(clicks="1")),
        make_insight_line(
            2,
            payload(
                clicks="2", actions=[{"value": "2.9", "1d_view": "x"}, {"value": "n/a"}]
            ),
        ),
        make_insight_line(3, TRUNCATED_JSON),
        make_insight_line(4, payload(campaign_id=None)),
        make_insight_line(5, payload(adset_id="301", clicks="5")),
        make_insight_line(6, payload(country="NA", region="Khomas"), breakdown="geo"),
    ]
    history = [
        make_stored_row(day, clicks=9, reach=8)
        for day in (OLD_DAY, PULLED_DAY, DROPPED_DAY)
    ]
    return land(insight_lines=lines, stored_insights=history)


def test_refresh_quarantines_bad_lines_idempotently(landing, warehouse):
    insights_refresh.run(landing, warehouse, RUN_DAY)
    insights_refresh.run(landing, warehouse, RUN_DAY, placeholder=True)

    rejects_df = warehouse.read(insights_refresh.REJECTS_TABLE)
    assert values_of(rejects_df, "line_id", "reason") == [
        (1, "superseded"),
        (3, "unreadable"),
        (4, "no_key"),
    ]
    assert values_of(rejects_df.filter("reason = 'unreadable'"), "payload") == [
        TRUNCATED_JSON
    ]
    assert values_of(
        warehouse.read("insights.adset_daily"), "record_key", "clicks"
    ) == [
        ("13_13_2014_01_01", 0),
        ("20_300_2024_04_01", 2),
        ("20_301_2024_04_01", 5),
    ]
    totals_df = warehouse.read("insights.campaign_total")
    assert values_of(totals_df, "campaign_id", "adset_id", "date_start") == [
        (13, None, date(2014, 1, 1))
    ]


def test_subsequent_merge_rewrites_only_affected_partitions(landing, warehouse):
    insights_refresh.import_history(landing["stored_insights"], warehouse)
    first_result, _ = insights_refresh.merge_into_history(landing, warehouse, RUN_DAY)
    old_files = warehouse.read(HISTORY_TABLE, [OLD_DAY]).inputFiles()

    second_result, _ = insights_refresh.merge_into_history(landing, warehouse, RUN_DAY)

    assert first_result.counts == {"kept": 2, "updated": 1, "inserted": 1}
    assert second_result.counts == {"kept": 0, "updated": 2, "inserted": 0}
    assert warehouse.read(HISTORY_TABLE, [OLD_DAY]).inputFiles() == old_files
    assert values_of(
        warehouse.read(HISTORY_TABLE), "date_start", "clicks", "reach"
    ) == [
        (OLD_DAY, 9, 8),
        (PULLED_DAY, 2, 8),
        (PULLED_DAY, 5, None),
        (DROPPED_DAY, 9, 8),
    ]


def test_replace_recent_days_leaves_older_partitions_untouched(landing, warehouse):
    insights_refresh.import_history(landing["stored_insights"], warehouse)
    old_files = warehouse.read(HISTORY_TABLE, [OLD_DAY]).inputFiles()

    insights_refresh.replace_recent_days(landing, warehouse, RUN_DAY)

    history_df = warehouse.read(HISTORY_TABLE)
    changes_df = warehouse.read(insights_refresh.REPLACED_DAYS_TABLE)
    assert values_of(history_df, "date_start", "clicks") == [
        (OLD_DAY, 9),
        (PULLED_DAY, 2),
        (PULLED_DAY, 5),
    ]
    assert warehouse.read(HISTORY_TABLE, [OLD_DAY]).inputFiles() == old_files
    assert values_of(changes_df, "date_start", "deleted_rows", "added_rows") == [
        (PULLED_DAY, 1, 2),
        (DROPPED_DAY, 1, 0),
    ]


def test_replace_recent_days_works_after_merge(landing, warehouse):
    insights_refresh.import_history(landing["stored_insights"], warehouse)

    insights_refresh.merge_into_history(landing, warehouse, RUN_DAY)
    insights_refresh.replace_recent_days(landing, warehouse, RUN_DAY)

    assert values_of(warehouse.read(HISTORY_TABLE), "clicks", "reach") == [
        (2, None),
        (5, None),
        (9, 8),
    ]


def test_creates_tables_only_for_non_empty_breakdowns(landing, warehouse):
    insights_refresh.load_breakdowns(landing, warehouse, RUN_DAY)

    assert warehouse.tables() == ["insights_breakdowns.geo"]
    assert values_of(
        warehouse.read("insights_breakdowns.geo"), "country", "region"
    ) == [("NA", "Khomas")]


def test_load_applies_inferred_schema(landing, warehouse):
    insights_refresh.load_with_inferred_types(landing, warehouse, RUN_DAY)

    types = dict(warehouse.read("insights_inferred.adset_daily").dtypes)
    assert (types["clicks"], types["date_start"], types["spend"]) == (
        "bigint",
        "string",
        "string",
    )


def test_malformed_action_metrics_are_counted(landing, warehouse):
    (load_result,) = insights_refresh.stage_actions(landing, warehouse, RUN_DAY)

    assert load_result.counts == {
        "malformed_value": 2,
        "malformed_pc": 0,
        "malformed_pv": 1,
    }


def test_payload_cannot_break_out_of_json_envelope(land):
    # Synthetic suffixes: each non-empty one makes the payload invalid as a single JSON object.
    suffixes = ["", '],"x":[1', '],"closed":true}', '],"content":[{}', ",{}", "]}", ","]
    landing = land(
        insight_lines=[
            make_insight_line(line_id, payload() + suffix)
            for line_id, suffix in enumerate(suffixes)
        ]
    )

    statuses = values_of(
        insights.parse_records(landing["insight_lines"]), "line_id", "status"
    )

    assert statuses == list(enumerate(["ok"] + ["unreadable"] * 6))


def test_catch_up_merges_pulls_in_order_exactly_once(land, warehouse):
    lines = [
        make_insight_line(
            1, payload(clicks="1", unique_clicks="1"), pull_date=YESTERDAY
        ),
        make_insight_line(
            2, payload(date_start=str(OLD_DAY), unique_clicks="2"), pull_date=YESTERDAY
        ),
        make_insight_line(
            3,
            payload(adset_id="301", clicks="3", unique_clicks="3"),
            pull_date=YESTERDAY,
        ),
        make_insight_line(4, payload(unique_clicks="4")),
        make_insight_line(5, payload(adset_id="302", clicks="5")),
        make_insight_line(6, TRUNCATED_JSON, pull_date=OLD_DAY),
    ]
    landing = land(
        insight_lines=lines,
        stored_insights=[
            make_stored_row(day, clicks=9) for day in (OLD_DAY, PULLED_DAY)
        ],
    )
    insights_refresh.import_history(landing["stored_insights"], warehouse)

    merged_pull_dates = [
        insights_refresh.catch_up_history(landing, warehouse) for _ in range(2)
    ]

    assert merged_pull_dates == [[YESTERDAY, RUN_DAY], []]
    assert values_of(
        insights_refresh.read_history(warehouse),
        "clicks",
        "unique_clicks",
        "merge_action",
        "last_pull",
    ) == [
        (1, 4, "updated", RUN_DAY),
        (3, 3, "kept", YESTERDAY),
        (5, None, "inserted", RUN_DAY),
        (9, None, "kept", YESTERDAY),
    ]
    assert values_of(
        warehouse.read(insights_refresh.MERGE_REJECTS_TABLE), "line_id"
    ) == [6]


def test_each_table_is_upserted_on_its_level_key_or_overwritten(land, warehouse):
    def land_pull(day: date, *payloads: str) -> Landing:
        line_args = [
            (text, table)
            for text in payloads
            for table in ("adset_daily", "campaign_daily")
        ]
        return land(
            insight_lines=[
                make_insight_line(line_id, *args, pull_date=day)
                for line_id, args in enumerate(line_args)
            ]
        )

    first_pull = land_pull(
        YESTERDAY,
        payload(clicks="1", inline_link_clicks="7"),
        payload(date_start=str(OLD_DAY), clicks="2"),
    )
    insights_refresh.run(first_pull, warehouse, YESTERDAY)
    insights_refresh.run(
        land_pull(RUN_DAY, payload(adset_id="9", clicks="3")),
        warehouse,
        RUN_DAY,
        merge=["campaign_daily"],
    )

    merged_df = warehouse.read("insights.campaign_daily")
    assert values_of(warehouse.read("insights.adset_daily"), "adset_id", "clicks") == [
        (9, 3)
    ]
    assert values_of(
        merged_df,
        "record_key",
        "adset_id",
        "clicks",
        "inline_link_clicks",
        "merge_action",
    ) == [
        ("20_2024_03_26", None, 2, 0, "kept"),
        ("20_2024_04_01", None, 3, 7, "updated"),
    ]
