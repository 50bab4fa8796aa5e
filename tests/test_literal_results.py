"""Check report queries against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    make_account,
    make_event,
    make_insight_line,
    page,
    payload,
    record,
    make_stored_row,
)
from tests.support import assert_same_rows

DAY = date(2024, 4, 1)
NEXT_DAY = date(2024, 4, 2)
NOON = datetime(2024, 4, 1, 12)
HOUR = timedelta(hours=1)

EVENTS = [
    make_event(
        1,
        "impression",
        NOON,
        network="search",
        keyword="Red  SHOE",
        viewable=True,
        gender_code="10",
    ),
    make_event(
        1,
        "impression",
        NOON,
        network="search",
        keyword="Red  SHOE",
        viewable=True,
        gender_code="10",
    ),
    make_event(
        2,
        "click",
        NOON + HOUR,
        network="search",
        keyword=" red shoe",
        cost_micros=3_000_000,
    ),
    make_event(
        3, "impression", NOON + 2 * HOUR, viewable=False, cost_micros=-1_000_000
    ),
    make_event(4, "impression", NOON, user_id=None),
    make_event(5, "impression", NOON, user_id=5),
    make_event(6, "video_play", NOON, watched_pct=50),
    make_event(7, "video_play", NOON, watched_pct=100),
    make_event(8, "rank_lost", NOON, network="search"),
    make_event(
        9, "conversion", NOON + 25 * HOUR, action_type="purchase", action_value=9.5
    ),
    make_event(
        10, "impression", NOON + 25 * HOUR, user_id=6, campaign_id=21, ad_group_id=None
    ),
    make_event(
        11, "conversion", NOON + 25 * HOUR, user_id=6, campaign_id=21, ad_group_id=None
    ),
    make_event(12, "impression", NOON + 25 * HOUR, campaign_id=21, ad_group_id=None),
]
PLAN = [
    ("Spring", None, 20, "social", date(2024, 4, 5), date(2024, 4, 14), 100.0),
    ("Spring", None, 20, "social", date(2024, 4, 5), date(2024, 4, 14), 100.0),
    ("Spring", None, 21, "social_reseller", date(2024, 4, 10), date(2024, 4, 11), 8.0),
    ("Padded", None, 20, "social ", DAY, DAY, 1.0),
    ("Ended", None, 20, "social", None, date(2024, 1, 11), 1.0),
]
EXPECTED = {
    "report_main_daily": [
        (
            1,
            20,
            300,
            DAY,
            "Acme",
            None,
            4,
            1,
            2,
            0,
            2_000_000,
            1,
            0.0,
            5e8,
            0.5,
            1.0,
            1.0,
            0.5,
            0.5,
        ),
        (
            1,
            20,
            300,
            NEXT_DAY,
            "Acme",
            None,
            0,
            0,
            0,
            1,
            0,
            0,
            9.5,
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ],
    "report_insights_levels": [
        ("adset_daily", 1, 20, 300, DAY, 4, 2, 2.0, 1, 1, 0, 2.0),
        ("adset_daily", 1, 20, 300, NEXT_DAY, 0, 0, None, 0, 0, 0, 0.0),
        ("adset_total", 1, 20, 300, None, 4, 2, 2.0, 1, 1, 0, 2.0),
        ("campaign_daily", 1, 20, None, DAY, 4, 2, 2.0, 1, 1, 0, 2.0),
        ("campaign_daily", 1, 20, None, NEXT_DAY, 0, 0, None, 0, 0, 0, 0.0),
        ("campaign_daily", 1, 21, None, NEXT_DAY, 2, 2, 1.0, 0, 0, 0, 0.0),
        ("campaign_total", 1, 20, None, None, 4, 2, 2.0, 1, 1, 0, 2.0),
        ("campaign_total", 1, 21, None, None, 2, 2, 1.0, 0, 0, 0, 0.0),
    ],
    "report_demographics": [
        ("gender", 1, 20, 300, DAY, "Male", 1),
        ("gender", 1, 20, 300, DAY, None, 3),
        ("age_range", 1, 20, 300, DAY, None, 4),
    ],
    "report_keywords": [(1, "red shoe", 3_000_000, 1, 1, 0, 3e6)],
    "report_impression_share": [(1, 300, DAY, 2, 0, 0.5, None)],
    "report_video_funnel": [(20, 4, 2, 2, 2, 1, 1, 0.5, 0.5, 2.0)],
    "report_local_hours": [
        (1, 21, "Asia/Tokyo", 3, 0, 0, 0.0),
        (1, 22, "Asia/Tokyo", 2, 1, 2, 3.0),
        (1, 23, "Asia/Tokyo", 1, 0, 0, -1.0),
    ],
    "report_attribution": [
        (9, 1, "purchase", 9.5, "1d_click", 2, 20, 300),
        (11, 1, None, None, "none", None, None, None),
    ],
    "reach_by_frequency": [
        (20, 1, 1, 1, 2, 0),
        (20, 2, 1, 2, 1, 1),
        (21, 1, 2, 2, 2, 0),
    ],
    "reach_build_up": [(20, DAY, 2, 2, 2, 1.5), (21, NEXT_DAY, 2, 2, 2, 1.0)],
    "campaign_plan_ids": [("Spring", 1, None, "20,20,21")],
    "plan_line_reach": [
        ("Spring", 1, None, "daily", DAY, 4, 2, 2.0, 1, 1, 2.0),
        ("Spring", 1, None, "daily", NEXT_DAY, 2, 2, 1.0, 0, 0, 0.0),
        ("Spring", 1, None, "total", None, 6, 3, 2.0, 1, 1, 2.0),
    ],
    "plan_pacing": [
        (20, date(2024, 4, 5), date(2024, 4, 14), 100.0, 50.0, 12.5, 0.25),
        (21, date(2024, 4, 10), date(2024, 4, 11), 8.0, 0.0, 0.0, None),
    ],
    "warehouse_sql_query": [
        ("before", 1, 4, 3, 2, 7, None, NEXT_DAY),
        ("after", 1, 1, 1, 1, None, 0.5, DAY),
    ],
    "ads_stream_unload": [("main_metric_daily", DAY, 3, 1, 20)],
}


@pytest.fixture(scope="module")
def data_dir(land) -> str:
    history = [
        make_stored_row(DAY),
        make_stored_row(DAY, impressions=7),
        make_stored_row(DAY, campaign_id=21),
        make_stored_row(NEXT_DAY, campaign_id=22),
    ]
    return land(
        ad_accounts=[make_account(1, descriptive_name="Acme", time_zone="Asia/Tokyo")],
        ad_events=EVENTS,
        ads_pages=[
            page(1, record(), record(), record(impressions="1e3"), record("2024-04-10"))
        ]
        * 2,
        media_plan=PLAN,
        stored_insights=history,
        insight_lines=[
            make_insight_line(1, payload(spend="12.5"), "campaign_daily"),
            make_insight_line(2, payload(spend="0.5")),
        ],
    ).root


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    rows = results[name].result()

    assert_same_rows(
        rows, [dict(zip(rows[0], values, strict=True)) for values in EXPECTED[name]]
    )
