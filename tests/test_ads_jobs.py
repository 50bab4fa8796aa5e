"""Tests for the ads unload job across multiple runs: overwrite, quarantine, stop and resume."""

from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from adloom.jobs import ads_unload, daily
from adloom.operators.frames import with_columns
from adloom.plans.ads import MAIN, AdsReport
from adloom.sources.landing import Landing
from tests.builders import FETCH_START, RUN_DAY, make_account, page, record, token
from tests.support import values_of

MAIN_TABLE = "ads.main_metric_daily"


@pytest.fixture(scope="module")
def landing(land) -> Landing:
    """Land three pages of one report, fetched a minute apart, with the second page duplicated."""
    pages = [
        page(n, record(impressions=str(n)), page_no=n, seconds=60 * n)
        for n in (1, 2, 2, 3)
    ]
    tokens = [
        token("token-2"),
        token("expired", table_name="demographic_age"),
        token("theirs", script="other"),
    ]
    return land(ad_accounts=[make_account(1)], ads_pages=pages, resume_tokens=tokens)


def test_full_run_overwrites_all_tables_and_quarantines_invalid_dates(land, warehouse):
    previous_landing = land(
        ad_accounts=[make_account(1)],
        ads_pages=[page(1, record(), report="demographic_age")],
    )
    records = [
        record(),
        record(),
        record("2024-02-30"),
        record(None),
        record("2023-01-01"),
    ]
    pages = [page(1, *records), page(1, *records), page(2, record(None), account_id=2)]
    ads_unload.run(previous_landing, warehouse, RUN_DAY)

    result = ads_unload.run(
        land(ad_accounts=[make_account(1)], ads_pages=pages), warehouse, RUN_DAY
    )

    table_shapes = {
        load.table: (load.row_count, load.column_count) for load in result.loaded
    }
    assert (table_shapes[MAIN_TABLE], table_shapes["ads.demographic_age"]) == (
        (2, 26),
        (0, 13),
    )
    assert warehouse.read("ads.demographic_age").isEmpty()
    rejects_df = warehouse.read(ads_unload.REJECTS_TABLE)
    assert values_of(rejects_df, "record_no", "reason") == [
        (2, "malformed_date"),
        (3, "missing_date"),
    ]


def test_resumed_runs_complete_the_full_load(landing, warehouse):
    report = AdsReport(
        MAIN.name,
        90,
        [
            ("segments__date", "DATE", "date"),
            ("metrics__impressions", "FLOAT", "shown"),
        ],
    )
    states = []
    for minutes in (1, 2, 3):
        deadline = FETCH_START + timedelta(minutes=minutes)
        result = ads_unload.run(
            landing, warehouse, RUN_DAY, deadline=deadline, reports=[report]
        )
        tokens = values_of(warehouse.read(ads_unload.TOKENS_TABLE), "token")
        states.append(
            (
                result.resumed,
                result.stopped,
                tokens,
                values_of(warehouse.read(MAIN_TABLE), "shown"),
            )
        )

    assert states == [
        (False, True, ["token-2"], [1.0]),
        (True, True, ["token-3"], [1.0, 2.0]),
        (True, False, [], [1.0, 2.0, 3.0]),
    ]


def test_restart_is_idempotent_and_preserves_other_scripts_tokens(landing, warehouse):
    for _ in range(2):
        result = ads_unload.run(
            landing, warehouse, RUN_DAY, tokens=landing["resume_tokens"]
        )

    assert values_of(warehouse.read(MAIN_TABLE), "impressions") == [2, 3]
    assert values_of(warehouse.read(ads_unload.TOKENS_TABLE), "token") == ["theirs"]
    assert [load.counts for load in result.loaded if load.counts] == [
        {"expired_tokens": 1}
    ]


def test_failed_restart_preserves_rows_and_tokens(spark, landing, warehouse):
    ads_unload.run(
        landing,
        warehouse,
        RUN_DAY,
        deadline=FETCH_START + timedelta(minutes=1),
        reports=[MAIN],
    )
    failing_pages_df = with_columns(
        landing["ads_pages"],
        results="if(page_no = 3, raise_error('bad block'), results)",
    )

    with pytest.raises(SparkRuntimeException, match="bad block"):
        ads_unload.run(
            Landing(spark, landing.root, overrides={"ads_pages": failing_pages_df}),
            warehouse,
            RUN_DAY,
        )

    assert values_of(warehouse.read(MAIN_TABLE), "impressions") == [1]
    assert values_of(warehouse.read(ads_unload.TOKENS_TABLE), "token") == ["token-2"]


def test_daily_run_loads_all_pages_after_previous_days_run_stopped(
    land, landing, warehouse
):
    ads_unload.run(
        landing, warehouse, RUN_DAY, deadline=FETCH_START + timedelta(minutes=1)
    )
    pages = [
        page(n, record("2024-04-10", str(n)), page_no=n - 6, page_token=f"new-{n}")
        for n in (7, 8, 9)
    ]

    daily.run(
        land(ad_accounts=[make_account(1)], ads_pages=pages),
        warehouse,
        RUN_DAY + timedelta(1),
        [ads_unload.JOB],
    )

    assert values_of(warehouse.read(MAIN_TABLE), "impressions") == [7, 8, 9]
    assert warehouse.read(ads_unload.TOKENS_TABLE).isEmpty()
