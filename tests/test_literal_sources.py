"""Check the processing rules for all four sources against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime

import pytest

from tests.builders import (
    RUN_DAY,
    YESTERDAY,
    make_account,
    make_cm_text,
    make_dv_text,
    make_event,
    make_insight_line,
    make_message,
    page,
    payload,
    record,
    make_report_file,
    make_stored_row,
)
from tests.support import assert_same_rows

DAY = date(2024, 4, 1)
WEEK_LATER = date(2024, 4, 8)


def keyword(name: str, cost: str, day: str = "2024-04-01") -> dict:
    return record(
        day,
        keywordView={"resourceName": name},
        metrics={"costMicros": cost, "clicks": "1"},
    )


TABLES = {
    "ad_accounts": [
        make_account(1, manager_id=2, currency_code="EUR"),
        make_account(2, manager=True, manager_id=3),
        make_account(3, manager=True),
        make_account(4, status="CLOSED", manager_id=99),
        make_account(5, manager=None, manager_id=5),
    ],
    "ad_events": [make_event(1, "click", datetime(2024, 4, 1), cost_micros=7)] * 2,
    "ads_pages": [
        page(
            1,
            record(),
            record(impressions="5.0"),
            record("2024-01-10"),
            next_page_token="token-2",
        ),
        *[page(2, record("2024/04/08", "30"), record("2024-04-08", " 1"), page_no=2)]
        * 2,
        page(
            3,
            record(impressions="15", genderView={"resourceName": "a/300~11"}),
            report="demographic_gender",
        ),
        page(
            4,
            record(impressions="14", ageRangeView={"resourceName": "503006"}),
            report="demographic_age",
            page_no=2,
        ),
        page(
            5,
            *map(keyword, "aab", ["9", "0", "0"]),
            keyword("a", "1", "2024-03-20"),
            report="keywords_metric"
        ),
    ],
    "insight_lines": [
        make_insight_line(1, payload(impressions="8"), pull_date=YESTERDAY),
        make_insight_line(2, payload(impressions="9")),
        make_insight_line(3, payload(impressions="10")),
        make_insight_line(
            4,
            payload(
                impressions="10", spend="6", actions=[{"value": "3"}, {"value": "2.9"}]
            ),
            "campaign_daily",
        ),
        make_insight_line(
            5,
            payload(title_asset={"id": "1"}, website_ctr=[{"value": "0.5"}]),
            breakdown="adtitle",
        ),
        make_insight_line(6, payload(date_start="2024-02-30")),
        make_insight_line(7, ""),
    ],
    "stored_insights": [
        make_stored_row(DAY, impressions=3),
        make_stored_row(DAY, impressions=4, reach=2),
        make_stored_row(WEEK_LATER),
    ],
    "report_registry": [
        ("1", "cm", "!_a"),
        ("1", "top", "!_b"),
        ("2", "link", "c"),
        ("3", "link_append", "c"),
    ],
    "target_tables": [("c", "Site Name, Clicks,cost", "STRING,INTEGER,FLOAT")],
    "mail_messages": [
        make_message("fresh", "1", hour=17, thread_id="t"),
        make_message("late", "1", hour=18),
        make_message("unknown", "9"),
        make_message("undated", "1", YESTERDAY, file="report.csv", thread_id="t"),
    ],
    "report_files": [
        make_report_file(1, "2", make_dv_text("a,b,c", '"x,y",-,1', "NA,2.5")),
        make_report_file(2, "4", make_cm_text("a,b", "1,2"), "cm", list_page=5),
    ],
}

# Query name -> (columns to compare, expected rows).
EXPECTED = {
    "ads_active_accounts": ("account_id client_id", [(1, "1")]),
    "account_tree_resolve": (
        "account_id state top_id depth",
        [
            (1, "rooted", 3, 2),
            (2, "rooted", 3, 1),
            (3, "rooted", 3, 0),
            (4, "orphan", 4, 0),
            (5, "cycle", None, None),
        ],
    ),
    "account_tree_rollup": (
        "manager_id accounts clicks cost_micros",
        [(2, 1, 1, 7), (3, 1, 1, 7)],
    ),
    "ads_work_list": (
        "item_no date_from date_to",
        [
            (0, date(2024, 1, 11), YESTERDAY),
            (1, date(2024, 2, 10), YESTERDAY),
            (2, date(2024, 2, 10), YESTERDAY),
        ],
    ),
    "ads_main_metric_daily": (
        "date impressions",
        [(DAY, 10), (DAY, 5), (WEEK_LATER, 30), (WEEK_LATER, None)],
    ),
    "ads_demographic_gender": ("gender impressions", [("Female", 15)]),
    "ads_demographic_age": ("age_range impressions", [("65 or more", 14)]),
    "ads_keywords_metric": (
        "keyword_resource cost_micros clicks impressions",
        [("a", 9, 2, 0)],
    ),
    "ads_page_audit": (
        "report deliveries pages records complete",
        [
            ("main_metric_daily", 3, 2, 5, True),
            ("demographic_gender", 1, 1, 1, True),
            ("demographic_age", 1, 1, 1, False),
            ("keywords_metric", 1, 1, 4, True),
        ],
    ),
    "ads_demographic_reconciliation": (
        "date status",
        [(DAY, "mismatch"), (WEEK_LATER, "no_breakdown")],
    ),
    "ads_campaign_trends": (
        "date impressions_7d week_ratio",
        [(DAY, 15, None), (WEEK_LATER, 30, 2.0)],
    ),
    "insights_read_records": (
        "line_id status",
        [
            (1, "ok"),
            (2, "superseded"),
            (3, "ok"),
            (4, "ok"),
            (5, "ok"),
            (6, "no_key"),
            (7, "unreadable"),
        ],
    ),
    "insights_actions": (
        "action_type value pc",
        [("link_click_null", 3, 0.0), ("link_click_null", None, 0.0)],
    ),
    "insights_creative_assets": (
        "line_id title body website_ctr",
        [(5, "Text missing", None, 0.5)],
    ),
    "insights_active_accounts": ("account_id request_id", [(1, "act_1")]),
    "insights_duplicate_keys": (
        "record_key first_line last_line conflicting",
        [("20_300_2024_04_01", 2, 3, True)],
    ),
    "insights_key_changes": (
        "presence plain_key stored_rows impressions_change",
        [
            ("both", "1203002024-04-01", 2, 6),
            ("stored_only", "1203002024-04-08", 1, None),
        ],
    ),
    "insights_upsert_job": (
        "impressions reach inline_link_clicks merge_action",
        [(10, None, 0, "updated"), (10, 2, 0, "updated"), (None, None, 0, "kept")],
    ),
    "insights_restatements": ("age_days pairs changed growth", [(8, 1, 1, 1.25)]),
    "insights_level_reconciliation": (
        "adset_daily campaign_daily spread status",
        [(10, 10, 0, "incomplete")],
    ),
    "campaign_action_costs": (
        "actions campaign_spend cost_per_action",
        [(3, 6.0, 2.0)],
    ),
    "mail_message_metadata": (
        "report_id report_name account_ref file_hour",
        [
            ("1", "!_daily", "7", 17),
            ("1", "!_daily", "7", 18),
            ("9", "!_daily", "7", 6),
            ("1", "!_daily", "7", None),
        ],
    ),
    "mail_routing": (
        "status route table_name",
        [
            ("fresh", "cm", "a"),
            ("late", "cm", "a"),
            ("unknown_report", None, None),
            ("bad_filename_time", None, None),
        ],
    ),
    "mail_truncate_list": (
        "dataset table_name messages reports emptied",
        [("cm_morning", "b", 2, 1, True)],
    ),
    "mail_thread_ledger": (
        "received_on removed_on",
        [(YESTERDAY, RUN_DAY), *[(RUN_DAY, RUN_DAY)] * 3],
    ),
    "registry_catalog": (
        "table_name priority shadowed column_names",
        [
            ("a", 1, False, None),
            ("b", 2, True, None),
            *[("c", None, False, "sitename,clicks,cost")] * 2,
        ],
    ),
    "report_file_lookup": (
        "report_name report_id file_id",
        [("report 2", "2", 1), ("report 4", None, None)],
    ),
    "link_report_rows": (
        "row_no cells",
        [(0, ["a", "b", "c"]), (1, ["x,y", None, "1"]), (2, ["NA", "2.5"])],
    ),
    "link_file_checks": (
        "report_id data_rows outcome",
        [("2", 2, "bad_value"), ("3", 0, "no_file")],
    ),
    "link_malformed_cells": (
        "row_no col_no column_name value",
        [(2, 2, "clicks", "2.5")],
    ),
    "link_clean_csv_export": (
        "data_lines csv_text",
        [(3, 'Site Name, Clicks,cost\n"x,y",-,1\nNA,2.5')],
    ),
    "download_clean_csv_export": ("file_id status csv_text", [(2, "ok", "a,b\n1,2")]),
}


@pytest.fixture(scope="module")
def data_dir(land) -> str:
    return land(**TABLES).root


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    columns = EXPECTED[name][0].split()
    expected = EXPECTED[name][1]

    rows = [
        {column: row[column] for column in columns} for row in results[name].result()
    ]

    assert_same_rows(
        rows, [dict(zip(columns, values, strict=True)) for values in expected]
    )
