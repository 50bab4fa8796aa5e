"""A small landing dataset made up mostly of edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.builders import (
    FETCH_START,
    NO_DATA,
    RUN_DAY,
    YESTERDAY,
    make_account,
    make_attachment,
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
    token,
    make_zip,
)

NUMBERS = [
    "7",
    "12.0",
    "-3",
    "0",
    "007",
    "2.9",
    " 5",
    "1e3",
    "NaN",
    "",
    None,
    "1234567890123456789",
]
DAYS = [
    "2024-04-09",
    "2024/03/27",
    "2024-02-10",
    "2024-01-11",
    "2024-01-10",
    "2024-04-10",
    "2024-02-30",
    "",
    None,
]
NAMES = ["Acme", "", " padded ", 'a "quoted", name\\', "Ёлка 🎄", None]


def tables() -> dict[str, list]:
    """Return the rows of every landing table, keyed by table name."""
    messages, attachments = make_mailbox()
    return {
        "ad_accounts": make_accounts(),
        "ads_pages": pages(),
        "resume_tokens": tokens(),
        "insight_lines": make_insight_lines(),
        "stored_insights": make_stored_rows(),
        "media_plan": make_bookings(),
        "report_registry": registry(),
        "target_tables": target_tables(),
        "mail_messages": messages,
        "mail_attachments": attachments,
        "report_files": report_files(),
        "ad_events": make_events(),
    }


def make_accounts() -> list[dict]:
    return [
        make_account(1, manager_id=10, time_zone="Europe/Kyiv", currency_code="UAH"),
        make_account(
            2,
            manager_id=12,
            time_zone="Australia/Lord_Howe",
            status="enabled",
            client_customer=None,
        ),
        make_account(3, manager_id=3, time_zone="PST", client_customer="short"),
        make_account(4, manager_id=99, time_zone="Asia/Kathmandu", status="CLOSED"),
        make_account(5, manager_id=1, manager=None),
        make_account(6, manager_id=5, status=None),
        make_account(7, manager_id=6, currency_code="UAH"),
        make_account(10, manager=True),
        make_account(11, manager=True, manager_id=12),
        make_account(12, manager=True, manager_id=11),
    ]


def pages() -> list[dict]:
    choice = random.Random(1).choice
    resource_names = [
        "10",
        "customers/1/genderViews/300~11",
        "1~2~503006",
        "503999",
        "99",
        "300~",
        "",
        None,
    ]

    def make_random_record() -> dict | None:
        metrics = {
            name: choice(NUMBERS)
            for name in ("impressions", "clicks", "costMicros", "videoViews")
        }
        structs = {
            view: {"resourceName": choice(resource_names)}
            for view in ("genderView", "ageRangeView", "keywordView")
        }
        structs["customer"] = choice(
            [{"id": "1", "descriptiveName": choice(NAMES)}, {"id": ""}, None]
        )
        structs["adGroupCriterion"] = {"displayName": choice(NAMES)}
        structs["metrics"] = choice(
            [metrics, metrics | {"averageCpm": 2.5e6, "conversions": 0.5}, None]
        )
        return choice([record(choice(DAYS), **structs)] * 8 + [{}, None])

    reports = [
        "main_metric_daily",
        "demographic_gender",
        "demographic_age",
        "keywords_metric",
        "unknown",
    ]
    work_items = [
        {"account_id": account_id, "report": report}
        for account_id in (1, 2, 3, 4, 99)
        for report in reports
    ]
    rows = []
    for work_item in work_items:
        for page_no in (1, 2, 2, 4):
            page_tokens = {
                "next_page_token": choice(["", "token-2", "token-3"])
            } | choice([{}, {}, {"page_token": ""}])
            results = choice(
                [[make_random_record() for _ in range(6)] * 2] * 4 + [[], None]
            )
            rows.append(
                page(
                    len(rows),
                    page_no=page_no,
                    seconds=choice([0, 470, 471]),
                    results=results,
                    **work_item,
                    **page_tokens,
                )
            )
    return rows + rows[::3] + rows[::9]


def tokens() -> list[dict]:
    later_time = FETCH_START + timedelta(minutes=1)
    return [
        *[token("token-2"), token("CODE", saved_at=later_time), token(None)],
        *[
            token(value, table_name="demographic_age")
            for value in ("expired", "expired")
        ],
        token("", table_name="demographic_gender"),
        token("token-4", client_id=""),
        token(None, client_id="", table_name="demographic_age"),
        token("CODE", client_id="4"),
        token("CODE", client_id="7", dataset="other"),
        *[token("x", script="Ads_unload")] * 2,
    ]


def make_insight_lines() -> list[dict]:
    choice = random.Random(2).choice
    malformed_payloads = [
        None,
        "",
        "null",
        "[]",
        "{}",
        payload()[:-9],
        payload() + " x",
        f"[{payload()}]",
        payload() * 2,
    ]

    def make_random_payload() -> str:
        action = {
            "action_type": choice(["lead", "Lead", None]),
            "value": choice(NUMBERS),
            "1d_click": choice(NUMBERS),
        }
        return payload(
            account_id=choice(["1", "1.0", "2", "99", "x"]),
            campaign_id=choice(["20", "20", "23800000000000021", None]),
            date_start=choice(DAYS[:3] * 3 + DAYS),
            **{
                name: choice(NUMBERS)
                for name in ("impressions", "reach", "clicks", "inline_link_clicks")
            },
            spend=choice(NUMBERS[:-1]),
            **{name: choice(NAMES) for name in ("account_name", "gender", "country")},
            actions=choice([[action, action, {}], [], None]),
            video_play_actions=choice(
                [[{"value": choice(NUMBERS)}, {"value": "1"}], [], None]
            ),
            title_asset=choice([{"text": choice(NAMES)}, {}, None]),
            unknown={"nested": [1]},
        )

    pull_types = (
        ["adset_daily"] * 3 + ["campaign_daily"] * 2 + ["adset_total", "campaign_total"]
    )
    out_of_flight_line = make_insight_line(
        -1, payload(date_start="2024-03-31", spend="2.5"), "campaign_daily"
    )
    unplanned_line = make_insight_line(
        -2, payload(campaign_id="22", spend="4"), "campaign_daily"
    )
    return [out_of_flight_line, unplanned_line] + [
        make_insight_line(
            line_id,
            choice([make_random_payload()] * 7 + [choice(malformed_payloads)]),
            choice(pull_types),
            pull_date=choice([RUN_DAY, RUN_DAY, YESTERDAY, date(2024, 4, 8)]),
            breakdown=choice([None] * 8 + ["demography", "geo", "adtitle", "unknown"]),
        )
        for line_id in range(400)
    ]


def make_stored_rows() -> list[dict]:
    action = {"action_type": "lead", "value": 1, "PC": 1.0, "PV": None}
    return [
        *[
            make_stored_row(
                YESTERDAY, impressions=5, account_name="old name", actions=[action]
            )
        ]
        * 2,
        make_stored_row(YESTERDAY, account_id=2, spend=1.5),
        make_stored_row(date(2024, 3, 27), campaign_id=23800000000000021, actions=[]),
        make_stored_row(date(2024, 3, 26), impressions=0),
        make_stored_row(date(2024, 4, 1), adset_id=301, impressions=9),
    ]


def make_bookings() -> list[dict]:
    booking = {
        "campaign_name": "spring",
        "campaign_id": 20,
        "vendor": "social",
        "budget": 100.0,
    }
    booking |= {"start_date": date(2024, 4, 1), "end_date": date(2024, 4, 20)}
    overrides = [
        {},
        {},
        {"campaign_id": 23800000000000021, "vendor": "social_reseller", "budget": None},
        {"campaign_name": None, "start_date": None},
        {"start_date": date(2024, 1, 1), "end_date": date(2024, 1, 11)},
        {"start_date": date(2024, 4, 21)},
        {"vendor": "Social "},
        {"campaign_id": None},
        {"campaign_id": 5, "budget": 0.0},
    ]
    return [booking | override for override in overrides] + [{}]


def registry() -> list[tuple]:
    return [
        ("1", "cm", "!_cm_delivery"),
        ("1", "top", "!_booking"),
        ("2", "cm", "!_dcm_geo_traffic"),
        ("3", "dv", "!_dcm_geo"),
        ("3", "dv_append", "!_dv_delivery"),
        ("4", "floodlight", "!_floodlight"),
        ("5", "cm", "!_unlisted"),
        ("6", "dv", "!_draft"),
        ("7", "top", "!_booking"),
        ("8", "dv", "!_dcm_geo"),
        *[
            (str(report_id), "link_append", "line_item_daily")
            for report_id in range(11, 22)
        ],
        *[(report_id, "link", "line_item_daily") for report_id in ("11", "12")],
        ("22", "link", "untyped"),
        *[
            (str(report_id), "download", "line_item_daily")
            for report_id in range(31, 38)
        ],
    ]


def target_tables() -> list[tuple]:
    mail_targets = [
        "!_cm_delivery",
        "!_booking",
        "!_dcm_geo_traffic",
        "!_dcm_geo",
        "!_dv_delivery",
        "!_floodlight",
    ]
    return [
        *[(target, "Date, Campaign_ ID,Clicks", None) for target in mail_targets],
        ("!_draft", None, None),
        ("line_item_daily", "Date, Site,clicks", "DATE,STRING,INTEGER"),
        ("untyped", "a,b,c", "STRING"),
    ]


def make_mailbox() -> tuple[list[dict], list[dict]]:
    header = "Date,Campaign ID,Clicks"
    valid_row = "2024/04/01,23800000000000021,5"
    edge_case_rows = [
        "DATE,Clicks,",
        valid_row,
        valid_row,
        '"a, ""b""\nc",-,1.50',
        'NA,"-"',
        '"",007,',
    ]
    messages_with_content = [
        (make_message("plain", "1"), make_cm_text(*edge_case_rows)),
        (
            make_message("crlf", "1"),
            "Report Fields\n"
            + make_cm_text(header, "", valid_row).replace("\n", "\r\n"),
        ),
        (make_message("no-total", "2"), f" Report Fields\n{header}\n{valid_row}\n\n"),
        (make_message("geo-before", "2", YESTERDAY), make_cm_text(header, valid_row)),
        (make_message("emptied", "7", YESTERDAY), make_cm_text(header, valid_row)),
        (make_message("display", "3"), make_dv_text(*edge_case_rows)),
        (make_message("three-commas", "3"), f"{header}\n{valid_row}\n,,,5\nnote"),
        (make_message("wrong-layout", "3"), make_cm_text(header, valid_row)),
        (make_message("long-row", "3"), make_dv_text(header, "a,,,,5")),
        (make_message("snapshot-a", "4", hour=17), make_cm_text(header, valid_row)),
        (
            make_message("snapshot-b", "4", hour=17),
            make_cm_text(header, valid_row, valid_row),
        ),
        (
            make_message("snapshot-c", "4", hour=9),
            make_cm_text(header, valid_row, valid_row, "x,y,z"),
        ),
        (
            make_message("late", "8", hour=18, thread_id="shared"),
            make_dv_text(header, valid_row),
        ),
        (
            make_message("delayed", "8", YESTERDAY, received_at=FETCH_START),
            make_dv_text(header, valid_row),
        ),
        (make_message("no-columns", "5"), make_cm_text(header, valid_row)),
        (make_message("null-columns", "6"), make_dv_text(header, valid_row)),
        (make_message("no-data", "1"), make_cm_text(header, NO_DATA)),
        (make_message("no-rows", "1"), make_cm_text(header)),
        (make_message("narrow", "1"), make_cm_text("Date,Clicks", "2024/04/01,5")),
        (make_message("blank", "3"), ""),
        (make_message("not-utf-8", "1"), b"\xff\xfe"),
        (make_message("unknown", "404"), make_cm_text(header, valid_row)),
    ]
    attachments = [
        *[
            make_attachment(message["message_id"], content)
            for message, content in messages_with_content
        ],
        make_attachment(
            "zip",
            make_zip(make_cm_text(header, "Ёлка???>>>,1,2"), "second entry"),
            "application/zip",
        ),
        make_attachment(
            "cut-zip",
            make_zip(make_cm_text(header, valid_row))[:-30],
            "application/zip",
        ),
        make_attachment("pdf", make_cm_text(header, valid_row), "application/pdf"),
        make_attachment("null-data", "", data_b64=None),
    ]
    russian_snippet = "Идентификатор отчета: 1 Название отчета: REPORT!_daily Аккаунт: Ёлка (7) Имя файла: other.csv"
    messages = [
        *[message for message, _ in messages_with_content],
        *[
            make_message(message_id, "1")
            for message_id in (
                "zip",
                "zip",
                "cut-zip",
                "pdf",
                "null-data",
                "no-attachment",
            )
        ],
        make_message("mismatch", "1", snippet=russian_snippet),
        make_message("no-snippet", "1", YESTERDAY, snippet=None, thread_id="shared"),
        make_message("no-id", "1", snippet="Report Name: !_daily"),
        make_message("no-payload", "1", payload=None),
        make_message("no-such-day", "1", file="report_20240230_060000.csv"),
        make_message("no-labels", "1", label_ids=None),
    ]
    return messages, attachments


def report_files() -> list[dict]:
    header = "Day,Place,Clicks"
    valid_row = "2024/04/01,NA,5.0"
    edge_case_rows = [header, valid_row, valid_row, '2024-04-02,"a, ""b""\nc",-', "-"]
    return [
        make_report_file(1, "11", make_dv_text(*edge_case_rows)),
        make_report_file(
            2, "12", make_dv_text(header, valid_row).replace("\n", "\r\n")
        ),
        make_report_file(3, "13", make_dv_text(header, valid_row), hour=5),
        make_report_file(4, "13", make_dv_text(header, "2024-02-30,x, 5")),
        make_report_file(5, "14", make_dv_text(header, valid_row)),
        make_report_file(6, "14", f"{header}\n{valid_row}\n\n{valid_row}\n"),
        make_report_file(7, "15", make_dv_text(header, f"{valid_row},more")),
        make_report_file(8, "16", NO_DATA, report_name=None),
        make_report_file(9, "17", None, report_name="shared", list_page=5),
        make_report_file(10, "18", "", report_name="shared", list_page=4),
        make_report_file(11, "19", make_dv_text(header), list_page=5),
        make_report_file(12, "20", make_cm_text(header, valid_row), "cm"),
        make_report_file(13, "22", f"\n{header}\n{valid_row}"),
        make_report_file(
            14,
            "31",
            make_cm_text(*edge_case_rows, "", "x,y,z", f"{valid_row},more"),
            "cm",
        ),
        make_report_file(
            15,
            "32",
            f"the Report Fields follow\r\n{header}\r\n{valid_row}\r\n\r\n",
            "cm",
        ),
        make_report_file(
            16,
            "33",
            make_cm_text(header, "-,Grand Total:,1", "Report Fields", valid_row),
            "cm",
        ),
        make_report_file(17, "34", make_cm_text(), "cm"),
        make_report_file(18, "35", f"{header}\n{valid_row}", "cm"),
        make_report_file(19, "36", make_cm_text(NO_DATA), "cm"),
        make_report_file(20, "37", None, "cm"),
    ]


def make_events() -> list[dict]:
    choice = random.Random(3).choice
    # Reporting period boundaries and DST transitions in the accounts' time zones.
    boundary_days = [
        (1, 10),
        (1, 11),
        (2, 10),
        (3, 10),
        (3, 21),
        (3, 30),
        (3, 31),
        (4, 6),
        (4, 8),
        (4, 9),
        (4, 10),
    ]
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    time_offsets = [
        timedelta(0),
        microsecond,
        timedelta(hours=2.5),
        timedelta(hours=15),
        timedelta(hours=15.25),
        day - microsecond,
    ]
    rows = [
        make_event(
            event_id,
            choice(
                ["impression"] * 5
                + ["click", "click", "video_play", "conversion", "rank_lost", "unknown"]
            ),
            datetime(2024, *choice(boundary_days)) + choice(time_offsets),
            choice([timedelta(0)] * 4 + [day, day + microsecond, 30 * day, -day]),
            account_id=choice([1, 1, 1, 2, 3, 4, 99]),
            campaign_id=choice([20, 20, 23800000000000021, None]),
            ad_group_id=choice([300, 301, None]),
            user_id=choice([1, 1, 2, 3, 4, 5, None]),
            network=choice(["search", "content", "social", "Social", None]),
            device_platform=choice(["mobile_app", "desktop", None]),
            country=choice(["NA", "", None]),
            gender_code=choice(["10", "20", "Male", "99", None]),
            age_code=choice(["503001", "503999", " 503002", None]),
            keyword=choice(["Ёлка  shop", " ёлка\tSHOP\n", " ", None]),
            viewable=choice([True, False, None]),
            watched_pct=choice([0, 25, 99, 100, None]),
            cost_micros=choice([1500, 70_000, 0, -900, None]),
            action_type=choice(["link_click", "lead", None]),
            action_value=choice([9.5, None]),
        )
        for event_id in range(900)
    ]
    return rows + rows[::4] + rows[:1] * 50
