"""Tests for the morning mail load across multiple days. All messages and reports are synthetic."""

from datetime import date, datetime

import pytest

from adloom.jobs import mail_morning
from tests.builders import (
    RUN_DAY,
    YESTERDAY,
    make_attachment,
    make_cm_text,
    make_message,
)
from tests.support import values_of

GEO = "cm_morning.dcm_geo_traffic"
DELIVERY = "cm_morning.dcm_geo"
SNAPSHOT = "frequency_cm.floodlight"
REGISTRY = [
    ("geo", "cm", "!_dcm_geo_traffic"),
    ("delivery", "cm", "!_dcm_geo"),
    ("snap", "floodlight", "!_floodlight"),
]


@pytest.fixture
def mailbox(land):
    """Return a factory that builds a landing area from (report ID, day, CSV row) tuples."""

    def build(*messages: tuple[str, date, str], columns: str = "Zip, Clicks"):
        return land(
            report_registry=REGISTRY,
            target_tables=[(target, columns, None) for _, _, target in REGISTRY],
            mail_messages=[
                make_message(f"{report} {day}", report, day)
                for report, day, _ in messages
            ],
            mail_attachments=[
                make_attachment(f"{report} {day}", make_cm_text(columns, row))
                for report, day, row in messages
            ],
        )

    return build


def test_run_applies_per_table_write_modes_and_is_idempotent(mailbox, warehouse):
    first_batch = [(report, YESTERDAY, "1,1") for report in ("geo", "delivery", "snap")]
    second_batch = [
        ("geo", RUN_DAY, "2,2"),
        ("delivery", RUN_DAY, "one,cell,too many"),
        ("snap", RUN_DAY, "2,2,2"),
    ]
    mail_morning.run(mailbox(*first_batch), warehouse, YESTERDAY)

    for _ in range(2):
        mail_morning.run(mailbox(*first_batch, *second_batch), warehouse, RUN_DAY)

    assert [
        values_of(warehouse.read(table), "clicks")
        for table in (GEO, DELIVERY, SNAPSHOT)
    ] == [[1, 2], [], [1]]
    assert values_of(
        warehouse.read(mail_morning.ALERTS_TABLE), "report_id", "run_day", "reason"
    ) == [
        ("delivery", RUN_DAY, "column_count"),
        ("snap", RUN_DAY, "column_count"),
    ]
    assert (
        values_of(warehouse.read(mail_morning.LEDGER_TABLE), "consumed_on")
        == [YESTERDAY] * 3 + [RUN_DAY] * 3
    )
    assert values_of(warehouse.read(mail_morning.SUMMARY_TABLE), "run_day") == [
        YESTERDAY
    ] * 3 + [RUN_DAY]


def test_type_widening_preserves_historical_values(mailbox, warehouse):
    landing = mailbox(("geo", YESTERDAY, "00710,5"), ("geo", RUN_DAY, "SW1A,2.5"))

    mail_morning.backfill(landing, warehouse, [YESTERDAY])
    initial_rows = values_of(warehouse.read(GEO), "zip", "clicks")
    mail_morning.backfill(landing, warehouse, [RUN_DAY])

    assert initial_rows == [(710, 5)]
    assert values_of(warehouse.read(GEO), "zip", "clicks") == [
        ("00710", 5.0),
        ("SW1A", 2.5),
    ]


def test_schema_evolution_preserves_history(mailbox, warehouse):
    mail_morning.run(mailbox(("geo", YESTERDAY, "1,5")), warehouse, YESTERDAY)

    mail_morning.run(
        mailbox(("geo", RUN_DAY, "7,x"), columns="Clicks, Cost (net.)"),
        warehouse,
        RUN_DAY,
    )

    assert values_of(warehouse.read(GEO), "clicks", "zip", "`cost(net.)`") == [
        (5, 1, None),
        (7, None, "x"),
    ]


@pytest.mark.parametrize("repeated_at_night", [False, True])
def test_overnight_message_in_consumed_thread_loads_next_morning(
    land, warehouse, repeated_at_night
):
    morning_message = make_message("morning", "delivery", YESTERDAY, thread_id="daily")
    night_message = make_message(
        "night",
        "delivery",
        RUN_DAY,
        1,
        thread_id="daily",
        received_at=datetime(2024, 4, 9, 23, 30),
    )
    tables = {
        "report_registry": REGISTRY,
        "target_tables": [("!_dcm_geo", "zip,clicks", None)],
        "mail_attachments": [
            make_attachment("morning", make_cm_text("a,b", "1,1")),
            make_attachment("night", make_cm_text("a,b", "2,2")),
        ],
    }

    mail_morning.run(
        land(
            **tables,
            mail_messages=[morning_message, night_message][: 1 + repeated_at_night],
        ),
        warehouse,
        YESTERDAY,
    )
    mail_morning.run(
        land(**tables, mail_messages=[morning_message, night_message]),
        warehouse,
        RUN_DAY,
    )

    assert values_of(warehouse.read(DELIVERY), "message_id", "clicks") == [("night", 2)]
    assert RUN_DAY not in values_of(
        warehouse.read(mail_morning.ALERTS_TABLE), "run_day"
    )


def test_target_schema_conflict_blocks_only_affected_reports(land, warehouse):
    landing = land(
        report_registry=[
            ("1", "cm", "!_sites"),
            ("2", "cm", "!_twin"),
            ("3", "top", "twin"),
        ],
        target_tables=[
            ("!_sites", "a,b", None),
            ("!_twin", "a,b", None),
            ("twin", "b,a", None),
        ],
        mail_messages=[make_message(report_id, report_id) for report_id in "123"],
        mail_attachments=[
            make_attachment(report_id, make_cm_text("a,b", "1,2"))
            for report_id in "123"
        ],
    )

    mail_morning.run(landing, warehouse, RUN_DAY)

    assert warehouse.tables("cm_morning") == ["cm_morning.sites"]
    alerts_df = warehouse.read(mail_morning.ALERTS_TABLE)
    assert values_of(alerts_df, "report_id", "reason") == [
        ("2", "column_clash"),
        ("3", "column_clash"),
    ]


def test_geo_history_uses_latest_message_per_report_and_date(land, warehouse):
    columns = "Clicks, Date, Country"
    rows_by_message = {
        ("older", "a", YESTERDAY, 9): [
            "1,2024-04-07,NA",
            "2,2024-04-08,NA",
            "3,2024-04-08,DE",
        ],
        ("newer", "a", RUN_DAY, 6): [
            "10,2024/04/08,NA",
            "10,2024-04-08,NA",
            "n/a,2024-04-09,-",
            "5,soon,NA",
        ],
        ("evening", "a", RUN_DAY, 18): ["100,2024-04-08,NA"],
        ("other report", "b", YESTERDAY, 6): ["1000,2024-04-08,NA"],
    }
    landing = land(
        report_registry=[(report_id, "cm", "!_dcm_geo_traffic") for report_id in "ab"],
        target_tables=[("!_dcm_geo_traffic", columns, None)],
        mail_messages=[make_message(*key) for key in rows_by_message],
        mail_attachments=[
            make_attachment(key[0], make_cm_text(columns, *rows))
            for key, rows in rows_by_message.items()
        ],
    )

    mail_morning.build_geo_history(landing, warehouse, RUN_DAY)

    assert values_of(warehouse.read(mail_morning.GEO_TABLE)) == [
        ("dcm_geo_traffic", None, date(2024, 4, 7), "NA", None, 1, None, 1),
        ("dcm_geo_traffic", None, date(2024, 4, 8), "NA", None, 3, None, 1020),
        ("dcm_geo_traffic", None, date(2024, 4, 9), None, None, 1, None, None),
    ]
    assert values_of(warehouse.read(mail_morning.GEO_COUNTS_TABLE)) == [
        ("dcm_geo_traffic", 5, 2, 1)
    ]
