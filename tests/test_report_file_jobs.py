"""Test the load jobs for linked and downloaded reports, and their CSV exports. All reports are synthetic."""

from datetime import date, datetime, time

import pytest

from adloom.jobs import download_reports, link_reports
from adloom.queries import report_files
from adloom.sinks import csv_files
from tests.builders import (
    NO_DATA,
    RUN_DAY,
    YESTERDAY,
    make_cm_text,
    make_dv_text,
    make_report_file,
)
from tests.support import make_df, values_of


def test_linked_tables_are_overwritten_or_appended_by_route(land, warehouse):
    registry = [
        ("1", "link", "fresh"),
        ("2", "link_append", "fresh"),
        ("3", "link_append", "growing"),
    ]
    targets = [
        (target, "Seen At, clicks", "DATETIME,INTEGER")
        for target in ("fresh", "growing")
    ]

    def run_job(day: date, fetch_id: int, *clicks: object) -> None:
        bodies = [
            make_dv_text("a,b", f"2024/03/10 02:30:00,{count}") for count in clicks
        ]
        files = [
            make_report_file(10 * fetch_id + i, str(i), body)
            for i, body in enumerate(bodies, start=1)
        ]
        link_reports.run(
            land(report_registry=registry, target_tables=targets, report_files=files),
            warehouse,
            day,
        )

    run_job(date(2024, 4, 8), 1, 1, 2, 3)
    run_job(YESTERDAY, 1, 1, 2, 3)
    run_job(RUN_DAY, 2, NO_DATA, 20, 30)
    run_job(RUN_DAY, 2, "many", 20, 30)

    assert values_of(warehouse.read("dv_links.fresh"), "seenat", "clicks") == [
        (datetime(2024, 3, 10, 2, 30), 20)
    ]
    assert values_of(warehouse.read("dv_links.growing"), "clicks") == [3, 30]
    assert values_of(
        warehouse.read(link_reports.REJECTS_TABLE), "report_id", "reason"
    ) == [("1", "bad_value")]


def test_downloads_load_via_cleaned_csv_and_reject_only_invalid_records(
    land, warehouse, tmp_path
):
    rows = ['"Ёлка, Ltd",1', "short", "Acme,n/a"]
    landing = land(
        report_registry=[("1", "download", "sites")],
        target_tables=[("sites", "Site, Reach", "STRING,INTEGER")],
        report_files=[make_report_file(7, "1", make_cm_text("a,b", *rows), "cm")],
    )

    download_reports.run(
        landing, warehouse, RUN_DAY, csv_folder=str(tmp_path / "clean files")
    )

    assert (tmp_path / "clean files/target=sites/7.csv").read_text(
        "utf-8"
    ) == "\n".join(["Site, Reach", *rows])
    assert values_of(warehouse.read("cm_downloads.sites"), "site", "reach") == [
        ("Ёлка, Ltd", 1)
    ]
    rejects_df = warehouse.read(download_reports.REJECTS_TABLE)
    assert values_of(rejects_df, "file_id", "row_no", "reason") == [
        (7, 2, "column_count"),
        (7, 3, "bad_value"),
    ]


def test_two_day_run_shows_overwritten_and_appended_tables(spark, land):
    def make_file(file_id: int, report_id: str, day: date, *rows: str) -> dict:
        return make_report_file(
            file_id,
            report_id,
            make_dv_text("a,b", *rows),
            fetched_at=datetime.combine(day, time.max),
        )

    landing = land(
        link_registry=[
            (1, "1", "link", "fresh"),
            (2, "2", "link_append", "fresh"),
            (3, "3", "link_append", "growing"),
        ],
        target_tables=[
            (target, "site,clicks", "STRING,INTEGER") for target in ("fresh", "growing")
        ],
        report_files=[
            make_file(10, "1", YESTERDAY, "NA,1"),
            make_file(11, "1", RUN_DAY, "NA,many"),
            make_file(20, "2", RUN_DAY, "NA,-"),
            make_file(30, "3", YESTERDAY, "NA", "NA"),
        ],
    )

    assert values_of(report_files.link_two_day_run(spark, landing.root)) == [
        (YESTERDAY, "fresh", "link", 10, YESTERDAY, 1, 0),
        (YESTERDAY, "growing", "link_append", 30, YESTERDAY, 2, 2),
        (RUN_DAY, "fresh", "link_append", 20, RUN_DAY, 1, 1),
        (RUN_DAY, "growing", "link_append", 30, YESTERDAY, 2, 2),
        (RUN_DAY, "growing", "link_append", 30, RUN_DAY, 2, 2),
    ]


def test_total_reconciliation_returns_status_for_every_linked_file(spark, land):
    bodies = [
        make_dv_text("a,b,c", "x,y,0.25", "x,y,0.75"),
        "a,b,c\nx,y,1\n,,3\n",
        "a,b,c\nx,y,1\nx,",
        NO_DATA,
        None,
    ]
    landing = land(
        report_files=[
            make_report_file(file_id, "1", body) for file_id, body in enumerate(bodies)
        ]
    )

    assert values_of(report_files.link_total_checks(spark, landing.root)) == [
        (0, 3, 1.0, 1.0, "agrees"),
        (1, 3, 3.0, 1.0, "differs"),
        (2, None, None, None, "no_total"),
        (3, None, None, None, "no_data"),
        (4, None, None, None, "no_data"),
    ]


@pytest.mark.parametrize(
    "named_files, name, ending", [(True, "7.csv", ""), (False, "file_id=7", "\n")]
)
def test_both_export_layouts_round_trip(spark, tmp_path, named_files, name, ending):
    reports_df = make_df(
        spark,
        "file_id BIGINT, csv_text STRING",
        [(7, "a,b\nЁ,1"), (-8, "a"), (9, None)],
    )

    csv_files.write_report_files(
        reports_df, str(tmp_path / "csv"), named_files=named_files
    )

    assert (tmp_path / "csv" / name).exists()
    reloaded_df = csv_files.read_report_files(spark, str(tmp_path / "csv"))
    assert values_of(reloaded_df) == [(-8, f"a{ending}"), (7, f"a,b\nЁ,1{ending}")]


def test_export_raises_if_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        csv_files.write_report_files(
            make_df(spark, "file_id BIGINT, csv_text STRING", [(1, "a")]), str(tmp_path)
        )


@pytest.mark.parametrize("schema", [None, "day DATE, site STRING, cost DOUBLE"])
def test_exported_tables_round_trip_with_inferred_or_explicit_schema(
    spark, warehouse, tmp_path, schema
):
    rows = [(date(2024, 4, 1), ' a, "b"\nc', 1.5), (date(2024, 4, 2), "NA", None)]
    df = make_df(spark, "a DATE, b STRING, c DOUBLE", rows)
    csv_files.write_csv(df, str(tmp_path / "csv"), header=["day", "site", "cost"])

    download_reports.load_csv_files(
        warehouse, str(tmp_path / "csv"), "uploads.costs", schema
    )

    assert values_of(warehouse.read("uploads.costs"), "day", "site", "cost") == rows
