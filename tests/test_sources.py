"""Test the attachment and file sources. All input is synthetic, including the corrupted data."""

import json
from datetime import datetime

from adloom.plans import ads, insights, links, registry
from adloom.sinks.scratch import Scratch
from adloom.sources import files
from adloom.sources.attachments import decode_attachments
from adloom.sources.landing import Landing
from adloom.sources.schemas import SCHEMAS
from tests.builders import (
    RUN_DAY,
    make_attachment,
    make_dv_text,
    page,
    payload,
    record,
    make_zip,
)
from tests.support import make_df, values_of


def test_invalid_attachment_does_not_affect_others(spark):
    corrupt_zip = bytearray(make_zip("a,b\n" * 50))
    corrupt_zip[40] ^= 0xFF
    decodable = {
        "url-safe": make_attachment("url-safe", "\t я???>>>\r\n"),
        "no padding": make_attachment("no padding", "", data_b64="0Y8_Pz8-Pj4"),
        "first entry": make_attachment(
            "first entry", make_zip("я???>>>", "second"), "application/zip"
        ),
    }
    undecodable = [
        *[
            make_attachment(f"base64 {data}", "", data_b64=data)
            for data in ("0Y8/Pz8+", "YWJj ZA", "YWJjZ", "YQ==YQ", None)
        ],
        make_attachment("latin-1", "é".encode("latin-1")),
        make_attachment("no archive", "a,b", "application/zip"),
        make_attachment("empty archive", make_zip(), "application/zip"),
        make_attachment("damaged archive", bytes(corrupt_zip), "application/zip"),
    ]
    rows = [
        *decodable.values(),
        *undecodable,
        make_attachment("other case", "a,b", "TEXT/CSV"),
    ]

    decoded_df = decode_attachments(
        make_df(spark, SCHEMAS["mail_attachments"], rows).coalesce(1)
    )

    assert {
        row.message_id: (row.decode_status, row.report_text)
        for row in decoded_df.collect()
    } == {
        **dict.fromkeys(decodable, ("ok", "я???>>>")),
        **{row["message_id"]: ("undecodable", None) for row in undecodable},
        "other case": ("bad_type", None),
    }


def test_reads_pages_from_json(spark, tmp_path):
    page_json = json.dumps(
        page(1, record(impressions="12.0"), record(impressions=None)),
        default=datetime.isoformat,
    )
    (tmp_path / "ads_pages.json").write_text(f"{page_json}\n{page_json}\n")

    pages_df = Landing(spark, str(tmp_path), "json").pages(Scratch(spark))

    assert values_of(
        ads.extract_report_rows(pages_df, ads.MAIN, RUN_DAY), "impressions"
    ) == [None, 12]


def test_reads_pages_partitioned_by_report(spark, tmp_path):
    raw_pages = [
        page(1, record()),
        page(1, record()),
        page(2, record(), report="demographic_age"),
    ]
    raw_df = make_df(spark, SCHEMAS["ads_pages"], raw_pages)
    raw_df.write.parquet(f"{tmp_path}/ads_pages.parquet", partitionBy="report")

    pages_df = Landing(spark, str(tmp_path)).pages(Scratch(spark))

    assert values_of(
        ads.extract_report_rows(pages_df, ads.MAIN, RUN_DAY), "impressions"
    ) == [10]


def test_read_report_folder_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "77_rerun.csv").write_text(
        make_dv_text("a,b", '"two\nlines",я'), "utf-8"
    )

    reports_df = files.read_report_folder(spark, str(tmp_path), "dv")

    assert values_of(reports_df, "report_id") == ["77"]
    assert values_of(links.explode_file_records(reports_df), "row_no", "cells") == [
        (0, ["a", "b"]),
        (1, ["two\nlines", "я"]),
    ]


def test_later_lines_of_json_files_supersede_earlier_ones(spark, tmp_path):
    contents = {
        "adset_daily/2.json": [payload(clicks="3")],
        "adset_daily/1.json": [payload(clicks="1"), '{"cut": ', payload(clicks="2")],
        "campaign_total_geo/1.json": [payload(clicks="4")],
    }
    for name, lines in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))

    records_df = insights.parse_records(
        files.read_insight_files(spark, str(tmp_path), RUN_DAY), ["clicks"]
    )

    assert values_of(
        insights.mark_superseded(records_df),
        "line_id",
        "grain",
        "breakdown",
        "clicks",
        "status",
    ) == [
        (0, "daily", None, 1, "superseded"),
        (1, "daily", None, None, "unreadable"),
        (2, "daily", None, 2, "superseded"),
        (3, "daily", None, 3, "ok"),
        (4, "total", "geo", 4, "ok"),
    ]


def test_reads_registry_from_json_files(spark, tmp_path):
    (tmp_path / "routes.json").write_text(
        json.dumps({"routes": {"cm": {"1": "!_a"}, "top": {"1": "!_b"}}}, indent=2)
    )
    (tmp_path / "targets.json").write_text(
        json.dumps({"targets": {"!_a": {"columns": "Date, Media_ Cost"}}})
    )

    tables = files.read_registry_files(spark, str(tmp_path))

    assert values_of(
        registry.catalog(tables["report_registry"], tables["target_tables"])
    ) == [
        ("1", "cm", "a", 1, False, "date,media_cost", 2),
        ("1", "top", "b", 2, True, None, None),
    ]
