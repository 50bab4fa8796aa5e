"""Per-message reference implementation of the mail rules. Uses the standard library because SQL can't unzip."""

import base64
import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date

from adloom.queries.definitions import render_sql
from tests.support import assert_same_rows, query_duckdb

RUN_DAY = date(2024, 4, 10)
NO_DATA = "No data returned by the reporting service"
INTEGER_PATTERN = re.compile(r"-?[0-9]{1,18}(\.0+)?")
DECIMAL_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def decode(file_type: str, data_b64: str | None) -> tuple[str, str | None]:
    if file_type not in ("text/csv", "application/zip"):
        return "bad_type", None
    if data_b64 is None or not re.fullmatch(r"[\w-]*={0,2}", data_b64, re.ASCII):
        return "undecodable", None
    try:
        content = base64.urlsafe_b64decode(data_b64.rstrip("=") + "==")
        if file_type == "application/zip":
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(archive.infolist()[0])
        return "ok", content.decode().strip(" \t\r\n")
    except (ValueError, IndexError, zipfile.BadZipFile, zlib.error):
        return "undecodable", None


def parse_csv(text: str) -> list[list[str | None]]:
    records = csv.reader(io.StringIO(text, newline=""))
    return [
        [None if cell in ("", "-") else cell for cell in record]
        for record in records
        if record
    ]


def cm_records(text: str | None) -> list[list[str | None]]:
    if text is None or NO_DATA in text or "Report Fields" not in text:
        return []
    return parse_csv(
        text.replace("\r\n", "\n")
        .split("Report Fields")[-1]
        .split("Grand Total:")[0]
        .strip(" \t\r\n")
    )


def dv_records(text: str | None) -> list[list[str | None]]:
    if text is None or NO_DATA in text or "Report Fields" in text:
        return []
    lines = text.replace("\r\n", "\n").split("\n")
    table_lines = []
    for line, next_line in zip(lines, [*lines[1:], None], strict=True):
        if (
            line == ""
            or line.startswith(",,,")
            or (line.startswith(",") and next_line == "")
        ):
            break
        table_lines.append(line)
    return parse_csv("\n".join(table_lines).strip(" \t\r\n"))


def infer_column_type(cells: list[str]) -> tuple[str, Callable]:
    if all(map(INTEGER_PATTERN.fullmatch, cells)):
        return "long_value", lambda cell: int(cell.split(".")[0])
    return (
        ("double_value", float)
        if all(map(DECIMAL_PATTERN.fullmatch, cells))
        else ("text_value", str)
    )


class MailModel:
    """Reference model in which each `mail_*` method returns the expected rows for the query of the same name."""

    def __init__(self, data_dir: str):
        self.registry = query_duckdb(data_dir, "FROM report_registry")
        self.column_lists = {
            row["target"]: row["column_list"]
            for row in query_duckdb(data_dir, "FROM target_tables")
        }
        self.attachments = {}
        for row in query_duckdb(data_dir, "FROM mail_attachments"):
            row["status"], row["report_text"] = decode(
                row.pop("file_type"), row.pop("data_b64")
            )
            self.attachments[row["attachment_id"]] = row
        attachment_ids_sql = f"(SELECT message_id, attachment_id FROM ({render_sql('mail_message_metadata')}))"
        messages_sql = f"FROM ({render_sql('received_messages')}) JOIN {attachment_ids_sql} USING (message_id)"
        self.messages = query_duckdb(data_dir, messages_sql)
        self.reports = [
            self._checked(message) for message in self.messages if message["route"]
        ]
        self.fit = [report for report in self.reports if report["outcome"] == "ok"]

    def check(self, query_name: str, actual: list[dict]) -> None:
        """Assert that `actual` matches the expected rows for the given query."""
        expected = list(getattr(self, query_name)())
        for row in actual if query_name == "mail_alerts" else []:
            text = row.pop("alert_text")
            assert row["message_id"] in text and row["reason"] in text
        assert expected
        assert_same_rows(actual, expected)

    def _checked(self, message: dict) -> dict:
        attachment = self.attachments.get(
            message["attachment_id"], {"status": "no_attachment", "report_text": None}
        )
        text = attachment["report_text"]
        column_list = self.column_lists.get(message["target"])
        header, *rows = (
            dv_records if message["route"] in ("dv", "dv_append") else cm_records
        )(text) or [None]
        column_names = (
            None
            if column_list is None
            else column_list.replace(" ", "").lower().split(",")
        )
        if attachment["status"] != "ok":
            outcome = attachment["status"]
        elif NO_DATA in text or not rows:
            outcome = "no_data" if NO_DATA in text else "no_rows"
        elif column_names is None:
            outcome = "no_columns"
        else:
            outcome = (
                "ok"
                if len(header) == len(column_names) >= max(map(len, rows))
                else "column_count"
            )
        padded_rows = [row + [None] * (len(header) - len(row)) for row in rows]
        counts = {"header_width": header and len(header), "data_rows": len(rows)}
        content = {
            "records": [header, *rows],
            "header": header,
            "rows": padded_rows,
            "names": column_names,
        }
        return message | counts | content | {"outcome": outcome}

    def loadable(self, day: date) -> list[dict]:
        return [
            report
            for report in self.fit
            if report["file_date"] == day and report["file_hour"] <= 17
        ]

    def loaded_tables(self, day: date = RUN_DAY) -> dict[tuple, list[dict]]:
        tables = group_rows(self.loadable(day), "dataset", "table_name")
        for (dataset, _), reports in tables.items():
            if dataset == "frequency_cm":
                reports[:] = [
                    max(
                        reports,
                        key=lambda report: (report["file_hour"], report["message_id"]),
                    )
                ]
        return tables

    def mail_decode_attachments(self) -> Iterable[dict]:
        return self.attachments.values()

    def mail_cm_report_rows(self) -> Iterable[dict]:
        return self._records(cm_records)

    def mail_dv_report_rows(self) -> Iterable[dict]:
        return self._records(dv_records)

    def _records(self, parser: Callable) -> Iterable[dict]:
        for attachment_id, attachment in self.attachments.items():
            for row_no, cells in enumerate(parser(attachment["report_text"])):
                yield {"attachment_id": attachment_id, "row_no": row_no, "cells": cells}

    def mail_report_checks(self) -> Iterable[dict]:
        columns = (
            "message_id",
            "route",
            "target",
            "outcome",
            "header_width",
            "data_rows",
        )
        return [select_columns(report, *columns) for report in self.reports]

    def mail_morning_job(self) -> Iterable[dict]:
        for reports in self.loaded_tables().values():
            rows = [
                (report, row_no, row)
                for report in reports
                for row_no, row in enumerate(report["rows"], start=1)
            ]
            for col_index, name in enumerate(reports[0]["names"]):
                value_column, cast = infer_column_type(
                    [row[col_index] for _, _, row in rows if row[col_index] is not None]
                )
                for report, row_no, row in rows:
                    cell_position = {
                        "row_no": row_no,
                        "col_no": col_index + 1,
                        "column_name": name,
                    }
                    values = dict.fromkeys(["long_value", "double_value", "text_value"])
                    values[value_column] = (
                        None if row[col_index] is None else cast(row[col_index])
                    )
                    yield select_columns(
                        report, "dataset", "table_name", "message_id"
                    ) | cell_position | values

    def mail_column_types(self) -> Iterable[dict]:
        sql_types = {
            "long_value": "bigint",
            "double_value": "double",
            "text_value": "string",
        }
        for reports in self.loaded_tables().values():
            columns = zip(
                *[row for report in reports for row in report["rows"]], strict=True
            )
            for col_no, (name, column) in enumerate(
                zip(reports[0]["names"], columns, strict=True), start=1
            ):
                cells = [cell for cell in column if cell is not None]
                yield select_columns(reports[0], "dataset", "table_name") | {
                    "col_no": col_no,
                    "column_name": name,
                    "present": len(cells),
                    "whole_values": len(list(filter(INTEGER_PATTERN.fullmatch, cells))),
                    "decimal_values": len(
                        list(filter(DECIMAL_PATTERN.fullmatch, cells))
                    ),
                    "inferred_type": sql_types[infer_column_type(cells)[0]],
                }

    def mail_two_day_run(self) -> Iterable[dict]:
        top_targets = {
            entry["report_id"]: entry["target"]
            for entry in self.registry
            if entry["route"] == "top"
        }
        tables = defaultdict(list)
        for day in (date(2024, 4, 9), RUN_DAY):
            for report in self.reports:
                table_key = (
                    report["dataset"],
                    top_targets.get(report["report_id"], report["target"]).replace(
                        "!_", ""
                    ),
                )
                skip_truncate = table_key in [
                    ("cm_morning", "dcm_geo_traffic"),
                    ("dv_morning", "dcm_geo_traffic_dv"),
                ]
                if (
                    report["file_date"] == day
                    and report["dataset"] != "frequency_cm"
                    and not skip_truncate
                ):
                    tables[table_key] = []
            for table, reports in self.loaded_tables(day).items():
                tables[table] = (
                    reports if table[0] == "frequency_cm" else tables[table] + reports
                )
        table_stats = self._contents(
            [report for reports in tables.values() for report in reports]
        )
        return [
            select_columns(
                row, "dataset", "table_name", "file_date", "reports", "row_count"
            )
            for row in table_stats
        ]

    def mail_stream_ingest(self) -> Iterable[dict]:
        same_day_reports = [
            report
            for report in self.fit
            if report["file_date"] == report["received_on"]
        ]
        return self._contents(
            [report for report in same_day_reports if report["file_hour"] <= 17]
        )

    def _contents(self, loaded_reports: list[dict]) -> Iterable[dict]:
        for reports in group_rows(
            loaded_reports, "dataset", "table_name", "file_date"
        ).values():
            rows = [row for report in reports for row in report["rows"]]
            counts = {
                "reports": len(reports),
                "row_count": len(rows),
                "null_cells": sum(r.count(None) for r in rows),
            }
            yield select_columns(
                reports[0], "dataset", "table_name", "file_date"
            ) | counts

    def mail_alerts(self) -> Iterable[dict]:
        outcomes = {report["message_id"]: report["outcome"] for report in self.reports}
        stages = {
            "fresh": "report",
            "stale": "freshness",
            "late": "freshness",
            "unknown_report": "routing",
        }
        for message in self.messages:
            reason = (
                outcomes[message["message_id"]]
                if message["status"] == "fresh"
                else message["status"]
            )
            if reason != "ok":
                stage = stages.get(message["status"], "message")
                yield select_columns(message, "message_id", "report_id") | {
                    "stage": stage,
                    "reason": reason,
                }

    def mail_run_summary(self) -> Iterable[dict]:
        for (route,), route_reports in group_rows(
            self.loadable(RUN_DAY), "route"
        ).items():
            tables = dict(sorted(group_rows(route_reports, "table_name").items()))
            for table_no, ((name,), reports) in enumerate(tables.items()):
                yield {
                    "route": route,
                    "table_name": name,
                    "table_no": table_no,
                    "reports": len(reports),
                    "row_count": sum(report["data_rows"] for report in reports),
                    "route_reports": len(route_reports),
                    "route_tables": ",".join(table for (table,) in tables),
                }

    def mail_missing_reports(self) -> Iterable[dict]:
        reports_by_id = group_rows(self.reports, "report_id")
        mail_routes = ("cm", "top", "dv_append", "dv", "floodlight")
        expected_ids = {
            entry["report_id"]
            for entry in self.registry
            if entry["route"] in mail_routes
        }
        for report_id in expected_ids - {
            report["report_id"] for report in self.loadable(RUN_DAY)
        }:
            reports = reports_by_id[report_id,]
            statuses = {report["status"] for report in reports}
            success_dates = [
                r["file_date"]
                for r in reports
                if r["outcome"] == "ok" and r["file_hour"] <= 17
            ]
            yield {
                "report_id": report_id,
                "state": (
                    "failed"
                    if "fresh" in statuses
                    else "late" if "late" in statuses else "not_received"
                ),
                "messages": len(reports),
                "last_good_date": max(success_dates, default=None),
            }

    def mail_resent_reports(self) -> Iterable[dict]:
        keys = ("dataset", "table_name", "report_id")
        for reports in group_rows(self.loadable(RUN_DAY), *keys).values():
            *earlier, latest = sorted(
                reports, key=lambda report: (report["file_hour"], report["message_id"])
            )
            if earlier and latest["route"] != "floodlight":
                yield select_columns(latest, *keys) | {
                    "messages": len(reports),
                    "versions": len({repr(report["records"]) for report in reports}),
                    "surplus_rows": sum(report["data_rows"] for report in earlier),
                }

    def mail_header_drift(self) -> Iterable[dict]:
        mismatches = []
        for report in self.fit:
            for col_no, name_pair in enumerate(
                zip(report["header"], report["names"], strict=True), start=1
            ):
                actual, expected = (
                    re.sub("[ _]", "", (name or "").lower()) for name in name_pair
                )
                if actual != expected:
                    mismatches.append(
                        report
                        | {"col_no": col_no, "delivered": actual, "expected": expected}
                    )
        keys = ("target", "col_no", "delivered", "expected")
        for group in group_rows(mismatches, *keys).values():
            file_dates = [report["file_date"] for report in group]
            yield select_columns(group[0], *keys) | {
                "messages": len(group),
                "first_seen": min(file_dates),
                "last_seen": max(file_dates),
            }


MODELLED_QUERIES = [name for name in vars(MailModel) if name.startswith("mail_")]
