"""Row builders for the landing tables. All messages, addresses and reports are synthetic test data."""

import base64
import io
import json
import zipfile
from datetime import date, datetime, time, timedelta

RUN_DAY = date(2024, 4, 10)
YESTERDAY = date(2024, 4, 9)
FETCH_START = datetime(2024, 4, 10, 5)
NO_DATA = "No data returned by the reporting service"


def make_account(account_id: int, **columns) -> dict:
    defaults = {
        "client_customer": f"customers/{account_id}",
        "manager": False,
        "status": "ENABLED",
    }
    return {"account_id": account_id} | defaults | columns


def record(
    day: str | None = "2024-04-01", impressions: str | None = "10", **structs
) -> dict:
    ids = {"customer": {"id": "1"}, "campaign": {"id": "20"}, "adGroup": {"id": "300"}}
    return (
        ids
        | {"segments": {"date": day}, "metrics": {"impressions": impressions}}
        | structs
    )


def page(
    page_id: int, *records: dict | None, page_no: int = 1, seconds: int = 0, **columns
) -> dict:
    return {
        "page_id": page_id,
        "account_id": 1,
        "report": "main_metric_daily",
        "page_no": page_no,
        "page_token": f"token-{page_no}" if page_no > 1 else None,
        "next_page_token": "",
        "fetched_at": FETCH_START + timedelta(seconds=seconds),
        "results": list(records),
    } | columns


def token(value: str | None, client_id: str = "1", **columns) -> dict:
    key_fields = {
        "script": "ads_unload",
        "dataset": "ads",
        "table_name": "main_metric_daily",
        "client_id": client_id,
    }
    return key_fields | {"token": value, "saved_at": FETCH_START} | columns


def payload(**fields) -> str:
    return json.dumps(
        {
            "account_id": "1",
            "campaign_id": "20",
            "adset_id": "300",
            "date_start": "2024-04-01",
        }
        | fields
    )


def make_insight_line(
    line_id: int, text: str | None, table: str = "adset_daily", **columns
) -> dict:
    level, grain = table.split("_")
    return {
        "line_id": line_id,
        "pull_date": RUN_DAY,
        "report_level": level,
        "grain": grain,
        "payload": text,
    } | columns


def make_stored_row(day: date, **columns) -> dict:
    return {
        "account_id": 1,
        "campaign_id": 20,
        "adset_id": 300,
        "date_start": day,
        "date_stop": day,
    } | columns


def make_cm_text(*lines: str) -> str:
    return "\n".join(
        [
            "Some Report",
            "Date range,last week",
            "Report Fields",
            *lines,
            "Grand Total:,,1",
        ]
    )


def make_dv_text(*lines: str) -> str:
    return "\n".join([*lines, ",,1", "", "Report Time:,2024-04-10"])


def make_zip(*entries: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, content in enumerate(entries):
            archive.writestr(f"{9 - index}.csv", content)
    return buffer.getvalue()


def make_attachment(
    message_id: str, content: str | bytes, file_type: str = "text/csv", **columns
) -> dict:
    data = base64.urlsafe_b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()
    ids = {"attachment_id": f"att-{message_id}", "message_id": message_id}
    return ids | {"file_type": file_type, "data_b64": data} | columns


def make_message(
    message_id: str,
    report_id: str,
    day: date = RUN_DAY,
    hour: int = 6,
    file: str = "",
    **columns,
) -> dict:
    file = file or f"report_{day:%Y%m%d}_{hour:02d}5959.csv"
    attachment_part = {
        "mimeType": "text/csv",
        "filename": file,
        "body": {"attachmentId": f"att-{message_id}"},
    }
    headers = [{"name": "Return-Path", "value": "<reports@mailer.example>"}]
    return {
        "message_id": message_id,
        "thread_id": message_id,
        "label_ids": ["INBOX", "reports_cm"],
        "received_at": datetime.combine(day, time(hour, 59, 59)),
        "snippet": f"Report ID: {report_id} Report Name: REPORT!_daily Account: Acme (7) File Name: {file}",
        "payload": {
            "headers": headers,
            "mimeParts": [{"mimeType": "text/html"}, attachment_part],
        },
    } | columns


def make_report_file(
    file_id: int,
    report_id: str,
    body: str | None,
    layout: str = "dv",
    hour: int = 6,
    **columns,
) -> dict:
    listing_fields = {
        "report_name": f"report {report_id}",
        "profile_id": 1,
        "list_page": 1,
        "list_pos": file_id,
    }
    fetch_fields = {
        "layout": layout,
        "fetched_at": datetime.combine(RUN_DAY, time(hour)),
        "body": body,
    }
    return (
        {"file_id": file_id, "report_id": report_id}
        | listing_fields
        | fetch_fields
        | columns
    )


def make_event(
    event_id: int,
    event_type: str,
    event_time: datetime,
    delay: timedelta = timedelta(0),
    **columns,
) -> dict:
    ids = {"account_id": 1, "campaign_id": 20, "ad_group_id": 300, "user_id": 4000}
    timestamps = {"event_time": event_time, "received_at": event_time + delay}
    return {"event_id": event_id, "event_type": event_type} | timestamps | ids | columns
