"""Read and route report emails, then parse and validate their attachments."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adloom.functions.csv_text import (
    count_data_records,
    csv_records,
    has_column_count_mismatch,
)
from adloom.functions.dates import calendar_date
from adloom.functions.report_text import (
    mailed_cm_table,
    mailed_dv_table,
    has_no_data_notice,
)
from adloom.functions.sql import case_when, literal, look_up, is_in
from adloom.functions.text import extract, has_cyrillic
from adloom.operators.cells import cells_to_columns, data_rows, explode_records
from adloom.operators.copies import deduplicate
from adloom.operators.frames import aggregate, with_columns, with_column_evaluated_once
from adloom.operators.inference import TYPE_WIDENING_ORDER, profile_values
from adloom.operators.keys import join_skewed, latest_per_key
from adloom.plans.registry import (
    MAIL_ROUTES,
    TargetTable,
    resolve_mail_routes,
    table_name,
    parse_target_schemas,
)
from adloom.sources.attachments import decode_attachments

REPORT_LABELS = ("reports_cm", "reports_dv")
DISPLAY_ROUTES = ("dv", "dv_append")
DATASETS = tuple(dict.fromkeys(MAIL_ROUTES.values()))
SNAPSHOT_DATASET = MAIL_ROUTES["floodlight"]
TABLE_KEY = ("dataset", "table_name")
LAST_HOUR_ON_TIME = 17

# The only table in each morning dataset that retains history across runs.
HISTORY_TABLES = {"cm_morning": "dcm_geo_traffic", "dv_morning": "dcm_geo_traffic_dv"}

# Fields in a notification snippet, as (English label, Russian label, regex following the label).
SNIPPET_FIELDS = {
    "report_id": ("Report ID", "Идентификатор отчета", r": (\w+)"),
    "report_name": ("Report Name", "Название отчета", r": [REPORT]*(!_\w+)"),
    "account_ref": ("Account", "Аккаунт", r": \D*(\d+)\)"),
    "body_stem": ("File Name", "Имя файла", r":\s+([^\n]+)\.(?:csv|zip)"),
}
_FILE_STEM = r"(?md)^(.+)\.(?:csv|zip)"
_FILE_TIME = r"(20\d\d[01]\d[0-3]\d)_([0-2]\d)[0-5]\d[0-5]\d"


def extract_message_metadata(
    messages: DataFrame, labels: Sequence[str] = REPORT_LABELS
) -> DataFrame:
    """Flatten each message listing with any of the labels into one metadata row. Missing fields are null."""
    is_russian = f"contains(snippet, '{SNIPPET_FIELDS['report_id'][1]}')"
    snippet_exprs = [
        f"if({is_russian}, {extract('snippet', russian + pattern)}, {extract('snippet', english + pattern)}) AS {name}"
        for name, (english, russian, pattern) in SNIPPET_FIELDS.items()
    ]
    report_part = "get(payload.mimeParts, 1)"
    flattened = messages.filter(
        f"arrays_overlap(label_ids, array({', '.join(map(literal, labels))}))"
    ).selectExpr(
        "message_id",
        "thread_id",
        "received_at",
        f"{calendar_date('received_at')} AS received_on",
        f"{report_part}.body.attachmentId AS attachment_id",
        f"{report_part}.mimeType AS file_type",
        "get(filter(payload.headers, header -> header.name = 'Return-Path'), 0).value AS sender",
        f"{extract(f'{report_part}.filename', _FILE_STEM)} AS file_stem",
        *snippet_exprs,
        "snippet",
    )
    file_date = f"try_cast(regexp_replace({extract('file_stem', _FILE_TIME)}, '(....)(..)(..)', '$1-$2-$3') AS DATE)"
    file_hour = f"if({file_date} IS NULL, NULL, int({extract('file_stem', _FILE_TIME, group=2)}))"
    metadata = with_columns(
        flattened,
        file_date=file_date,
        file_hour=file_hour,
        has_cyrillic=has_cyrillic("snippet"),
    )
    return metadata.drop("snippet")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by message ID. The mailbox is listed per label, so a message with two labels appears twice."""
    return deduplicate(messages, "message_id")


def route_messages(
    metadata: DataFrame, registry: DataFrame, run_day: date | None
) -> DataFrame:
    """Deduplicate messages and add a `status`, plus a destination for those that are valid and registered.

    A routed message is 'fresh' if its file was generated on the run day by the evening cutoff, 'late' if
    later that day, and 'stale' if on another day. If `run_day` is None, the received date is used.
    """
    validation_rules = {
        "no_file": "file_stem IS NULL",
        "bad_filename_time": "file_date IS NULL",
        "bad_report_name": "report_name IS NULL",
        "no_report_id": "report_id IS NULL",
        "name_mismatch": "body_stem <> file_stem",
        "unknown_report": "route IS NULL",
    }
    freshness_rules = {
        "stale": f"file_date <> {literal(run_day) if run_day else 'received_on'}",
        "late": f"file_hour > {LAST_HOUR_ON_TIME}",
    }
    destination = {
        "route": "route",
        "target": "target",
        "table_name": table_name("target"),
        "dataset": look_up("route", MAIL_ROUTES),
        "named_table": table_name("named_target"),
    }
    joined = join_skewed(metadata, resolve_mail_routes(registry), ["report_id"], "left")
    routed = with_columns(
        with_columns(joined, fault=case_when(validation_rules)),
        status=f"coalesce(fault, {case_when(freshness_rules, otherwise='fresh')})",
        **{
            name: f"if(fault IS NULL, {value}, NULL)"
            for name, value in destination.items()
        },
    )
    # Deduplicating last also redistributes the messages of a skewed report ID across all partitions.
    return deduplicate_messages(routed.drop("fault", "named_target"))


def get_tables_to_truncate(routed: DataFrame) -> DataFrame:
    """List the morning tables referenced by the messages, flagging those to truncate before loading."""
    morning_messages = with_columns(
        routed.filter(is_in("dataset", HISTORY_TABLES)), table_name="named_table"
    )
    should_truncate = f"(table_name <> {look_up('dataset', HISTORY_TABLES)})"
    return aggregate(
        morning_messages,
        TABLE_KEY,
        messages="count(*)",
        reports="count(DISTINCT report_id)",
        emptied=should_truncate,
    )


def explode_attachment_records(attachments: DataFrame, layout: str) -> DataFrame:
    """Explode attachments in layout 'cm' or 'dv' into one row per record; the header has `row_no` 0."""
    table_text = {"cm": mailed_cm_table, "dv": mailed_dv_table}[layout]("report_text")
    return explode_records(
        decode_attachments(attachments), ["attachment_id"], csv_records(table_text)
    )


def read_reports(
    routed: DataFrame, attachments: DataFrame, target_tables: DataFrame
) -> DataFrame:
    """Return the messages that have a route, with their report's parsed `records` and validation `outcome`.

    Only an 'ok' report can be loaded using its target's `column_names`.
    """
    return _parse_reports(
        routed.filter("route IS NOT NULL"), attachments, target_tables, wanted="true"
    )


def classify_messages(
    routed: DataFrame, attachments: DataFrame, target_tables: DataFrame
) -> DataFrame:
    """Add a rejection `reason` to each message, null if loadable. Only fresh messages' attachments are parsed."""
    parsed = _parse_reports(
        routed, attachments, target_tables, wanted="status = 'fresh'"
    )
    return with_columns(
        parsed, reason="if(status = 'fresh', nullif(outcome, 'ok'), status)"
    ).drop("outcome")


def _parse_reports(
    routed: DataFrame, attachments: DataFrame, target_tables: DataFrame, wanted: str
) -> DataFrame:
    """Join attachments to the messages matching the `wanted` predicate, then decode and validate only those.

    Attachments are never broadcast, because their size on disk is a poor estimate of their size in memory.
    """
    files = attachments.selectExpr(
        "attachment_id AS found_id", "file_type", "data_b64"
    ).hint("merge")
    joined = (
        routed.drop("file_type")
        .join(
            parse_target_schemas(target_tables).select("target", "column_names"),
            "target",
            "left",
        )
        .join(files, expr(f"attachment_id = found_id AND {wanted}"), "left")
    )
    table_text = f"if({is_in('route', DISPLAY_ROUTES)}, {mailed_dv_table('report_text')}, {mailed_cm_table('report_text')})"
    rules = {
        "no_attachment": "found_id IS NULL",
        "bad_type": "decode_status = 'bad_type'",
        "undecodable": "decode_status = 'undecodable'",
        "no_data": has_no_data_notice("report_text"),
        "no_rows": f"{count_data_records('records')} = 0",
        "no_columns": "column_names IS NULL",
        "column_count": has_column_count_mismatch(
            "records", "array_size(column_names)"
        ),
    }
    validated = with_columns(
        with_column_evaluated_once(
            decode_attachments(joined), "records", csv_records(table_text)
        ),
        outcome=case_when(rules, otherwise="ok"),
        header_width="array_size(get(records, 0))",
        data_rows=count_data_records("records"),
    )
    return validated.drop("found_id", "decode_status", "report_text")


def find_schema_conflicts(registry: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Find tables shared by multiple mail targets with different column lists."""
    targets = resolve_mail_routes(registry).join(
        parse_target_schemas(target_tables), "target"
    )
    destinations = with_columns(
        targets, dataset=look_up("route", MAIL_ROUTES), table_name=table_name("target")
    )
    return (
        aggregate(destinations, TABLE_KEY, lists="count(DISTINCT column_names)")
        .filter("lists > 1")
        .drop("lists")
    )


def reject_schema_conflicts(
    classified: DataFrame, tables: Collection[str]
) -> DataFrame:
    """Reject the classified messages destined for the given tables, which have conflicting schemas."""
    has_conflict = is_in("dataset || '.' || table_name", sorted(tables))
    return (
        with_columns(
            classified,
            reason=f"coalesce(reason, if({has_conflict}, 'column_clash', NULL))",
        )
        if tables
        else classified
    )


def loadable(classified: DataFrame) -> DataFrame:
    """Return the classified messages that are fresh and have a valid report."""
    return classified.filter("reason IS NULL")


def select_reports_to_load(classified: DataFrame) -> DataFrame:
    """Select the loadable reports. Floodlight reports are snapshots, so only the latest per table is kept."""
    is_snapshot = f"dataset = '{SNAPSHOT_DATASET}'"
    latest_snapshots = latest_per_key(
        loadable(classified).filter(is_snapshot), TABLE_KEY, "file_hour", "message_id"
    )
    return latest_snapshots.unionByName(
        loadable(classified).filter(f"NOT {is_snapshot}")
    )


def table_rows(reports: DataFrame, table: TargetTable) -> DataFrame:
    """Extract the report rows for the table 'dataset.name', as strings under its registered column names."""
    dataset, _, name = table.name.partition(".")
    table_reports = reports.filter(
        f"dataset = {literal(dataset)} AND table_name = {literal(name)}"
    )
    return cells_to_columns(
        data_rows(table_reports, ["message_id", "file_date"]), table.types
    )


def column_types(reports: DataFrame, per_column_list: bool = False) -> DataFrame:
    """Infer the narrowest type that fits all cells for each table and column `position`, in a single pass."""
    group_keys = [*TABLE_KEY, "column_names"] if per_column_list else TABLE_KEY
    rows = data_rows(reports, [*TABLE_KEY, "column_names"])
    cells = rows.selectExpr(
        *group_keys, "cells", "posexplode(column_names) AS (position, column_name)"
    )
    values = with_columns(cells, value="get(cells, position)")
    return profile_values(
        values,
        [*group_keys, "position", "column_name"],
        type_if_empty=TYPE_WIDENING_ORDER[0],
    )


def build_alerts(classified: DataFrame) -> DataFrame:
    """Build a human-readable alert for each rejected message, including the stage at which it failed."""
    stages = {
        "fresh": "report",
        "stale": "freshness",
        "late": "freshness",
        "unknown_report": "routing",
    }
    stage = look_up("status", stages, otherwise="'message'")
    template = "Message %s (report %s) failed the %s check: %s"
    return classified.filter("reason IS NOT NULL").selectExpr(
        "message_id",
        "report_id",
        f"{stage} AS stage",
        "reason",
        f"format_string('{template}', message_id, coalesce(report_id, 'unknown'), {stage}, reason) AS alert_text",
    )
