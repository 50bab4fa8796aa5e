"""Morning load job for emailed reports."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from adloom.functions.sql import literal
from adloom.jobs.maintenance import build_truncate_write
from adloom.operators.copies import MAX_BROADCAST_IDS
from adloom.operators.frames import collect_bounded, union_by_name, with_columns
from adloom.operators.inference import (
    get_applied_types,
    apply_types_reversibly,
    restore_text,
    widest_type,
)
from adloom.plans import geo_history, mail, mail_checks, mail_ledger
from adloom.plans.mail import REPORT_LABELS, TABLE_KEY
from adloom.plans.registry import TargetTable
from adloom.session import run_concurrently
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Loaded, Mode, Warehouse, Write
from adloom.sources.landing import Landing

JOB = "mail_morning_job"
ALERTS_TABLE = "ops.mail_alerts"
SUMMARY_TABLE = "ops.mail_summary"
LEDGER_TABLE = "ops.mail_threads"
CHECKS_TABLE = "ops.mail_report_checks"
REJECTS_TABLE = "ops.mail_report_rejects"
GEO_TABLE = "dashboards.geo_history"
GEO_COUNTS_TABLE = "ops.geo_history_rows"

InferredTable = tuple[TargetTable, dict[str, str]]


def run(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    *,
    labels: Sequence[str] = REPORT_LABELS,
) -> list[TargetTable]:
    """Load fresh reports from messages not consumed by an earlier run, and return the tables that received rows.

    Tables are overwritten, except for the geo tables, which keep their history. A message that can't be
    loaded produces an alert without failing the run. Reruns are idempotent.
    """
    routed_df = read_routed_messages(landing, run_day, labels)
    if LEDGER_TABLE in warehouse:
        consumed_threads = warehouse.read(LEDGER_TABLE).filter(
            f"consumed_on < {literal(run_day)}"
        )
        routed_df = mail_ledger.filter_unconsumed_messages(routed_df, consumed_threads)
    return _load_reports(routed_df, landing, warehouse, run_day)


def backfill(
    landing: Landing,
    warehouse: Warehouse,
    days: Iterable[date],
    *,
    labels: Sequence[str] = REPORT_LABELS,
) -> None:
    """Backfill missed days in date order. Each day's run loads only the files created on that day."""
    for day in sorted(days):
        routed_df = read_routed_messages(landing, day, labels).filter(
            f"file_date = {literal(day)}"
        )
        _load_reports(routed_df, landing, warehouse, day)


def read_routed_messages(
    landing: Landing, run_day: date, labels: Sequence[str] = REPORT_LABELS
) -> DataFrame:
    """Read landed messages with any of `labels`, then validate and route them for `run_day`."""
    metadata = mail.extract_message_metadata(landing["mail_messages"], labels)
    return mail.route_messages(metadata, landing["report_registry"], run_day)


def read_attachments(messages: DataFrame, landing: Landing) -> DataFrame:
    """Read the attachments referenced by staged messages, filtering at scan time since a run needs only a few.

    The id range filter is pushed down to the Parquet reader. The ids are broadcast if there are few enough.
    """
    ids = messages.select("attachment_id").dropna()
    id_count, min_id, max_id = ids.selectExpr(
        "count(*)", "min(attachment_id)", "max(attachment_id)"
    ).first()
    candidates = landing["mail_attachments"].filter(
        f"attachment_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
    )
    return candidates.join(
        ids.hint("broadcast" if id_count <= MAX_BROADCAST_IDS else "merge"),
        "attachment_id",
        "left_semi",
    )


def classify_inbox(
    routed_df: DataFrame, landing: Landing, scratch: Scratch
) -> DataFrame:
    """Add the parsed report or rejection reason to each routed message. The result is valid while `scratch` is open."""
    routed_df = scratch.stage(routed_df)
    return mail.classify_messages(
        routed_df,
        read_attachments(routed_df.filter("status = 'fresh'"), landing),
        landing["target_tables"],
    )


def stage_inbox(routed_df: DataFrame, landing: Landing, scratch: Scratch) -> DataFrame:
    """Materialise the result of `classify_inbox`, partitioned so that each table's load reads only its own reports."""
    return scratch.stage(
        classify_inbox(routed_df, landing, scratch), partition_by=TABLE_KEY
    )


def build_geo_history(
    landing: Landing, warehouse: Warehouse, run_day: date
) -> list[Loaded]:
    """Rebuild the geo history table and its excluded row counts from the geo reports for all days."""
    with Scratch(landing.spark) as scratch:
        messages = scratch.stage(
            geo_history.filter_geo_messages(read_routed_messages(landing, run_day))
        )
        reports = mail.read_reports(
            messages, read_attachments(messages, landing), landing["target_tables"]
        )
        geo_df = geo_history.with_row_status(
            scratch.stage(geo_history.extract_typed_rows(reports))
        )
        writes = [
            Write(GEO_TABLE, geo_history.aggregate_history(geo_df)),
            Write(GEO_COUNTS_TABLE, geo_history.count_row_statuses(geo_df)),
        ]
        return warehouse.load("mail_geo_history_job", run_day, writes)


def check_reports(
    landing: Landing, warehouse: Warehouse, run_day: date
) -> list[Loaded]:
    """Validate routed reports for all days without loading them. Failures are also written to the rejects table."""
    routed_df = read_routed_messages(landing, run_day)
    reports = mail.read_reports(
        routed_df, landing["mail_attachments"], landing["target_tables"]
    )
    with Scratch(landing.spark) as scratch:
        checks = scratch.stage(
            reports.select(
                "message_id", "route", "target", "outcome", "header_width", "data_rows"
            )
        )
        writes = [
            Write(CHECKS_TABLE, checks),
            Write(REJECTS_TABLE, checks.filter("outcome <> 'ok'")),
        ]
        return warehouse.load("mail_checks_job", run_day, writes)


def build_alerts_write(inbox: DataFrame, run_day: date) -> Write:
    """Build a write that appends the run's timestamped alerts to the alerts table."""
    alerts = with_columns(
        mail.build_alerts(inbox),
        run_day=literal(run_day),
        raised_at="current_timestamp()",
    )
    return Write(ALERTS_TABLE, alerts, Mode.APPEND)


def inferred_tables(reports: DataFrame) -> tuple[list[InferredTable], list[str]]:
    """Return the reports' target tables with inferred column types, and the names of tables with schema conflicts."""
    columns = collect_bounded(
        mail.column_types(reports, per_column_list=True), "registered columns"
    )
    columns.sort(
        key=lambda column: (column.dataset, column.table_name, column.position)
    )
    tables, conflicting_tables = [], []
    for name, group in groupby(
        columns, lambda column: f"{column.dataset}.{column.table_name}"
    ):
        table_columns = list(group)
        if len({tuple(column.column_names) for column in table_columns}) > 1:
            conflicting_tables.append(name)
            continue
        table = TargetTable(name, table_columns[0].column_names)
        tables.append(
            (
                table,
                dict(
                    zip(
                        table.labels,
                        [column.inferred_type for column in table_columns],
                        strict=True,
                    )
                ),
            )
        )
    return tables, conflicting_tables


def _load_reports(
    routed_df: DataFrame, landing: Landing, warehouse: Warehouse, run_day: date
) -> list[TargetTable]:
    with Scratch(landing.spark) as scratch:
        inbox = stage_inbox(routed_df, landing, scratch)
        reports = mail.select_reports_to_load(inbox)
        (tables, conflicting_tables), tables_to_truncate = run_concurrently(
            landing.spark,
            partial(inferred_tables, reports),
            partial(_get_tables_to_truncate, inbox),
        )
        inbox = mail.reject_schema_conflicts(inbox, conflicting_tables)
        summary = with_columns(
            mail_checks.summarise_run(mail.loadable(inbox)), run_day=literal(run_day)
        )
        writes = [
            build_alerts_write(inbox, run_day),
            Write(SUMMARY_TABLE, summary, Mode.APPEND),
            Write(
                LEDGER_TABLE,
                mail_ledger.get_consumed_threads(inbox, run_day),
                Mode.APPEND,
            ),
        ]
        for table, types in tables:
            overwrite = table.name in tables_to_truncate or table.name.startswith(
                f"{mail.SNAPSHOT_DATASET}."
            )
            retained_partitions = (
                set()
                if overwrite
                else warehouse.partitions(table.name).keys() - {str(run_day)}
            )
            history_df = (
                warehouse.read(table.name, retained_partitions)
                if retained_partitions
                else None
            )
            writes.append(
                _build_daily_write(
                    table.name,
                    mail.table_rows(reports, table),
                    types,
                    run_day,
                    history_df,
                )
            )
        truncate_only_tables = tables_to_truncate - {table.name for table, _ in tables}
        writes += [
            build_truncate_write(warehouse, name)
            for name in sorted(truncate_only_tables)
            if name in warehouse
        ]
        warehouse.load(JOB, run_day, writes)
    return [table for table, _ in tables]


def _get_tables_to_truncate(inbox: DataFrame) -> set[str]:
    table_keys_df = (
        mail.get_tables_to_truncate(inbox).filter("emptied").select(*TABLE_KEY)
    )
    return {
        ".".join(table) for table in collect_bounded(table_keys_df, "tables to empty")
    }


def _build_daily_write(
    table: str,
    raw_df: DataFrame,
    types: dict[str, str],
    day: date,
    history_df: DataFrame | None,
) -> Write:
    """Build the write for one day's partition, preserving the table's history if given.

    Column types must fit the whole table, so existing partitions are rewritten if a type needs widening.
    """
    if history_df is None:
        return Write(
            table,
            apply_types_reversibly(raw_df, types),
            Mode.REPLACE,
            "file_date",
            [day],
        )
    stored_types = get_applied_types(history_df)
    types = stored_types | {
        name: widest_type(dtype, stored_types.get(name, dtype))
        for name, dtype in types.items()
    }
    if types == stored_types:
        typed_df = apply_types_reversibly(
            union_by_name([restore_text(history_df.limit(0)), raw_df]), types
        )
        return Write(table, typed_df, Mode.REPLACE_PARTITIONS, "file_date", [day])
    typed_df = apply_types_reversibly(
        union_by_name([restore_text(history_df), raw_df]), types
    )
    return Write(table, typed_df, Mode.REPLACE, "file_date")
