"""Streaming ingestion of emailed reports. Each report is validated against the date it was received."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.jobs.mail_morning import stage_inbox
from adloom.operators.frames import (
    collect_bounded,
    collect_partition_values,
    union_by_name,
)
from adloom.plans import mail, mail_checks
from adloom.plans.mail import TABLE_KEY
from adloom.plans.registry import TargetTable
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.sources.landing import Landing
from adloom.streaming.micro_batch import load_each_batch, filter_new_rows

HANDLED_TABLE = "ops.mail_messages_handled"
REJECTS_TABLE = "ops.mail_stream_rejects"
ARRIVALS_TABLE = "ops.mail_arrivals"
LATE_TABLE = "ops.mail_late_reports"
TIMELINESS_TABLE = "ops.mail_timeliness"
TIMELINESS_SCHEMA = "received_on DATE, route STRING, on_time BIGINT, after_hours BIGINT, other_day BIGINT"


def ingest_reports(
    messages: DataFrame, landing: Landing, warehouse: Warehouse
) -> DataStreamWriter:
    """Append each new message's report to its target table, or record the rejection reason.

    Attachments and the registry are reloaded from `landing` for each batch. Columns remain strings
    because type inference requires the complete table. Appends match columns by name, so a table's
    schema evolves as columns are added to its target definition.
    """

    def build_writes(batch_df: DataFrame, scratch: Scratch) -> list[Write]:
        routed_df = _route_new_messages(
            batch_df, landing["report_registry"], warehouse, HANDLED_TABLE
        )
        conflicts_df = mail.find_schema_conflicts(
            landing["report_registry"], landing["target_tables"]
        )
        conflicting_tables = [
            ".".join(table) for table in collect_bounded(conflicts_df, "target tables")
        ]
        inbox_df = mail.reject_schema_conflicts(
            stage_inbox(routed_df, landing, scratch), conflicting_tables
        )
        reports_df = mail.loadable(inbox_df)
        target_rows = collect_bounded(
            reports_df.select(*TABLE_KEY, "column_names").distinct(), "target tables"
        )
        tables = [
            TargetTable(f"{dataset}.{name}", column_names)
            for dataset, name, column_names in target_rows
        ]
        return [
            Write(
                HANDLED_TABLE,
                inbox_df.select("message_id", "received_on"),
                Mode.APPEND,
                "received_on",
            ),
            Write(REJECTS_TABLE, mail.build_alerts(inbox_df), Mode.APPEND),
            *[
                _append_by_name(
                    mail.table_rows(reports_df, table), table.name, warehouse
                )
                for table in tables
            ],
        ]

    return load_each_batch(messages, warehouse, "mail_stream", build_writes)


def monitor_late_reports(
    messages: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain daily counts of on-time and late reports, and quarantine late reports instead of dropping them."""

    def build_writes(batch_df: DataFrame, scratch: Scratch) -> list[Write]:
        routed_df = _route_new_messages(batch_df, registry, warehouse, ARRIVALS_TABLE)
        routed_df = scratch.stage(routed_df.filter("route IS NOT NULL"))
        arrivals_df = routed_df.select("message_id", "received_on", "route", "status")
        stored_df = warehouse.read(
            ARRIVALS_TABLE,
            collect_partition_values(arrivals_df, "received_on"),
            if_absent=arrivals_df.schema,
        )
        counts_df = mail_checks.summarise_timeliness(stored_df.unionByName(arrivals_df))
        return [
            Write(ARRIVALS_TABLE, arrivals_df, Mode.APPEND, "received_on"),
            Write(TIMELINESS_TABLE, counts_df, Mode.REPLACE_PARTITIONS, "received_on"),
            Write(LATE_TABLE, routed_df.filter("status <> 'fresh'"), Mode.APPEND),
        ]

    return load_each_batch(messages, warehouse, "mail_lateness_stream", build_writes)


def _append_by_name(df: DataFrame, table: str, warehouse: Warehouse) -> Write:
    stored_schema_df = warehouse.read(table, partitions=[], if_absent=df.schema)
    return Write(
        table, union_by_name([stored_schema_df, df]), Mode.APPEND, may_add_columns=True
    )


def _route_new_messages(
    batch_df: DataFrame, registry: DataFrame, warehouse: Warehouse, tracking_table: str
) -> DataFrame:
    new_messages_df = filter_new_rows(
        mail.extract_message_metadata(batch_df),
        warehouse,
        tracking_table,
        "message_id",
        rising="message_id",
    )
    return mail.route_messages(new_messages_df, registry, run_day=None)
