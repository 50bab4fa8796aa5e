"""Streaming ingestion of paginated ads reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.functions.dates import calendar_date
from adloom.functions.sql import literal
from adloom.jobs.ads_unload import build_report_writes
from adloom.operators.frames import collect_partition_values, with_columns
from adloom.plans.accounts import filter_by_active_accounts
from adloom.plans.ads import DAILY_REPORTS, filter_by_reports
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.streaming.micro_batch import load_each_batch, filter_new_rows

PAGES_TABLE = "ops.ads_pages_loaded"


def ingest_pages(
    pages_df: DataFrame,
    accounts_df: DataFrame,
    warehouse: Warehouse,
    run_day: date | None = None,
) -> DataStreamWriter:
    """Append new pages for active accounts to their report tables, skipping redelivered pages.

    A page's fetch date identifies its pull and determines the reporting period. Each pull restates the
    whole period, so the first pages of a newer pull overwrite the tables. Pages from an older pull are
    only logged, flagged as `superseded`. If `run_day` is set, all pages are assigned to that day's pull.
    """

    def build_writes(batch_df: DataFrame, scratch: Scratch) -> list[Write]:
        deduplicated_df = filter_new_rows(
            batch_df, warehouse, PAGES_TABLE, "page_id", rising="page_id"
        )
        new_pages_df = scratch.stage(
            filter_by_active_accounts(deduplicated_df, accounts_df),
            partition_by=["report"],
        )
        loaded_days = list(map(date.fromisoformat, warehouse.partitions(PAGES_TABLE)))
        latest_day = run_day or max(
            [*loaded_days, *collect_partition_values(new_pages_df, "pull_day")],
            default=None,
        )
        if latest_day is None:
            return []
        flagged_df = with_columns(
            new_pages_df, superseded=f"pull_day < {literal(latest_day)}"
        )
        page_log_df = flagged_df.select("page_id", "superseded", "pull_day")
        mode = Mode.APPEND if latest_day in loaded_days else Mode.REPLACE
        return [
            *build_report_writes(flagged_df.filter("NOT superseded"), latest_day, mode),
            Write(
                PAGES_TABLE,
                page_log_df,
                Mode.APPEND,
                "pull_day",
                counts={"superseded": "superseded"},
            ),
        ]

    pull_day_expr = literal(run_day) if run_day else calendar_date("fetched_at")
    daily_pages_df = with_columns(
        filter_by_reports(pages_df, DAILY_REPORTS), pull_day=pull_day_expr
    )
    return load_each_batch(daily_pages_df, warehouse, "ads_stream", build_writes)
