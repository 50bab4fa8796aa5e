"""Load job for display reports fetched by link."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from adloom.functions.sql import literal, is_in
from adloom.operators.keys import anti_join
from adloom.plans import links
from adloom.plans.registry import TargetTable, collect_typed_targets
from adloom.session import run_concurrently
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.sources.landing import Landing

JOB = "link_reports_job"
DATASET = "dv_links"
REJECTS_TABLE = "ops.link_rejects"
APPENDED_TABLE = "ops.link_files_appended"


def run(
    landing: Landing, warehouse: Warehouse, run_day: date, *, append_once: bool = True
) -> list[TargetTable]:
    """Load each linked report's latest file into its typed table, and return the tables written.

    A table with a registry entry on the 'link' route is overwritten, even if that report's file fails
    validation. Other tables are appended to. Reruns for the same day are idempotent. A file that is still
    its report's latest on a later day is appended again only if `append_once` is False.
    """
    registry = landing["report_registry"]
    target_tables = landing["target_tables"]
    checks = links.validate_latest_files(
        landing["report_files"], registry, target_tables
    )
    with Scratch(landing.spark) as scratch:
        tables, staged_checks = run_concurrently(
            landing.spark,
            lambda: collect_typed_targets(registry, target_tables, links.ROUTES),
            lambda: scratch.stage(checks, partition_by=["target"]),
        )
        files = links.select_files_to_load(staged_checks)
        append_tables = [
            table for table in tables if links.OVERWRITE_ROUTE not in table.routes
        ]
        writes = [
            Write(REJECTS_TABLE, links.get_rejected_files(staged_checks), Mode.APPEND),
            *[
                _build_table_write(files, table, Mode.REPLACE)
                for table in tables
                if table not in append_tables
            ],
            *(
                _build_append_writes(
                    files, append_tables, warehouse, run_day, append_once
                )
                if append_tables
                else []
            ),
        ]
        warehouse.load(JOB, run_day, writes)
    return tables


def _build_append_writes(
    files: DataFrame,
    tables: Sequence[TargetTable],
    warehouse: Warehouse,
    run_day: date,
    append_once: bool,
) -> list[Write]:
    """Build writes that append the files and record their ids. `append_once` skips files appended on other days."""
    appended_files = warehouse.read(
        APPENDED_TABLE, if_absent="file_id BIGINT, run_day DATE"
    )
    new_files = files.filter(is_in("target", [table.name for table in tables]))
    if append_once:
        new_files = anti_join(
            new_files,
            appended_files.filter(f"run_day <> {literal(run_day)}"),
            ["file_id"],
        )
    tracking_write = Write(
        APPENDED_TABLE,
        new_files.selectExpr("file_id", f"{literal(run_day)} AS run_day"),
        Mode.APPEND,
    )
    return [
        tracking_write,
        *[_build_table_write(new_files, table, Mode.APPEND) for table in tables],
    ]


def _build_table_write(files: DataFrame, table: TargetTable, mode: Mode) -> Write:
    return Write(
        f"{DATASET}.{table.name}", links.extract_table_rows(files, table), mode
    )
