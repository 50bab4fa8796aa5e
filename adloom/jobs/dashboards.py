"""Build dashboard, planning and operational tables from warehouse tables, the delivery log and the registry."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from adloom.operators.frames import collect_bounded
from adloom.plans import channels, declared, registry, sketches
from adloom.plans.declared import ReportSpec
from adloom.session import run_concurrently
from adloom.sinks.csv_files import write_csv
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Loaded, Warehouse, Write
from adloom.sources.landing import Landing

SKETCHES_JOB = "reach_sketches_job"
REGISTRY_TABLE = "ops.registry_catalog"
CHANNELS_TABLE = "dashboards.cross_channel_daily"
EXCLUDED_TABLE = "ops.cross_channel_left_out"
SKETCHES_TABLE = "dashboards.daily_reach_sketches"
SKETCHED_FILES_TABLE = "ops.reach_sketch_files"
REPORTS_DATASET = "reports"


def combine_channels(
    warehouse: Warehouse, run_day: date, tables: Mapping[str, DataFrame] | None = None
) -> list[Loaded]:
    """Rebuild the daily cross-channel campaign table from `tables`, defaulting to the warehouse's channel tables."""
    if tables is None:
        table_names = [channel.table for channel in channels.CHANNELS.values()]
        tables = {
            name: warehouse.read(name) for name in table_names if name in warehouse
        }
    if not tables:
        raise ValueError(f"no channel has been loaded into {warehouse.root}")
    with Scratch(warehouse.spark) as scratch:
        totals_df = scratch.stage(channels.aggregate_channel_totals(tables))
        writes = [
            Write(CHANNELS_TABLE, channels.filter_valid_totals(totals_df)),
            Write(EXCLUDED_TABLE, channels.count_excluded_rows(totals_df)),
        ]
        return warehouse.load("cross_channel_job", run_day, writes)


def run_declared_reports(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    reports: Sequence[ReportSpec],
    csv_folder: str,
) -> list[DataFrame]:
    """Overwrite each declared report's table, export each to a subfolder as CSV, and return the tables."""
    events_df = landing["ad_events"]
    writes = [
        Write(
            f"{REPORTS_DATASET}.{spec.title}",
            declared.run_report(events_df, spec, run_day),
        )
        for spec in reports
    ]
    warehouse.load("declared_reports_job", run_day, writes)
    report_dfs = [warehouse.read(write.table) for write in writes]
    export_tasks = [
        partial(write_csv, df, f"{csv_folder}/{spec.title}")
        for df, spec in zip(report_dfs, reports)
    ]
    run_concurrently(landing.spark, *export_tasks)
    return report_dfs


def store_reach_sketches(
    landing: Landing, warehouse: Warehouse, run_day: date, *, rebuild: bool = False
) -> list[Loaded]:
    """Incrementally update the daily sketches used to estimate reach over any date range.

    Only the first run and a `rebuild` scan the full log. Other runs read just the new or modified
    files, regardless of event time. Updates are idempotent: reprocessing an event changes no sketch.
    """
    with Scratch(landing.spark) as scratch:
        files_df = scratch.stage(landing.files("ad_events"))
        if rebuild or SKETCHED_FILES_TABLE not in warehouse:
            sketches_df = sketches.build_daily_sketches(landing["ad_events"])
        elif new_files := collect_bounded(
            files_df.subtract(warehouse.read(SKETCHED_FILES_TABLE)),
            "newly landed files",
        ):
            new_sketches_df = sketches.build_daily_sketches(
                landing.read_files("ad_events", [file.path for file in new_files])
            )
            sketches_df = sketches.merge_daily_sketches(
                warehouse.read(SKETCHES_TABLE), new_sketches_df
            )
        else:
            return []
        writes = [
            Write(SKETCHES_TABLE, sketches_df),
            Write(SKETCHED_FILES_TABLE, files_df),
        ]
        return warehouse.load(SKETCHES_JOB, run_day, writes)


def publish_registry(
    landing: Landing, warehouse: Warehouse, run_day: date
) -> list[Loaded]:
    """Overwrite the table of resolved registry entries and log the number of entries without columns."""
    catalog_df = registry.catalog(landing["report_registry"], landing["target_tables"])
    catalog_write = Write(
        REGISTRY_TABLE, catalog_df, counts={"without_columns": "column_names IS NULL"}
    )
    return warehouse.load("registry_job", run_day, [catalog_write])
