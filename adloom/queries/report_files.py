"""Queries on the report registry and on linked or downloaded reports."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.dates import start_of_day
from adloom.functions.sql import literal
from adloom.jobs import dashboards, download_reports, link_reports
from adloom.operators.cells import VALUE_COLUMNS, columns_to_cells, count_nulls
from adloom.operators.frames import aggregate, empty_frame, union_by_name
from adloom.plans import downloads, link_checks, links
from adloom.plans.registry import RESERVED_NAMES, TargetTable
from adloom.queries import DEFAULT_RUN_DAY
from adloom.sinks.csv_files import write_report_files
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing
from adloom.streaming import links as link_stream
from adloom.streaming.replay import replay

_ROW_AFTER_RUN_SCHEMA = "after_run DATE, target STRING, route STRING, file_id BIGINT, loaded_on DATE, nulls INT"


def registry_catalog(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """List registry entries with their table, columns and priority; the load log counts those without columns."""
    warehouse = Warehouse.scratch(spark)
    dashboards.publish_registry(Landing(spark, data_dir), warehouse, run_day)
    return warehouse.read(dashboards.REGISTRY_TABLE)


def report_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each report name to a report and file in each login's listing."""
    return downloads.look_up_reports(Landing(spark, data_dir)["report_files"])


def link_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all linked files, excluding the total row and notes."""
    return links.explode_file_records(Landing(spark, data_dir)["report_files"])


def link_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each linked report's latest file against its target table's column count and types."""
    return links.validate_latest_files(
        *_read_files_and_registry(spark, data_dir)
    ).select(*links.CHECK_COLUMNS)


def link_malformed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed cells that block a linked report's latest file from loading, so its owner can be notified."""
    return link_checks.find_malformed_cells(
        links.validate_latest_files(*_read_files_and_registry(spark, data_dir))
    )


def link_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect linked report columns that were renamed or reordered at the source and would load silently."""
    return link_checks.find_drifted_headers(
        links.validate_latest_files(*_read_files_and_registry(spark, data_dir))
    )


def link_total_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each linked file's data rows with the total row that is removed during cleaning."""
    return link_checks.reconcile_totals(Landing(spark, data_dir)["report_files"])


def link_reports_job(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load linked reports and return the output tables unpivoted to one row per cell."""
    warehouse = Warehouse.scratch(spark)
    tables = link_reports.run(Landing(spark, data_dir), warehouse, run_day)
    return _read_table_cells(
        warehouse,
        link_reports.DATASET,
        tables,
        {"route": "STRING", "file_id": "BIGINT"},
    )


def link_two_day_run(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load the `link_registry` reports on two consecutive days, and summarise each table's files after each run."""
    base_landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    days = [run_day - timedelta(1), run_day]
    dfs = [empty_frame(spark, _ROW_AFTER_RUN_SCHEMA)]
    for run_count, day in enumerate(days, start=1):
        fetched_files = base_landing["report_files"].filter(
            f"fetched_at < {start_of_day(day + timedelta(1))}"
        )
        landing = replace(
            base_landing,
            overrides={
                "report_files": fetched_files,
                "report_registry": base_landing["link_registry"],
            },
        )
        for table, loaded_on in product(
            link_reports.run(landing, warehouse, day, append_once=False),
            days[:run_count],
        ):
            df = warehouse.read_load(
                f"{link_reports.DATASET}.{table.name}", link_reports.JOB, loaded_on
            )
            lineage_exprs = (
                literal(day),
                literal(table.name),
                "route",
                "file_id",
                literal(loaded_on),
            )
            dfs.append(
                df.selectExpr(*lineage_exprs, count_nulls(table.types)).toDF(
                    *dfs[0].columns
                )
            )
    return aggregate(
        union_by_name(dfs),
        dfs[0].columns[:-1],
        row_count="count(*)",
        null_cells="sum(nulls)",
    )


def download_csv_load_job(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load downloaded reports via cleaned CSV files and return the output tables unpivoted to one row per cell."""
    warehouse = Warehouse.scratch(spark)
    tables = download_reports.run(
        Landing(spark, data_dir), warehouse, run_day, csv_folder=f"{warehouse.root}/csv"
    )
    return _read_table_cells(
        warehouse, download_reports.DATASET, tables, {"file_id": "BIGINT"}
    )


def link_clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each linked report as a cleaned CSV file, and return its text."""
    return _export_reports(links.clean_csv(*_read_files_and_registry(spark, data_dir)))


def download_clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each downloaded report as a cleaned CSV file, and return its text or the reason it is missing."""
    return _export_reports(
        downloads.clean_csv(
            downloads.get_downloaded_files(*_read_files_and_registry(spark, data_dir))
        )
    )


def link_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream linked files into their tables across restarts, and summarise the final file loaded per report."""
    files, registry, target_tables = _read_files_and_registry(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        files,
        "file_id",
        lambda stream: link_stream.upsert_latest_files(
            stream, registry, target_tables, warehouse
        ),
    )

    dfs = [
        empty_frame(
            spark, "report_id STRING, target STRING, file_id BIGINT, null_cells INT"
        )
    ]
    for table in warehouse.tables(link_stream.DATASET):
        df, target_expr = warehouse.read(table), literal(table.partition(".")[2])
        null_count_expr = count_nulls(
            column for column in df.columns if column not in RESERVED_NAMES
        )
        dfs.append(
            df.selectExpr(
                "report_id",
                f"{target_expr} AS target",
                "file_id",
                f"{null_count_expr} AS null_cells",
            )
        )
    group_keys = ["report_id", "target", "file_id"]
    return aggregate(
        union_by_name(dfs),
        group_keys,
        row_count="count(*)",
        null_cells="sum(null_cells)",
    )


def _read_files_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    landing = Landing(spark, data_dir)
    return landing["report_files"], landing["report_registry"], landing["target_tables"]


def _export_reports(cleaned_reports: DataFrame) -> DataFrame:
    scratch = Scratch(cleaned_reports.sparkSession)
    cleaned_reports = scratch.stage(cleaned_reports)
    write_report_files(cleaned_reports, f"{scratch.path}/csv")
    return cleaned_reports


def _read_table_cells(
    warehouse: Warehouse,
    dataset: str,
    tables: Sequence[TargetTable],
    lineage_columns: dict[str, str],
) -> DataFrame:
    """Unpivot tables to one row per cell, with its target, position and `lineage_columns` (name to SQL type)."""
    id_columns = {
        "target": "STRING",
        **lineage_columns,
        "row_no": "INT",
        "col_no": "INT",
        "column_name": "STRING",
    }
    columns = id_columns | {
        name: data_type for data_type, name in VALUE_COLUMNS.items()
    }
    cell_dfs = [
        empty_frame(
            warehouse.spark,
            ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
        )
    ]
    for table in tables:
        id_exprs = [f"{literal(table.name)} AS target", *lineage_columns, "row_no"]
        cell_dfs.append(
            columns_to_cells(
                warehouse.read(f"{dataset}.{table.name}"), id_exprs, table.labels
            )
        )
    return union_by_name(cell_dfs)
