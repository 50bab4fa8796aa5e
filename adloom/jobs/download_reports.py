"""Convert downloaded campaign manager reports to clean CSV files and load them into the warehouse."""

from datetime import date

from adloom.functions.csv_text import DASH
from adloom.plans import downloads
from adloom.plans.registry import TargetTable, collect_typed_targets
from adloom.session import run_concurrently
from adloom.sinks.csv_files import read_report_files, write_report_files
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Loaded, Mode, Warehouse, Write
from adloom.sources.landing import Landing

JOB = "download_csv_load_job"
DATASET = "cm_downloads"
REJECTS_TABLE = "ops.download_rejects"


def run(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    *,
    csv_folder: str | None = None,
    named_files: bool = True,
) -> list[TargetTable]:
    """Overwrite each download target table with its reports' latest files and return the tables written.

    Cleaned files are written to one subfolder per target and retained if a new `csv_folder` is given.
    Records that do not match the target schema are quarantined; the rest of the file still loads.
    Set `named_files` to False on file systems that only Spark can access.
    """
    registry_df = landing["report_registry"]
    target_tables_df = landing["target_tables"]
    files_df = downloads.select_files_to_load(
        landing["report_files"], registry_df, target_tables_df
    )
    with Scratch(landing.spark) as scratch:
        folder = csv_folder or f"{scratch.path}/csv"
        cleaned_df = downloads.clean_csv(files_df, keep=["target"])
        tables, _ = run_concurrently(
            landing.spark,
            lambda: collect_typed_targets(
                registry_df, target_tables_df, [downloads.ROUTE]
            ),
            lambda: write_report_files(
                cleaned_df, folder, group_by="target", named_files=named_files
            ),
        )
        validated_df = downloads.validate_records(
            read_report_files(landing.spark, folder), files_df
        )
        staged_df = scratch.stage(validated_df, partition_by=["target"])
        writes = [
            Write(
                f"{DATASET}.{table.name}",
                downloads.extract_table_rows(staged_df, table),
            )
            for table in tables
        ]
        warehouse.load(
            JOB,
            run_day,
            [
                *writes,
                Write(
                    REJECTS_TABLE, staged_df.filter("reason IS NOT NULL"), Mode.APPEND
                ),
            ],
        )
    return tables


def load_csv_files(
    warehouse: Warehouse,
    folder: str,
    table: str,
    schema: str | None = None,
    mode: Mode = Mode.REPLACE,
) -> list[Loaded]:
    """Load a folder of clean CSV files, each with one header row, into any table, bypassing the registry.

    If `schema` is given, columns are matched by position and any malformed record fails the load.
    Otherwise, column names come from the header and types are inferred in an extra pass.
    """
    df = warehouse.spark.read.csv(
        folder,
        schema,
        inferSchema=schema is None,
        header=True,
        multiLine=True,
        escape='"',
        nullValue=DASH,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return warehouse.load("csv_load_job", folder, [Write(table, df, mode)])
