"""Campaign-manager reports downloaded from a profile's report listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adloom.functions.csv_text import csv_records
from adloom.functions.formats import has_malformed_cell
from adloom.functions.report_text import (
    extract_lines_after_fields_marker,
    has_no_data_notice,
    count_footer_lines,
)
from adloom.functions.sql import case_when, literal
from adloom.functions.text import LF
from adloom.operators.cells import cells_to_columns, data_rows
from adloom.operators.frames import aggregate, with_columns, with_column_evaluated_once
from adloom.operators.keys import join_skewed, latest_per_key
from adloom.plans.links import RECENCY_ORDER
from adloom.plans.registry import TargetTable, get_route_entries

LAYOUT = "cm"
ROUTE = "download"

# Number of pages of a profile's listing that the fetcher scans when looking up a report by name.
LOOKUP_PAGES = 4


def look_up_reports(files: DataFrame, max_pages: int = LOOKUP_PAGES) -> DataFrame:
    """Resolve each profile and report name to a report and file, and count the reports sharing that name."""
    first_positions = aggregate(
        files,
        ["profile_id", "report_name", "report_id"],
        place="min(struct(list_page, list_pos, file_id))",
    )
    reports_by_name = aggregate(
        first_positions.filter("report_name IS NOT NULL"),
        ["profile_id", "report_name"],
        report_id=f"min_by(report_id, place) FILTER (WHERE place.list_page <= {max_pages:d})",
        candidates="count(*)",
    )
    first_files = aggregate(
        first_positions, ["profile_id", "report_id"], file_id="min(place).file_id"
    )
    resolved = join_skewed(
        reports_by_name, first_files, ["profile_id", "report_id"], "left"
    )
    return resolved.select(
        "profile_id", "report_name", "report_id", "file_id", "candidates"
    )


def get_downloaded_files(
    files: DataFrame, registry: DataFrame, target_tables: DataFrame
) -> DataFrame:
    """Return all files in the campaign-manager layout, adding the target and columns for registered reports."""
    return files.filter(f"layout = '{LAYOUT}'").join(
        get_route_entries(registry, target_tables, [ROUTE]), "report_id", "left"
    )


def select_files_to_load(
    files: DataFrame, registry: DataFrame, target_tables: DataFrame
) -> DataFrame:
    """Return the latest downloaded file for each report whose target has a declared schema."""
    latest_files = latest_per_key(
        files.filter(f"layout = '{LAYOUT}'"), ["report_id"], *RECENCY_ORDER
    )
    return get_downloaded_files(latest_files, registry, target_tables).filter(
        "column_types IS NOT NULL"
    )


def clean_csv(downloaded_files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract each file's table as `csv_text` with its registered header, plus a `status` and the `keep` columns.

    A table with no total row is retained in full and flagged 'no_total'.
    """
    reports = with_column_evaluated_once(
        downloaded_files, "lines", extract_lines_after_fields_marker("body")
    )
    reports = with_column_evaluated_once(
        reports, "table_lines", f"array_size(lines) - {count_footer_lines('lines')}"
    )
    rules = {
        "no_data": has_no_data_notice("body"),
        "no_section": "coalesce(table_lines, 0) = 0",
        "no_total": "table_lines = array_size(lines)",
    }
    csv_expr = f"concat_ws({LF}, coalesce(column_list, get(lines, 0)), slice(lines, 2, table_lines - 1))"
    return with_columns(reports, status=case_when(rules, otherwise="ok")).selectExpr(
        "file_id",
        "status",
        f"if(status IN ('ok', 'no_total'), {csv_expr}, NULL) AS csv_text",
        *keep,
    )


def validate_records(csv_files: DataFrame, downloaded_files: DataFrame) -> DataFrame:
    """Return one row per cleaned CSV data record, with a `reason` if it doesn't match the target schema."""
    with_schema = csv_files.join(
        downloaded_files.select("file_id", "target", "column_types"), "file_id"
    )
    rules = {
        "column_count": "array_size(cells) <> array_size(column_types)",
        "bad_value": has_malformed_cell("cells", "column_types"),
    }
    records = data_rows(
        with_schema, ["target", "file_id", "column_types"], csv_records("csv_text")
    )
    return with_columns(records, reason=case_when(rules)).drop("column_types")


def extract_table_rows(records: DataFrame, table: TargetTable) -> DataFrame:
    """Return the valid records for `table`, mapping cells to typed columns by position."""
    valid_records = records.filter(f"target = {literal(table.name)} AND reason IS NULL")
    return cells_to_columns(
        valid_records.select("file_id", "row_no", "cells"), table.types
    )
