"""Parse and validate display reports fetched by link, and conform them to their target schemas."""

from pyspark.sql import DataFrame

from adloom.functions.csv_text import (
    count_data_records,
    csv_records,
    has_column_count_mismatch,
)
from adloom.functions.formats import has_malformed_cell
from adloom.functions.report_text import (
    extract_leading_lines,
    linked_table,
    has_no_data_notice,
)
from adloom.functions.sql import case_when, literal
from adloom.functions.text import LF
from adloom.operators.cells import cells_to_columns, data_rows, explode_records
from adloom.operators.frames import with_columns, with_column_evaluated_once
from adloom.operators.keys import first_per_key, join_skewed, latest_per_key
from adloom.plans.registry import TargetTable, get_route_entries

LAYOUT = "dv"
OVERWRITE_ROUTE = "link"
APPEND_ROUTE = "link_append"
ROUTES = (OVERWRITE_ROUTE, APPEND_ROUTE)
RECENCY_ORDER = ("fetched_at", "file_id")
ENTRY_FILE_KEY = ("report_id", "route", "target", "file_id")
CHECK_COLUMNS = (*ENTRY_FILE_KEY, "data_rows", "outcome")


def filter_linked_files(files: DataFrame) -> DataFrame:
    """Return the files that use the display layout."""
    return files.filter(f"layout = '{LAYOUT}'").select(
        "report_id", *RECENCY_ORDER, "body"
    )


def explode_file_records(files: DataFrame) -> DataFrame:
    """Explode each linked file into one row per record; the header has `row_no` 0."""
    return explode_records(
        filter_linked_files(files), ["file_id"], csv_records(linked_table("body"))
    )


def validate_files(entries_with_files: DataFrame) -> DataFrame:
    """Parse each entry's file into `records` and add the `outcome` of validating them against the target schema."""
    parsed = with_column_evaluated_once(
        entries_with_files, "records", csv_records(linked_table("body"))
    )
    rules = {
        "no_file": "file_id IS NULL",
        "no_data": has_no_data_notice("body"),
        "no_rows": "data_rows = 0",
        "no_columns": "column_types IS NULL",
        "column_count": has_column_count_mismatch(
            "records", "array_size(column_types)"
        ),
        "bad_value": f"exists(slice(records, 2, data_rows), row -> {has_malformed_cell('row', 'column_types')})",
    }
    with_row_counts = with_columns(parsed, data_rows=count_data_records("records"))
    validated_files = with_column_evaluated_once(
        with_row_counts, "outcome", case_when(rules, otherwise="ok")
    )
    return validated_files.select(
        *CHECK_COLUMNS, "fetched_at", "column_names", "column_types", "records"
    )


def validate_latest_files(
    files: DataFrame, registry: DataFrame, target_tables: DataFrame
) -> DataFrame:
    """Validate the latest report file for each linked entry, with no fallback to older files."""
    latest = latest_per_key(filter_linked_files(files), ["report_id"], *RECENCY_ORDER)
    return validate_files(
        get_route_entries(registry, target_tables, ROUTES).join(
            latest, "report_id", "left"
        )
    )


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return quarantine rows for entries whose file failed validation."""
    return validated_files.filter("outcome <> 'ok'").selectExpr(
        *ENTRY_FILE_KEY, "outcome AS reason"
    )


def select_files_to_load(validated_files: DataFrame) -> DataFrame:
    """Select all valid files on the append route and the latest valid file per table on the overwrite route."""
    valid_files = validated_files.filter("outcome = 'ok'")
    overwrite_files = latest_per_key(
        valid_files.filter(f"route = '{OVERWRITE_ROUTE}'"), ["target"], *RECENCY_ORDER
    )
    return overwrite_files.unionByName(valid_files.filter(f"route = '{APPEND_ROUTE}'"))


def extract_table_rows(valid_files: DataFrame, table: TargetTable) -> DataFrame:
    """Extract one table's rows from valid files, naming and casting columns by position and ignoring headers."""
    table_files = valid_files.filter(f"target = {literal(table.name)}")
    return cells_to_columns(
        data_rows(table_files, ["route", "report_id", "file_id"]), table.types
    )


def clean_csv(
    files: DataFrame, registry: DataFrame, target_tables: DataFrame
) -> DataFrame:
    """Convert each linked file with content to plain CSV with the registered header and no total row or notes.

    If there are several data lines, the last is dropped as the total row. A single data line is kept.
    """
    headers = first_per_key(
        get_route_entries(registry, target_tables, ROUTES),
        ["report_id"],
        f"route <> '{OVERWRITE_ROUTE}'",
    )
    non_empty_files = filter_linked_files(files).filter(
        f"body <> '' AND NOT {has_no_data_notice('body')}"
    )
    header = "coalesce(column_list, get(lines, 0))"
    data = "slice(lines, 2, greatest(array_size(lines) - 2, 1))"
    reports = join_skewed(non_empty_files, headers, ["report_id"], "left")
    return with_column_evaluated_once(
        reports, "lines", extract_leading_lines("body")
    ).selectExpr(
        "file_id",
        "array_size(lines) - 1L AS data_lines",
        "column_list IS NOT NULL AS header_replaced",
        f"concat_ws({LF}, {header}, {data}) AS csv_text",
    )
