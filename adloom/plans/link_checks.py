"""Data quality checks for linked reports, covering both load failures and silent errors."""

from pyspark.sql import DataFrame

from adloom.functions.csv_text import csv_records
from adloom.functions.dates import calendar_date
from adloom.functions.formats import is_decimal, is_malformed
from adloom.functions.report_text import (
    truncate_at_total_row,
    extract_linked_total_row,
    has_no_data_notice,
)
from adloom.functions.sql import case_when
from adloom.operators.cells import data_rows
from adloom.operators.frames import with_columns, with_column_evaluated_once
from adloom.plans.links import ENTRY_FILE_KEY, filter_linked_files
from adloom.plans.registry import detect_header_drift

_AMOUNT_TYPE = "DECIMAL(30, 6)"


def find_malformed_cells(validated_files: DataFrame) -> DataFrame:
    """Return each cell that caused a 'bad_value' outcome, with its position and declared column type."""
    rows = data_rows(
        validated_files.filter("outcome = 'bad_value'"),
        [*ENTRY_FILE_KEY, "column_names", "column_types"],
    )
    cells = rows.selectExpr("*", "posexplode(cells) AS (position, value)").selectExpr(
        *ENTRY_FILE_KEY,
        "row_no",
        "position + 1 AS col_no",
        "get(column_names, position) AS column_name",
        "get(column_types, position) AS declared_type",
        "value",
    )
    return cells.filter(is_malformed("value", "declared_type"))


def find_drifted_headers(validated_files: DataFrame) -> DataFrame:
    """Find header names that differ from the registered ones in files that passed validation."""
    return detect_header_drift(
        with_columns(validated_files, file_date=calendar_date("fetched_at")),
        count_name="entries",
    )


def reconcile_totals(files: DataFrame) -> DataFrame:
    """Reconcile each number in a file's total row against the sum of that column's data rows.

    The status is 'agrees', or 'differs' when rows or values were lost. A file with no totals yields
    one row: 'no_data' if it is empty or has a no-data notice, otherwise 'no_total' (e.g. when
    truncated). Each file is summed without exploding its rows, using decimals to keep monetary sums exact.
    """

    def parse_amount(text: str) -> str:
        return f"if({is_decimal(text)}, try_cast({text} AS {_AMOUNT_TYPE}), NULL)"

    def sum_column(position: str) -> str:
        merge_expr = f"(total, cells) -> try_cast(total + coalesce({parse_amount(f'get(cells, {position})')}, 0) AS {_AMOUNT_TYPE})"
        return f"aggregate(slice(records, 2, array_size(records)), CAST(0 AS {_AMOUNT_TYPE}), {merge_expr})"

    sum_expr = f"if(cell IS NULL, NULL, {sum_column('place')})"
    total_struct = f"struct(place + 1 AS col_no, {parse_amount('cell')} AS stated, {sum_expr} AS summed)"
    totals = f"transform(get({csv_records(extract_linked_total_row('body'))}, 0), (cell, place) -> {total_struct})"
    parsed = with_column_evaluated_once(
        filter_linked_files(files),
        "records",
        csv_records(truncate_at_total_row("body")),
    )
    numeric_totals = f"filter(if({has_no_data_notice('body')}, NULL, {totals}), figure -> figure.stated IS NOT NULL)"
    rules = {
        "no_data": f"coalesce(body, '') = '' OR {has_no_data_notice('body')}",
        "no_total": "figure IS NULL",
        "agrees": "figure.stated = figure.summed",
    }
    return parsed.selectExpr(
        "*", f"explode_outer({numeric_totals}) AS figure"
    ).selectExpr(
        "file_id",
        "figure.col_no",
        "double(figure.stated) AS stated",
        "double(figure.summed) AS summed",
        f"{case_when(rules, otherwise='differs')} AS status",
    )
