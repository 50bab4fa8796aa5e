"""History of the two geo tables. Each daily report restates earlier dates, so a plain append would double-count."""

from pyspark.sql import DataFrame

from adloom.functions.formats import read_as
from adloom.functions.sql import case_when, look_up
from adloom.operators.cells import data_rows
from adloom.operators.frames import aggregate, with_columns
from adloom.operators.keys import join_skewed
from adloom.plans.mail import HISTORY_TABLES, LAST_HOUR_ON_TIME

KEY_TYPES = {
    "campaign_id": "bigint",
    "date": "date",
    "country": "string",
    "region": "string",
}
METRIC_TYPES = {"impressions": "bigint", "clicks": "bigint"}
ROW_STATUSES = ("kept", "superseded", "undated")


def filter_geo_messages(routed_messages: DataFrame) -> DataFrame:
    """Return the messages routed to a geo table whose file was generated by the cutoff hour, on any date."""
    return routed_messages.filter(
        f"table_name = {look_up('dataset', HISTORY_TABLES)} AND file_hour <= {LAST_HOUR_ON_TIME}"
    )


def extract_typed_rows(reports: DataFrame) -> DataFrame:
    """Extract typed rows from valid reports, versioned by message in `edition`. Missing or malformed cells are null."""
    valid_reports = with_columns(
        reports.filter("outcome = 'ok'"),
        edition="struct(file_date, file_hour, message_id)",
    )
    column_exprs = {
        name: read_as(
            f"get(cells, int(array_position(column_names, '{name}')) - 1)", data_type
        )
        for name, data_type in (KEY_TYPES | METRIC_TYPES).items()
    }
    rows = data_rows(
        valid_reports, ["table_name", "report_id", "edition", "column_names"]
    )
    return with_columns(rows, **column_exprs).drop("column_names", "cells", "row_no")


def with_row_status(rows: DataFrame) -> DataFrame:
    """Add the `fate` status column. A dated row is 'kept' unless a newer version of its report covers that date."""
    latest_versions = aggregate(rows, ["report_id", "date"], newest="max(edition)")
    status_expr = case_when(
        {"undated": "date IS NULL", "superseded": "edition < newest"}, otherwise="kept"
    )
    return with_columns(
        join_skewed(rows, latest_versions, ["report_id", "date"], "left"),
        fate=status_expr,
    )


def aggregate_history(rows: DataFrame) -> DataFrame:
    """Aggregate the 'kept' rows by table, campaign, date, country and region."""
    sum_exprs = {name: f"sum({name})" for name in METRIC_TYPES}
    return aggregate(
        rows.filter("fate = 'kept'"),
        ["table_name", *KEY_TYPES],
        row_count="count(*)",
        **sum_exprs,
    )


def count_row_statuses(rows: DataFrame) -> DataFrame:
    """Count each table's rows by status."""
    return aggregate(
        rows,
        ["table_name"],
        **{status: f"count_if(fate = '{status}')" for status in ROW_STATUSES},
    )
