"""Compare queries that parse attachments with a reference model that processes one message at a time."""

import re
from collections import Counter
from datetime import date

import pytest

from adloom.queries import all_sources
from adloom.queries.definitions import render_sql
from tests.mail_model import (
    DECIMAL_PATTERN,
    MODELLED_QUERIES,
    INTEGER_PATTERN,
    MailModel,
    group_rows,
    select_columns,
)
from tests.support import assert_same_rows, collect_rows, query_duckdb, values_of


@pytest.fixture(scope="module")
def model(data_dir) -> MailModel:
    return MailModel(data_dir)


@pytest.mark.parametrize("name", MODELLED_QUERIES)
def test_query_matches_reference_model(results, model, name):
    model.check(name, results[name].result())


def test_daily_audit_lists_every_loaded_table(spark, data_dir, model):
    expected = Counter()
    for row in query_duckdb(data_dir, render_sql("ads_unload_job")):
        expected["ads_unload_job", "ads", row["target"]] += row["row_count"]
    for row in query_duckdb(data_dir, render_sql("insights_refresh_job")):
        expected["insights_refresh_job", "insights", row["target"]] += 1
    for row in query_duckdb(data_dir, render_sql("link_reports_job")):
        expected["link_reports_job", "dv_links", row["target"]] += row["col_no"] == 1
    for row in model.mail_morning_job():
        expected["mail_morning_job", row["dataset"], row["table_name"]] += (
            row["col_no"] == 1
        )

    audit_df = all_sources.all_loads_run(spark, data_dir)

    row_counts = values_of(audit_df, "job", "dataset", "table_name", "row_count")
    assert row_counts == sorted(
        (*table, row_count) for table, row_count in expected.items()
    )
    assert min(values_of(audit_df, "column_count")) > 0


def test_cross_channel_daily_aggregates_all_four_loads(spark, data_dir, model):
    paged_sql = f"SELECT *, average_cpm * impressions / 1e9 AS media_cost FROM ({render_sql('ads_main_metric_daily')})"
    social_sql = f"SELECT *, date_start AS date, spend AS media_cost FROM ({render_sql('insights_refresh_job')})"
    mail_cells = list(model.mail_morning_job())
    link_cells = query_duckdb(data_dir, render_sql("link_reports_job"))
    tables = {
        "paged": query_duckdb(data_dir, paged_sql),
        "social": query_duckdb(
            data_dir, f"{social_sql} WHERE target = 'campaign_daily'"
        ),
        "cm": _rows_from_cells(
            [cell for cell in mail_cells if cell["table_name"] == "cm_delivery"],
            "message_id",
        ),
        "dv": _rows_from_cells(
            [cell for cell in mail_cells if cell["table_name"] == "dv_delivery"],
            "message_id",
        ),
        "link": _rows_from_cells(
            [cell for cell in link_cells if cell["target"] == "line_item_daily"],
            "route",
            "file_id",
        ),
    }
    rows = [
        _to_common_row(channel, row)
        for channel, table in tables.items()
        for row in table
    ]
    keys = ("channel", "campaign_id", "date")
    expected = []
    for key, group in group_rows(rows, *keys).items():
        metrics = {
            name: [r[name] for r in group if r[name] is not None]
            for name in ("impressions", "clicks", "spend")
        }
        sums = {
            name: sum(values) if values else None for name, values in metrics.items()
        }
        if None not in key:
            expected.append(
                select_columns(group[0], *keys) | {"source_rows": len(group)} | sums
            )

    assert {row["channel"] for row in expected} == set(tables)
    assert_same_rows(
        collect_rows(all_sources.cross_channel_daily(spark, data_dir)), expected
    )


def _rows_from_cells(cells: list[dict], *source_keys: str) -> list[dict]:
    def get_cell_value(cell: dict) -> object:
        return next(
            (
                value
                for name, value in cell.items()
                if name.endswith("_value") and value is not None
            ),
            None,
        )

    return [
        {cell["column_name"]: get_cell_value(cell) for cell in row}
        for row in group_rows(cells, *source_keys, "row_no").values()
    ]


def _to_common_row(channel: str, row: dict) -> dict:
    integer_fields = {
        name: _as_count(row.get(name))
        for name in ("campaign_id", "impressions", "clicks")
    }
    return integer_fields | {
        "channel": channel,
        "date": _as_day(row.get("date")),
        "spend": _as_amount(row.get("media_cost")),
    }


def _as_count(value: object) -> int | None:
    if isinstance(value, str):
        return int(value.split(".")[0]) if INTEGER_PATTERN.fullmatch(value) else None
    return int(value) if value is not None and value == int(value) else None


def _as_amount(value: object) -> float | None:
    return (
        None
        if value is None
        or (isinstance(value, str) and not DECIMAL_PATTERN.fullmatch(value))
        else float(value)
    )


def _as_day(value: object) -> date | None:
    match = re.fullmatch(r"(\d{4})([-/])(\d\d)\2(\d\d)", str(value))
    try:
        return match and date(int(match[1]), int(match[3]), int(match[4]))
    except ValueError:
        return None
