"""Combine all sources into a single daily campaign table for dashboards."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from adloom.operators.field_map import apply_field_map
from adloom.operators.frames import aggregate, union_by_name, with_columns

METRICS = ("impressions", "clicks", "spend")
_HAS_CAMPAIGN_AND_DATE = "campaign_id IS NOT NULL AND date IS NOT NULL"


class Channel(NamedTuple):
    """A channel's delivery table and the names of its date and spend columns."""

    table: str
    date_column: str = "date"
    spend_column: str = "media_cost"


CHANNELS = {
    "paged": Channel("ads.main_metric_daily", spend_column="spend"),
    "social": Channel(
        "insights.campaign_daily", date_column="date_start", spend_column="spend"
    ),
    "cm": Channel("cm_morning.cm_delivery"),
    "dv": Channel("dv_morning.dv_delivery"),
    "link": Channel("dv_links.line_item_daily"),
}


def aggregate_channel_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate delivery metrics by channel, campaign and day from the channel tables provided.

    Rows with a missing or malformed campaign ID or date are grouped under null. Currencies are not converted.
    """
    rows = union_by_name(
        _to_common_schema(name, tables[channel.table])
        for name, channel in CHANNELS.items()
        if channel.table in tables
    )
    sum_exprs = {name: f"sum({name})" for name in METRICS}
    return aggregate(
        rows, ["channel", "campaign_id", "date"], source_rows="count(*)", **sum_exprs
    )


def filter_valid_totals(totals: DataFrame) -> DataFrame:
    """Return the totals with a non-null campaign ID and date."""
    return totals.filter(_HAS_CAMPAIGN_AND_DATE)


def count_excluded_rows(totals: DataFrame) -> DataFrame:
    """Count the source rows that `filter_valid_totals` excludes, per channel."""
    return aggregate(
        totals,
        ["channel"],
        rows_left_out=f"sum(if({_HAS_CAMPAIGN_AND_DATE}, 0, source_rows))",
    )


def _to_common_schema(channel_name: str, df: DataFrame) -> DataFrame:
    if channel_name == "paged":
        # This source has no cost column, so derive spend from the CPM, which is in micros.
        df = with_columns(df, spend="average_cpm * impressions / 1e9")
    field_map = [
        ("campaign_id", "INTEGER", "campaign_id"),
        (CHANNELS[channel_name].date_column, "DATE", "date"),
        ("impressions", "INTEGER", "impressions"),
        ("clicks", "INTEGER", "clicks"),
        (CHANNELS[channel_name].spend_column, "FLOAT", "spend"),
    ]
    return with_columns(apply_field_map(df, field_map), channel=f"'{channel_name}'")
