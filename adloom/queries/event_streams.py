"""Streaming queries over the delivery event log, each replayed in arrival order across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from adloom.functions.dates import epoch_minute
from adloom.operators.frames import aggregate, union_by_name
from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing
from adloom.streaming import attribution, campaigns, events
from adloom.streaming.replay import replay
from adloom.streaming.shards import SHARD


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate events, then count on-time and late events by day and type."""
    warehouse = _replay_events(spark, data_dir, events.land_events, ["*"])
    tables = {"on_time": events.ON_TIME_TABLE, "late": events.LATE_TABLE}
    ingested_events = union_by_name(
        warehouse.read(table, if_absent="date DATE, event_type STRING").selectExpr(
            "date", "event_type", f"1 AS {status}"
        )
        for status, table in tables.items()
    )
    return aggregate(
        ingested_events,
        ["date", "event_type"],
        on_time="count(on_time)",
        late="count(late)",
    )


def stream_daily_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily campaign impressions, reach, clicks and spend, and return the final table."""
    warehouse = _replay_events(
        spark, data_dir, campaigns.keep_daily_insights, campaigns.DAILY_INPUT_COLUMNS
    )
    daily_insights = warehouse.read(
        campaigns.DAILY_TABLE, if_absent=campaigns.DAILY_SCHEMA
    )
    return daily_insights.select(
        *campaigns.CAMPAIGN_KEYS, "date", *campaigns.DAILY_METRICS
    )


def stream_hourly_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly campaign delivery from events that arrive within a day, and return the final table."""
    warehouse = _replay_events(
        spark, data_dir, campaigns.keep_hourly_delivery, campaigns.HOURLY_INPUT_COLUMNS
    )
    return warehouse.read(
        campaigns.HOURLY_TABLE, if_absent=campaigns.HOURLY_SCHEMA
    ).drop(SHARD, "cost_micros")


def stream_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions as events arrive, and return totals by account, day, attribution type and campaign."""
    warehouse = _replay_events(
        spark, data_dir, attribution.keep_attribution, attribution.INPUT_COLUMNS
    )
    attributions = warehouse.read(
        attribution.CREDITS_TABLE, if_absent=attribution.CREDITS_SCHEMA
    )
    keys = ["account_id", "date", "attribution", "campaign_id"]
    return aggregate(
        attributions,
        keys,
        conversions="count(*)",
        conversions_value="coalesce(sum(action_value), 0)",
    )


def stream_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running estimate of each campaign's total reach, and return the final estimates."""
    warehouse = _replay_events(
        spark, data_dir, campaigns.keep_campaign_reach, campaigns.REACH_INPUT_COLUMNS
    )
    return warehouse.read(campaigns.REACH_TABLE, if_absent=campaigns.REACH_SCHEMA)


def _replay_events(
    spark: SparkSession,
    data_dir: str,
    load: Callable[[DataFrame, Warehouse], DataStreamWriter],
    columns: Sequence[str],
) -> Warehouse:
    """Replay all events, projected to `columns`, through `load` and return the resulting scratch warehouse."""
    event_log = Landing(spark, data_dir)["ad_events"].select(*columns)
    warehouse = Warehouse.scratch(spark)
    replay(
        event_log, epoch_minute("received_at"), lambda stream: load(stream, warehouse)
    )
    return warehouse
