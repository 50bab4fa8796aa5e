"""Streaming ingestion of the delivery log with exactly-once event writes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from adloom.functions.dates import calendar_date, start_of_week
from adloom.functions.sql import is_in
from adloom.operators.frames import collect_bounded, with_columns
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.streaming.micro_batch import load_each_batch, filter_new_rows
from adloom.streaming.shards import SHARD

ON_TIME_TABLE = "events.on_time"
LATE_TABLE = "events.late"

IS_LATE = "received_at - event_time > INTERVAL 24 HOURS"
EVENT_HEADER_COLUMNS = ("event_id", "event_time", "received_at", "event_type")


def land_events(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append deduplicated events to the on-time table, or to the late table if delayed by more than 24 hours."""

    def build_writes(batch_df: DataFrame, _: Scratch) -> list[Write]:
        return [
            append_new_events(
                batch_df.filter(f"NOT {IS_LATE}").drop("week"),
                warehouse,
                ON_TIME_TABLE,
                "date",
            ),
            append_new_events(batch_df.filter(IS_LATE), warehouse, LATE_TABLE, "week"),
        ]

    return load_each_batch(
        with_date_and_week(events), warehouse, "event_landing_stream", build_writes
    )


def with_date_and_week(events: DataFrame) -> DataFrame:
    """Add the `date` and `week` partition columns, derived from the event time."""
    return with_columns(
        events,
        date=calendar_date("event_time"),
        week=start_of_week(calendar_date("event_time")),
    )


def filter_new_events(events: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Return the deduplicated events that are not yet in `table`."""
    return filter_new_rows(events, warehouse, table, "event_id", rising="received_at")


def append_new_events(
    events: DataFrame, warehouse: Warehouse, table: str, partition_by: str
) -> Write:
    """Build a write that appends the events that are not yet in `table`."""
    return Write(
        table, filter_new_events(events, warehouse, table), Mode.APPEND, partition_by
    )


def read_stored_days(
    warehouse: Warehouse, table: str, keys_df: DataFrame, schema: StructType | str
) -> DataFrame:
    """Read a sharded table, filtered to the shards and dates in `keys_df`.

    Each file contains few batches, so file statistics can skip most other days of the same week.
    """
    shard_dates = collect_bounded(
        keys_df.select(SHARD, "date").distinct(), f"shards and days of {table}"
    )
    stored_df = warehouse.read(
        table, {row[SHARD] for row in shard_dates}, if_absent=schema
    )
    return stored_df.filter(is_in("date", sorted({row["date"] for row in shard_dates})))
