"""Track consumed mail threads in a ledger instead of moving them out of the inbox.

A run consumes every thread that has a message with a consumable status, including all of the thread's
messages so far. A thread with only invalid messages is left for manual review.
"""

from datetime import date

from pyspark.sql import DataFrame

from adloom.functions.sql import literal, is_in
from adloom.operators.frames import aggregate, union_by_name, with_columns
from adloom.operators.keys import join_skewed

CONSUMABLE_STATUSES = ("fresh", "late", "stale", "unknown_report")


def get_consumed_threads(routed: DataFrame, run_day: date) -> DataFrame:
    """Return a ledger row for each thread a run consumes, with its latest received time as the watermark."""
    return _build_ledger(
        with_columns(routed, consumed_on=literal(run_day)).filter(
            "received_on <= consumed_on"
        )
    )


def build_daily_ledger(routed: DataFrame) -> DataFrame:
    """Build the ledger that daily end-of-day runs would produce: one row per thread and day it was consumed."""
    return _build_ledger(with_columns(routed, consumed_on="received_on"))


def filter_unconsumed_messages(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the messages that no run has consumed. A run does not consume files dated after its run day."""
    watermarks = aggregate(
        ledger,
        ["thread_id"],
        consumed_on="max(consumed_on)",
        seen_until="max(seen_until)",
    )
    joined = join_skewed(messages, watermarks, ["thread_id"], "left")
    is_unconsumed = (
        "consumed_on IS NULL OR received_at > seen_until OR file_date > consumed_on"
    )
    return joined.filter(is_unconsumed).select(*messages.columns)


def get_removal_dates(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first date on or after each message's arrival that its thread was consumed, or null if none."""
    arrivals = messages.select("thread_id", "received_on")
    runs = ledger.selectExpr("thread_id", "consumed_on AS received_on", "consumed_on")
    thread_days = aggregate(
        union_by_name([arrivals, runs]),
        ["thread_id", "received_on"],
        run="max(consumed_on)",
    )
    removal_dates = with_columns(
        thread_days,
        removed_on="min(run) OVER (PARTITION BY thread_id ORDER BY received_on DESC)",
    )
    joined = messages.join(removal_dates, ["thread_id", "received_on"])
    return joined.select("message_id", "thread_id", "received_on", "removed_on")


def _build_ledger(messages: DataFrame) -> DataFrame:
    is_consumable = f"bool_or({is_in('status', CONSUMABLE_STATUSES)})"
    threads = aggregate(
        messages,
        ["thread_id", "consumed_on"],
        seen_until="max(received_at)",
        sortable=is_consumable,
    )
    return threads.filter("sortable").drop("sortable")
