"""Operational checks for the morning run: loaded, missing, duplicate and late reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_list, row_number

from adloom.functions.sql import case_when, is_in
from adloom.operators.frames import aggregate
from adloom.plans.mail import LAST_HOUR_ON_TIME, SNAPSHOT_DATASET, TABLE_KEY
from adloom.plans.registry import MAIL_ROUTES


def summarise_run(loaded_reports: DataFrame) -> DataFrame:
    """Number each route's tables and count their reports and rows. The windows process only one row per table."""
    tables = aggregate(
        loaded_reports,
        ["route", "table_name"],
        reports="count(*)",
        row_count="sum(data_rows)",
    )
    route_window = Window.partitionBy("route").orderBy("table_name")
    unbounded_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return tables.select(
        "route",
        "table_name",
        (row_number().over(route_window) - 1).alias("table_no"),
        "reports",
        "row_count",
        F.sum("reports").over(unbounded_window).alias("route_reports"),
        array_join(collect_list("table_name").over(unbounded_window), ",").alias(
            "route_tables"
        ),
    )


def find_missing_reports(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Find registered mail reports with no fresh, loadable message, and each one's last valid, on-time file date."""
    expected = (
        registry.filter(is_in("route", MAIL_ROUTES)).select("report_id").distinct()
    )
    states = {
        "loaded": "bool_or(status = 'fresh' AND outcome = 'ok')",
        "failed": "bool_or(status = 'fresh')",
        "late": "bool_or(status = 'late')",
    }
    received = aggregate(
        reports,
        ["report_id"],
        state=case_when(states),
        messages="count(*)",
        last_good_date=f"max(file_date) FILTER (WHERE outcome = 'ok' AND file_hour <= {LAST_HOUR_ON_TIME})",
    )
    report_states = expected.join(received, "report_id", "left").fillna(
        {"state": "not_received", "messages": 0}
    )
    return report_states.filter("state <> 'loaded'")


def find_resent_reports(loaded_reports: DataFrame) -> DataFrame:
    """Find reports received more than once in a run. Every copy is loaded, so the target table overcounts.

    `surplus_rows` counts the rows from all but the latest message. Snapshots are excluded because they
    overwrite each other.
    """
    report_stats = aggregate(
        loaded_reports.filter(f"dataset <> '{SNAPSHOT_DATASET}'"),
        [*TABLE_KEY, "report_id"],
        messages="count(*)",
        versions="count(DISTINCT sha2(to_json(records), 256))",
        surplus_rows="sum(data_rows) - max_by(data_rows, struct(file_hour, message_id))",
    )
    return report_stats.filter("messages > 1")


def summarise_timeliness(routed: DataFrame) -> DataFrame:
    """Count on-time, late and stale reports per received date and route."""
    return aggregate(
        routed.filter("route IS NOT NULL"),
        ["received_on", "route"],
        on_time="count_if(status = 'fresh')",
        after_hours="count_if(status = 'late')",
        other_day="count_if(status = 'stale')",
    )
