"""The command line: run loads and streams against a warehouse, and look at tables and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.jobs import (
    ads_unload,
    daily,
    dashboards,
    download_reports,
    insights_refresh,
    learning,
    mail_morning,
    maintenance,
)
from adloom.plans import declared
from adloom.plans.insights import REFRESH_TABLES
from adloom.queries.catalogue import discover_queries
from adloom.session import build_session
from adloom.sinks.sql_access import run_sql
from adloom.sinks.warehouse import Mode, Warehouse
from adloom.sources import files
from adloom.sources.landing import Landing
from adloom.streaming import ads, attribution, campaigns, events, insights, links, mail
from adloom.streaming.shards import DEFAULT_BUCKETS

JOBS: dict[str, Callable[[Landing, Warehouse, date], object]] = {
    **{name: load.run for name, load in daily.LOADS.items()},
    "ads_keywords_job": ads_unload.run_keywords,
    "insights_import_job": lambda landing, out, _: insights_refresh.import_history(
        landing["stored_insights"], out
    ),
    "insights_upsert_job": insights_refresh.merge_into_history,
    "insights_catch_up_job": lambda landing, out, _: insights_refresh.catch_up_history(
        landing, out
    ),
    "insights_window_job": insights_refresh.replace_recent_days,
    "insights_records_job": insights_refresh.stage_records,
    "insights_actions_job": insights_refresh.stage_actions,
    "insights_breakdown_job": insights_refresh.load_breakdowns,
    "insights_inference_job": insights_refresh.load_with_inferred_types,
    "mail_checks_job": mail_morning.check_reports,
    "mail_geo_history_job": mail_morning.build_geo_history,
    "registry_job": dashboards.publish_registry,
    "download_csv_load_job": download_reports.run,
    "cross_channel_job": lambda _, out, run_day: dashboards.combine_channels(
        out, run_day
    ),
    "reach_sketches_job": dashboards.store_reach_sketches,
    "click_rate_job": learning.score_clicks,
    "spend_forecast_job": learning.forecast_spend,
    "delivery_alerts_job": learning.find_anomalies,
}

# A stream takes the landing area, the warehouse and the number of buckets of its sharded tables.
STREAMS: dict[str, Callable[[Landing, Warehouse, int], DataStreamWriter]] = {
    "ads": lambda landing, out, _: ads.ingest_pages(
        landing.stream("ads_pages"), landing["ad_accounts"], out
    ),
    "insights": lambda landing, out, n: insights.upsert_lines(
        landing.stream("insight_lines"), out, n
    ),
    "mail": lambda landing, out, _: mail.ingest_reports(
        landing.stream("mail_messages"), landing, out
    ),
    "mail_lateness": lambda landing, out, _: mail.monitor_late_reports(
        landing.stream("mail_messages"), landing["report_registry"], out
    ),
    "links": lambda landing, out, _: links.upsert_latest_files(
        landing.stream("report_files"),
        landing["report_registry"],
        landing["target_tables"],
        out,
    ),
    "event_landing": lambda landing, out, _: events.land_events(
        landing.stream("ad_events"), out
    ),
    "daily_insights": lambda landing, out, n: campaigns.keep_daily_insights(
        landing.stream("ad_events"), out, n
    ),
    "hourly_delivery": lambda landing, out, n: campaigns.keep_hourly_delivery(
        landing.stream("ad_events"), out, n
    ),
    "attribution": lambda landing, out, n: attribution.keep_attribution(
        landing.stream("ad_events"), out, n
    ),
    "campaign_reach": lambda landing, out, _: campaigns.keep_campaign_reach(
        landing.stream("ad_events"), out
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends with an exception, and so with a non-zero exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adloom").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _daily(arguments: argparse.Namespace) -> None:
    """Run the four daily loads, or some of them; those already finished for the day are skipped."""
    audit = daily.run(
        _build_landing(arguments),
        _build_warehouse(arguments),
        arguments.day,
        arguments.only,
    )
    audit.orderBy("dataset", "table_name").show(1000, truncate=False)


def _job(arguments: argparse.Namespace) -> None:
    """Run one batch job, even if it has already run for the day."""
    JOBS[arguments.name](
        _build_landing(arguments), _build_warehouse(arguments), arguments.day
    )


def _unload(arguments: argparse.Namespace) -> None:
    """Unload the paged source up to a deadline; ends with status 3 while pages are pending."""
    options = {"deadline": arguments.deadline, "resume": not arguments.from_scratch}
    if ads_unload.run(
        _build_landing(arguments), _build_warehouse(arguments), arguments.day, **options
    ).stopped:
        raise SystemExit(3)


def _refresh(arguments: argparse.Namespace) -> None:
    """Refresh the four social tables: merge the day's pull into the chosen ones, and replace the others."""
    insights_refresh.run(
        _build_landing(arguments),
        _build_warehouse(arguments),
        arguments.day,
        merge=arguments.merge,
    )


def _stream(arguments: argparse.Namespace) -> None:
    """Load the files that have landed since the stream last ran, once or at an interval."""
    writer = STREAMS[arguments.name](
        _build_landing(arguments), _build_warehouse(arguments), arguments.buckets
    )
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _report(arguments: argparse.Namespace) -> None:
    """Run the reports declared in a JSON file over the delivery log, and export them as CSV."""
    reports = declared.parse_report_specs(arguments.declarations.read_text("utf-8"))
    dashboards.run_declared_reports(
        _build_landing(arguments),
        _build_warehouse(arguments),
        arguments.day,
        reports,
        arguments.csv,
    )


def _csv(arguments: argparse.Namespace) -> None:
    """Load a folder of clean CSV files into a table, with declared or detected column types."""
    mode = Mode.APPEND if arguments.append else Mode.REPLACE
    download_reports.load_csv_files(
        _build_warehouse(arguments),
        arguments.folder,
        arguments.name,
        arguments.columns,
        mode,
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a named query over a landing folder of Parquet tables."""
    query = discover_queries()[arguments.name]
    takes_day = arguments.day and "run_day" in inspect.signature(query).parameters
    _show_or_export(
        query(
            build_session(), arguments.landing, *([arguments.day] if takes_day else [])
        ),
        arguments,
    )


def _table(arguments: argparse.Namespace) -> None:
    """Show or export a warehouse table; without a name, the log of all loads."""
    warehouse = _build_warehouse(arguments)
    _show_or_export(
        warehouse.read(arguments.name) if arguments.name else warehouse.load_log(),
        arguments,
    )


def _sql(arguments: argparse.Namespace) -> None:
    """Answer a SQL query that names warehouse tables as dataset.table."""
    _show_or_export(
        run_sql(_build_warehouse(arguments), arguments.statement), arguments
    )


def _maintain(arguments: argparse.Namespace) -> None:
    """Create, empty, prune or compact a table, and list its folders that can be expired."""
    warehouse = _build_warehouse(arguments)
    if arguments.create:
        maintenance.create_table(warehouse, arguments.name, arguments.create)
    elif arguments.truncate:
        maintenance.truncate(warehouse, arguments.name)
    elif arguments.delete_where:
        maintenance.delete_where(warehouse, arguments.name, arguments.delete_where)
    elif arguments.compact:
        maintenance.compact(warehouse, arguments.name)
    for folder in warehouse.unused_folders(arguments.name):
        print(folder)


def _queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:34} {inspect.getdoc(query)}")


def _build_landing(arguments: argparse.Namespace) -> Landing:
    """The landing folder, with the tables that were given as plain files in place of its own."""
    spark = build_session()
    overrides = (
        files.read_registry_files(spark, arguments.registry)
        if arguments.registry
        else {}
    )
    if arguments.report_files:
        overrides["report_files"] = files.read_report_folder(
            spark, *arguments.report_files
        )
    if arguments.insight_files:
        overrides["insight_lines"] = files.read_insight_files(
            spark, arguments.insight_files, arguments.day
        )
    return Landing(spark, arguments.landing, arguments.format, overrides)


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _show_or_export(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    storing = argparse.ArgumentParser(add_help=False)
    storing.add_argument(
        "--warehouse", required=True, help="folder of output tables; created if absent"
    )

    loading = argparse.ArgumentParser(add_help=False, parents=[storing])
    loading.add_argument("--landing", required=True, help="folder of landed tables")
    loading.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="run day (default: today)",
    )
    loading.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="format of landed tables",
    )
    loading.add_argument(
        "--registry",
        help="JSON file or folder that replaces the landed registry tables",
    )
    loading.add_argument(
        "--report-files",
        nargs=2,
        metavar=("FOLDER", "LAYOUT"),
        help="report texts (cm or dv) in place of landed ones",
    )
    loading.add_argument(
        "--insight-files",
        metavar="FOLDER",
        help="the day's JSON pulls in place of landed ones",
    )

    showing = argparse.ArgumentParser(add_help=False)
    showing.add_argument("--rows", type=int, default=20, help="how many rows to print")
    showing.add_argument(
        "--output", help="write all rows to this new Parquet folder instead of printing"
    )

    parser = argparse.ArgumentParser(prog="adloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        text = inspect.getdoc(command)
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=text, description=text
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_daily, loading).add_argument(
        "--only", nargs="+", choices=daily.LOADS, default=list(daily.LOADS)
    )
    add(_job, loading).add_argument("name", choices=JOBS)

    unload = add(_unload, loading)
    unload.add_argument(
        "--deadline",
        type=datetime.fromisoformat,
        help="leave pages fetched after this UTC time",
    )
    unload.add_argument(
        "--from-scratch", action="store_true", help="ignore saved tokens"
    )

    add(_refresh, loading).add_argument(
        "--merge", nargs="+", choices=REFRESH_TABLES, default=[]
    )

    stream = add(_stream, loading)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running, with an interval such as '5 minutes'"
    )
    stream.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="shards per week; fixed by the first run",
    )

    report = add(_report, loading)
    report.add_argument("declarations", type=Path)
    report.add_argument("--csv", required=True, help="new folder for the exports")

    csv = add(_csv, storing)
    csv.add_argument("folder")
    csv.add_argument("name", help="dataset.table")
    csv.add_argument(
        "--columns", help="as in 'day DATE, clicks BIGINT'; detected if left out"
    )
    csv.add_argument("--append", action="store_true", help="keep the table's rows")

    query = add(_query, showing)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--landing", required=True, help="folder of landed tables")
    query.add_argument(
        "--day", type=date.fromisoformat, help="run day, for queries that have one"
    )

    table = add(_table, storing, showing)
    table.add_argument("name", nargs="?", help="dataset.table")

    add(_sql, storing, showing).add_argument("statement")

    maintain = add(_maintain, storing)
    maintain.add_argument("name", help="dataset.table")
    action = maintain.add_mutually_exclusive_group()
    action.add_argument(
        "--create", metavar="COLUMNS", help="as in 'day DATE, clicks BIGINT'"
    )
    action.add_argument("--truncate", action="store_true")
    action.add_argument("--delete-where", metavar="CONDITION")
    action.add_argument("--compact", action="store_true")

    add(_queries)
    return parser
