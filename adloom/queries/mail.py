"""Queries on reports received by email."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.dates import epoch_minute
from adloom.functions.sql import literal
from adloom.jobs import mail_morning
from adloom.jobs.mail_morning import read_routed_messages
from adloom.operators.cells import columns_to_cells, count_nulls
from adloom.operators.frames import aggregate, empty_frame, union_by_name, with_columns
from adloom.plans import mail, mail_checks, mail_ledger
from adloom.plans.registry import RESERVED_NAMES, detect_header_drift
from adloom.queries import DEFAULT_RUN_DAY
from adloom.sinks.scratch import Scratch, materialise
from adloom.sinks.warehouse import Warehouse, Write
from adloom.sources.attachments import decode_attachments
from adloom.sources.landing import Landing
from adloom.streaming import mail as mail_stream
from adloom.streaming.replay import replay

_CELL_SCHEMA = """dataset STRING, table_name STRING, message_id STRING, row_no INT, col_no INT, column_name STRING,
    long_value BIGINT, double_value DOUBLE, text_value STRING"""
_LOADED_ROW_SCHEMA = "dataset STRING, table_name STRING, file_date DATE, message_id STRING, null_cells INT"


def mail_message_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the report ID, name, file and timestamp from each labelled English or Russian message."""
    metadata = mail.extract_message_metadata(Landing(spark, data_dir)["mail_messages"])
    return mail.deduplicate_messages(metadata).drop("received_at", "received_on")


def mail_routing(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each message's routing status and its target dataset and table from the registry."""
    routed_messages = read_routed_messages(Landing(spark, data_dir), run_day)
    return routed_messages.select(
        "message_id",
        "report_id",
        "file_date",
        "file_hour",
        "status",
        "route",
        "target",
        "table_name",
        "dataset",
    )


def mail_truncate_list(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """List the tables that the morning job truncates before loading, and the two that are exempt."""
    return mail.get_tables_to_truncate(
        read_routed_messages(Landing(spark, data_dir), run_day)
    )


def mail_decode_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each attachment and return its report text or failure reason."""
    decoded = decode_attachments(Landing(spark, data_dir)["mail_attachments"])
    return decoded.selectExpr(
        "attachment_id", "message_id", "decode_status AS status", "report_text"
    )


def mail_cm_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of emailed Campaign Manager reports, excluding the preamble and grand total."""
    return mail.explode_attachment_records(
        Landing(spark, data_dir)["mail_attachments"], "cm"
    )


def mail_dv_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of emailed display reports, excluding the total row and notes."""
    return mail.explode_attachment_records(
        Landing(spark, data_dir)["mail_attachments"], "dv"
    )


def mail_report_checks(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return validation results for each routed report; invalid reports are also written to a reject table."""
    warehouse = Warehouse.scratch(spark)
    mail_morning.check_reports(Landing(spark, data_dir), warehouse, run_day)
    return warehouse.read(mail_morning.CHECKS_TABLE)


def mail_column_types(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the type the morning job infers for each column, with counts of values that fit a narrower type."""
    profile = mail.column_types(
        mail.select_reports_to_load(
            materialise(mail.loadable(_classify_inbox(spark, data_dir, run_day)))
        )
    )
    return with_columns(profile, position="position + 1").withColumnRenamed(
        "position", "col_no"
    )


def mail_morning_job(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the morning job and return its output tables unpivoted to one row per cell."""
    warehouse = Warehouse.scratch(spark)
    empty_df = empty_frame(spark, _CELL_SCHEMA)
    cell_dfs = [
        columns_to_cells(
            warehouse.read(table.name),
            [*_table_name_columns(table.name), "message_id", "row_no"],
            table.labels,
        )
        for table in mail_morning.run(Landing(spark, data_dir), warehouse, run_day)
    ]
    return union_by_name([empty_df, *cell_dfs]).select(*empty_df.columns)


def mail_two_day_run(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the morning job on two consecutive days, then summarise each table by file date."""
    warehouse = Warehouse.scratch(spark)
    mail_morning.backfill(
        Landing(spark, data_dir), warehouse, [run_day - timedelta(1), run_day]
    )
    return _summarise_tables_by_day(warehouse).drop("null_cells")


def mail_geo_history(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Build the history of the two geo tables, keeping only the latest message's rows per report and day."""
    warehouse = Warehouse.scratch(spark)
    mail_morning.build_geo_history(Landing(spark, data_dir), warehouse, run_day)
    return warehouse.read(mail_morning.GEO_TABLE)


def mail_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the report tables across restarts, then summarise each table by file date."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        landing["mail_messages"],
        epoch_minute("received_at"),
        lambda messages: mail_stream.ingest_reports(messages, landing, warehouse),
    )
    return _summarise_tables_by_day(warehouse)


def mail_stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the mailbox across restarts, and count reports that missed the cut-off by day and route."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        landing["mail_messages"],
        epoch_minute("received_at"),
        lambda messages: mail_stream.monitor_late_reports(
            messages, landing["report_registry"], warehouse
        ),
    )
    return warehouse.read(
        mail_stream.TIMELINESS_TABLE, if_absent=mail_stream.TIMELINESS_SCHEMA
    )


def mail_alerts(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Append all issues from the morning job to the alerts table, and return the alerts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.load(
        mail_morning.JOB,
        run_day,
        [
            mail_morning.build_alerts_write(
                _classify_inbox(spark, data_dir, run_day), run_day
            )
        ],
    )
    return warehouse.read(mail_morning.ALERTS_TABLE).drop("run_day", "raised_at")


def mail_run_summary(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """List the numbered tables that the morning job loads per route, with their reports and row counts."""
    return mail_checks.summarise_run(
        mail.loadable(_classify_inbox(spark, data_dir, run_day))
    )


def mail_missing_reports(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find registered email reports that are missing or not loadable by the morning job, with the reason."""
    landing = Landing(spark, data_dir)
    return mail_checks.find_missing_reports(
        _read_reports(landing, run_day), landing["report_registry"]
    )


def mail_resent_reports(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find reports that the morning job loads more than once, and count the excess rows."""
    return mail_checks.find_resent_reports(
        mail.loadable(_classify_inbox(spark, data_dir, run_day))
    )


def mail_header_drift(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Detect columns renamed or reordered at the source, which loading by position would hide."""
    return detect_header_drift(
        _read_reports(Landing(spark, data_dir), run_day), count_name="messages"
    )


def mail_thread_ledger(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Write the ledger of threads processed by daily runs, and return each message's inbox removal date."""
    routed_messages = read_routed_messages(Landing(spark, data_dir), run_day)
    warehouse = Warehouse.scratch(spark)
    warehouse.load(
        "mail_thread_ledger",
        run_day,
        [
            Write(
                mail_morning.LEDGER_TABLE,
                mail_ledger.build_daily_ledger(routed_messages),
            )
        ],
    )
    return mail_ledger.get_removal_dates(
        routed_messages, warehouse.read(mail_morning.LEDGER_TABLE)
    )


def _read_reports(landing: Landing, run_day: date) -> DataFrame:
    return mail.read_reports(
        read_routed_messages(landing, run_day),
        landing["mail_attachments"],
        landing["target_tables"],
    )


def _classify_inbox(spark: SparkSession, data_dir: str, run_day: date) -> DataFrame:
    landing = Landing(spark, data_dir)
    return mail_morning.classify_inbox(
        read_routed_messages(landing, run_day), landing, Scratch(spark)
    )


def _table_name_columns(table: str) -> list[str]:
    """Split a qualified table name into literal column expressions for its dataset and name."""
    return [
        f"{literal(part)} AS {column}"
        for part, column in zip(table.split(".", 1), mail.TABLE_KEY)
    ]


def _summarise_tables_by_day(warehouse: Warehouse) -> DataFrame:
    """Count reports, rows and null cells by report table and source file date."""
    dfs = [empty_frame(warehouse.spark, _LOADED_ROW_SCHEMA)]
    for table in warehouse.tables(*mail.DATASETS):
        df = warehouse.read(table)
        null_count_expr = count_nulls(
            column for column in df.columns if column not in RESERVED_NAMES
        )
        dfs.append(
            df.selectExpr(
                *_table_name_columns(table),
                "file_date",
                "message_id",
                f"{null_count_expr} AS null_cells",
            )
        )
    return aggregate(
        union_by_name(dfs),
        [*mail.TABLE_KEY, "file_date"],
        reports="count(DISTINCT message_id)",
        row_count="count(*)",
        null_cells="sum(null_cells)",
    )
