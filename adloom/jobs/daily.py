"""Entry point that orchestrates all daily loads."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from adloom.functions.sql import literal
from adloom.jobs import ads_unload, insights_refresh, link_reports, mail_morning
from adloom.operators.frames import aggregate, empty_frame, union_by_name, with_columns
from adloom.plans import mail
from adloom.session import run_concurrently
from adloom.sinks.warehouse import Mode, Warehouse, Write
from adloom.sources.landing import Landing

log = logging.getLogger(__name__)

AUDIT_TABLE = "ops.load_audit"
_AUDIT_SCHEMA = "job STRING, dataset STRING, table_name STRING, column_count INT"


@dataclass(frozen=True)
class DailyLoad:
    """A daily load's entry point and the datasets it owns."""

    run: Callable[[Landing, Warehouse, date], object]
    datasets: Sequence[str]


LOADS = {
    ads_unload.JOB: DailyLoad(ads_unload.run_daily, [ads_unload.DATASET]),
    insights_refresh.JOB: DailyLoad(insights_refresh.run, [insights_refresh.DATASET]),
    mail_morning.JOB: DailyLoad(mail_morning.run, mail.DATASETS),
    link_reports.JOB: DailyLoad(link_reports.run, [link_reports.DATASET]),
}


def run(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    jobs: Sequence[str] = tuple(LOADS),
) -> DataFrame:
    """Run the selected loads concurrently and return the day's audit of row and column counts per table.

    Loads already completed for the day are skipped. A failed load does not stop the others:
    successful loads are published and audited, then all failures are raised as an `ExceptionGroup`.
    """
    if unknown_jobs := sorted(set(jobs) - set(LOADS)):
        raise ValueError(f"unknown jobs {unknown_jobs}; choose from {list(LOADS)}")

    def try_run_job(job: str) -> Exception | None:
        if warehouse.has_finished(job, run_day):
            log.info("%s has already finished for %s", job, run_day)
            return None
        try:
            LOADS[job].run(landing, warehouse, run_day)
        except Exception as error:
            log.exception("%s failed for %s", job, run_day)
            error.add_note(f"in {job}")
            return error
        return None

    errors = dict(
        zip(
            jobs,
            run_concurrently(
                landing.spark, *[partial(try_run_job, job) for job in jobs]
            ),
            strict=True,
        )
    )
    successful_jobs = [job for job in jobs if not errors[job]]
    finished_jobs = [
        job
        for job in LOADS
        if job in successful_jobs or warehouse.has_finished(job, run_day)
    ]
    audit_df = with_columns(
        _get_table_sizes(warehouse, finished_jobs), run_day=literal(run_day)
    )
    warehouse.load("daily_audit", run_day, [Write(AUDIT_TABLE, audit_df, Mode.APPEND)])
    if failures := [error for error in errors.values() if error]:
        raise ExceptionGroup(
            f"{len(failures)} of the loads for {run_day} failed", failures
        )
    return (
        warehouse.read(AUDIT_TABLE)
        .filter(f"run_day = {literal(run_day)}")
        .drop("run_day")
    )


def _get_table_sizes(warehouse: Warehouse, jobs: Sequence[str]) -> DataFrame:
    """Read the jobs' tables from the warehouse and return row and column counts for each non-empty table."""
    empty_df = empty_frame(warehouse.spark, _AUDIT_SCHEMA)
    metadata_dfs = [empty_df]
    for job in jobs:
        for table_name in warehouse.tables(*LOADS[job].datasets):
            table_df = warehouse.read(table_name)
            metadata = [job, *table_name.split(".", 1), len(table_df.columns)]
            metadata_dfs.append(
                table_df.selectExpr(*map(literal, metadata)).toDF(*empty_df.columns)
            )
    sizes_df = aggregate(
        union_by_name(metadata_dfs), empty_df.columns, row_count="count(*)"
    )
    return sizes_df.select("job", "dataset", "table_name", "row_count", "column_count")
