"""Resumable unload of the paginated ads source, covering three reports per active account."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from adloom.functions.dates import start_of_day
from adloom.functions.sql import literal
from adloom.plans import ads, ads_tokens
from adloom.plans.accounts import filter_active_accounts, filter_by_active_accounts
from adloom.plans.ads import DAILY_REPORTS, AdsReport
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Loaded, Mode, Warehouse, Write
from adloom.sources.landing import Landing
from adloom.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

JOB = "ads_unload_job"
KEYWORDS_JOB = "ads_keywords_job"
DATASET = ads_tokens.DATASET
TOKENS_TABLE = "ops.resume_tokens"
PROGRESS_TABLE = "ops.ads_progress"
REJECTS_TABLE = "ops.ads_rejects"

# Maximum time the fetcher can run before its host terminates it.
TIME_BUDGET = timedelta(seconds=470)


@dataclass(frozen=True)
class UnloadResult:
    """The outcome of a run, including whether it resumed from saved tokens or stopped with pages pending."""

    resumed: bool
    stopped: bool
    loaded: list[Loaded]


def get_table_name(report: AdsReport) -> str:
    """Return the fully qualified table name for a report."""
    return f"{DATASET}.{report.name}"


def read_active_pages(landing: Landing, scratch: Scratch) -> DataFrame:
    """Read deduplicated pages for active accounts from the landing area."""
    return filter_by_active_accounts(landing.pages(scratch), landing["ad_accounts"])


def build_report_writes(
    pages_df: DataFrame,
    run_day: date,
    mode: Mode,
    reports: Sequence[AdsReport] = DAILY_REPORTS,
) -> list[Write]:
    """Build one write per report table, plus one that quarantines undated records."""
    writes = [
        Write(
            get_table_name(report),
            ads.extract_report_rows(pages_df, report, run_day),
            mode,
        )
        for report in reports
    ]
    return [
        *writes,
        Write(REJECTS_TABLE, ads.find_undated_records(pages_df, reports), mode),
    ]


def run(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    *,
    tokens: DataFrame | None = None,
    resume: bool = True,
    deadline: datetime | None = None,
    reports: Sequence[AdsReport] = DAILY_REPORTS,
) -> UnloadResult:
    """Load the landed pages for all active accounts.

    If resume tokens from an earlier run exist in the warehouse or in `tokens`, only the remaining
    pages are appended. Otherwise, or if `resume` is False, the tables are overwritten. Pages fetched
    after `deadline` are deferred to the next run, and a resume token is saved for each affected report.

    Rows and tokens are committed atomically, so a failed run changes neither.
    """
    work_items_df = ads.build_work_items(
        filter_active_accounts(landing["ad_accounts"]), run_day, reports
    )
    if tokens is None:
        tokens = warehouse.read(TOKENS_TABLE, if_absent=SCHEMAS["resume_tokens"])
    last_checkpoint = _get_last_checkpoint_time(tokens) if resume else None

    with Scratch(landing.spark) as scratch:
        pages_df = landing.pages(scratch)
        if last_checkpoint:
            offsets_df = scratch.stage(
                ads_tokens.get_resume_offsets(
                    work_items_df, tokens, landing["ads_pages"]
                )
            )
        else:
            offsets_df = ads_tokens.get_initial_offsets(work_items_df)
        within_deadline = f"fetched_at <= {literal(deadline)}" if deadline else "true"
        remaining_df = ads_tokens.filter_remaining_pages(pages_df, offsets_df)
        deferred_df = remaining_df.filter(f"NOT {within_deadline}")
        stopped = deadline is not None and not deferred_df.isEmpty()
        updated_tokens_df = ads_tokens.filter_other_script_tokens(tokens)
        if stopped:
            updated_tokens_df = updated_tokens_df.unionByName(
                ads_tokens.build_resume_tokens(deferred_df, work_items_df, deadline)
            )

        progress_df = ads_tokens.compute_item_progress(
            pages_df.filter(within_deadline), offsets_df
        )
        writes = [
            *build_report_writes(
                remaining_df.filter(within_deadline),
                run_day,
                Mode.APPEND if last_checkpoint else Mode.REPLACE,
                reports,
            ),
            Write(
                PROGRESS_TABLE, progress_df, counts={"expired_tokens": "token_expired"}
            ),
            Write(TOKENS_TABLE, updated_tokens_df),
        ]
        loaded = warehouse.load(
            JOB, _build_load_id(run_day, last_checkpoint, stopped), writes
        )

    if stopped:
        log.warning(
            "%s stopped at %s with pages pending; run it again to resume", JOB, deadline
        )
    return UnloadResult(resumed=bool(last_checkpoint), stopped=stopped, loaded=loaded)


def run_daily(landing: Landing, warehouse: Warehouse, run_day: date) -> UnloadResult:
    """Run the scheduled unload, ignoring tokens saved before `run_day` because they refer to an earlier extract."""
    tokens = warehouse.read(TOKENS_TABLE, if_absent=SCHEMAS["resume_tokens"])
    current_tokens_df = ads_tokens.filter_own_tokens(tokens).filter(
        f"saved_at >= {start_of_day(run_day)}"
    )
    return run(
        landing,
        warehouse,
        run_day,
        tokens=ads_tokens.filter_other_script_tokens(tokens).union(current_tokens_df),
    )


def run_keywords(landing: Landing, warehouse: Warehouse, run_day: date) -> list[Loaded]:
    """Overwrite the keyword totals table."""
    with Scratch(landing.spark) as scratch:
        totals_df = ads.aggregate_keyword_totals(
            read_active_pages(landing, scratch), run_day
        )
        return warehouse.load(
            KEYWORDS_JOB, run_day, [Write(get_table_name(ads.KEYWORDS), totals_df)]
        )


def _get_last_checkpoint_time(tokens: DataFrame) -> str | None:
    """Return the timestamp of this job's latest resume token, or None if it has no tokens."""
    return (
        ads_tokens.filter_own_tokens(tokens)
        .selectExpr("string(max(saved_at))")
        .first()[0]
    )


def _build_load_id(run_day: date, last_checkpoint: str | None, stopped: bool) -> str:
    """Build the load ID. Only a full, uninterrupted run is identified by its run day alone.

    Runs resumed from the same checkpoint share an ID, so a retry replaces the earlier attempt.
    """
    if last_checkpoint:
        return f"{run_day} resumed from {last_checkpoint}"
    return f"{run_day} stopped" if stopped else str(run_day)
