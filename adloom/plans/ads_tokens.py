"""Resume tokens: checkpoints that let the next run continue an unload that timed out.

A work item is one report for one account. Its token is the `page_token` of its first pending
page. The token table is shared with other scripts, whose rows must not be modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from adloom.functions.formats import read_date
from adloom.functions.sql import case_when, literal
from adloom.operators.frames import aggregate, with_columns
from adloom.operators.keys import first_per_key, join_skewed

SCRIPT = "ads_unload"
DATASET = "ads"
START_TOKEN = "CODE"
WORK_ITEM_KEY = ["account_id", "report"]


def filter_own_tokens(tokens: DataFrame) -> DataFrame:
    """Return the tokens saved by this script."""
    return tokens.filter(f"script = '{SCRIPT}'")


def filter_other_script_tokens(tokens: DataFrame) -> DataFrame:
    """Return the tokens saved by other scripts."""
    return tokens.filter(f"script <> '{SCRIPT}'")


def build_resume_tokens(
    pending_pages: DataFrame, work_items: DataFrame, saved_at: datetime
) -> DataFrame:
    """Build a token for each work item with pending pages, unless its first pending page has no usable token."""
    next_pages = first_per_key(pending_pages, WORK_ITEM_KEY, "page_no", "page_id")
    tokens = work_items.join(
        next_pages.select(*WORK_ITEM_KEY, "page_no", "page_token"), WORK_ITEM_KEY
    ).selectExpr(
        f"'{SCRIPT}' AS script",
        f"'{DATASET}' AS dataset",
        "report AS table_name",
        f"if(page_no = 1, '{START_TOKEN}', page_token) AS token",
        "client_name",
        "client_id",
        f"{literal(saved_at)} AS saved_at",
    )
    return tokens.filter("token <> ''")


def get_initial_offsets(work_items: DataFrame) -> DataFrame:
    """Return the starting offsets for a full run, in which every work item loads all of its pages."""
    return with_columns(
        work_items, token="string(NULL)", from_start="true", from_page="int(NULL)"
    )


def get_resume_offsets(
    work_items: DataFrame, tokens: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the resume offset for each work item that has a token, using its earliest saved token.

    An item either restarts (`from_start`) or resumes at `from_page`. If its token has expired,
    neither is set and the item loads nothing.
    """
    earliest_tokens = first_per_key(
        _get_saved_tokens(tokens),
        ["client_id", "report"],
        "saved_at",
        "token NULLS LAST",
    )
    page_offsets = aggregate(
        pages.withColumnRenamed("page_token", "token"),
        [*WORK_ITEM_KEY, "token"],
        from_page="min(page_no)",
    )
    items_with_tokens = join_skewed(
        work_items,
        earliest_tokens.select("client_id", "report", "token"),
        ["client_id", "report"],
    )
    offsets = items_with_tokens.join(page_offsets, [*WORK_ITEM_KEY, "token"], "left")
    return with_columns(
        offsets, from_start=f"coalesce(token IN ('{START_TOKEN}', ''), false)"
    )


def filter_remaining_pages(pages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the pages at or after each work item's starting offset, with the item's date range."""
    remaining = join_skewed(pages, offsets, WORK_ITEM_KEY).filter(
        "from_start OR page_no >= from_page"
    )
    return remaining.select(*pages.columns, "date_from", "date_to")


def compute_item_progress(pages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Count the pages and rows that each work item loads from `pages`, and flag expired tokens."""
    dates_in_period = f"filter(results.segments.date, day -> {read_date('day')} BETWEEN date_from AND date_to)"
    with_counts = with_columns(
        filter_remaining_pages(pages, offsets), size=f"array_size({dates_in_period})"
    )
    totals = aggregate(
        with_counts,
        WORK_ITEM_KEY,
        first_page="min(page_no)",
        pages="count(*)",
        rows_appended="sum(size)",
    )
    work_items = offsets.selectExpr(
        *WORK_ITEM_KEY, "token", "NOT from_start AND from_page IS NULL AS token_expired"
    )
    return work_items.join(totals, WORK_ITEM_KEY, "left").fillna(
        0, ["pages", "rows_appended"]
    )


def audit_tokens(
    work_items: DataFrame, tokens: DataFrame, pages: DataFrame
) -> DataFrame:
    """Report how a resumed run would handle the tokens saved for each client and report.

    The `state` is 'no_item' if no active account and report match, 'from_start' or 'resumable' if the
    earliest token is usable, and 'expired' otherwise. An expired token would leave the report incomplete.
    """
    keys = ["client_id", "report"]
    token_stats = aggregate(
        _get_saved_tokens(tokens),
        keys,
        tokens="count(*)",
        first_saved_at="min(saved_at)",
    )
    rules = {"from_start": "bool_or(from_start)", "resumable": "count(from_page) > 0"}
    resume_states = aggregate(
        get_resume_offsets(work_items, tokens, pages),
        keys,
        state=case_when(rules, otherwise="expired"),
        from_page="min(from_page) FILTER (WHERE NOT from_start)",
    )
    return token_stats.join(resume_states, keys, "left").fillna("no_item", ["state"])


def _get_saved_tokens(tokens: DataFrame) -> DataFrame:
    return (
        filter_own_tokens(tokens)
        .filter(f"dataset = '{DATASET}'")
        .withColumnRenamed("table_name", "report")
    )
