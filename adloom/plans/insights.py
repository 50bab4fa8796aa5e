"""Parse the social source's JSON lines into typed, keyed records and build its tables.

A pull is one day's responses at one level (ad set, campaign) and grain (daily, total). Within a pull
without a breakdown, a later line supersedes an earlier one with the same record key.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from adloom.functions.formats import read_as, read_decimal
from adloom.functions.sql import case_when, literal, is_in, quoted
from adloom.functions.text import build_composite_key
from adloom.operators.frames import aggregate, with_columns, with_column_evaluated_once
from adloom.operators.keys import latest_per_key, semi_join, upsert

LINE_COLUMNS = ("line_id", "pull_date", "report_level", "grain", "breakdown")
PULL_KEY = ("pull_date", "report_level", "grain", "record_key")
ADSET_DAY_KEY = ("campaign_id", "adset_id", "date_start")
REFRESH_TABLES = ("adset_daily", "adset_total", "campaign_daily", "campaign_total")

# A record's scalar fields with their types, and the fields that hold an array of video counts.
SCALAR_TYPES = {
    "account_id": "bigint",
    "account_name": "string",
    "account_currency": "string",
    "campaign_id": "bigint",
    "campaign_name": "string",
    "adset_id": "bigint",
    "adset_name": "string",
    "date_start": "date",
    "date_stop": "date",
    "impressions": "bigint",
    "reach": "bigint",
    "frequency": "double",
    "clicks": "bigint",
    "unique_clicks": "bigint",
    "inline_link_clicks": "bigint",
    "spend": "double",
}
VIDEO_COUNTS = (
    "video_play_actions",
    "video_p25_watched_actions",
    "video_p50_watched_actions",
    "video_p75_watched_actions",
    "video_p100_watched_actions",
)
RECORD_COLUMNS = (*SCALAR_TYPES, *VIDEO_COUNTS)
TABLE_COLUMNS = (*RECORD_COLUMNS, "actions")
CORE_METRICS = ("impressions", "reach", "clicks", "inline_link_clicks", "spend")

# The source omits these counts from a record when they are zero.
OMITTED_WHEN_ZERO = ("inline_link_clicks", *VIDEO_COUNTS)

# The segment columns of each breakdown.
AUDIENCE_BREAKDOWNS = {
    "demography": ("gender", "age"),
    "device": ("device_platform",),
    "geo": ("country", "region"),
    "time": ("hourly_stats_aggregated_by_advertiser_time_zone",),
}
ASSET_BREAKDOWNS = {
    "targetlink": ("link_url",),
    "adtitle": ("title",),
    "adbody": ("body",),
    "adimage": ("img_url", "img_name"),
}
BREAKDOWNS = AUDIENCE_BREAKDOWNS | ASSET_BREAKDOWNS
ASSET_COLUMNS = ("title", "body", "link_url", "img_url", "img_name", "website_ctr")

# Defaults shown in dashboards for an action with no type and an asset with no text.
UNNAMED_ACTION = "link_click_null"
MISSING_TEXT = "Text missing"

# The ID and date of the optional placeholder row that keeps a table from being empty.
PLACEHOLDER_ID = 13
PLACEHOLDER_DAY = date(2014, 1, 1)
PLACEHOLDER_ACTIONS = ("link_click", "page_engagement", "post_engagement")

# Randomised so that a payload can't forge the sentinel and close its envelope early.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex[:12]}"


class _Field(NamedTuple):
    """A column's source: its top-level JSON key, declared JSON type and value parser."""

    key: str
    json_type: str = "STRING"
    read: Callable[[str], str] = str


def _first_value(entries: str) -> str:
    return read_decimal(f"get({entries}, 0).value")


def _asset_text(asset: str) -> str:
    return f"if({asset} IS NULL, NULL, coalesce({asset}.text, '{MISSING_TEXT}'))"


def _normalised_actions(actions: str) -> str:
    """Cast action metrics, using 0 if missing and null if malformed. PC is post-click and PV is post-view."""

    def parse_metric(key: str, data_type: str) -> str:
        return read_as(f"coalesce(action.`{key}`, '0')", data_type)

    return f"""transform({actions}, action -> struct(
        coalesce(action.action_type, '{UNNAMED_ACTION}') AS action_type,
        {parse_metric("value", "bigint")} AS value,
        {parse_metric("1d_click", "double")} AS PC,
        {parse_metric("1d_view", "double")} AS PV))"""


_ACTIONS = "ARRAY<STRUCT<action_type: STRING, value: STRING, `1d_click`: STRING, `1d_view`: STRING>>"
_IMAGE = "STRUCT<url: STRING, name: STRING>"
_FIELDS = {
    **{
        name: (
            _Field(name)
            if data_type == "string"
            else _Field(name, read=partial(read_as, data_type=data_type))
        )
        for name, data_type in SCALAR_TYPES.items()
    },
    **{
        name: _Field(name, "ARRAY<STRUCT<value: STRING>>", _first_value)
        for name in (*VIDEO_COUNTS, "website_ctr")
    },
    **{
        name: _Field(name)
        for segments in AUDIENCE_BREAKDOWNS.values()
        for name in segments
    },
    "actions": _Field("actions", _ACTIONS, _normalised_actions),
    "title": _Field("title_asset", "STRUCT<text: STRING>", _asset_text),
    "body": _Field("body_asset", "STRUCT<text: STRING>", _asset_text),
    "link_url": _Field(
        "link_url_asset", "STRUCT<website_url: STRING>", "{}.website_url".format
    ),
    "img_url": _Field("image_asset", _IMAGE, "{}.url".format),
    "img_name": _Field("image_asset", _IMAGE, "{}.name".format),
}


def filter_base_lines(
    lines: DataFrame, pull_date: date | None = None, table: str | None = None
) -> DataFrame:
    """Return lines with no breakdown, optionally filtered by pull date and by table, e.g. 'adset_daily'."""
    conditions = ["breakdown IS NULL"]
    if pull_date:
        conditions.append(f"pull_date = {literal(pull_date)}")
    if table:
        level, grain = table.split("_")
        conditions.append(
            f"report_level = {literal(level)} AND grain = {literal(grain)}"
        )
    return lines.filter(" AND ".join(conditions))


def parse_payloads(lines: DataFrame, json_types: Mapping[str, str]) -> DataFrame:
    """Add a `record` struct with the given top-level keys; null unless the payload is one complete object.

    Spark stops reading after the first JSON value and partially parses a truncated one. To detect both,
    the payload is wrapped in an array, followed by a sentinel that is only parsed if the payload ends cleanly.
    """
    fields = ", ".join(
        f"{quoted(key)}: {json_type}" for key, json_type in json_types.items()
    )
    envelope = f"""from_json(
        '{{"{_SENTINEL_KEY}":[' || payload || ',{{"{_SENTINEL_KEY}":true}}]}}',
        '{_SENTINEL_KEY} ARRAY<STRUCT<{fields}, {_SENTINEL_KEY}: BOOLEAN>>, fault STRING',
        map('columnNameOfCorruptRecord', 'fault', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    is_complete = (
        f"envelope.fault IS NULL AND get(envelope.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"
    )
    parsed = with_column_evaluated_once(lines, "envelope", envelope)
    return with_column_evaluated_once(
        parsed, "record", f"if({is_complete}, get(envelope.{_SENTINEL_KEY}, 0), NULL)"
    ).drop("envelope")


def extract_fields(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a `readable` flag and the requested typed columns. Other payload keys are ignored."""
    fields = {name: _FIELDS[name] for name in columns}
    parsed = parse_payloads(
        lines, {field.key: field.json_type for field in fields.values()}
    )
    field_exprs = [
        f"{field.read(f'record.{field.key}')} AS {name}"
        for name, field in fields.items()
    ]
    return parsed.selectExpr(
        "* EXCEPT (record)", "record IS NOT NULL AS readable", *field_exprs
    )


def key_columns(level: str) -> tuple[str, ...]:
    """Return the key columns for a level, or for a table such as 'campaign_daily'."""
    return ADSET_DAY_KEY if level.startswith("adset") else ("campaign_id", "date_start")


def record_key(level: str) -> str:
    """Return a SQL expression that concatenates the `key_columns` into a composite key."""
    return build_composite_key(
        *key_columns(level)[:-1], "replace(string(date_start), '-', '_')"
    )


def parse_records(
    lines: DataFrame, columns: Iterable[str] = TABLE_COLUMNS
) -> DataFrame:
    """Parse each line into a record with its key, its IDs, the requested columns and a `status`.

    The status is 'unreadable', 'no_key' or 'ok'. Only invalid lines retain their `payload`.
    """
    columns = dict.fromkeys([*columns, "account_id", *ADSET_DAY_KEY])
    key_expr = (
        f"if(report_level = 'adset', {record_key('adset')}, {record_key('campaign')})"
    )
    rules = {
        "unreadable": "NOT readable",
        "no_key": "record_key IS NULL OR account_id IS NULL",
    }
    keyed = with_column_evaluated_once(
        extract_fields(lines, columns), "record_key", key_expr
    )
    return with_columns(keyed, status=case_when(rules, otherwise="ok")).selectExpr(
        *LINE_COLUMNS,
        "if(status = 'ok', NULL, payload) AS payload",
        "status",
        "record_key",
        *columns,
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return records that parsed successfully and have a key, without deduplicating them."""
    return records.filter("status = 'ok'")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record per key and pull, excluding breakdown pulls."""
    return latest_per_key(
        filter_valid_records(filter_base_lines(records)), PULL_KEY, "line_id"
    )


def mark_superseded(records: DataFrame) -> DataFrame:
    """Return all records, marking the duplicates that `get_latest_records` drops as 'superseded'.

    The latest records are joined back on the unique line ID to avoid skew from heavily duplicated keys.
    """
    latest_lines = aggregate(
        filter_valid_records(filter_base_lines(records)),
        PULL_KEY,
        line_id="max(line_id)",
    )
    marked = records.join(
        latest_lines.selectExpr("line_id", "true AS is_last"), "line_id", "left"
    )
    status = "if(status = 'ok' AND breakdown IS NULL AND is_last IS NULL, 'superseded', status)"
    return with_columns(marked, status=status).drop("is_last")


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return quarantine rows for all records whose status is not 'ok'."""
    return records.filter("status <> 'ok'").selectExpr(
        *LINE_COLUMNS, "status AS reason", "payload"
    )


def get_pull_records(
    lines: DataFrame, pull_date: date | None, table: str | None, columns: Iterable[str]
) -> DataFrame:
    """Return the latest records with the requested columns, optionally filtered by pull date and table."""
    return get_latest_records(
        parse_records(filter_base_lines(lines, pull_date, table), columns)
    )


def fill_omitted_zeros(df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in any `OMITTED_WHEN_ZERO` columns that are present."""
    return df.fillna(0, [name for name in OMITTED_WHEN_ZERO if name in df.columns])


def build_refresh_rows(latest_records: DataFrame) -> DataFrame:
    """Prepare the output of `select_table_records` for storage, filling omitted counts with zeros."""
    return fill_omitted_zeros(
        select_table_records(
            latest_records, filter_base_lines(latest_records, table="adset_daily")
        )
    )


def select_table_records(
    latest_records: DataFrame, active_accounts: DataFrame
) -> DataFrame:
    """Select one day's latest records for the four refresh tables, labelled by `target`.

    `active_accounts` holds the accounts in the daily ad set pull. Others are treated as inactive and excluded.
    """
    active_records = with_columns(
        semi_join(latest_records, active_accounts, ["account_id"]),
        target="report_level || '_' || grain",
        **{
            name: f"if(report_level = 'adset', {name}, NULL)"
            for name in latest_records.columns
            if name.startswith("adset_")
        },
    )
    return active_records.filter(is_in("target", REFRESH_TABLES))


def with_placeholder_row(table: DataFrame, table_name: str) -> DataFrame:
    """Append a row of zeros to a refreshed table, for dashboards that can't handle an empty source."""
    levels = (
        ["account", "campaign", "adset"]
        if table_name.startswith("adset")
        else ["account", "campaign"]
    )
    actions = ", ".join(
        f"struct('{action}', 0, 0, 0)" for action in PLACEHOLDER_ACTIONS
    )
    values = {
        "record_key": literal(
            f"{PLACEHOLDER_ID}_" * (len(levels) - 1) + f"{PLACEHOLDER_DAY:%Y_%m_%d}"
        ),
        **{f"{level}_id": literal(PLACEHOLDER_ID) for level in levels},
        **{f"{level}_name": "'placeholder'" for level in levels},
        **dict.fromkeys(["date_start", "date_stop"], literal(PLACEHOLDER_DAY)),
        **dict.fromkeys(
            ["frequency", "unique_clicks", *CORE_METRICS, *VIDEO_COUNTS], "0"
        ),
        "actions": f"array({actions})",
    }
    row_exprs = [
        f"CAST({values.get(column, 'NULL')} AS {data_type}) AS {column}"
        for column, data_type in table.dtypes
    ]
    return table.unionByName(
        table.sparkSession.range(1, numPartitions=1).selectExpr(*row_exprs)
    )


def upsert_pull(
    existing: DataFrame, incoming: DataFrame, table: str = "adset_daily"
) -> DataFrame:
    """Upsert a pull into a table. Only non-null values overwrite existing ones, and unmatched rows are kept.

    `last_pull` is the date of the latest pull that inserted or matched a row.
    """
    if "last_pull" not in existing.columns:
        existing = with_columns(existing, last_pull="date(NULL)")
    updates = incoming.selectExpr(*TABLE_COLUMNS, "pull_date AS last_pull")
    merged = upsert(existing.drop("merge_action"), updates, key_columns(table))
    return fill_omitted_zeros(merged).selectExpr(
        *TABLE_COLUMNS, "merge_action", "last_pull"
    )


def explode_actions(lines: DataFrame) -> DataFrame:
    """Explode each readable line's actions array into one row per action."""
    actions = extract_fields(lines, ["actions"]).selectExpr(
        "line_id", "posexplode(coalesce(actions, array()))"
    )
    return actions.select("line_id", "pos", "col.*").toDF(
        "line_id", "action_no", "action_type", "value", "pc", "pv"
    )


def extract_creative_assets(lines: DataFrame) -> DataFrame:
    """Extract the title, body, link, image and website CTR from each readable asset breakdown line."""
    assets = extract_fields(
        lines.filter(is_in("breakdown", ASSET_BREAKDOWNS)), ASSET_COLUMNS
    )
    return assets.filter("readable").select("line_id", "breakdown", *ASSET_COLUMNS)


def extract_breakdown_rows(lines: DataFrame, pull_date: date) -> DataFrame:
    """Return the day's latest breakdown record per key and segment, with segments in two generic columns."""
    breakdown_lines = lines.filter(
        f"pull_date = {literal(pull_date)} AND {is_in('breakdown', BREAKDOWNS)}"
    )
    records = filter_valid_records(
        parse_records(
            breakdown_lines,
            [*CORE_METRICS, *[name for names in BREAKDOWNS.values() for name in names]],
        )
    )

    def build_segment_expr(segment_column: str) -> str:
        cases = [
            f"WHEN '{breakdown}' THEN {segment_names(breakdown).get(segment_column, 'NULL')}"
            for breakdown in BREAKDOWNS
        ]
        return f"CASE breakdown {' '.join(cases)} END"

    keys = ["breakdown", "grain", "record_key", "segment_1", "segment_2"]
    segmented = with_columns(
        records,
        segment_1=build_segment_expr("segment_1"),
        segment_2=build_segment_expr("segment_2"),
    )
    latest = latest_per_key(segmented, keys, "line_id")
    return fill_omitted_zeros(
        latest.select(*keys, "line_id", "account_id", *CORE_METRICS)
    )


def segment_names(breakdown: str) -> dict[str, str]:
    """Map the generic segment columns to their names in the given breakdown's table."""
    return {
        f"segment_{position}": name
        for position, name in enumerate(BREAKDOWNS[breakdown], start=1)
    }


def extract_raw_scalars(lines: DataFrame) -> DataFrame:
    """Extract each readable line's scalar values as raw strings, along with its level and grain."""
    parsed = parse_payloads(lines, dict.fromkeys(SCALAR_TYPES, "STRING"))
    return (
        parsed.filter("record IS NOT NULL")
        .select("report_level", "grain", "record.*")
        .drop(_SENTINEL_KEY)
    )
