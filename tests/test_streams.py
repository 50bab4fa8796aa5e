"""Test streaming jobs with delayed duplicates, out-of-order rows and crashes. All input is synthetic."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing
from adloom.sources.schemas import SCHEMAS
from adloom.streaming import ads, attribution, campaigns, events, insights, links, mail
from tests.builders import (
    RUN_DAY,
    YESTERDAY,
    make_account,
    make_attachment,
    make_cm_text,
    make_dv_text,
    make_event,
    make_insight_line,
    make_message,
    page,
    payload,
    record,
    make_report_file,
)
from tests.support import values_of, write_parquet

SUNDAY_NIGHT = datetime(2024, 3, 31, 23, 30)
HOUR = timedelta(hours=1)


@pytest.fixture
def feed(spark, tmp_path) -> Callable:
    """Return a function that writes each batch of rows to a landing file and restarts the stream after each."""

    def run_batches(table: str, build_writer: Callable, *batches: list[dict]) -> None:
        table_dir = tmp_path / f"{table}.parquet"
        for rows in batches:
            write_parquet(
                table_dir / f"{len(list(table_dir.glob('*')))}.parquet",
                SCHEMAS[table],
                rows,
            )
            stream_df = Landing(spark, str(tmp_path)).stream(
                table, max_files_per_batch=1
            )
            build_writer(stream_df).trigger(
                availableNow=True
            ).start().awaitTermination()

    return run_batches


def test_deduplicates_pages_across_batches(feed, land, warehouse):
    accounts_df = land(ad_accounts=[make_account(1)])["ad_accounts"]
    first = page(1, record(impressions="1"), record(impressions="1"))
    second = page(2, record(impressions="2"))

    feed(
        "ads_pages",
        lambda df: ads.ingest_pages(df, accounts_df, warehouse, RUN_DAY),
        [first],
        [first, second] * 2,
    )

    assert values_of(warehouse.read("ads.main_metric_daily"), "impressions") == [
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_upsert_is_exactly_once_after_crash_and_older_lines_only_fill_nulls(
    feed, warehouse, monkeypatch, after_publishing
):
    newer = make_insight_line(1, payload(clicks="5"))
    older = make_insight_line(2, payload(clicks="4", reach="3"), pull_date=YESTERDAY)
    original_load = Warehouse.load

    def simulate_crash(*args) -> None:
        if after_publishing:
            original_load(*args)
        raise OSError("the host went away")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Warehouse, "load", simulate_crash)
        feed(
            "insight_lines",
            lambda df: insights.upsert_lines(df, warehouse),
            [newer, make_insight_line(3, None)],
        )
    feed("insight_lines", lambda df: insights.upsert_lines(df, warehouse), [older])

    live_df = insights.read_live_table(warehouse)
    assert values_of(live_df, "clicks", "reach", "last_pull", "versions") == [
        (5, 3, RUN_DAY, 2)
    ]
    assert values_of(warehouse.read(insights.REJECTS_TABLE), "line_id", "reason") == [
        (3, "unreadable")
    ]


def test_duplicate_message_is_loaded_or_rejected_once(feed, land, warehouse):
    landing = land(
        report_registry=[("1", "cm", "!_sites")],
        target_tables=[("!_sites", "Site, Clicks", None)],
        mail_attachments=[make_attachment("good", make_cm_text("a,b", "NA,007"))],
    )
    messages = [make_message("good", "1"), make_message("evening", "1", hour=18)]

    feed(
        "mail_messages",
        lambda df: mail.ingest_reports(df, landing, warehouse),
        messages,
        messages,
    )

    assert values_of(warehouse.read("cm_morning.sites"), "site", "clicks") == [
        ("NA", "007")
    ]
    assert values_of(warehouse.read(mail.REJECTS_TABLE), "message_id", "reason") == [
        ("evening", "late")
    ]


def test_late_report_is_recorded_once(feed, land, warehouse):
    registry_df = land(report_registry=[("1", "cm", "!_sites")])["report_registry"]
    late_message = make_message("evening", "1", hour=18)

    def build_monitor(messages_df):
        return mail.monitor_late_reports(messages_df, registry_df, warehouse)

    feed(
        "mail_messages",
        build_monitor,
        [late_message],
        [late_message, make_message("just in time", "1", hour=17)],
    )

    assert values_of(warehouse.read(mail.LATE_TABLE), "message_id") == ["evening"]
    assert values_of(warehouse.read(mail.TIMELINESS_TABLE)) == [
        (RUN_DAY, "cm", 1, 1, 0)
    ]


def test_only_newer_valid_file_replaces_report_rows(feed, land, warehouse):
    landing = land(
        report_registry=[
            (report_id, "link_append", "sites")
            for report_id in ("newer", "older", "unfit")
        ],
        target_tables=[("sites", "site,clicks", "STRING,INTEGER")],
    )

    def make_file(file_id: int, report_id: str, hour: int, clicks: str = "1") -> dict:
        return make_report_file(
            file_id, report_id, make_dv_text("a,b", f"NA,{clicks}"), hour=hour
        )

    feed(
        "report_files",
        lambda df: links.upsert_latest_files(
            df, landing["report_registry"], landing["target_tables"], warehouse
        ),
        [make_file(1, "newer", 6), make_file(2, "older", 6), make_file(3, "unfit", 6)],
        [
            make_file(4, "newer", 7),
            make_file(5, "older", 5),
            make_file(6, "unfit", 7, clicks="many"),
        ],
    )

    assert values_of(warehouse.read("dv_links_live.sites"), "file_id") == [2, 3, 4]
    assert values_of(warehouse.read(links.REJECTS_TABLE), "file_id", "reason") == [
        (6, "bad_value")
    ]


def test_deduplicates_events_regardless_of_redelivery_delay(feed, warehouse):
    old_events = [
        make_event(1, "click", datetime(2024, 1, 1), 24 * HOUR),
        make_event(2, "click", datetime(2024, 1, 1), 25 * HOUR),
    ]

    feed(
        "ad_events",
        lambda df: events.land_events(df, warehouse),
        [*old_events, make_event(3, "click", SUNDAY_NIGHT)],
        old_events,
    )

    assert values_of(warehouse.read(events.ON_TIME_TABLE), "event_id") == [1, 3]
    assert values_of(warehouse.read(events.LATE_TABLE), "event_id") == [2]


def test_late_event_updates_its_event_date_without_double_counting_reach(
    feed, warehouse
):
    jan_1 = datetime(2024, 1, 1)
    first_batch = [
        make_event(1, "impression", jan_1),
        make_event(2, "click", jan_1 + 24 * HOUR),
    ]
    late_batch = [
        first_batch[0],
        make_event(3, "impression", jan_1, 2000 * HOUR),
        make_event(4, "impression", jan_1, user_id=None),
    ]
    late_batch.append(make_event(5, "impression", jan_1 + 24 * HOUR))

    feed(
        "ad_events",
        lambda df: campaigns.keep_daily_insights(df, warehouse),
        first_batch,
        late_batch,
    )

    daily_rows = values_of(
        warehouse.read(campaigns.DAILY_TABLE), "date", "impressions", "reach"
    )
    assert daily_rows == [(date(2024, 1, 1), 3, 1), (date(2024, 1, 2), 1, 1)]


def test_hourly_window_allows_one_day_of_lateness_despite_clock_skew(feed, warehouse):
    first_batch = [
        make_event(1, "click", SUNDAY_NIGHT),
        make_event(2, "click", SUNDAY_NIGHT + 24 * HOUR),
        make_event(3, "click", SUNDAY_NIGHT + 9000 * HOUR, -9000 * HOUR),
    ]
    second_batch = [
        first_batch[0],
        make_event(4, "click", SUNDAY_NIGHT, 24 * HOUR),
        make_event(5, "click", SUNDAY_NIGHT, 25 * HOUR),
    ]

    feed(
        "ad_events",
        lambda df: campaigns.keep_hourly_delivery(df, warehouse),
        first_batch,
        first_batch,
        second_batch,
    )

    hourly_rows = values_of(warehouse.read(campaigns.HOURLY_TABLE), "hour", "clicks")
    assert hourly_rows == [
        (datetime(2024, 3, 31, 23), 2),
        (datetime(2024, 4, 1, 23), 1),
    ]
    excluded_df = warehouse.read(campaigns.UNCOUNTED_TABLE)
    assert values_of(excluded_df, "event_id", "reason") == [
        (3, "wrong_clock"),
        (5, "late"),
    ]


def test_on_time_event_is_counted_regardless_of_processing_delay(feed, warehouse):
    newer = datetime(2024, 4, 9, 12)
    older = datetime(2024, 4, 5, 12)
    batches = [make_event(1, "click", newer)], [make_event(2, "click", older)]

    feed(
        "ad_events", lambda df: campaigns.keep_hourly_delivery(df, warehouse), *batches
    )

    assert values_of(warehouse.read(campaigns.HOURLY_TABLE), "hour", "clicks") == [
        (older, 1),
        (newer, 1),
    ]


def test_newer_pull_supersedes_older_pull_and_uses_its_own_date_range(
    feed, land, warehouse
):
    accounts_df = land(ad_accounts=[make_account(1)])["ad_accounts"]
    next_day_page = page(
        2, record("2024-04-09", "2"), record("2024-04-10", "3"), seconds=86_400
    )
    late_pages = [
        page(3, record("2024-04-08", "4")),
        page(4, record("2024-04-08", "5"), seconds=86_401),
    ]

    feed(
        "ads_pages",
        lambda df: ads.ingest_pages(df, accounts_df, warehouse),
        [page(1, record("2024-04-09", "1"))],
        [next_day_page],
        late_pages,
    )

    assert values_of(warehouse.read("ads.main_metric_daily"), "impressions") == [
        2,
        3,
        5,
    ]
    assert values_of(
        warehouse.read(ads.PAGES_TABLE).filter("superseded"), "page_id"
    ) == [3]


def make_account_events(table: str, account_ids: range, first_id: int) -> list[dict]:
    if table == "insight_lines":
        return [
            make_insight_line(
                first_id + n, payload(account_id=str(n), campaign_id=str(n), clicks="1")
            )
            for n in account_ids
        ]
    return [
        make_event(
            first_id + 2 * n + offset,
            event_type,
            SUNDAY_NIGHT - (3 - offset) * HOUR,
            account_id=n,
            campaign_id=n,
        )
        for n in account_ids
        for offset, event_type in enumerate(["impression", "conversion"])
    ]


@pytest.mark.parametrize(
    "table, keep",
    [
        ("ad_events", campaigns.keep_daily_insights),
        ("ad_events", attribution.keep_attribution),
        ("insight_lines", insights.upsert_lines),
    ],
)
def test_single_account_batch_io_does_not_grow_with_account_count(
    feed, warehouse, monkeypatch, table, keep
):
    reads = []
    writes = []
    original_read = warehouse.read
    original_load = warehouse.load
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda *args, **kwargs: reads.append(original_read(*args, **kwargs))
        or reads[-1],
    )
    monkeypatch.setattr(
        warehouse,
        "load",
        lambda *args: writes.append(original_load(*args)) or writes[-1],
    )

    def measure_batch_io(account_ids: range, first_id: int) -> tuple[int, int]:
        reads.clear()
        feed(
            table,
            lambda df: keep(df, warehouse, 4096),
            make_account_events(table, account_ids, first_id),
        )
        return sum(df.count() for df in reads), sum(
            load_result.row_count for load_result in writes[-1]
        )

    measure_batch_io(range(3), 0)
    small_table_io = measure_batch_io(range(1), 100)
    measure_batch_io(range(3, 21), 200)
    large_table_io = measure_batch_io(range(1, 2), 300)

    assert large_table_io == small_table_io and min(small_table_io) > 0
    with pytest.raises(ValueError, match="can't take 8 buckets"):
        feed(table, lambda df: keep(df, warehouse, 8), [])


def test_mail_stream_rejects_only_schema_conflicts_and_handles_added_column(
    feed, land, warehouse
):
    registry = [("1", "cm", "!_sites"), ("2", "cm", "!_twin"), ("3", "top", "twin")]
    conflicting_targets = [("!_twin", "a,b", None), ("twin", "b,a", None)]

    def ingest(columns: str, *reports: tuple[str, str, str]) -> None:
        landing = land(
            report_registry=registry,
            target_tables=[("!_sites", columns, None), *conflicting_targets],
            mail_attachments=[
                make_attachment(message_id, make_cm_text(columns, row))
                for message_id, _, row in reports
            ],
        )
        messages = [
            make_message(message_id, report_id) for message_id, report_id, _ in reports
        ]
        feed(
            "mail_messages",
            lambda df: mail.ingest_reports(df, landing, warehouse),
            messages,
        )

    ingest(
        "site,clicks",
        ("old", "1", "NA,1"),
        ("one twin", "2", "x,y"),
        ("other twin", "3", "y,x"),
    )
    ingest("cost,site,clicks", ("new", "1", "9,DE,2"))

    sites = values_of(warehouse.read("cm_morning.sites"), "site", "clicks", "cost")
    assert sites == [("DE", "2", "9"), ("NA", "1", None)]
    assert (
        values_of(warehouse.read(mail.REJECTS_TABLE), "reason") == ["column_clash"] * 2
    )


def test_out_of_order_click_reattributes_conversion(feed, warehouse):
    conversion = make_event(2, "conversion", SUNDAY_NIGHT + HOUR)
    anonymous_conversion = make_event(
        3, "conversion", SUNDAY_NIGHT + HOUR, user_id=None
    )
    clicks = [
        make_event(4, "click", SUNDAY_NIGHT - HOUR, 20 * HOUR),
        make_event(5, "click", SUNDAY_NIGHT, 25 * HOUR),
    ]

    def run_attribution(rows: list[dict]) -> list[tuple]:
        feed("ad_events", lambda df: attribution.keep_attribution(df, warehouse), rows)
        return values_of(
            warehouse.read(attribution.CREDITS_TABLE),
            "conversion_id",
            "attribution",
            "touch_id",
        )

    before = run_attribution(
        [make_event(1, "impression", SUNDAY_NIGHT), conversion, anonymous_conversion]
    )
    after = run_attribution(clicks)

    assert before == [(2, "1d_view", 1), (3, "none", None)]
    assert after == [(2, "1d_click", 4), (3, "none", None)]
    assert values_of(warehouse.read(attribution.LATE_EVENTS_TABLE), "event_id") == [5]


def test_attribution_reads_edge_case_batch_once(spark, warehouse, tmp_path):
    rows = [
        make_event(1, "impression", SUNDAY_NIGHT, campaign_id=None),
        make_event(2, "conversion", SUNDAY_NIGHT + HOUR),
        make_event(3, "conversion", SUNDAY_NIGHT + HOUR, user_id=None),
        make_event(4, "click", SUNDAY_NIGHT, user_id=None),
        make_event(5, "video_play", SUNDAY_NIGHT),
        make_event(6, "video_play", SUNDAY_NIGHT, 25 * HOUR, user_id=None),
    ] * 2

    def run_and_count_input_rows(name: str, batch: list[dict]) -> int:
        write_parquet(
            tmp_path / f"ad_events.parquet/{name}.parquet", SCHEMAS["ad_events"], batch
        )
        events_df = Landing(spark, str(tmp_path)).stream("ad_events")
        query = (
            attribution.keep_attribution(events_df, warehouse)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert run_and_count_input_rows("odd", rows) == len(rows)
    assert (
        run_and_count_input_rows(
            "irrelevant", [make_event(7, "rank_lost", SUNDAY_NIGHT)]
        )
        <= 1
    )
    attributions = values_of(
        warehouse.read(attribution.CREDITS_TABLE),
        "conversion_id",
        "attribution",
        "touch_id",
    )
    assert attributions == [(2, "1d_view", 1), (3, "none", None)]
    assert values_of(warehouse.read(attribution.LATE_EVENTS_TABLE), "event_id") == [6]


def test_cumulative_reach_counts_each_user_once_across_batches_and_restarts(
    feed, warehouse, tmp_path
):
    def make_impressions(*user_ids: int) -> list[dict]:
        return [
            make_event(
                user_id,
                "impression",
                SUNDAY_NIGHT,
                user_id=user_id,
                campaign_id=user_id % 3,
            )
            for user_id in user_ids
        ]

    write_parquet(
        tmp_path / "ad_events.parquet/waiting.parquet",
        SCHEMAS["ad_events"],
        make_impressions(0, 1, 2),
    )

    feed(
        "ad_events",
        lambda df: campaigns.keep_campaign_reach(df, warehouse),
        make_impressions(2, 3, 4),
        make_impressions(0, 6),
    )

    assert values_of(warehouse.read(campaigns.REACH_TABLE), "campaign_id", "reach") == [
        (0, 3),
        (1, 2),
        (2, 1),
    ]
    assert warehouse.loads_published() == 3
