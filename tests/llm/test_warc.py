import gzip
import hashlib
import re

import pytest
from pyspark.sql.functions import expr, lit

from adloom.llm import queries, warc
from tests.llm.support import make_df, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# The third URL is crafted to attempt header injection.
ROWS = [
    (1, "http://a/", LARGE),
    (1, "http://a/", LARGE),
    (2, "http://b/\r\nWARC-Type: revisit", LARGE + "\r\n\r\n" * 50_000),
    (3, None, LARGE),
    (4, "http://c/", SMALL),
    (5, "http://c/", SMALL),
    (6, "", None),
    (7, "http://d/", ""),
    (None, "http://e/", LARGE),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    warc.write_archive(
        warc.build_page_records(
            make_df(spark, ROWS, PAGES_SCHEMA).withColumn("payload", lit(1))
        ),
        path,
    )
    return path


def split_records(data: bytes) -> list[bytes]:
    records = []
    while data:
        header = data[: data.index(b"\r\n\r\n") + 4]
        end = len(header) + int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) + 4
        assert header.startswith(b"WARC/1.1\r\n") and data[end - 4 : end] == b"\r\n\r\n"
        records, data = [*records, data[:end]], data[end:]
    return records


def test_records_round_trip_exactly_and_payloads_are_deduplicated(spark, archive):
    expected_records = [
        row.head + row.body + b"\r\n\r\n"
        for row in warc.build_page_records(make_df(spark, ROWS, PAGES_SCHEMA)).collect()
    ]

    rows = collect_sorted(warc.read_archive(spark, archive), "record_key")

    assert sorted(row.record for row in rows) == sorted(expected_records)
    assert [row.payload for row in rows] == [(html or "").encode() for *_, html in ROWS]
    assert spark.read.parquet(f"{archive}/payloads").count() == 3


def test_exported_files_are_well_formed(spark, archive, tmp_path):
    warc.export_files(spark, archive, str(tmp_path / "files"))

    data = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "files").glob("part-*.gz")
    )

    assert sorted(split_records(data)) == sorted(
        row.record for row in warc.read_archive(spark, archive).collect()
    )


@pytest.mark.parametrize("max_broadcast", [0, warc.MAX_BROADCAST_ADDRESSES])
def test_large_duplicates_become_revisit_records_referring_to_last_page(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_ADDRESSES", max_broadcast)
    make_df(spark, ROWS, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))

    rows = collect_sorted(queries.archived_pages(spark, str(tmp_path)), "page_id")

    assert [(row.record_type, row.refers_to) for row in rows] == [
        ("revisit", 3)
    ] * 2 + [("response", None)] * 7
    assert [row.payload_bytes for row in rows] == [
        1000,
        1000,
        201_000,
        1000,
        999,
        999,
        0,
        0,
        1000,
    ]


def test_read_archive_raises_on_corrupt_payload(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/heads").write.parquet(str(tmp_path / "heads"))
    # Drop the first byte of each payload to simulate corruption.
    corrupt_df = spark.read.parquet(f"{archive}/payloads").withColumn(
        "payload", expr("substr(payload, 2)")
    )
    corrupt_df.write.parquet(str(tmp_path / "payloads"))

    with pytest.raises(Exception, match="no payload matches the address"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_archive_round_trips(spark, tmp_path):
    warc.write_archive(
        warc.build_page_records(make_df(spark, [], PAGES_SCHEMA)), str(tmp_path)
    )

    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_archiving_preserves_sample_page_payloads(spark, data_dir, sample):
    payloads = [page["html"].encode() for page in sample("pages")]

    rows = collect_sorted(queries.archived_pages(spark, data_dir), "page_id")

    assert [row[1:3] for row in rows] == [
        (len(payload), hashlib.sha1(payload).hexdigest()) for payload in payloads
    ]
