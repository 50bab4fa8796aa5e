"""Tests for reading WARC files, using synthetic crawl records."""

import gzip

import pytest

from adloom.llm import warc
from adloom.llm.warc_files import read_files


def record(kind: str, content_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\ncontent-type:{content_type}\r\nContent-Length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_response_record(server: str, payload: bytes) -> bytes:
    return record(
        "response",
        "application/http",
        f"HTTP/1.1 200 OK\r\nServer: {server}\r\n\r\n".encode() + payload,
    )


IMAGE = bytes(range(256)) * 10_000
INFO = record("warcinfo", "application/warc-fields", b"software: test\r\n\r\n")
RECORDS = [
    INFO,
    make_response_record("a", IMAGE),
    make_response_record("b", IMAGE),
    make_response_record("c", INFO * 3),
    make_response_record("d", b""),
    INFO,
]


def test_archive_round_trip_preserves_record_bytes(spark, tmp_path):
    crawl_dir, archive_dir, export_dir = (
        tmp_path / name for name in ("crawl", "archive", "exported")
    )
    crawl_dir.mkdir()
    (crawl_dir / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (crawl_dir / "plain.warc").write_bytes(b"".join(RECORDS[:4]))
    (crawl_dir / "empty.warc").touch()

    warc.write_archive(read_files(spark, str(crawl_dir)), str(archive_dir))
    warc.export_files(spark, str(archive_dir), str(export_dir))

    exported_records = [
        row.head + row.body + b"\r\n\r\n"
        for row in read_files(spark, str(export_dir)).collect()
    ]
    payloads = [
        row.payload
        for row in spark.read.parquet(str(archive_dir / "payloads")).collect()
    ]
    assert sorted(exported_records) == sorted(RECORDS + RECORDS[:4])
    assert sorted(payloads) == [IMAGE, INFO * 3, b"software: test\r\n\r\n"]


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "data", [b"<html>", INFO[:-10], INFO[:-10] + INFO, INFO + b"rest"]
)
def test_corrupt_file_raises_error(spark, tmp_path, data):
    (tmp_path / "damaged.warc").write_bytes(data)

    with pytest.raises(Exception, match="WARC record"):
        read_files(spark, str(tmp_path)).collect()
