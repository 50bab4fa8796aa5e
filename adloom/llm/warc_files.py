"""Read plain or gzipped WARC files into the record schema used by `warc.write_archive`."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from adloom.llm.batches import CHUNK_SIZE
from adloom.llm.warc import RECORD_END

_END, _VERSION = RECORD_END.encode(), b"WARC/1."
_HEADER = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]++\r\n)++\r\n")
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d{1,18})\s", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_RECORD_TYPE = pa.struct(
    {
        "record_key": pa.int64(),
        "head": pa.binary(),
        "body": pa.binary(),
        "address": pa.binary(),
    }
)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at `path`, supporting all record types and arbitrary binary payloads.

    Spark streams each file and splits it at candidate record boundaries, so no file has to fit in memory.
    Content-Length is authoritative: if a payload contains nested WARC records, its fragments are reassembled.
    A corrupt or truncated record fails the job, as does such a payload spanning two input splits of a plain file.

    `record_key` is a hash of the head. `address` is null, which defaults to the body's own digest, so a
    revisit has an empty payload. Duplicate records are preserved, and an empty file yields no records.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for head, body in _records(
            fragment.as_py() for batch in batches for fragment in batch.column(0)
        ):
            rows.append((xxhash.xxh3_64_intdigest(head) >> 1, head, body, None))
            buffered_bytes += len(head) + len(body)
            if buffered_bytes >= CHUNK_SIZE:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))

    fragments = spark.read.text(path, lineSep=(_END + _VERSION).decode()).selectExpr(
        "binary(value)"
    )
    return fragments.mapInArrow(
        parse_batches, "record_key long, head binary, body binary, address binary"
    )


def _records(fragments: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, body) pairs. Only a file's first fragment retains `_VERSION`, and only its last retains `_END`."""
    fragments = iter(fragments)
    for fragment in fragments:
        record = bytearray(_VERSION + fragment.removeprefix(_VERSION))
        header_match = _HEADER.match(record)
        if not header_match or not (
            length_match := _LENGTH.search(warc_header := bytes(header_match[0]))
        ):
            raise ValueError(f"not a WARC record: {bytes(record[:200])!r}")
        body_end = len(warc_header) + int(length_match[1])
        while (
            len(record) < body_end
            and (next_fragment := next(fragments, None)) is not None
        ):
            record += _END + _VERSION + next_fragment
        if len(record) < body_end or record[body_end:] not in (b"", _END):
            raise ValueError(
                f"a WARC record doesn't have its declared length: {warc_header!r}"
            )
        http_header_end = (
            record.find(_END, len(warc_header), body_end)
            if _HTTP_CONTENT_TYPE.search(warc_header)
            else -1
        )
        body_start = (
            http_header_end + len(_END) if http_header_end >= 0 else len(warc_header)
        )
        yield bytes(record[:body_start]), bytes(record[body_start:body_end])
