"""Content-addressed WARC archive that stores deduplicated payloads separately from the verbatim record headers.

Records are rows of (record_key, head, body, address). `head` holds all bytes before the payload (the WARC
header and any HTTP header), and `body` holds the payload. A full record is `head` + `body` + `RECORD_END`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    md5,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    unhex,
    when,
)

from adloom.sinks.scratch import Scratch

LINE_END = "\r\n"
RECORD_END = LINE_END * 2
HTML_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# This many (digest, id) rows take about 64 MB as a broadcast hash table.
MAX_BROADCAST_ADDRESSES = 500_000

_HEADS_SCHEMA = "record_key long, head binary, address binary, has_body boolean"
_PAYLOADS_SCHEMA = "address binary, payload binary"


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Build one WARC record per row of `pages` (page_id, url, html), with the `address` of its full payload.

    The payload is the UTF-8 html, or empty if null. Among duplicate payloads of at least `min_revisit_bytes`,
    the highest page_id becomes the response, and the rest become revisit records that reference it and have no
    body. A page with a null id is always a response, and a missing URL defaults to `about:blank`. Whitespace and
    control characters in URLs are replaced with %20. Duplicate rows are preserved; other columns are ignored.
    """
    pages = pages.selectExpr(
        "bigint(page_id) AS record_key", "url", "binary(coalesce(html, '')) AS payload"
    )
    pages = pages.withColumn("address", compute_content_address(col("payload")))
    payload_groups = pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "address"
    )
    duplicates = payload_groups.agg(
        F.max("record_key").alias("original"), F.min("record_key").alias("least")
    )
    duplicates, n_duplicates = Scratch(pages.sparkSession).stage_and_count(
        duplicates.filter("least < original").drop("least")
    )
    pages = pages.join(
        (
            broadcast(duplicates)
            if n_duplicates <= MAX_BROADCAST_ADDRESSES
            else duplicates
        ),
        "address",
        "left",
    )

    is_revisit = coalesce(col("record_key") < col("original"), lit(False))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": HTML_TYPE, "Content-Length": length("payload")},
    )
    uri = regexp_replace(nullif("url", lit("")), r"[\x00-\x20\x7F]", "%20")
    body = when(is_revisit, b"").otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("record_key")),
        "WARC-Date": captured_at,
        "WARC-Target-URI": coalesce(uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex("address"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "Page-ID": col("record_key"),
        "Refers-To-Page-ID": when(is_revisit, col("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    head = concat(_build_header("WARC/1.1", fields), http_header).cast("binary")
    return pages.select("record_key", head.alias("head"), body.alias("body"), "address")


def write_archive(records: DataFrame, path: str) -> None:
    """Write `records` to the new directory `path` as the `heads` and `payloads` tables.

    `address` is the SHA-256 of a record's payload or, for a revisit, of the payload it references.
    Payloads are deduplicated map-side before the shuffle, and a body that doesn't match its address
    fails the job. A null head or body is treated as empty, and empty input produces an empty archive.
    """
    records = records.withColumns(
        {col_name: coalesce(col_name, lit(b"")) for col_name in ("head", "body")}
    )
    records = records.withColumn(
        "address", coalesce("address", compute_content_address(col("body")))
    )
    heads = records.selectExpr(
        "bigint(record_key) AS record_key",
        "head",
        "address",
        "length(body) > 0 AS has_body",
    )
    unique_payloads = (
        records.filter("length(body) > 0")
        .select("address", col("body").alias("payload"))
        .distinct()
    )
    unique_payloads.withColumn("payload", _verify_payload("payload")).write.parquet(
        f"{path}/payloads", compression="zstd"
    )
    heads.write.parquet(f"{path}/heads", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild records byte for byte as (record_key, head, record, payload). Revisits also get their full `payload`.

    Every payload is verified against its address, so a missing or corrupt one fails the job. Adaptive
    query execution handles the join skew when many records share a payload.
    """
    heads = spark.read.schema(_HEADS_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    joined = heads.join(payloads, "address", "left").withColumn(
        "payload", coalesce("payload", lit(b""))
    )
    joined = joined.withColumn("payload", _verify_payload("payload"))
    record = concat(
        "head",
        when(col("has_body"), col("payload")).otherwise(b""),
        lit(RECORD_END.encode()),
    )
    return joined.select("record_key", "head", record.alias("record"), "payload")


def export_files(spark: SparkSession, path: str, destination: str) -> None:
    """Export the archive at `path` to the new directory `destination` as gzipped WARC files, one per task."""
    unterminated_record = expr(
        f"string(substr(record, 1, length(record) - {len(RECORD_END)}))"
    )
    read_archive(spark, path).select(unterminated_record).write.text(
        destination, compression="gzip", lineSep=RECORD_END
    )


def extract_header_field(record: Column, name: str) -> Column:
    """Return the value of the first WARC header field called `name`, or null if it is missing or empty."""
    header = substring_index(record.cast("string"), LINE_END * 2, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def compute_content_address(payload: Column) -> Column:
    """Return the SHA-256 digest used as the payload's storage key."""
    return unhex(sha2(payload, 256))


def _verify_payload(payload: str) -> Column:
    error = raise_error(
        concat(lit("no payload matches the address "), F.hex("address"))
    )
    return when(
        compute_content_address(col(payload)) == col("address"), col(payload)
    ).otherwise(error)


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))


def _record_id(key: Column) -> Column:
    """Derive a name-based UUID from the page id and payload digest, so task retries write identical output."""
    hex_digest = md5(concat_ws(":", key.cast("string"), F.hex("address")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
