"""Decoding of email attachments into report text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adloom.functions.sql import case_when
from adloom.functions.text import matches, strip
from adloom.operators.frames import with_columns, with_column_evaluated_once

CSV_TYPE = "text/csv"
ZIP_TYPE = "application/zip"
# Flush a batch of decompressed entries once their total size reaches this threshold.
BYTES_PER_BATCH = 16 << 20
_URL_SAFE_BASE64 = r"\A[A-Za-z0-9_-]*+={0,2}\z"


def decode_attachments(attachments_df: DataFrame) -> DataFrame:
    """Decode attachments, replacing `file_type` and `data_b64` with `report_text` and `decode_status`.

    The status is 'bad_type' for types other than CSV and ZIP, 'undecodable' for invalid base64, ZIP or
    UTF-8, and 'ok' otherwise. Other columns are preserved. Only ZIP bytes are sent to the Python UDF.
    """
    bytes_expr = _from_url_safe_base64("data_b64")
    unzipped_col = _first_zip_entry(
        F.expr(f"if(file_type = '{ZIP_TYPE}', {bytes_expr}, NULL)")
    )
    text_expr = strip(
        f"try_validate_utf8(string(if(file_type = '{CSV_TYPE}', {bytes_expr}, unzipped)))"
    )
    decoded_df = with_column_evaluated_once(
        attachments_df.withColumn("unzipped", unzipped_col), "report_text", text_expr
    )
    rules = {
        "bad_type": f"file_type NOT IN ('{CSV_TYPE}', '{ZIP_TYPE}')",
        "undecodable": "report_text IS NULL",
    }
    with_status_df = with_columns(
        decoded_df, decode_status=case_when(rules, otherwise="ok")
    )
    return with_status_df.drop("file_type", "data_b64", "unzipped")


def _from_url_safe_base64(expr: str) -> str:
    standard_base64 = (
        f"replace(replace(trim(TRAILING '=' FROM {expr}), '-', '+'), '_', '/')"
    )
    return f"if({matches(expr, _URL_SAFE_BASE64)}, try_to_binary({standard_base64}, 'base64'), NULL)"


def _first_zip_entry(archive: Column) -> Column:
    """Return the bytes of a ZIP archive's first entry, or null if the archive is unreadable or empty."""

    # The functions are self-contained, so executors can run them without having this package installed.
    def extract_first_entry(data: bytes | None) -> bytes | None:
        import io
        import lzma
        import zipfile
        import zlib

        if data is None:
            return None
        corruption_errors = (
            zipfile.BadZipFile,
            zlib.error,
            lzma.LZMAError,
            EOFError,
            OSError,
            OverflowError,
            ValueError,
        )
        encrypted_or_unsupported_errors = (RuntimeError,)
        try:
            with zipfile.ZipFile(io.BytesIO(data)) as zip_file:
                entries = zip_file.infolist()
                return zip_file.read(entries[0]) if entries else None
        except corruption_errors + encrypted_or_unsupported_errors:
            return None

    def extract_first_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            entries, buffered_bytes = [], 0
            for data in batch.to_pylist():
                if buffered_bytes >= BYTES_PER_BATCH:
                    yield pa.array(entries, pa.binary())
                    entries, buffered_bytes = [], 0
                entries.append(extract_first_entry(data))
                buffered_bytes += len(entries[-1] or b"")
            yield pa.array(entries, pa.binary())

    return arrow_udf(extract_first_entries, "binary")(archive)
