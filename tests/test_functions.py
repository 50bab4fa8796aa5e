"""Tests for the format, CSV, report extraction, code and date expressions. All report text is synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest

from adloom.functions import codes, formats, report_text, text
from adloom.functions.csv_text import csv_records
from adloom.functions.dates import (
    DateRange,
    epoch_minute,
    from_epoch_minute,
    start_of_week,
)
from adloom.functions.sql import literal, is_in, quoted
from tests.builders import NO_DATA, RUN_DAY
from tests.support import evaluate


def check(spark, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, expected), strict=True))
        == expected
    )


def test_integer_parsing_preserves_precision(spark):
    valid = {"12": 12, "12.00": 12, "-007": -7, "999999999999999999": 10**18 - 1}
    malformed = ["2.9", "12.", "+1", " 1", "1\n", "1e3", "١٢", "1" * 19, "", None]

    check(spark, formats.read_whole_number, valid | dict.fromkeys(malformed))


def test_decimal_parsing_accepts_only_plain_notation(spark):
    malformed = [".5", "5.", "1e3", "NaN", "Infinity", "1,5", "5d", "", None]

    check(
        spark,
        formats.read_decimal,
        {"-2.50": -2.5, "3": 3.0} | dict.fromkeys(malformed),
    )


def test_date_and_timestamp_parsing_rejects_invalid_or_partial_values(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-02/29",
        "2024-2-9",
        "2024-02",
        "2024-02-29 ",
        "0000-01-01",
        None,
    ]
    invalid_timestamps = [
        "2024-03-10",
        "2024-03-10 24:00:00",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:60",
    ]

    check(
        spark,
        formats.read_date,
        {"2024/02/29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    check(
        spark,
        formats.read_time,
        {"2024/03/10 02:30:00": datetime(2024, 3, 10, 2, 30)}
        | dict.fromkeys(invalid_timestamps),
    )


def test_safe_cast_to_bigint_returns_null_instead_of_rounding(spark):
    cast_expr = formats.safe_cast("try_cast(text AS DOUBLE)", "double", "bigint")

    check(
        spark, lambda _: cast_expr, {"4.0": 4, "4.5": None, "NaN": None, "1e30": None}
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip(spark, quoting):
    rng = random.Random(5)

    def make_random_cell() -> str:
        return "".join(
            rng.choices(
                ["a", "NA", ",", '"', "\n", " ", "-", "\\", "я", "🎄"],
                k=rng.randrange(4),
            )
        )

    tables = [
        [
            [make_random_cell() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(5))
        ]
        for _ in range(300)
    ]
    buffers = [io.StringIO() for _ in tables]
    for table, buffer in zip(tables, buffers, strict=True):
        csv.writer(buffer, lineterminator="\n", quoting=quoting).writerows(table)

    parsed = evaluate(spark, csv_records, [buffer.getvalue() for buffer in buffers])

    assert parsed == [
        [[None if cell in ("", "-") else cell for cell in row] for row in table]
        for table in tables
    ]


def test_large_csv_is_parsed_without_truncation(spark):
    long_cell = '"' + 'x""\n' * 200_000 + '"'
    wide_row = '"a",' * 50_000 + "b"
    many_rows = "a,b\n\n" * 100_000

    cell_counts = evaluate(
        spark,
        lambda text: f"size(flatten({csv_records(text)}))",
        [long_cell, wide_row, many_rows],
    )

    assert cell_counts == [1, 50_001, 200_000]


def test_extracts_table_from_mailed_cm_report(spark):
    expected = {
        "Title\r\nReport Fields\r\na,b\r\n1,2\r\nGrand Total:,2\r\nGrand Total:": "a,b\n1,2",
        "Grand Total:\nReport Fields\nx\nReport Fields\na,b\n": "a,b",
        "report fields\na,b": None,
        f"Report Fields\n{NO_DATA}": None,
    }
    check(spark, report_text.mailed_cm_table, expected)


def test_extracts_table_from_mailed_dv_report(spark):
    expected = {
        "a,b\nC,,,,5\n,,,5\nnote": "a,b\nC,,,,5",
        "a,b\n,1\nx,2\n,3\n\nnote": "a,b\n,1\nx,2",
        "a,b\n1,2\n\nnote": "a,b\n1,2",
        "a,b\n,3": "a,b\n,3",
        ",,,\na,b": "",
        "Report Fields\na,b": None,
    }
    check(spark, report_text.mailed_dv_table, expected)


def test_linked_table_strips_footer_only_when_notes_follow_total_row(spark):
    expected = {
        "a\r\n1\r\n,1\r\n\r\nnote": "a\n1",
        "a\n1\n\nnote": "a\n1\n\nnote",
        "a\n,1\n\n": "a\n,1\n\n",
    }

    check(spark, report_text.linked_table, expected | {NO_DATA: None})


def test_decode_passes_through_unknown_codes(spark):
    expected = {
        "customers/1/genderViews/5~10": "Male",
        "11": "Female",
        "5~6~99": "99",
        "5~": None,
        None: None,
    }

    check(
        spark,
        lambda name: codes.decode(codes.extract_criterion_id(name), codes.GENDERS),
        expected,
    )


def test_text_helpers(spark):
    check(
        spark,
        text.normalise_keyword,
        {" ЁЛКА \t Shop\n": "ёлка shop", " \n": None, None: None},
    )
    check(spark, text.has_cyrillic, {"aЀ": True, "ӿ": True, "Ԁ": False, None: False})
    check(
        spark,
        lambda part: text.build_composite_key("1", part),
        {"x": "1_x", None: None},
    )


def test_sql_literals_and_identifiers_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "a\nb",
        None,
        True,
        -7,
        0.1,
        RUN_DAY,
        datetime(2024, 3, 10, 2),
    ]

    row = (
        spark.range(1)
        .selectExpr(*map(literal, values), f"{is_in('id', [])} AS {quoted('a`b.c')}")
        .first()
    )

    assert list(row) == [*values, False]
    assert row.__fields__[-1] == "a`b.c"


def test_date_ranges_end_the_day_before_the_run():
    assert DateRange.from_preset("last_14d", RUN_DAY) == DateRange(
        date(2024, 3, 27), date(2024, 4, 9)
    )
    assert len(DateRange.trailing(90, RUN_DAY).days()) == 90
    with pytest.raises(ValueError, match="unknown date range"):
        DateRange.from_preset("last_0d", RUN_DAY)


def test_date_expressions_ignore_session_time_zone(spark):
    los_angeles_dst_gap_time = datetime(2024, 3, 10, 2, 30, 59)

    minute_expr = from_epoch_minute(epoch_minute(literal(los_angeles_dst_gap_time)))
    row = (
        spark.range(1)
        .selectExpr(minute_expr, start_of_week(literal(date(2024, 3, 10))))
        .first()
    )

    assert row[0] == datetime(2024, 3, 10, 2, 30)
    assert row[1] == date(2024, 3, 4)
