"""Parse a CSV string column into records and cells using only built-in expressions.

`from_csv` requires one schema for all rows and does not expose a record's column count. Here,
reports with different layouts share one table and their column counts must be validated, so
records are parsed into arrays.
"""

from adloom.functions.sql import literal, is_in

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

# Null markers used in reports. 'NA' is excluded because it is a country code.
DASH = "-"
NULL_MARKERS = ("", DASH)


def csv_records(text: str) -> str:
    """Parse LF-separated RFC 4180 text into an array of records, each an array of cells.

    Empty lines are skipped, cells are unquoted and null markers are converted to null.
    """
    unquoted_cell = """if(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    quote_aware_split = f"transform(regexp_extract_all(line || ',', {literal(f'({_CELL_PATTERN}),')}, 1), cell -> {unquoted_cell})"
    cells = f"""if(contains(line, '"'), {quote_aware_split}, split(line, ','))"""
    values = (
        f"transform({cells}, cell -> if({is_in('cell', NULL_MARKERS)}, NULL, cell))"
    )
    return f"transform(regexp_extract_all({text}, {literal(_RECORD_PATTERN)}, 0), line -> {values})"


def count_data_records(records: str) -> str:
    """Count the records excluding the header, returning 0 for empty input."""
    return f"greatest(array_size({records}) - 1, 0L)"


def has_column_count_mismatch(records: str, expected_count: str) -> str:
    """Check whether the header's column count differs from `expected_count` or any record exceeds it.

    Shorter data records are allowed because they can be padded.
    """
    return f"(array_size(get({records}, 0)) <> {expected_count} OR exists({records}, cells -> array_size(cells) > {expected_count}))"
