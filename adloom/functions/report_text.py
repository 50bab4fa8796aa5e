"""Extract the data table from raw report text.

Reports come in two layouts:

* `cm` (campaign manager): a preamble, a 'Report Fields' line, the table, a 'Grand Total:' row.
* `dv` (display): the table, a total row that starts with a comma, an empty line, notes.

Each delivery method has its own extractor because they handle missing markers differently.
All extractors process one report at a time and require no shuffle.
"""

from adloom.functions.sql import literal
from adloom.functions.text import LF, extract, strip

# Fixed strings emitted by the reporting service.
FIELDS_MARKER = "Report Fields"
TOTAL_MARKER = "Grand Total:"
NO_DATA_NOTICE = "No data returned by the reporting service"

# Table boundaries: the end in emailed and linked display reports, and the start in downloaded reports.
_EMAIL_FOOTER_PATTERN = r"\n(?:\n|,,,|,[^\n]*+\n\n)"
_LINKED_FOOTER_PATTERN = r"(?d)\n,.+\n\n.+"
_FIELDS_LINE_PATTERN = FIELDS_MARKER + r"[^\n]*+\n"
_TOTAL_ROW_PATTERN = r"(?d)\n(,.+)(?:\n\n|\n?\z)"


def has_no_data_notice(text: str) -> str:
    """Check whether the report contains the reporting service's no-data notice."""
    return f"contains({text}, '{NO_DATA_NOTICE}')"


def normalize_line_endings(text: str) -> str:
    """Convert CRLF line endings to LF."""
    return rf"replace({text}, '\r\n', {LF})"


def mailed_cm_table(text: str) -> str:
    """Extract the table between the last fields marker and the next total marker.

    Return null if the fields marker is missing or the report contains the no-data notice.
    """
    after_marker = (
        f"substring_index({normalize_line_endings(text)}, '{FIELDS_MARKER}', -1)"
    )
    table = strip(f"substring_index({after_marker}, '{TOTAL_MARKER}', 1)")
    return f"if(contains({text}, '{FIELDS_MARKER}') AND NOT {has_no_data_notice(text)}, {table}, NULL)"


def mailed_dv_table(text: str) -> str:
    """Extract the lines before the first empty line or total row; return null for `cm` and no-data reports.

    A total row starts with three commas, or with one if an empty line follows. Only leading commas
    are matched, so three empty cells inside a data row do not truncate the table.
    """
    table = strip(
        f"get(split({LF} || {normalize_line_endings(text)}, {literal(_EMAIL_FOOTER_PATTERN)}, 2), 0)"
    )
    return f"if(contains({text}, '{FIELDS_MARKER}') OR {has_no_data_notice(text)}, NULL, {table})"


def linked_table(text: str) -> str:
    """Strip the footer (total row, empty line and notes) if present; return null for no-data reports."""
    return f"if({has_no_data_notice(text)}, NULL, get(split({normalize_line_endings(text)}, {literal(_LINKED_FOOTER_PATTERN)}, 2), 0))"


def extract_linked_total_row(text: str) -> str:
    """Extract the total row, returning null if there is none.

    The total row is the first line that starts with a comma and either ends the text or precedes an empty line.
    """
    return extract(normalize_line_endings(text), _TOTAL_ROW_PATTERN)


def truncate_at_total_row(text: str) -> str:
    """Return the text before the row matched by `extract_linked_total_row`, or the full text if none matches."""
    return f"get(split({normalize_line_endings(text)}, {literal(_TOTAL_ROW_PATTERN)}, 2), 0)"


def extract_leading_lines(text: str) -> str:
    """Return an array of the first line and all following lines up to the next empty line."""
    return rf"split(substring_index({normalize_line_endings(text)} || '\n\n', '\n\n', 1), {LF})"


def extract_lines_after_fields_marker(text: str) -> str:
    """Return the lines after the first fields marker, excluding trailing empty lines, or null if there are none."""
    trimmed = f"trim(TRAILING {LF} FROM {normalize_line_endings(text)})"
    return f"split(get(split({trimmed}, {literal(_FIELDS_LINE_PATTERN)}, 2), 1), {LF})"


def count_footer_lines(lines: str) -> str:
    """Count the lines from the last total marker to the end, inclusive; return 0 if the marker is missing."""
    return f"int(array_position(reverse(transform({lines}, line -> contains(line, '{TOTAL_MARKER}'))), true))"
