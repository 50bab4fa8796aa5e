"""Strict parsers for numeric, date and timestamp strings.

Spark's built-in casts accept padded strings, exponents, 'NaN' and partial dates. In a report these
indicate misaligned columns, so any value that does not match the declared format is parsed as null.
"""

from adloom.functions.text import empty_to_null, matches

_DATE_PART_PATTERN = r"(?!0000)[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}(?:\.0+)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_DATE_PATTERN = rf"\A{_DATE_PART_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PART_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"

# Spark types for the type names used in field maps and the registry. Other names default to string.
_SPARK_TYPES = {
    "INTEGER": "bigint",
    "FLOAT": "double",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
}


def spark_type(declared_type: str) -> str:
    """Return the Spark type for a declared type such as INTEGER."""
    return _SPARK_TYPES.get(declared_type, "string")


def is_integer(text: str) -> str:
    """Check whether a string is an integer of up to 18 digits. Accepts '12.0' but not '2.9'."""
    return matches(text, _INTEGER_PATTERN)


def is_decimal(text: str) -> str:
    """Check whether a string is a number in plain decimal notation."""
    return matches(text, _DECIMAL_PATTERN)


def read_whole_number(text: str) -> str:
    """Parse a string as BIGINT without an intermediate double, which would lose precision on 17-digit IDs."""
    return f"if({is_integer(text)}, try_cast(substring_index({text}, '.', 1) AS BIGINT), NULL)"


def read_decimal(text: str) -> str:
    """Parse a decimal string as DOUBLE."""
    return f"if({is_decimal(text)}, try_cast({text} AS DOUBLE), NULL)"


def read_date(text: str) -> str:
    """Parse a yyyy-MM-dd or yyyy/MM/dd string as DATE, returning null for invalid dates."""
    return f"if({matches(text, _DATE_PATTERN)}, try_cast(replace({text}, '/', '-') AS DATE), NULL)"


def read_time(text: str) -> str:
    """Parse a date followed by a space and HH:mm:ss as TIMESTAMP_NTZ."""
    return f"if({matches(text, _TIMESTAMP_PATTERN)}, try_cast(replace({text}, '/', '-') AS TIMESTAMP_NTZ), NULL)"


_PARSERS = {
    "string": empty_to_null,
    "bigint": read_whole_number,
    "double": read_decimal,
    "date": read_date,
    "timestamp_ntz": read_time,
}


def read_as(text: str, data_type: str) -> str:
    """Parse a string as the Spark type `data_type`, returning null if it is empty or malformed."""
    return _PARSERS[data_type](text)


def safe_cast(value: str, from_type: str, to_type: str) -> str:
    """Cast a value to `to_type`, returning null if the cast is lossy (e.g. a fractional count to BIGINT)."""
    if from_type == "string":
        return read_as(value, to_type)
    if from_type == to_type:
        return value
    if (from_type, to_type) == ("double", "bigint"):
        return f"if({value} = rint({value}), try_cast({value} AS BIGINT), NULL)"
    return read_as(f"CAST({value} AS STRING)", to_type)


def is_malformed(text: str, declared_type: str) -> str:
    """Check whether a non-null string fails to parse as the type given by the `declared_type` column."""
    branches = " ".join(
        f"WHEN '{name}' THEN {read_as(text, dtype)} IS NULL"
        for name, dtype in _SPARK_TYPES.items()
    )
    return f"({text} IS NOT NULL AND CASE {declared_type} {branches} ELSE false END)"


def has_malformed_cell(cells: str, declared_types: str) -> str:
    """Check whether any cell in a record fails to parse as the type declared for its position."""
    predicate = f"(cell, declared) -> {is_malformed('cell', 'declared')}"
    return f"array_contains(zip_with({cells}, {declared_types}, {predicate}), true)"
