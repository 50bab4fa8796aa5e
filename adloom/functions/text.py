"""String expression helpers shared by all sources."""

from adloom.functions.sql import literal

WHITESPACE = " \t\r\n"
LF = r"'\n'"


def empty_to_null(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def strip(text: str) -> str:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def matches(text: str, pattern: str) -> str:
    """Check whether a regular expression matches anywhere in the text."""
    return f"({text} RLIKE {literal(pattern)})"


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first regex match, returning null if it is empty or nothing matches."""
    return empty_to_null(f"regexp_extract({text}, {literal(pattern)}, {group})")


def has_cyrillic(text: str) -> str:
    """Check whether the text contains a Cyrillic character (U+0400 to U+04FF); return false for null."""
    has_match = matches(text, r"[\u0400-\u04FF]")
    return f"coalesce({has_match}, false)"


def normalise_keyword(keyword: str) -> str:
    """Lowercase a search keyword and trim and collapse its whitespace, returning null if it is blank."""
    return empty_to_null(
        f"trim(regexp_replace(lower({keyword}), {literal(f'[{WHITESPACE}]+')}, ' '))"
    )


def build_composite_key(*parts: str, separator: str = "_") -> str:
    """Concatenate the parts into a string key. Unlike `concat_ws`, nulls propagate to avoid key collisions."""
    return (
        "("
        + f" || {literal(separator)} || ".join(
            f"CAST({part} AS STRING)" for part in parts
        )
        + ")"
    )
