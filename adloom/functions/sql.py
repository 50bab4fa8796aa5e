"""Helpers for safely embedding identifiers and literals in SQL strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

Value = str | bool | int | float | date | None


def quoted(*path: str) -> str:
    """Backtick-quote a column name or nested field path so it can contain any character."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def literal(value: Value) -> str:
    """Render a value as a SQL literal. Datetimes use TIMESTAMP_NTZ so the session time zone cannot shift them."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", r"\\").replace("'", r"\'")
        # Split '${name}' to prevent variable substitution, which Spark runs before joining adjacent literals.
        return "'" + escaped.replace("${", "$' '{") + "'"
    if isinstance(value, date):
        return f"{'TIMESTAMP_NTZ' if isinstance(value, datetime) else 'DATE'} '{value}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"can't write {value!r} as a SQL constant")


def is_in(value: str, choices: Iterable[Value]) -> str:
    """Build an IN predicate, or `false` if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first matching rule."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def look_up(
    key_expr: str, mapping: Mapping[Value, Value], otherwise: str = "NULL"
) -> str:
    """Build a CASE lookup over a small mapping, falling back to the `otherwise` expression."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {key_expr} {branches} ELSE {otherwise} END"
