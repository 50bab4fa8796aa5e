"""Reference definitions of the queries in DuckDB SQL, written independently of the Spark code.

Tests compare each query with its definition. Definitions read the landing tables by name and assume
the default run day. `{{name}}` includes another definition or a shared fragment from `sql/parts`;
`{{name: text}}` also substitutes the text for the fragment's `$1` placeholder.
Estimates and models have no definition; the exact baselines used to evaluate them are also in `sql/parts`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)(?:: (.*?))?\}\}")


def list_defined_queries() -> list[str]:
    """Return the names of queries that have a reference SQL definition."""
    return sorted(
        path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir() if path.is_file()
    )


def render_sql(name: str, argument: str | None = None) -> str:
    """Render a definition as a self-contained SQL statement, expanding includes recursively."""
    path = _SQL_DIR / f"{name}.sql"
    template = (
        path if path.is_file() else _SQL_DIR / "parts" / f"{name}.sql"
    ).read_text("utf-8")
    return _INCLUDE.sub(
        lambda match: f"({render_sql(*match.groups())})",
        template.replace("$1", argument or ""),
    ).strip()
