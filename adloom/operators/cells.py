"""Conversions between parsed reports (arrays of cells) and tables (named, typed columns)."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from adloom.functions.formats import read_as
from adloom.functions.sql import literal, quoted

VALUE_COLUMNS = {
    "bigint": "long_value",
    "double": "double_value",
    "date": "date_value",
    "timestamp_ntz": "time_value",
    "string": "text_value",
}


def explode_records(
    reports: DataFrame, keep: Sequence[str], records_expr: str = "records"
) -> DataFrame:
    """Explode reports into one row per record, with the `keep` columns, `row_no` (0 for the header) and `cells`."""
    return reports.selectExpr(*keep, f"posexplode({records_expr}) AS (row_no, cells)")


def data_rows(
    reports: DataFrame, keep: Sequence[str], records_expr: str = "records"
) -> DataFrame:
    """Explode reports like `explode_records`, excluding header rows."""
    return explode_records(reports, keep, records_expr).filter("row_no > 0")


def sanitize_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Convert registered names to unique column names, suffixing empty, duplicate or `taken` ones by position."""
    used = set(taken)
    sanitized = []
    for position, name in enumerate(names, start=1):
        while not name or name in used:
            name = f"{name or 'column'}_{position}"
        used.add(name)
        sanitized.append(name)
    return sanitized


def cells_to_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Replace `cells` with named, typed columns, matched by position. Short rows are padded with nulls."""
    column_exprs = [
        f"{read_as(f'get(cells, {position})', data_type)} AS {quoted(name)}"
        for position, (name, data_type) in enumerate(types.items())
    ]
    return df.selectExpr("* EXCEPT (cells)", *column_exprs)


def columns_to_cells(
    df: DataFrame, keep: Sequence[str], labels: Mapping[str, str]
) -> DataFrame:
    """Unpivot the columns in `labels` to one row per cell, so tables with different schemas can be unioned.

    Each row has the expressions in `keep`, a 1-based `col_no`, the column's label as `column_name`,
    and the value in the `VALUE_COLUMNS` column that matches its type.
    """
    types = dict(df.dtypes)

    def build_cell_struct(col_no: int, name: str) -> str:
        value_exprs = [
            f"{quoted(name) if types[name] == data_type else f'CAST(NULL AS {data_type})'} AS {value_column}"
            for data_type, value_column in VALUE_COLUMNS.items()
        ]
        return f"struct({col_no} AS col_no, {literal(labels[name])} AS column_name, {', '.join(value_exprs)})"

    cell_structs = [
        build_cell_struct(col_no, name) for col_no, name in enumerate(labels, start=1)
    ]
    return df.selectExpr(*keep, f"inline(array({', '.join(cell_structs)}))")


def count_nulls(columns: Iterable[str]) -> str:
    """Return a SQL expression that counts how many of the columns are null in each row."""
    return " + ".join(f"int({quoted(name)} IS NULL)" for name in columns)
