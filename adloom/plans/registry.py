"""Report registry that maps each scheduled report to its target table and schema."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from adloom.functions.formats import spark_type
from adloom.functions.sql import case_when, look_up, is_in
from adloom.operators.cells import sanitize_column_names
from adloom.operators.frames import aggregate, collect_bounded, with_columns
from adloom.operators.inference import ORIGINAL_TEXT_COLUMN

# Email report routes in priority order, mapped to their target datasets.
MAIL_ROUTES = {
    "cm": "cm_morning",
    "top": "cm_morning",
    "dv_append": "dv_morning",
    "dv": "dv_morning",
    "floodlight": "frequency_cm",
}
MAIL_TARGET_MARKER = "!_"

# Lineage columns on loaded rows; registered columns cannot use these names.
RESERVED_NAMES = (
    "route",
    "report_id",
    "load_no",
    "file_id",
    "message_id",
    "file_date",
    "row_no",
    ORIGINAL_TEXT_COLUMN,
)


@dataclass(frozen=True)
class TargetTable:
    """A registered table with normalised column names and optional declared types."""

    name: str
    column_names: Sequence[str]
    declared_types: Sequence[str] | None = None
    routes: Sequence[str] = ()

    @property
    def labels(self) -> dict[str, str]:
        """Map each stored column name to its registered name."""
        return dict(
            zip(
                sanitize_column_names(self.column_names, RESERVED_NAMES),
                self.column_names,
                strict=True,
            )
        )

    @property
    def types(self) -> dict[str, str]:
        """Map each stored column name to its Spark type, defaulting to string if no types are declared."""
        type_names = self.declared_types or ["STRING"] * len(self.column_names)
        return dict(zip(self.labels, map(spark_type, type_names), strict=True))


def table_name(target: str) -> str:
    """Return a SQL expression for the target's stored table name."""
    return f"replace({target}, '{MAIL_TARGET_MARKER}', '')"


def parse_target_schemas(target_tables: DataFrame) -> DataFrame:
    """Parse each target's normalised `column_names` and its `column_types` (null if the lengths differ)."""
    names = "split(lower(replace(column_list, ' ', '')), ',')"
    types = "split(type_list, ',')"
    return target_tables.selectExpr(
        "target",
        "column_list",
        f"{names} AS column_names",
        f"if(array_size({names}) = array_size({types}), {types}, NULL) AS column_types",
    )


def get_route_entries(
    registry: DataFrame, target_tables: DataFrame, routes: Iterable[str]
) -> DataFrame:
    """Return registry entries for the given routes, joined with their target schemas."""
    return registry.filter(is_in("route", routes)).join(
        parse_target_schemas(target_tables), "target", "left"
    )


def collect_typed_targets(
    registry: DataFrame, target_tables: DataFrame, routes: Iterable[str]
) -> list[TargetTable]:
    """Collect the given routes' target tables that declare both column names and types."""
    target_routes = aggregate(
        registry.filter(is_in("route", routes)), ["target"], routes="collect_set(route)"
    )
    typed_targets = target_routes.join(
        parse_target_schemas(target_tables).filter("column_types IS NOT NULL"), "target"
    )
    rows = collect_bounded(
        typed_targets.select("target", "column_names", "column_types", "routes"),
        "target tables",
    )
    return [TargetTable(*row) for row in sorted(rows)]


def resolve_mail_routes(registry: DataFrame) -> DataFrame:
    """Return one row per email report with its highest-priority `route`, that route's `target` and a `named_target`.

    `named_target` identifies the table to truncate when a message for the report arrives. It differs
    from `target` only for reports registered under both cm and top, where it uses top's target.
    """
    target_exprs = {
        route: f"max(target) FILTER (WHERE route = '{route}')" for route in MAIL_ROUTES
    }
    route_expr = case_when({route: f"{route} IS NOT NULL" for route in MAIL_ROUTES})
    return aggregate(
        registry.filter(is_in("route", MAIL_ROUTES)), ["report_id"], **target_exprs
    ).selectExpr(
        "report_id",
        f"{route_expr} AS route",
        f"coalesce({', '.join(MAIL_ROUTES)}) AS target",
        f"coalesce(top, {', '.join(MAIL_ROUTES)}) AS named_target",
    )


def catalog(registry: DataFrame, target_tables: DataFrame) -> DataFrame:
    """List entries with their table, columns and priority, flagging those shadowed by a higher-priority route."""
    priorities = {
        route: priority for priority, route in enumerate(MAIL_ROUTES, start=1)
    }
    entries = with_columns(registry, priority=look_up("route", priorities))
    best_priorities = aggregate(entries, ["report_id"], best_priority="min(priority)")
    resolved = entries.join(best_priorities, "report_id").join(
        parse_target_schemas(target_tables), "target", "left"
    )
    return resolved.selectExpr(
        "report_id",
        "route",
        f"{table_name('target')} AS table_name",
        "priority",
        "coalesce(priority > best_priority, false) AS shadowed",
        "array_join(column_names, ',') AS column_names",
        "array_size(column_names) AS column_count",
    )


def detect_header_drift(reports: DataFrame, count_name: str) -> DataFrame:
    """Find header names that differ from the registered schema in email or link reports that pass validation.

    Columns are loaded by position, so header drift would load values into the wrong columns.
    """

    def normalise_name(name_expr: str) -> str:
        return f"translate(lower(coalesce({name_expr}, '')), ' _', '')"

    valid_reports = with_columns(
        reports.filter("outcome = 'ok'"), header="get(records, 0)"
    )
    headers = aggregate(
        valid_reports,
        ["target", "column_names", "header", "file_date"],
        reports="count(*)",
    )
    header_columns = with_columns(
        headers.selectExpr("*", "posexplode(header) AS (position, name)"),
        col_no="position + 1",
        delivered=normalise_name("name"),
        expected=normalise_name("get(column_names, position)"),
    )
    return aggregate(
        header_columns.filter("delivered <> expected"),
        ["target", "col_no", "delivered", "expected"],
        **{count_name: "sum(reports)"},
        first_seen="min(file_date)",
        last_seen="max(file_date)",
    )
