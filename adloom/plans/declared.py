"""Config-driven reports, each defined by a title, dimensions, metrics, filters and a date range."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame

from adloom.functions.dates import DateRange
from adloom.functions.sql import literal, is_in
from adloom.operators.frames import with_columns
from adloom.plans.delivery import filter_by_period
from adloom.plans.metrics import DIMENSIONS, METRICS, compute_metrics


@dataclass(frozen=True)
class ReportSpec:
    """Specification of a report over the delivery log, validated on construction to fail fast.

    `filters` maps dimensions to their allowed values. `date_range` is a preset like 'last_14d' or
    'previous_month', or inclusive start and end dates as yyyy-MM-dd. Dates and hours are in `time_zone`.
    """

    title: str
    dimensions: Sequence[str]
    metrics: Sequence[str]
    date_range: str | Sequence[str]
    filters: Mapping[str, Sequence] = field(default_factory=dict)
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9]\w*", self.title, re.ASCII):
            raise ValueError(
                f"the title {self.title!r} can't name a table; use letters, digits and underscores"
            )
        self._require_known(
            "dimensions", [*self.dimensions, *self.filters], list(DIMENSIONS)
        )
        self._require_known("metrics", self.metrics, METRICS)
        columns = [*self.dimensions, *self.metrics]
        if not self.metrics or len(set(columns)) < len(columns):
            raise ValueError(
                f"report {self.title} needs at least one metric, and no column twice"
            )
        if not all(
            isinstance(values, list | tuple) for values in self.filters.values()
        ):
            raise ValueError(
                f"each filter of report {self.title} must be a list of values"
            )
        self.period(date.max)

    def period(self, run_date: date) -> DateRange:
        """Resolve the report's date range for the given run date."""
        if isinstance(self.date_range, str):
            return DateRange.from_preset(self.date_range, run_date)
        start_date, end_date = (date.fromisoformat(str(day)) for day in self.date_range)
        if start_date > end_date:
            raise ValueError(
                f"report {self.title} starts on {start_date}, after its last day {end_date}"
            )
        return DateRange(start_date, end_date)

    def _require_known(
        self, kind: str, names: Sequence[str], allowed: Sequence[str]
    ) -> None:
        if unknown := [name for name in names if name not in allowed]:
            raise ValueError(
                f"report {self.title} has unknown {kind} {unknown}; choose from {sorted(allowed)}"
            )


def parse_report_specs(json_text: str) -> list[ReportSpec]:
    """Parse report specs from a JSON array of objects."""
    return [ReportSpec(**entry) for entry in json.loads(json_text)]


def load_builtin_report_specs() -> list[ReportSpec]:
    """Load the report specs bundled with the library."""
    return parse_report_specs(
        (files(__package__) / "standard_reports.json").read_text("utf-8")
    )


def run_report(events: DataFrame, report: ReportSpec, run_date: date) -> DataFrame:
    """Compute the report's metrics by its dimensions, returning one row per group that has events."""
    period = report.period(run_date)
    if report.time_zone != "UTC":
        # UTC offsets are always under a day, so prefilter on a padded range that can be pushed down to the scan.
        local_time = f"convert_timezone('UTC', {literal(report.time_zone)}, event_time)"
        events = with_columns(
            filter_by_period(events, period.widened(1)), event_time=local_time
        )
    events = filter_by_period(events, period)
    for dimension, values in report.filters.items():
        events = events.filter(is_in(DIMENSIONS[dimension], values))
    return compute_metrics(events, report.dimensions, report.metrics)


def long_form(rows: DataFrame, report: ReportSpec) -> DataFrame:
    """Unpivot a report to one row per group and metric, so reports with different schemas can be combined."""
    group_columns = {
        f"group_{position}": name
        for position, name in enumerate(report.dimensions, start=1)
    }
    normalised = rows.selectExpr(
        f"{literal(report.title)} AS title",
        *[f"string({name}) AS {alias}" for alias, name in group_columns.items()],
        *[f"double({name}) AS {name}" for name in report.metrics],
    )
    return normalised.unpivot(
        ["title", *group_columns], list(report.metrics), "metric", "value"
    )
