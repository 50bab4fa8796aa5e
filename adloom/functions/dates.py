"""Reporting periods, always derived from the run day rather than the system clock."""

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from adloom.functions.sql import literal

_PERIOD_STARTS = {
    "day": lambda day: day,
    "week": lambda day: day - timedelta(day.weekday()),
    "month": lambda day: day.replace(day=1),
    "quarter": lambda day: date(day.year, day.month - (day.month - 1) % 3, 1),
    "year": lambda day: date(day.year, 1, 1),
}
CALENDAR_PRESETS = [f"previous_{unit}" for unit in _PERIOD_STARTS] + [
    f"{unit}_to_date" for unit in _PERIOD_STARTS if unit != "day"
]


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def trailing(cls, days: int, run_day: date) -> "DateRange":
        """Return the last `days` complete days, excluding the run day because it is still in progress."""
        return cls(run_day - timedelta(days), run_day - timedelta(1))

    @classmethod
    def from_preset(cls, preset: str, run_day: date) -> "DateRange":
        """Build a range from one of `CALENDAR_PRESETS` or a trailing window such as 'last_14d'.

        Period-to-date ranges end the day before `run_day` and start at the beginning of that
        end date's week, month, quarter or year.
        """
        if match := re.fullmatch(r"last_([1-9][0-9]{0,3})d", preset):
            return cls.trailing(int(match[1]), run_day)
        if preset not in CALENDAR_PRESETS:
            raise ValueError(
                f"unknown date range {preset!r}; use the form 'last_14d' or one of {CALENDAR_PRESETS}"
            )
        get_period_start = _PERIOD_STARTS[
            preset.removeprefix("previous_").removesuffix("_to_date")
        ]
        end_date = (
            get_period_start(run_day) if preset.startswith("previous_") else run_day
        ) - timedelta(1)
        return cls(get_period_start(end_date), end_date)

    def days(self) -> list[date]:
        """Return every date in the range in ascending order."""
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def widened(self, days: int) -> "DateRange":
        """Return the range extended by `days` at both ends."""
        return DateRange(self.first - timedelta(days), self.last + timedelta(days))

    def holds_day(self, date_expr: str) -> str:
        """Build a predicate that checks whether a date is in the range."""
        return f"({date_expr} BETWEEN {literal(self.first)} AND {literal(self.last)})"

    def holds_time(self, timestamp: str) -> str:
        """Build a predicate that checks whether a timestamp is in the range.

        The timestamp is not cast to a date, which preserves predicate pushdown.
        """
        return f"({timestamp} >= {start_of_day(self.first)} AND {timestamp} < {start_of_day(self.last + timedelta(1))})"


def start_of_day(day: date) -> str:
    """Return the start of a day as a TIMESTAMP_NTZ literal."""
    return literal(datetime.combine(day, time.min))


def calendar_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def start_of_week(date_expr: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({date_expr}, 'week')"


def epoch_second(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to whole seconds since the Unix epoch."""
    return f"(({timestamp} - {start_of_day(date(1970, 1, 1))}) DIV INTERVAL 1 SECOND)"


def epoch_minute(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to whole minutes since the Unix epoch."""
    return f"(({timestamp} - {start_of_day(date(1970, 1, 1))}) DIV INTERVAL 1 MINUTE)"


def from_epoch_minute(minutes: str) -> str:
    """Convert minutes since the Unix epoch to a TIMESTAMP_NTZ at the start of that minute."""
    return f"({start_of_day(date(1970, 1, 1))} + ({minutes}) * INTERVAL 1 MINUTE)"
