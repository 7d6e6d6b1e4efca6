"""Event-time intervals and the five-day load schedule."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, pmod, substring, unix_seconds, when

from theftmart.functions.dates import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY, DAY

# Runs are scheduled every five days from the start of 2018; each loads the preceding five days.
SCHEDULE_START = datetime(2018, 1, 1, tzinfo=UTC)
WINDOW_DAYS = 5
WINDOW_SECONDS = WINDOW_DAYS * DAY

_RUN_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def to_epoch(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to whole epoch seconds."""
    if timestamp.utcoffset() is None:
        raise ValueError(
            f"{timestamp.isoformat()} needs a UTC offset, such as Z or +00:00"
        )
    return math.floor(timestamp.timestamp())


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[since, until)`` in epoch seconds. ``None`` means unbounded."""

    since: int | None = None
    until: int | None = None

    @classmethod
    def of_run(
        cls,
        run_time: datetime,
        days_back: int = WINDOW_DAYS,
        time_delta: int = WINDOW_DAYS,
    ) -> Period:
        """Return the window of ``time_delta`` days that starts ``days_back`` days before a run."""
        since = to_epoch(run_time) - days_back * DAY
        return cls(since, since + time_delta * DAY)

    @classmethod
    def of_years(cls, first: int, last: int) -> Period:
        """Return the period covering the UTC years ``first`` to ``last``, inclusive."""
        return cls(
            *(to_epoch(datetime(year, 1, 1, tzinfo=UTC)) for year in (first, last + 1))
        )

    def holds(self, column: str = "occurred_at") -> Column:
        """Build a predicate with literal bounds. Nulls pass only if both ends are unbounded."""
        predicate = lit(True)
        if self.since is not None:
            predicate &= col(column) >= self.since
        if self.until is not None:
            predicate &= col(column) < self.until
        return predicate


ALL_TIME = Period()
EMPTY_PERIOD = Period(0, 0)
CALENDAR_YEARS = Period.of_years(CALENDAR_FIRST_DAY.year, CALENDAR_LAST_DAY.year)


def window_start(seconds: Column, origin: int = to_epoch(SCHEDULE_START)) -> Column:
    """Floor epoch seconds to the start of their five-day tumbling window, aligned to ``origin``."""
    return seconds - pmod(
        seconds % WINDOW_SECONDS - origin % WINDOW_SECONDS, WINDOW_SECONDS
    )


def run_seconds(text: Column) -> Column:
    """Parse an ISO timestamp with ``Z`` or an offset to whole epoch seconds, or null if invalid."""
    wall_clock = concat(substring(text, 1, 19), lit("Z")).try_cast("timestamp")
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (-5, -2))
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset = when(text.endswith("Z"), 0).otherwise(sign * (hours * 3600 + minutes * 60))
    return when(text.rlike(_RUN_TIME_PATTERN), unix_seconds(wall_clock) - offset)
