"""Monthly partitioning of the large tables, and detection of the partitions a batch affects."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from theftmart.functions.dates import DAY, utc_day
from theftmart.functions.periods import EMPTY_PERIOD, Period

MONTH_COLUMN = "event_month"
# Null timestamps and those outside this range go to month partition 0.
VALID_DATE_RANGE = Period(Period.of_years(1900, 1900).since, 253_402_300_800)
UNDATED_MONTH = 0

_MIN_MONTH_SECONDS = 28 * DAY


def event_month() -> Column:
    """Return the UTC month of ``occurred_at`` as a ``yyyymm`` integer, for years 1900 to 9999."""
    day = utc_day(col("occurred_at"))
    return when(VALID_DATE_RANGE.holds(), year(day) * 100 + F.month(day)).otherwise(
        UNDATED_MONTH
    )


def month_of(seconds: int) -> int:
    if not VALID_DATE_RANGE.since <= seconds < VALID_DATE_RANGE.until:
        return UNDATED_MONTH
    timestamp = datetime.fromtimestamp(seconds, UTC)
    return timestamp.year * 100 + timestamp.month


def overlaps(month: int, period: Period) -> bool:
    """Return whether the month partition can contain rows in ``period``."""
    since = VALID_DATE_RANGE.since - 1 if period.since is None else period.since
    until = VALID_DATE_RANGE.until + 1 if period.until is None else period.until
    if month == UNDATED_MONTH:
        return since < VALID_DATE_RANGE.since or until > VALID_DATE_RANGE.until
    since = max(since, VALID_DATE_RANGE.since)
    until = min(until, VALID_DATE_RANGE.until)
    return since < until and month_of(since) <= month <= month_of(until - 1)


@dataclass(frozen=True)
class BatchStats:
    """A batch's row ``count``, its partition ``months``, and the ``period`` that it spans.

    A report that arrives years late widens the period, but adds only one month.
    """

    count: int
    months: frozenset[int]
    period: Period

    @classmethod
    def of(cls, df: DataFrame, margin: int = 0) -> BatchStats:
        """Compute stats from ``occurred_at``, padded by ``margin`` seconds on both sides."""
        aggregates = (F.count("*"), F.min("occurred_at"), F.max("occurred_at"))
        month_stats = df.groupBy(event_month()).agg(*aggregates).collect()
        offsets = [*range(0, margin, _MIN_MONTH_SECONDS), margin]
        spans = [(first, last) for _, _, first, last in month_stats if last is not None]
        bounds = [
            ts
            for first, last in spans
            for offset in offsets
            for ts in (first - offset, last + offset)
        ]
        months = frozenset(
            [month for month, *_ in month_stats] + [*map(month_of, bounds)]
        )
        until = max(bounds, default=0) + 1
        period = (
            Period(min(bounds), until if until < 2**63 else None)
            if bounds
            else EMPTY_PERIOD
        )
        return cls(sum(count for _, count, _, _ in month_stats), months, period)
