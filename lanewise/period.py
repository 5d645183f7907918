"""Reporting periods and their cutoffs."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta


@dataclass(frozen=True)
class Period:
    """A reporting period, defined by an as-of timestamp and a lookback in calendar years.

    Jobs never read the system clock, so every step of a run uses the same cutoff and past runs are
    reproducible. Like the source data, `as_of` is timezone-naive.
    """

    as_of: datetime
    lookback_years: int = 2

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "The reporting moment must be laboratory time, without a zone"
            )
        if self.lookback_years < 1:
            raise ValueError("The look-back must be at least one year")

    @property
    def cutoff(self) -> datetime:
        """The inclusive start of the lookback window."""
        return _subtract_months(self.as_of, 12 * self.lookback_years)

    @property
    def first_midnight(self) -> datetime:
        """The first midnight at or after the cutoff; billing counts whole days only."""
        midnight = datetime.combine(self.cutoff.date(), time.min)
        return midnight if midnight == self.cutoff else midnight + timedelta(days=1)

    def months_earlier(self, months: int) -> Period:
        """Return a period with the same lookback and `as_of` shifted back by `months`."""
        return replace(self, as_of=_subtract_months(self.as_of, months))


def _subtract_months(timestamp: datetime, months: int) -> datetime:
    year, month_index = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    month = month_index + 1
    day = min(timestamp.day, calendar.monthrange(year, month)[1])
    return timestamp.replace(year=year, month=month, day=day)


# The default is fixed so that calls without an explicit period are deterministic.
# Scheduled runs pass their own period; the CLI passes the current time.
DEFAULT_PERIOD = Period(datetime(2026, 1, 21, 12, 0))
