"""Monthly job schedule. Queries never read the system clock, which keeps them reproducible."""

from datetime import date, datetime


def scheduled_run(month: date) -> datetime:
    """Return the scheduled run time for a month: 06:00 on the 15th."""
    return datetime(month.year, month.month, 15, 6)


# Default run time and load time for queries.
CURRENT_RUN = scheduled_run(date(2026, 2, 1))
