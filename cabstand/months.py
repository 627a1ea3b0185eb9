"""Calendar month helpers. Each month is represented by its first day."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the months from that of `start_date` to that of `end_date`, inclusive."""
    start_index, end_index = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    if end_index < start_index:
        raise ValueError(
            f"the range of months {start_date:%Y-%m} to {end_date:%Y-%m} runs backwards"
        )
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_index, end_index + 1)
    ]


def distinct_months(dates: Iterable[date]) -> set[date]:
    """Return the distinct months containing the given dates."""
    return {day.replace(day=1) for day in dates}


def dates_in_months(months: Iterable[date]) -> set[date]:
    """Return every date in the given months."""
    return {
        month.replace(day=day)
        for month in months
        for day in range(1, monthrange(month.year, month.month)[1] + 1)
    }
