"""The public holidays that forecasts and demand checks share, as a table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

MONDAY, THURSDAY = 0, 3
CALENDAR_SCHEMA = "holiday_year int, holiday_name string, holiday_date date, observed_date date"


def nth_weekday(year: int, month: int, weekday: int, n: int) -> dt.date:
    first = dt.date(year, month, 1)
    return first + dt.timedelta(days=(weekday - first.weekday()) % 7 + 7 * (n - 1))


def last_monday(year: int, month: int) -> dt.date:
    fifth = nth_weekday(year, month, MONDAY, 5)
    return fifth if fifth.month == month else fifth - dt.timedelta(days=7)


def us_holidays(year: int) -> dict[str, dt.date]:
    """The eleven US public holidays of a year by today's rules."""
    return {
        "New Year's Day": dt.date(year, 1, 1),
        "Martin Luther King Jr. Day": nth_weekday(year, 1, MONDAY, 3),
        "Washington's Birthday": nth_weekday(year, 2, MONDAY, 3),
        "Memorial Day": last_monday(year, 5),
        "Juneteenth": dt.date(year, 6, 19),
        "Independence Day": dt.date(year, 7, 4),
        "Labor Day": nth_weekday(year, 9, MONDAY, 1),
        "Columbus Day": nth_weekday(year, 10, MONDAY, 2),
        "Veterans Day": dt.date(year, 11, 11),
        "Thanksgiving Day": nth_weekday(year, 11, THURSDAY, 4),
        "Christmas Day": dt.date(year, 12, 25),
    }


def observed(day: dt.date) -> dt.date:
    """The working day taken off for a holiday: Friday for a Saturday, Monday for a Sunday."""
    return day + dt.timedelta(days={5: -1, 6: 1}.get(day.weekday(), 0))


def holiday_calendar(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    rows = [(year, name, day, observed(day)) for year in years for name, day in us_holidays(year).items()]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def holiday_dates(calendar: DataFrame) -> dict[str, list[dt.date]]:
    """Dates per holiday of a calendar, a few for each year."""
    found: dict[str, list[dt.date]] = {}
    for r in calendar.select("holiday_name", "holiday_date").orderBy("holiday_name", "holiday_date").collect():
        found.setdefault(r.holiday_name, []).append(r.holiday_date)
    return found
