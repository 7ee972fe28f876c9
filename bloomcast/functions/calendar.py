"""Calendar expressions: UTC days, months, seasons, cyclic month and forecast dates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomcast import config as C

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def strict_iso_date(text: Column) -> Column:
    """Date from text that is exactly ``yyyy-MM-dd`` and names a real day; else NULL.

    A cast reads such text much faster than a date pattern does. It also takes other layouts, so the shape
    is checked first, and the length as well, since ``$`` matches before a final line feed.
    """
    shaped = (F.length(text) == 10) & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, text.try_cast("date"))


def month_start(d: Column) -> Column:
    """First day of the calendar month of ``d``."""
    return F.trunc(d, "month")


def season(month: Column) -> Column:
    """Southern-hemisphere season of a month number 1..12."""
    return (F.when(month.isin(12, 1, 2), F.lit(C.SEASON_SUMMER))
            .when(month.isin(3, 4, 5), F.lit(C.SEASON_AUTUMN))
            .when(month.isin(6, 7, 8), F.lit(C.SEASON_WINTER))
            .otherwise(F.lit(C.SEASON_SPRING)))


def month_sin(month: Column) -> Column:
    return F.sin(F.lit(2 * math.pi) * month / F.lit(12.0))


def month_cos(month: Column) -> Column:
    return F.cos(F.lit(2 * math.pi) * month / F.lit(12.0))


def forecast_date(d: Column) -> Column:
    """One calendar month later, clamped to the month's last day."""
    return F.add_months(d, 1)
