"""Day labels: the run day of a job and the UTC day of an instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def utc_day_text(ts) -> Column:
    """UTC day of a timestamp as ``yyyyMMdd`` text (eight digits)."""
    return F.date_format(utc_day(ts), "yyyyMMdd")


def parse_day(text) -> Column:
    """Strictly parse ``yyyyMMdd`` text into a date; anything else is null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def check_day(day: str) -> str:
    """Validate a run day given as ``yyyyMMdd`` text and return it."""
    dt.datetime.strptime(day, "%Y%m%d")
    if len(day) != 8:
        raise ValueError(f"run day must be yyyyMMdd: {day!r}")
    return day


def stamp_day(df: DataFrame, day_or_column, column: str = "dt") -> DataFrame:
    """Add a ``yyyyMMdd`` day label usable as a partition value.

    ``day_or_column`` is either a fixed run day (``"20260315"``) or the name
    of a timestamp column whose UTC day labels each row.
    """
    if isinstance(day_or_column, str) and day_or_column not in df.columns:
        return df.withColumn(column, F.lit(check_day(day_or_column)))
    return df.withColumn(column, utc_day_text(day_or_column))
