"""Calendar columns for date dimensions and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column) -> Column:
    """yyyymmdd as an integer."""
    return F.date_format(col, "yyyyMMdd").cast("int")


def day_name(col: Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(col, "EEEE")


def month_name(col: Column) -> Column:
    return F.date_format(col, "MMMM")


def iso_weekday(col: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(col) + 1).cast("smallint")


def is_weekend(col: Column) -> Column:
    return F.weekday(col) >= 5


def week_start(col: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(col, F.weekday(col))


def round_half_up(value: Column, digits: int) -> Column:
    """Round a ratio half up in decimal arithmetic, then return a double."""
    return F.round(value.cast("decimal(38,10)"), digits).cast("double")
