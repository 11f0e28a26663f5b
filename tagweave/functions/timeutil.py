"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_lit(value: datetime | date | str) -> Column:
    """A timestamp-without-zone literal from a naive datetime, a date or ISO text."""
    if isinstance(value, datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value).replace("T", " ")
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def _as_utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def utc_micros(value: datetime | str) -> int:
    """Microseconds since the epoch; naive values are read as UTC."""
    v = _as_utc(value)
    delta = v - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_lit(value: datetime | str) -> Column:
    """An instant literal; a naive datetime is taken as UTC wall-clock time."""
    return F.timestamp_micros(F.lit(utc_micros(value)))


def ntz_micros(col: Column) -> Column:
    """Microseconds since the epoch of a timestamp without zone, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col)


def ntz_as_utc(col: Column) -> Column:
    """Read a timestamp without zone as UTC wall-clock time, whatever the session zone."""
    return F.timestamp_micros(ntz_micros(col))


def utc_as_ntz(col: Column) -> Column:
    """UTC wall-clock time of an instant, as a timestamp without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH_NTZ))


def completed_years(birth: Column, on: Column) -> Column:
    """Completed years of age on a date; 29 February birthdays count from 1 March."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def month_start(col: Column) -> Column:
    """First instant of the calendar month of a timestamp without zone."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
