"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import to_whole

_MICROS_PER_DAY = 86_400_000_000


def epoch_to_ts(seconds: Column) -> Column:
    """Epoch seconds (fraction kept to the microsecond) as a timestamp."""
    return F.timestamp_micros(to_whole(seconds * F.lit(1_000_000)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_ts_lit(value: datetime | str) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: date | str) -> Column:
    """A date literal from a date or an ISO 'yyyy-MM-dd' string."""
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def parse_utc_timestamp(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in the given pattern, read as UTC; unparsable text is null."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
