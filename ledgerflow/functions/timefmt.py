"""UTC calendar labels computed from epoch seconds.

Formatting a timestamp directly would follow the session time zone. These helpers
derive dates and hours from ``unix_seconds``, so labels are UTC whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400
_HOUR = 3600


def utc_hour_start(ts: Column) -> Column:
    """Epoch seconds of the start of the UTC hour holding ``ts`` (a bigint, NULL for NULL)."""
    seconds = F.unix_seconds(ts)
    return seconds - F.pmod(seconds, F.lit(_HOUR))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_DAY)).cast("int"))


def _date_text(epoch_seconds: Column) -> Column:
    return F.date_format(F.date_from_unix_date(F.floor(epoch_seconds / F.lit(_DAY)).cast("int")), "yyyy-MM-dd")


def _hour_of_day(epoch_seconds: Column) -> Column:
    return F.floor(F.pmod(epoch_seconds, F.lit(_DAY)) / F.lit(_HOUR)).cast("int")


def hour_label_from_start(epoch_seconds: Column) -> Column:
    """``yyyy-MM-dd HH:00:00`` (24-hour clock) for an epoch-seconds instant."""
    hour = _hour_of_day(epoch_seconds)
    return F.concat(_date_text(epoch_seconds), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00"))


def utc_hour_label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:00:00`` of the UTC hour of ``ts``."""
    return hour_label_from_start(F.unix_seconds(ts))


def utc_hour_label_12h(ts: Column) -> Column:
    """``yyyy-MM-dd hh:00:00`` with a 12-hour clock and no AM/PM marker.

    Hours 00 and 12 both read 12, hour 13 reads 01: morning and afternoon merge.
    """
    seconds = F.unix_seconds(ts)
    hour12 = F.pmod(_hour_of_day(seconds) + F.lit(11), F.lit(12)) + F.lit(1)
    return F.concat(_date_text(seconds), F.lit(" "), F.lpad(hour12.cast("string"), 2, "0"), F.lit(":00:00"))
