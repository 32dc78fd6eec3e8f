"""Compact ``yyyyMMddHHmm`` minute keys, in UTC.

Reading is lenient like a lenient calendar: month 13 rolls into the next
year, 30 February into March.  Both directions use only date arithmetic on
epoch seconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import as_col

_LEADING_12_DIGITS = r"^[0-9]{12}"


def minute_key_epoch(c: "str | Column") -> Column:
    """Epoch seconds of a minute key, or NULL when it does not start with 12 digits.

    The instant is the first day of month MM of year yyyy (months outside 1..12
    roll into other years), plus dd - 1 days, HH hours and mm minutes.
    Text after the first 12 characters is ignored.
    """
    s = as_col(c)
    ok = s.rlike(_LEADING_12_DIGITS)
    year = F.substring(s, 1, 4).cast("int")
    month = F.substring(s, 5, 2).cast("int")
    day = F.substring(s, 7, 2).cast("long")
    hour = F.substring(s, 9, 2).cast("long")
    minute = F.substring(s, 11, 2).cast("long")
    months = year * 12 + month - 1
    first_of_month = F.make_date(F.floor(months / 12).cast("int"), F.pmod(months, F.lit(12)) + 1, F.lit(1))
    epoch = (F.unix_date(first_of_month).cast("long") * 86400
             + (day - 1) * 86400 + hour * 3600 + minute * 60)
    return F.when(ok, epoch)


def minute_key_timestamp(c: "str | Column") -> Column:
    """The instant of a minute key as a TIMESTAMP, or NULL."""
    return F.timestamp_seconds(minute_key_epoch(c))


def epoch_minute_key(epoch_seconds: "str | Column") -> Column:
    """Epoch seconds to ``yyyyMMddHHmm`` in UTC; seconds are dropped, not rounded."""
    secs = as_col(epoch_seconds).cast("long")
    days = F.floor(secs / 86400).cast("int")
    in_day = F.pmod(secs, F.lit(86400))
    hh = F.lpad(F.floor(in_day / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(in_day, F.lit(3600)) / 60).cast("string"), 2, "0")
    return F.concat(F.date_format(F.date_from_unix_date(days), "yyyyMMdd"), hh, mm)


def timestamp_minute_key(ts: "str | Column") -> Column:
    """A timestamp to its UTC minute key."""
    return epoch_minute_key(F.floor(F.unix_micros(as_col(ts)) / 1_000_000))


def is_calendar_minute(c: "str | Column") -> Column:
    """True when the text is exactly 12 digits naming a real UTC minute (no roll-over)."""
    s = as_col(c)
    return F.coalesce(s.rlike(r"^[0-9]{12}$") & (epoch_minute_key(minute_key_epoch(s)) == s), F.lit(False))


def minute_key_date(c: "str | Column") -> Column:
    """``yyyy-MM-dd`` of a minute key's instant."""
    return F.date_format(F.date_from_unix_date(F.floor(minute_key_epoch(c) / 86400).cast("int")), "yyyy-MM-dd")
