"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def iso_utc_text(ts: str | Column) -> Column:
    """ISO-8601 text of an instant in UTC, e.g. '2026-03-02T00:02:53.845770+00:00'.

    The fraction is omitted when it is zero, as Python's isoformat does.
    """
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    in_day = micros - days * F.lit(_MICROS_PER_DAY)
    secs = F.floor(in_day / F.lit(1_000_000))
    frac = (in_day - secs * F.lit(1_000_000)).cast("int")
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((secs % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    frac_text = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    day_text = F.date_from_unix_date(days.cast("int")).cast("string")
    return F.concat(day_text, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, frac_text, F.lit("+00:00"))


def stamp_arrival(ts: str | Column = "received_at") -> Column:
    """The arrival time a source supplies, or the current instant where it has none.

    Within one micro-batch current_timestamp() is a single value, so sources should
    supply arrival times (and an offset to order messages that share one)."""
    return F.coalesce(_col(ts), F.current_timestamp())
