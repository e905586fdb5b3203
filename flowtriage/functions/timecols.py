"""Time helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def audit_instant(text: Column) -> Column:
    """The instant an ISO-8601 audit timestamp denotes (``+00:00`` offsets,
    optional fraction).  Unparsable text gives null rather than failing."""
    return text.try_cast("timestamp")


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding the instant ``ts``, whatever the
    session time zone (``date_trunc`` would use the session zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


FLOW_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?$"


def flow_second(text: Column) -> Column:
    """Seconds since 1970 of a capture's ``day/month/year hour:minute[:second]`` text.

    Captures name no time zone, so the clock time is taken as it stands.  Text of
    another form, and days or hours that do not exist, give null.
    """
    day, month, year, hour, minute, second = (
        F.coalesce(F.regexp_extract(text, FLOW_TIME, i).try_cast("int"), F.lit(0)) for i in range(1, 7))
    # Month 0, as text of another form gives, is no real time.
    real = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return (F.unix_date(real.cast("date")).cast("long") * 86400 + F.hour(real) * 3600 + F.minute(real) * 60
            + F.second(real))
