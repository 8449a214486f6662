"""Validation and parsing of the text leaves the feeds deliver.

Timestamps, amounts and intent values arrive as JSON text because some are
malformed.  These helpers decide validity with a pattern and a calendar check
and convert to typed values without depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number written plainly: 12, 12.5, -3.25, 129.99000000000001.
DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?$"

# Amounts from here on are no money but damaged text; they fail validation.
TOO_LARGE = 1e24


# ISO-8601 date-time with a mandatory zone and an optional fraction; XXX
# accepts 'Z' or an offset written +HH:MM / -HH:MM.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
_EPOCH_NTZ = "1970-01-01 00:00:00"


def iso_instant_utc(ts: Column) -> Column:
    """The UTC wall time of an ISO-8601 instant as TIMESTAMP_NTZ; NULL when invalid.

    The text is parsed as an instant with a strict formatter (NULL for
    impossible dates such as February 30th or a missing zone), and the
    instant is turned into UTC wall time through its epoch microseconds, so
    the result does not depend on spark.sql.session.timeZone.
    """
    instant = F.try_to_timestamp(ts, F.lit(ISO_INSTANT_FORMAT))
    return utc_wall_time(instant)


def decimal_or_null(text: Column) -> Column:
    """A plainly written decimal number below TOO_LARGE as a double; NULL otherwise."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plainly written decimal number below TOO_LARGE (NULL is false)."""
    return F.coalesce(text.rlike(DECIMAL_TEXT) & (F.abs(text.try_cast("double")) < TOO_LARGE), F.lit(False))


def utc_wall_time(instant: Column) -> Column:
    """The UTC wall time of a TIMESTAMP as TIMESTAMP_NTZ, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def minute_number(wall: Column) -> Column:
    """Whole minutes from 1970 to a TIMESTAMP_NTZ; Spark's date_trunc would go through the session time zone."""
    return F.unix_date(F.to_date(wall)).cast("long") * 1440 + F.hour(wall) * 60 + F.minute(wall)


def wall_micros(wall: Column) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ, whatever the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), wall)
