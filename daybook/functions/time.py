"""Strict RFC 3339 instants.

Spark's cast accepts times with no zone, bare years and numbers, which the
stored format forbids, so the text form is checked before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, time with an optional fraction, then Z or the sign, hours and minutes of an offset.
RFC3339_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:[Zz]|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))\z"
)


def is_rfc3339(text: Column) -> Column:
    """True when the text is a valid RFC 3339 instant (NULL text gives false)."""
    return F.coalesce(text.rlike(RFC3339_PATTERN) & instant(text).isNotNull(), F.lit(False))


def instant(text: Column) -> Column:
    """The instant an RFC 3339 text denotes, NULL when the text is not one.

    Fractions beyond microseconds are truncated; leap seconds are rejected.
    """


    def part(group: int) -> Column:
        return F.regexp_extract(text, RFC3339_PATTERN, group)

    local = F.concat(part(1), F.lit("T"), part(2), F.lit("Z")).try_cast("timestamp")
    # The offset is taken off by arithmetic: the cast knows none beyond 18 hours.
    minutes = part(4).cast("int") * 60 + part(5).cast("int")
    ahead = F.when(part(3) == "", 0).when(part(3) == "-", -minutes).otherwise(minutes).cast("long")
    return F.when(text.rlike(RFC3339_PATTERN), F.timestamp_micros(F.unix_micros(local) - ahead * 60_000_000))


def format_instant(ts: Column) -> Column:
    """UTC text with 'Z' and the shortest exact fraction of 0, 3 or 6 digits.

    Requires the session time zone to be UTC.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))
