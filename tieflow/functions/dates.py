"""UTC date functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError(f"period must be week, month, quarter or year, not {period!r}")
    return F.trunc(utc_date(timestamp), period)
