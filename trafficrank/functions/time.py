"""UTC calendar arithmetic on timestamps, independent of the session time zone.

Days, hours and ten-minute slots are computed from microseconds since the
epoch, so the result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SLOT = 600_000_000  # ten minutes


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return F.floor(_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_pdate(ts: str | Column) -> Column:
    """UTC date of ``ts`` as the integer yyyyMMdd."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), utc_day_number(ts))
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def utc_hour(ts: str | Column) -> Column:
    """Hour 0..23 of ``ts`` in UTC."""
    return F.floor(F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_slot(ts: str | Column, minutes: int = 10) -> Column:
    """Tumbling slot of the UTC day: 0 for 00:00-00:10 up to 143 for 23:50-24:00."""
    width = minutes * 60_000_000
    return F.floor(F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(width)).cast("int")


def arrived_after_day(ts: str | Column, received_at: str | Column) -> Column:
    """True when ``received_at`` is at or after the UTC midnight ending ``ts``'s day."""
    next_midnight = (utc_day_number(ts).cast("long") + 1) * F.lit(MICROS_PER_DAY)
    return _micros(received_at) >= next_midnight


def sql_pdate(ts: str) -> str:
    """DuckDB text of the UTC yyyyMMdd of a timestamp column."""
    return (
        f"CAST(strftime(DATE '1970-01-01' + CAST(epoch_us({ts}) // {MICROS_PER_DAY} AS INTEGER), '%Y%m%d') AS INTEGER)"
    )


def sql_late(ts: str = "ts", received_at: str = "received_at") -> str:
    """DuckDB text: arrival at or after the UTC midnight ending ts's day."""
    return f"(epoch_us({received_at}) >= (epoch_us({ts}) // {MICROS_PER_DAY} + 1) * {MICROS_PER_DAY})"


def sql_slot(ts: str = "ts") -> str:
    """DuckDB text of the ten-minute slot of the UTC day."""
    return f"CAST((epoch_us({ts}) % {MICROS_PER_DAY}) // {MICROS_PER_SLOT} AS INTEGER)"
