"""UTC time arithmetic that does not depend on the session time zone.

Durations are integer microseconds, matching the precision of a Spark timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.functions.values import as_column

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_INSTANT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)
US_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})\z"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period(ts: Column | str, duration: int) -> Column:
    """Return the index of the epoch-aligned window of size ``duration`` that contains ``ts``."""
    return floor_div(F.unix_micros(ts), duration)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR)))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return (F.pmod(F.unix_micros(ts), F.lit(DAY)) / HOUR).cast("int")


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period(ts, DAY).cast("int"))


def timestamp_at_hour(day: Column | str, hour: Column | str) -> Column:
    """Return the timestamp at the start of the given UTC ``hour`` on ``day``."""
    return F.timestamp_micros(F.unix_date(day) * DAY + as_column(hour) * HOUR)


def explode_hours() -> Column:
    """Explode each row into 24 rows, with ``hour_of_day`` from 0 to 23."""
    return F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")


def day_type(day: Column | str) -> Column:
    """Classify ``day`` as ``weekday``, ``saturday`` or ``sunday``."""
    weekday = F.weekday(day)
    return (
        F.when(weekday == 5, "saturday")
        .when(weekday == 6, "sunday")
        .otherwise("weekday")
    )


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with seconds and a zone offset; return null for other input."""
    text = as_column(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_us_date(text: Column | str) -> Column:
    """Parse a valid date in strict MM/dd/yyyy format; return null for other input."""
    text = as_column(text)
    return F.when(
        text.rlike(US_DATE_PATTERN),
        F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )
