"""Convert serial dates and payment-time strings to timestamps at the warehouse's 1/300 s precision.

Timestamps have no time zone, and nothing here depends on the session time zone. Values that are
not valid timestamps in the years 1753 to 9999 become null.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    regexp_replace,
    substring,
    to_date,
    trim,
    trunc,
    try_to_timestamp,
    unix_millis,
    when,
    year,
)

MILLIS_PER_DAY = 86_400_000

# Serial dates are the number of days since this epoch.
SERIAL_EPOCH = date(1899, 12, 30)
MIN_SERIAL_DATE = (date(1753, 1, 1) - SERIAL_EPOCH).days
MAX_SERIAL_DATE = (date(9999, 12, 31) - SERIAL_EPOCH).days

# The two built-in formats. Exclude the last millisecond of 9999, which would round to year 10000.
_YEAR_PATTERN = r"(175[3-9]|17[6-9]\d|1[89]\d\d|[2-9]\d{3})"
_MAX_TIMESTAMP_PATTERN = r"9999-12-31.23:59:59\.999"
ISO_PATTERN = rf"\A(?!{_MAX_TIMESTAMP_PATTERN}){_YEAR_PATTERN}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{{3}})?)?\z"
DAY_FIRST_PATTERN = rf"\A(\d\d?)/(\d\d?)/{_YEAR_PATTERN}( \d\d?:\d\d(:\d\d)?)?\z"

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def _round_to_tick(millis: Column) -> Column:
    """Round milliseconds to the nearest 1/300 second tick."""
    ticks = floor((millis * 3 + 5) / 10)
    return floor((ticks * 10 + 1) / 3)


def _millis_to_interval(millis: Column) -> Column:
    return expr("INTERVAL '0.001' SECOND") * millis


def serial_time(column: str) -> Column:
    """Convert a spreadsheet serial date to a timestamp. A negative fraction subtracts time."""
    serial = when(
        col(column).between(MIN_SERIAL_DATE - 1, MAX_SERIAL_DATE + 1), col(column)
    )
    days = serial.cast("bigint")
    # The order of the floating-point multiplications affects the truncated result.
    time_of_day = ((serial - days) * 1000 * 60 * 60 * 24).cast("bigint")
    millis = days * MILLIS_PER_DAY + _round_to_tick(time_of_day)
    in_range = floor(millis / MILLIS_PER_DAY).between(MIN_SERIAL_DATE, MAX_SERIAL_DATE)
    return when(
        in_range, expr(f"TIMESTAMP_NTZ '{SERIAL_EPOCH}'") + _millis_to_interval(millis)
    )


def parse_timestamp(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO or day-first timestamp, falling back to the datetime patterns in `formats`.

    ISO is `yyyy-MM-dd`, optionally with `T` or a space and `HH:mm:ss[.SSS]`. Day-first is
    `d/M/yyyy`, optionally with a space and `H:mm[:ss]`. Leading and trailing spaces are ignored.

    Filtering on the result makes Spark parse the text again. If rows are already grouped by the
    result, it is cheaper to drop the unparseable group after aggregation, using its count.
    """
    text = trim(column)
    iso = when(text.rlike(ISO_PATTERN), text).when(
        text.rlike(DAY_FIRST_PATTERN),
        regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1$4"),
    )
    millis = (
        when(text.contains("."), substring(text, -3, 3)).otherwise("0").try_cast("int")
    )
    parsed = iso.try_cast("timestamp_ntz") + _millis_to_interval(
        _round_to_tick(millis) - millis
    )
    return coalesce(parsed, *[_parse_with_format(text, pattern) for pattern in formats])


def _parse_with_format(text: Column, pattern: str) -> Column:
    # Parse as UTC so daylight saving gaps in the session time zone do not affect the result.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    timestamp = expr(_UNIX_EPOCH) + _millis_to_interval(
        _round_to_tick(unix_millis(instant))
    )
    return when(year(timestamp).between(1753, 9999), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration between two timestamps in decimal seconds."""
    return (end - start).cast("decimal(18, 6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return exact decimal seconds since the Unix epoch, suitable for negation or bucketing."""
    return seconds_between(expr(_UNIX_EPOCH), timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")
