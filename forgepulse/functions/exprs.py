"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# The fixed reporting instant of the shipped data (end of its time span).
DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_lit(as_of: datetime) -> Column:
    """A UTC instant as a timestamp literal."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of).cast("timestamp")


FULL_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d*)?)?\s*(Z|[+-]\d{1,2}(:?\d{2})?)?\s*$"


def to_ts(c: str | Column) -> Column:
    """ISO-8601 text to a UTC timestamp; text that is not a full date and
    time gives null (a bare year or time of day would otherwise be completed).

    'T' or a space may separate date and time; an offset such as ``+02:00``
    or ``Z`` is applied; text without an offset is read in the session zone,
    which the jobs pin to UTC.
    """
    return F.when(col_(c).rlike(FULL_TIME), col_(c).try_cast("timestamp"))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Number of UTC calendar-date boundaries from ``start`` to ``end``
    (23:00 to 01:00 the next day is 1), as a long."""
    return F.datediff(col_(end), col_(start)).cast("long")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    Scaling first and rounding to whole units rounds the value as it is
    printed (0.5005 to 3 places gives 0.5, the binary value's neighbour),
    which is what SQL engines that store doubles report.
    """
    scale = float(10**places)
    return F.round(col_(c) * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 when none)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(col_(c).cast("string"), 256)


def stable_point_id(c: str | Column) -> Column:
    """SHA-256 of the text read as a big-endian unsigned integer, modulo 2^63.

    That is the digest's low 63 bits.  The last 16 hex digits are split into
    two 32-bit halves so no intermediate value overflows a signed long; the
    high half is masked to 31 bits.
    """
    h = sha256_hex(c)
    hi = F.conv(F.substring(h, 49, 8), 16, 10).cast("long")
    lo = F.conv(F.substring(h, 57, 8), 16, 10).cast("long")
    return F.shiftleft(hi.bitwiseAND(F.lit(0x7FFFFFFF)), 32).bitwiseOR(lo)


def month_start(c: str | Column) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(F.to_date(col_(c)), "month")


def epoch_window_end(ts: str | Column, minutes: int) -> Column:
    """End of the epoch-aligned tumbling window of ``minutes`` holding ``ts``."""
    size = minutes * 60 * 1_000_000
    start = F.floor(F.unix_micros(col_(ts)) / F.lit(size)).cast("long") * F.lit(size)
    return F.timestamp_micros(start + F.lit(size))
