"""Instants, the fixed UTC-7 wall clock of the stored tables, and the lookback cutoff.

Play times arrive as ISO-8601 text with a zone. They are parsed to instants
(``TIMESTAMP``) and stored as wall clock at a fixed offset with no daylight
saving (``TIMESTAMP_NTZ``). Conversions go through epoch microseconds, so they
give the same answer in any session time zone: a zone-aware conversion in a
daylight-saving session maps two instants of the autumn change to one wall time,
which would merge two plays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted play-time spellings: date, 'T', time, an optional fraction of
# one to six digits, then 'Z' or a +HH:mm / -HH:mm offset. \z anchors at the very
# end, so a trailing newline does not pass.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# The stored tables use wall clock at UTC-7 (no daylight saving).
DEFAULT_OFFSET_MINUTES = -7 * 60

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to an instant; anything else (impossible dates included) to null."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def epoch_micros_ntz(wall: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 of a wall-clock value (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(wall))


def to_wall_clock(instant: Column | str, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """Instant to wall clock at a fixed UTC offset, as ``TIMESTAMP_NTZ``."""
    micros = F.unix_micros(_col(instant)) + F.lit(offset_minutes * 60 * MICROS_PER_SECOND)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def wall_clock_to_instant(wall: Column | str, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """Wall clock at a fixed UTC offset back to the instant it shows."""
    micros = epoch_micros_ntz(wall) - F.lit(offset_minutes * 60 * MICROS_PER_SECOND)
    return F.timestamp_micros(micros)


def wall_clock_text(wall: Column | str) -> Column:
    """Wall clock as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text, independent of the session zone."""
    text = _col(wall).cast("string")
    with_point = F.concat(text, F.when(F.instr(text, ".") == 0, F.lit(".")).otherwise(F.lit("")))
    return F.rpad(with_point, 26, "0")


def wall_clock_text_route(instant: Column | str, offset_text: str = "-07:00") -> Column:
    """Wall clock by the text route: render with the offset, strip it, parse back."""
    rendered = F.concat(wall_clock_text(to_wall_clock(instant)), F.lit(offset_text))
    stripped = F.regexp_replace(rendered, offset_text.replace("+", r"\+") + "$", "")
    return F.to_timestamp_ntz(stripped, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))


def lookback_cutoff(polled_at: Column | str, hours: int = 24) -> Column:
    """The oldest instant a poll keeps: ``polled_at`` minus ``hours``, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(_col(polled_at)) - F.lit(hours * MICROS_PER_HOUR))


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def hour_start(instant: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.floor(F.unix_micros(_col(instant)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))

