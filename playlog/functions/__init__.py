"""Column expressions. All are built-in Spark expressions, so they stay inside
whole-stage code generation, and none depends on the session time zone."""

from playlog.functions.dates import parse_release_date, RELEASE_DATE_PATTERN
from playlog.functions.time import (
    ISO_INSTANT_PATTERN,
    epoch_micros_ntz,
    hour_start,
    lookback_cutoff,
    parse_instant,
    to_wall_clock,
    utc_date,
    wall_clock_text,
    wall_clock_text_route,
    wall_clock_to_instant,
)
from playlog.functions.nested import first_element

__all__ = [
    "ISO_INSTANT_PATTERN",
    "RELEASE_DATE_PATTERN",
    "epoch_micros_ntz",
    "first_element",
    "hour_start",
    "lookback_cutoff",
    "parse_instant",
    "parse_release_date",
    "to_wall_clock",
    "utc_date",
    "wall_clock_text",
    "wall_clock_text_route",
    "wall_clock_to_instant",
]
