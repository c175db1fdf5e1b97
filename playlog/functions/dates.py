"""Album release dates of year, month or day precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy, yyyy-MM or yyyy-MM-dd in ASCII digits, the whole text and nothing else.
RELEASE_DATE_PATTERN = r"^\d{4}(-\d{2}(-\d{2})?)?\z"


def parse_release_date(text: Column | str) -> Column:
    """Release date text to a date; a partial date gives the first day of its period.

    Year 0000, an impossible month or day, padding or any other text give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    valid = text.rlike(RELEASE_DATE_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(valid, text.try_cast("date"))
