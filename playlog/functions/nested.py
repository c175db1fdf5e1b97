"""Access into the nested page structure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element(array: Column | str) -> Column:
    """First element of an array, or null when the array is null or empty (never an error)."""
    return F.get(F.col(array) if isinstance(array, str) else array, 0)
