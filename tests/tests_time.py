"""Time helpers for tests."""

from __future__ import annotations

from datetime import datetime, timezone


def utc(naive: datetime) -> datetime:
    """A naive datetime read as UTC."""
    return naive.replace(tzinfo=timezone.utc)
