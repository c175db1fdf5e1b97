"""Loads composed from the operators: daily batch, per-page load, backfill, raw-line ingest, repairs."""
