"""Reading the named input tables of a tables folder, with declared schemas.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``:
the landed pages (``play_pages``), raw landed lines (``page_lines``), the poll
log (``polls``) and the stored star tables (``plays``, ``albums``, ``artists``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.schemas import ALBUMS, ARTISTS, PAGE, PAGE_LINES, PLAYS, POLLS

SCHEMAS = {
    "play_pages": PAGE,
    "page_lines": PAGE_LINES,
    "polls": POLLS,
    "plays": PLAYS,
    "albums": ALBUMS,
    "artists": ARTISTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
