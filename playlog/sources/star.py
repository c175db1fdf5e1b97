"""The stored star schema: plays (fact), albums and artists (dimensions).

Tables are Parquet folders under one root; the fact table is partitioned by
``play_date`` so that key scans for a batch read only the dates the batch
touches. Loads only ever append: a stored row is never changed.

Repairs do change rows. They write a whole new version of a table beside the old one,
which readers keep using until one small file names the new version. A stop at any
moment leaves either the old table or the new one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions import to_wall_clock
from playlog.operators.dedup import no_null
from playlog.schemas import STAR, STAR_KEYS
from playlog.sources.files import create_marker, names_in, path_exists

PARTITION_COLUMNS = {"plays": ["play_date"], "albums": [], "artists": []}


class StarTables:
    """The three stored tables under ``root``.

    With ``base``, which returns a table by name, the tables are that read-only base
    and what is appended under ``root``: a load can add to stored tables without
    copying or touching them.
    """

    def __init__(self, spark: SparkSession, root: str, base: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def version(self, table: str) -> int:
        """How often the table was replaced; 0 for one that loads alone have written."""
        return max(map(int, names_in(self.spark, f"{self.root}/_versions/{table}")), default=0)

    def path(self, table: str) -> str:
        version = self.version(table)
        return f"{self.root}/{table}.v{version}" if version else f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def create_if_absent(self) -> None:
        """Create the three tables when absent (fact partitioned by ``play_date``)."""
        for table, schema in STAR.items():
            if not self.exists(table):
                empty = self.spark.createDataFrame([], schema)
                empty.write.mode("append").partitionBy(*PARTITION_COLUMNS[table]).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        own = self.spark.read.schema(STAR[table]).parquet(self.path(table))
        return own if self.base is None or self.version(table) else self.base(table).unionByName(own)

    def append(self, table: str, rows: DataFrame, written: Observation | None = None) -> None:
        """Append rows, conformed by column name to the table's shape; ``written`` observes their number as ``rows``."""
        self._write(table, rows, "append", self.path(table), written)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Write a table from scratch (backfills)."""
        self._write(table, rows, "overwrite", self.path(table))

    def switch(self, table: str, rows: DataFrame) -> None:
        """Replace a table by rows that may be read from it. The old version stays on disk, unread."""
        written = [int(name.rpartition(".v")[2]) for name in names_in(self.spark, self.root) if name.startswith(f"{table}.v")]
        version = 1 + max(written, default=0)  # also past a version whose repair stopped midway
        self._write(table, rows, "errorifexists", f"{self.root}/{table}.v{version}")
        create_marker(self.spark, f"{self.root}/_versions/{table}/{version}")

    def _write(self, table: str, rows: DataFrame, mode: str, path: str, written: Observation | None = None) -> None:
        """Write few files of even size: rows meet by partition value, and large partitions are split by measured size."""
        columns = PARTITION_COLUMNS[table]
        even = conform_to_target(rows, STAR[table]).hint("rebalance", *columns)
        if written is not None:
            even = even.observe(written, F.count(F.lit(1)).alias("rows"))
        even.write.mode(mode).partitionBy(*columns).parquet(path)


def conform_to_target(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Give rows the target's exact column order and types, matching columns by name.

    Values that the target type cannot hold become null instead of wrapping or
    failing (the column-limit check reports them before any load); columns the
    rows lack are null.
    """
    present = set(rows.columns)
    return rows.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def scan_loaded_keys(stored: DataFrame, key: Iterable[str] = STAR_KEYS["plays"],
                     date_range: tuple | None = None) -> DataFrame:
    """Distinct non-null keys a stored table holds; no other column is read.

    With ``date_range=(first, last)`` on the fact table only those ``play_date``
    partitions are scanned, so the cost of a load follows the batch, not the
    history.
    """
    key = list(key)
    if date_range is not None:
        stored = stored.where(F.col("play_date").between(F.lit(date_range[0]), F.lit(date_range[1])))
    return stored.select(*key).where(no_null(key)).distinct()


def load_time_instant(load_time: datetime | str) -> Column:
    """A load time as an instant column; naive datetimes are taken as UTC."""
    if isinstance(load_time, datetime):
        aware = load_time if load_time.tzinfo else load_time.replace(tzinfo=timezone.utc)
        load_time = aware.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(load_time).try_cast("timestamp")


def stamp_inserted_at(new_plays: DataFrame, load_time: datetime | str) -> DataFrame:
    """Fact rows in the stored shape with their load time (UTC-7 wall clock) and ``play_date``."""
    instant = load_time_instant(load_time)
    stamped = new_plays.withColumn("date_time_inserted", to_wall_clock(instant)) \
        .withColumn("play_date", F.to_date("timestamp_id"))
    return conform_to_target(stamped, STAR["plays"])
