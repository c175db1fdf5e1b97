"""Streaming loads and live reports over landed pages.

Pages are read with ``readStream`` and the declared page schema from a landing
folder, in arrival order (the file source takes files by modification time).
Every query keeps a checkpoint, so a stop and restart resumes where it left off.

Two kinds of state are used:

* Loads into tables (:func:`start_incremental_load`, :func:`start_play_dedup`,
  :func:`start_cap_alerts`) use ``foreachBatch`` and treat the target table as
  the state: each micro-batch appends only keys the table does not hold yet, so
  a replayed micro-batch appends nothing. No watermark is used: a page holds
  the 50 most recent plays however old they are, and pages land days late, so
  any lateness bound would drop plays.
* :func:`hourly_play_counts` uses Structured Streaming's own state: an exact
  ``dropDuplicates`` on the play key followed by a windowed count, emitted in
  update mode; the sink keeps every update and readers take the latest count
  per window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlog.functions import hour_start, parse_instant, utc_date
from playlog.operators import dedup, items as it
from playlog.operators.batch import PageBatch
from playlog.plans.batch import LoadOptions, load_pages_judged
from playlog.schemas import PAGE, PAGE_KEY
from playlog.sources.star import StarTables


def read_page_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream, with the declared page schema."""
    reader = spark.readStream.schema(PAGE).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def _run(query_builder, available_now: bool) -> StreamingQuery:
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    return writer.start()


def _append_new(rows: DataFrame, target: str, key: list[str], partition: list[str]) -> None:
    """Append rows whose key the target does not hold (the target is the state)."""
    spark = rows.sparkSession
    if _exists(spark, target):
        stored = spark.read.parquet(target)
        if partition:
            # Only the partitions this micro-batch touches are read (a handful of days).
            days = [r[0] for r in rows.select(partition[0]).distinct().collect()]
            stored = stored.where(F.col(partition[0]).isin(days))
        rows = dedup.new_rows(rows, stored, key)
    rows.write.mode("append").partitionBy(*partition).parquet(target)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written so far; no rows if it has written nothing."""
    try:
        found = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return found.select(*[column.split()[0] for column in schema.split(",")])


# --- incremental load into the star tables --------------------------------------------

def incremental_load_batch(star: StarTables, options: LoadOptions,
                           quarantine_path: str | None) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch load: per-page checks, then append unstored keys."""
    def load(pages: DataFrame, batch_id: int) -> None:
        batch = PageBatch(pages, options.hours, options.artist_name_from, options.page_cap).persist()
        try:
            load_pages_judged(star, batch, options, quarantine_path).count()
        finally:
            batch.unpersist()
    return load


def start_incremental_load(spark: SparkSession, landing: str, star: StarTables, checkpoint: str,
                           options: LoadOptions | None = None, quarantine_path: str | None = None,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           fmt: str = "parquet") -> StreamingQuery:
    """Load pages as they land into the star tables; safe to stop, restart and replay.

    ``fmt`` is the landing files' format (``parquet`` or ``json`` lines).
    """
    options = options or LoadOptions()
    star.create_if_absent()
    stream = read_page_stream(spark, landing, fmt, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(incremental_load_batch(star, options, quarantine_path)) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# --- exact hourly play counts with streaming state --------------------------------------

def hourly_play_counts(pages: DataFrame) -> DataFrame:
    """Streaming plays per listener and UTC hour: distinct (listener, instant), stale items included."""
    items = pages.select("listener_id", F.explode("items.played_at").alias("played_at"))
    plays = items.select("listener_id", parse_instant("played_at").alias("instant")) \
        .where(F.col("instant").isNotNull() & F.col("listener_id").isNotNull())
    distinct = plays.dropDuplicates(["listener_id", "instant"])
    return distinct.groupBy("listener_id", hour_start("instant").alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("plays"))


def start_hourly_plays(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run :func:`hourly_play_counts` in update mode; each update is appended with its batch id."""
    counts = hourly_play_counts(read_page_stream(spark, landing, max_files_per_trigger=max_files_per_trigger))

    def write(updates: DataFrame, batch_id: int) -> None:
        updates.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(output)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_hourly_plays(spark: SparkSession, output: str) -> DataFrame:
    """Current counts: the latest update of each (listener, hour); counts only grow, so a replay is harmless."""
    updates = _read_output(spark, output, "listener_id long, window_start timestamp, plays long, batch_id long")
    return updates.groupBy("listener_id", "window_start").agg(F.max("plays").alias("plays"))


# --- each play once ------------------------------------------------------------------------------

def first_plays_of_batch(pages: DataFrame) -> DataFrame:
    """Distinct plays of a batch with the track and poll of the earliest-landed page holding them."""
    items = it.explode_page_items_landed(pages)
    plays = items.withColumn("instant", parse_instant("played_at")).where(F.col("instant").isNotNull())
    first = plays.groupBy("listener_id", "instant").agg(F.min_by(
        F.struct("track_id", F.col("polled_at").alias("first_polled_at")),
        F.struct("landed_at", "polled_at", "pos")).alias("f"))
    return first.select("listener_id", "instant", "f.track_id", "f.first_polled_at",
                        utc_date("instant").alias("day"))


def start_play_dedup(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each play once to ``output`` (partitioned by UTC day), however many polls return it."""
    def write(pages: DataFrame, batch_id: int) -> None:
        _append_new(first_plays_of_batch(pages), output, ["listener_id", "instant"], ["day"])

    writer = read_page_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).writeStream \
        .foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_plays_once(spark: SparkSession, output: str) -> DataFrame:
    return _read_output(spark, output, "listener_id long, instant timestamp, track_id string, first_polled_at timestamp")


# --- data-loss alerts ------------------------------------------------------------------------------

def full_pages_of_batch(pages: DataFrame, cap: int = 50, hours: int = it.LOOKBACK_HOURS) -> DataFrame:
    """Pages of a batch whose kept items reach ``cap``, with their earliest landing in the batch."""
    counts = it.page_item_counts(pages, hours)
    landed = pages.groupBy(*PAGE_KEY).agg(F.min("landed_at").alias("first_landed_at"))
    return counts.where(F.col("kept") >= cap).join(landed, PAGE_KEY).select(
        *PAGE_KEY, F.col("kept").alias("kept_items"), "first_landed_at", utc_date("polled_at").alias("day"))


def start_cap_alerts(spark: SparkSession, landing: str, output: str, checkpoint: str, cap: int = 50,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Raise one alert per full page as it lands; later copies of an alerted page add nothing."""
    def write(pages: DataFrame, batch_id: int) -> None:
        _append_new(full_pages_of_batch(pages, cap), output, PAGE_KEY, ["day"])

    writer = read_page_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).writeStream \
        .foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_cap_alerts(spark: SparkSession, output: str) -> DataFrame:
    return _read_output(spark, output, "listener_id long, polled_at timestamp, kept_items long, first_landed_at timestamp")
