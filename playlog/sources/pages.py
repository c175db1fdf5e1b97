"""Landed pages: Parquet page tables and raw JSON lines, always with a declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions import parse_instant
from playlog.schemas import CORRUPT_COLUMN, PAGE, PAGE_JSON


def read_play_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed pages with the declared page schema (never an inferred one).

    ``fmt="json"`` reads JSON-lines landing files; a corrupt line fails the read
    instead of turning into an empty page.
    """
    reader = spark.read.schema(PAGE)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(fmt).load(path)


def page_row_summary(pages: DataFrame) -> DataFrame:
    """One row per page row read, copies included: ids, landing time and item count.

    ``item_count`` is 0 for an empty list and null when ``items`` is null.
    """
    count = F.when(F.col("items").isNotNull(), F.size("items"))
    return pages.select("listener_id", "polled_at", "landed_at", count.cast("int").alias("item_count"))


def _with_open_texts(kind: T.DataType) -> T.DataType:
    """The same type with every text left as whatever JSON value stands there."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_open_texts(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_open_texts(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _texts_hold_text(value: Column, kind: T.DataType) -> Column:
    """True when all texts of a value read with :func:`_with_open_texts` are JSON strings, null or absent."""
    if isinstance(kind, T.StructType):
        return reduce(lambda a, b: a & b, [_texts_hold_text(value.getField(f.name), f.dataType) for f in kind])
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.forall(value, lambda v: _texts_hold_text(v, kind.elementType)), F.lit(True))
    if isinstance(kind, T.StringType):
        return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))
    return F.lit(True)


def parse_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Parse JSON text lines into pages with the declared schema.

    Adds ``parsed`` (one complete JSON object whose present fields all have the
    declared types) and the page columns ``listener_id``, ``polled_at`` (an
    instant, by the same strict ISO-8601 rule as play times) and ``items``, all
    null when the line does not parse. Lines of white space are dropped. Unknown
    fields are ignored and absent fields are null.

    ``from_json`` alone is lenient: it stops after the first object and turns a
    number into text. So the line must also parse as the only element of an array,
    and no declared text field may hold anything else.
    """
    nonblank = lines.where(F.col(text).rlike(r"\S"))
    page = F.from_json(F.col(text), PAGE_JSON, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                                "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    alone = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    declared = T.StructType([field for field in PAGE_JSON if field.name != CORRUPT_COLUMN])
    untyped = F.from_json(F.col(text), _with_open_texts(declared))
    out = nonblank.withColumns({"_page": page, "_alone": alone, "_untyped": untyped})
    parsed = (F.col("_page").isNotNull() & F.col(f"_page.{CORRUPT_COLUMN}").isNull()
              & F.schema_of_variant("_alone").startswith("ARRAY<OBJECT<")
              & F.try_variant_get("_alone", "$[1]", "variant").isNull()
              & _texts_hold_text(F.col("_untyped"), declared))
    out = out.withColumn("parsed", F.coalesce(parsed, F.lit(False)))
    return out.select(
        *[c for c in lines.columns],
        "parsed",
        F.when(F.col("parsed"), F.col("_page.listener_id")).alias("listener_id"),
        F.when(F.col("parsed"), parse_instant(F.col("_page.polled_at"))).alias("polled_at"),
        F.when(F.col("parsed"), F.col("_page.items")).alias("items"),
    )


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Per non-blank line: ``file_name, line_no, parsed, listener_id, polled_at, item_count``."""
    return line_summary(parse_lines(lines))


def line_summary(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "file_name", "line_no", "parsed", "listener_id", "polled_at",
        F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("item_count"),
    )
