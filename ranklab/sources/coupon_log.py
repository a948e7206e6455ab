"""Batch ingest of the raw offline coupon log.

The raw log is not clean: missing values are spelled as SQL NULL, the text
``null`` or blank text; days are ``yyyyMMdd`` text, sometimes with a trailing
``.0``; re-delivered records repeat a whole row; a few rows may carry date
text that is not a calendar date.  Ingest normalises all of that, sends
unreadable rows to a quarantine table and keeps one row per ``row_id``.

The output is written once, partitioned by ``status`` (``clean`` or
``quarantine``), so one scan and one shuffle produce both tables and later
jobs read only the clean partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.functions.coupon import missing_to_null, parse_day
from ranklab.sources.tables import COUPON_LOG_SCHEMA

CLEAN_COLUMNS = ["row_id", "user_id", "merchant_id", "coupon_id", "discount_rate",
                 "distance", "date_received", "date_used"]


def _unreadable(text: Column, day: Column) -> Column:
    return text.isNotNull() & day.isNull()


def normalize_coupon_log(raw: DataFrame) -> DataFrame:
    """Normalise one raw row at a time; adds ``status`` and ``reason`` columns.

    Narrow transformation only: no shuffle, so it can run inside a streaming
    micro-batch as well as in a batch job.
    """
    received_text = missing_to_null(F.col("date_received"))
    used_text = missing_to_null(F.col("date_used"))
    df = raw.select(
        "row_id", "user_id", "merchant_id", "coupon_id",
        missing_to_null(F.col("discount_rate")).alias("discount_rate"),
        F.col("distance").cast("int").alias("distance"),
        received_text.alias("_received_text"),
        used_text.alias("_used_text"),
    )
    df = df.withColumns({
        "date_received": parse_day(F.col("_received_text")),
        "date_used": parse_day(F.col("_used_text")),
    })
    bad_received = _unreadable(F.col("_received_text"), F.col("date_received"))
    bad_used = _unreadable(F.col("_used_text"), F.col("date_used"))
    reason = F.concat_ws(
        ";",
        F.when(bad_received, F.concat(F.lit("date_received="), F.col("_received_text"))),
        F.when(bad_used, F.concat(F.lit("date_used="), F.col("_used_text"))),
    )
    return df.select(
        *CLEAN_COLUMNS,
        F.when(bad_received | bad_used, F.lit("quarantine")).otherwise(F.lit("clean")).alias("status"),
        F.when(bad_received | bad_used, reason).alias("reason"),
    )


def deduplicate_by_row_id(df: DataFrame) -> DataFrame:
    """One row per ``row_id``.

    Re-delivered copies are equal in every ingested column, so whichever copy
    survives gives the same table.  The shuffle is on ``row_id``, a key with no
    hot values, and is combined map-side.
    """
    return df.dropDuplicates(["row_id"])


def ingest_coupon_log(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Read the raw log at ``raw_path``, write clean and quarantined rows to ``out_path``.

    Returns the clean table read back from storage.
    """
    raw = spark.read.schema(COUPON_LOG_SCHEMA).parquet(raw_path)
    cleaned = deduplicate_by_row_id(normalize_coupon_log(raw))
    cleaned.write.mode("overwrite").partitionBy("status").parquet(out_path)
    return read_clean(spark, out_path)


def read_clean(spark: SparkSession, out_path: str) -> DataFrame:
    """The clean coupon table written by :func:`ingest_coupon_log`."""
    return (spark.read.parquet(out_path)
            .where(F.col("status") == "clean")
            .select(*CLEAN_COLUMNS))


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows that ingest could not read, with the offending text in ``reason``."""
    return (spark.read.parquet(out_path)
            .where(F.col("status") == "quarantine")
            .select(*CLEAN_COLUMNS, "reason"))
