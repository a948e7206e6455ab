"""Streaming ingest of the coupon log into the clean table.

Raw log files land in a folder in landing order.  The stream normalises each
row (the same narrow projection as the batch ingest), drops re-delivered
copies with Spark's stateful ``dropDuplicates`` on ``row_id`` and writes every
micro-batch once into its own folder ``batch=<id>``, with ``status`` telling
clean rows from quarantined ones.

Exactly-once without a transactional table format:

* offsets and the deduplication state are committed in the checkpoint
  together, so a micro-batch that is replayed after a failure sees the same
  state and produces the same rows;
* the writer overwrites the folder named after the micro-batch id, so a
  replay replaces a partial write instead of adding to it.

Late rows need no watermark: every row is kept whatever its lateness, and a
copy arriving in a later micro-batch is dropped by the state.  The state
holds one entry per row_id, so it is kept in the RocksDB store: on local disk,
checkpointed incrementally.  A micro-batch takes files up to a total size.  Every
batch pays for opening and committing the state, which many small ones would repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ranklab.sources.coupon_log import CLEAN_COLUMNS, normalize_coupon_log
from ranklab.sources.tables import COUPON_LOG_SCHEMA


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
BYTES_PER_TRIGGER = 512 << 20


def start_clean_stream(spark: SparkSession, landing_path: str, checkpoint_path: str,
                       write: Callable[[DataFrame, int], None], files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Pass each landed row, normalised and once per ``row_id``, to ``write`` in micro-batches.

    A micro-batch takes ``files_per_trigger`` files or, without it, ``BYTES_PER_TRIGGER`` bytes.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    raw = (spark.readStream.schema(COUPON_LOG_SCHEMA)
           .option(*limit)
           .option("recursiveFileLookup", "true")
           .parquet(landing_path))
    rows = normalize_coupon_log(raw).dropDuplicates(["row_id"])
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()  # the stream keeps the settings of this moment
    finally:
        spark.conf.set(STATE_STORE, before)


def start_ingest(spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str,
                 files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return start_clean_stream(spark, landing_path, checkpoint_path, write, files_per_trigger, available_now)


def read_clean(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean table the stream has written so far."""
    return (spark.read.parquet(table_path).where(F.col("status") == "clean")
            .select(*CLEAN_COLUMNS))
