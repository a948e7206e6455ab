"""Spark helpers shared by the text operations."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.llm import arrays
from ranklab.session import materialize

BATCH_ROWS = 2000  # texts can be long, so that Python gets fewer at a time than Spark's default
SHARED_IDS = 1 << 21  # ids that every task may hold, some 100 MB with their index


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ids_and_texts(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` as a long and ``text``, so that other columns can have any name."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))


def stored(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    ``batch_rows`` is how many rows reach Python at a time.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = df.sparkSession.conf.get(setting)
    df.sparkSession.conf.set(setting, batch_rows)
    try:
        return materialize(df, df.sparkSession, name)
    finally:
        df.sparkSession.conf.set(setting, before)


def release_memory() -> None:
    """Give a Python worker's free memory back to the machine at the end of a task.

    Workers stay for later tasks; what they keep would be missing in the stages that follow.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def tidy(work):
    """``work`` for ``mapInArrow``, after which the Python worker holds no memory of the task."""
    def run(batches):
        yield from work(batches)
        arrays.forget()
        release_memory()

    return run


def shared_ids(rows: DataFrame, name: str) -> DataFrame:
    """The different ``doc_id`` of ``rows``, stored, and sent to every task when joined.

    So the texts that they are joined with stay where they are.  Only more than ``SHARED_IDS`` ids
    are left to Spark's choice of join.
    """
    ids = stored(rows.select("doc_id").where("doc_id is not null").distinct(), name)
    return F.broadcast(ids) if ids.count() <= SHARED_IDS else ids


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` less the rows whose ``doc_id`` is in ``dropped``; rows without an id stay."""
    return documents.join(shared_ids(dropped, "dropped_ids"), "doc_id", "left_anti").select(documents.columns)


def components(edges: DataFrame, a: str = "a", b: str = "b", name: str = "components") -> DataFrame:
    """The smallest id reachable from each id that occurs in ``edges``: columns ``id``, ``component``.

    Every round replaces the edges by stars (Kiveris and others, 2014).  First each node links
    its larger neighbours to the smallest node it sees, then its smaller ones.  The number of
    edges never grows, and a chain of n nodes needs about log n rounds.  Each node's smallest
    neighbour comes from a map-side combined minimum, so a node with very many neighbours is
    not gathered in one task.
    """
    edges = _links(edges, F.col(a), F.col(b))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # Larger neighbours go to the smallest of a node and its neighbours.
        lowest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("seen")) \
            .select("node", F.least("node", "seen").alias("least"))
        large = both.where("low > high").select(F.col("high").alias("node"), F.col("low").alias("other")) \
            .join(lowest, "node")
        large = stored(_links(large, F.col("other"), F.col("least")), name)
        # Smaller neighbours, and the node itself, go to the smallest of them.
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high")
        small = _links(small, F.col("low"), F.col("least")).unionByName(
            lowest.select("high", F.col("least").alias("low")))
        edges = stored(small.distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("component")) \
        .unionByName(edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())


def _links(df: DataFrame, x: Column, y: Column) -> DataFrame:
    return df.select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low")) \
        .where("high > low").distinct()
