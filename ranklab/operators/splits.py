"""Reproducible splits and fold assignment.

Random streams such as ``rand`` or ``randomSplit`` depend on partitioning, so
every draw here is a seeded hash of the row key: the first eight hex digits
of ``md5('<seed>:<key>')`` read as an integer in [0, 2^32).  The same seed
and key give the same draw on any cluster, in any partitioning, and in other
engines (the hash is plain SQL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklab.operators.ordering import running_totals
from ranklab.session import materialize

HASH_RANGE = float(2 ** 32)


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """Integer in [0, 2^32) from md5 of 'seed:key' (several keys joined with ':')."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Seeded draw in [0, 1)."""
    return seeded_hash(seed, *keys) / HASH_RANGE


def random_split(df: DataFrame, keys: Sequence[str], test_share: float, seed: int = 42,
                 out: str = "split") -> DataFrame:
    """Independent draw per row: 'test' with probability ``test_share``, else 'train'."""
    draw = seeded_uniform(seed, *keys)
    return df.withColumn(out, F.when(draw < test_share, F.lit("test")).otherwise(F.lit("train")))


def ranked_within(df: DataFrame, keys: Sequence[str], strata: Sequence[str], seed: int) -> DataFrame:
    """Adds ``_draw`` and ``_rank`` (1-based order of the seeded hash within each stratum)."""
    drawn = df.withColumn("_draw", seeded_hash(seed, *keys))
    return running_totals(drawn, order_by=[F.col("_draw").asc(), *[F.col(k).asc() for k in keys]],
                          partition_by=list(strata), position_col="_rank")


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2,
                     seed: int = 42, out: str = "split") -> DataFrame:
    """Exactly round(test_share * n) rows of each label value go to 'test', chosen by hash.

    Ranks within a label come from the skew-safe ordering operator, so a label
    holding most rows is still spread over many tasks.
    """
    ranked = ranked_within(df, [key], [label], seed)
    # Stored, so that the planner sees how small it is and no label's rows are shuffled.
    sizes = materialize(df.groupBy(label).agg(F.count(F.lit(1)).alias("_size")), df.sparkSession, "label_sizes")
    sizes = sizes.withColumnRenamed(label, "_label")
    joined = ranked.join(sizes, on=ranked[label].eqNullSafe(sizes["_label"]), how="left") \
        .drop("_label")
    quota = F.round(F.col("_size") * test_share, 0)
    return joined.withColumn(out, F.when(F.col("_rank") <= quota, F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_draw", "_rank", "_size")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row, dealt round-robin in hash order within each label.

    Within a label, fold sizes differ by at most one.
    """
    ranked = ranked_within(df, [key], [label], seed)
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_draw", "_rank")
