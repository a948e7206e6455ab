"""Positions and running totals in a global order, without a single-partition window.

A bare ``Window.orderBy`` sends every row to one task, and partitioning a
window by a group key puts a hot group in one task.  Instead:

1. range-partition the rows on (group keys, order keys) - Spark samples the
   keys and splits even one hot group across many partitions;
2. sort each partition and, in one vectorised Arrow pass per partition,
   number the rows of each group and accumulate running sums;
3. aggregate per (partition, group) and turn the totals of earlier
   partitions into offsets.  Only groups that cross a partition boundary get
   an offset, so the offset table holds fewer rows than there are partitions
   - a proven bound, which is what makes broadcasting it safe;
4. add the offsets back with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklab.session import materialize

PID = "_range_pid"


def _local_pass(group_cols: list[str], sum_cols: list[str], position_col: str,
                sum_names: list[str]):
    """Build the per-partition function: position and running sums within each group."""

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        prev_key = None
        carry_count = 0
        carry_sums = [0.0] * len(sum_cols)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            if group_cols:
                # Arrow values keep large integers exact beside NULLs.
                change = np.zeros(n, dtype=bool)
                for col in group_cols:
                    key = batch.column(col)
                    differs = pc.not_equal(key[1:], key[:-1]).fill_null(False)
                    one_null = pc.xor(key[1:].is_null(), key[:-1].is_null())
                    change[1:] |= pc.or_(differs, one_null).to_numpy(zero_copy_only=False)
                first_key, last_key = (tuple(batch.column(c)[i].as_py() for c in group_cols)
                                       for i in (0, n - 1))
                change[0] = prev_key is None or first_key != prev_key
            else:
                change = np.zeros(n, dtype=bool)
                change[0] = prev_key is None
                last_key = ()
            idx = np.arange(n)
            start = np.maximum.accumulate(np.where(change, idx, 0))
            in_carry = (start == 0) & (not change[0])
            position = idx - start + 1 + np.where(in_carry, carry_count, 0)
            new_cols = [pa.array(np.full(n, pid, dtype=np.int32)), pa.array(position.astype(np.int64))]
            new_carry_sums = []
            for j, col in enumerate(sum_cols):
                values = np.nan_to_num(batch.column(col).to_numpy(zero_copy_only=False)
                                       .astype(np.float64), nan=0.0)
                csum = np.cumsum(values)
                base = csum[start] - values[start]
                running = csum - base + np.where(in_carry, carry_sums[j], 0.0)
                new_cols.append(pa.array(running))
                new_carry_sums.append(float(running[-1]))
            carry_count = int(position[-1])
            carry_sums = new_carry_sums
            prev_key = last_key
            out = batch
            for name, arr in zip([PID, position_col, *sum_names], new_cols):
                out = out.append_column(name, arr)
            yield out

    return run


def _ranged(df: DataFrame, order_by: Sequence[Column], group_cols: list[str], num_partitions: int | None) -> DataFrame:
    n_parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_by)
    return df.repartitionByRange(n_parts, *sort_exprs).sortWithinPartitions(*sort_exprs)


def running_totals(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
                   sum_cols: Sequence[str] = (), position_col: str = "position",
                   sum_prefix: str = "cum_", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` and running sums ``cum_<col>`` within each ``partition_by`` group.

    ``order_by`` gives the order inside a group as Column sort expressions
    (e.g. ``F.col('score').desc()``); ties the expressions leave open are
    broken arbitrarily, so pass a unique key last for a repeatable order.
    Running sums include the current row.  Result rows carry every input
    column; select only what is needed before calling, since the rows cross
    into Python once.
    """
    spark = df.sparkSession
    group_cols = list(partition_by)
    sum_cols = list(sum_cols)
    sum_names = [f"{sum_prefix}{c}" for c in sum_cols]
    ranged = _ranged(df, order_by, group_cols, num_partitions)
    out_schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(PID, T.IntegerType()), T.StructField(position_col, T.LongType())]
        + [T.StructField(n, T.DoubleType()) for n in sum_names])
    local = materialize(
        ranged.mapInArrow(_local_pass(group_cols, sum_cols, position_col, sum_names), out_schema),
        spark, "running_totals")

    # Local totals per (partition, group): the last row of a group carries them.
    totals = local.groupBy(PID, *group_cols).agg(
        F.max(position_col).alias("_n"),
        *[F.max_by(n, position_col).alias(f"_t{i}") for i, n in enumerate(sum_names)])
    earlier = (Window.partitionBy(*group_cols) if group_cols else Window) \
        .orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(PID).alias("_o_pid"),
        *[F.col(c).alias(f"_o_g{i}") for i, c in enumerate(group_cols)],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0.0)).alias(f"_off_t{i}")
          for i in range(len(sum_names))],
    ).where(F.col("_off_n") > 0)

    cond = [F.col(PID) == F.col("_o_pid")] + [
        F.col(c).eqNullSafe(F.col(f"_o_g{i}")) for i, c in enumerate(group_cols)]
    joined = local.join(F.broadcast(offsets), on=cond, how="left")
    result = joined.select(
        *[F.col(f.name) for f in df.schema.fields],
        (F.col(position_col) + F.coalesce(F.col("_off_n"), F.lit(0))).alias(position_col),
        *[(F.col(n) + F.coalesce(F.col(f"_off_t{i}"), F.lit(0.0))).alias(n)
          for i, n in enumerate(sum_names)],
    )
    return result


def position_sums(df: DataFrame, order_by: Sequence[Column], value: str, partition_by: Sequence[str] = (),
                  num_partitions: int | None = None) -> DataFrame:
    """Per group ``rows``, the sum of ``value`` in ``total`` and that of value times position in ``weighted``.

    Positions are those of ``running_totals``.  Each partition is summed up where it was sorted, so no
    row is stored, and the positions of earlier partitions are added to the sums.
    """
    groups = list(partition_by)
    ranged = _ranged(df, order_by, groups, num_partitions).select(*groups, value)
    schema = T.StructType([*ranged.schema.fields, T.StructField(PID, T.IntegerType()), T.StructField("_position", T.LongType())])
    parts = ranged.mapInArrow(_local_pass(groups, [], "_position", []), schema).groupBy(PID, *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_total"), F.sum(F.col(value) * F.col("_position")).alias("_weighted"))
    earlier = Window.partitionBy(*groups).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    return parts.withColumn("_before", before).groupBy(*groups).agg(
        F.sum("_n").alias("rows"), F.sum("_total").alias("total"),
        F.sum(F.col("_weighted") + F.col("_total") * F.col("_before")).alias("weighted"))
