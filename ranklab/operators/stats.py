"""Descriptive statistics: quantiles, moments, histograms, deviations, covariance, nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklab.session import materialize
from pyspark.sql import types as T

from ranklab.operators.ordering import running_totals


def long_format(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
                name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``value_cols`` into (name, value) rows, values cast to double."""
    casted = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in value_cols])
    return casted.unpivot(list(id_cols) or None, list(value_cols), name, value) if id_cols else \
        casted.unpivot([], list(value_cols), name, value)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation: position q (n - 1) among sorted non-NULL values.

    Values are ranked with a range-partitioned global sort, so no task ever
    holds a whole column; only the at most 2 x len(probs) rows per column that
    bracket a quantile are kept and combined.
    """
    values = long_format(df, [], columns).where(F.col("value").isNotNull())
    ranked = running_totals(values, order_by=[F.col("value").asc()], partition_by=["column_name"])
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"))
    # Small table: (column, q) with the bracketing positions; bounded by columns x probabilities.
    wanted = counts.select("column_name", "_n",
                           F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q"))
    wanted = wanted.select(
        "column_name", "q",
        (F.floor(F.col("q") * (F.col("_n") - 1)) + 1).cast("long").alias("_lo"),
        (F.ceil(F.col("q") * (F.col("_n") - 1)) + 1).cast("long").alias("_hi"),
        (F.col("q") * (F.col("_n") - 1) - F.floor(F.col("q") * (F.col("_n") - 1))).alias("_frac"))
    lo = ranked.select("column_name", F.col("position").alias("_lo"), F.col("value").alias("_vlo"))
    hi = ranked.select("column_name", F.col("position").alias("_hi"), F.col("value").alias("_vhi"))
    out = (wanted.join(lo, ["column_name", "_lo"]).join(hi, ["column_name", "_hi"]))
    return out.select("column_name", "q",
                      (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("value"))


def moments(df: DataFrame, value: str, group_cols: Sequence[str]) -> DataFrame:
    """n, mean, population sd, skewness m3/m2^1.5 and excess kurtosis m4/m2^2 - 3 per group."""
    x = F.col(value)
    agg = df.groupBy(*group_cols).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"),
        F.skewness(x).alias("_skew"), F.kurtosis(x).alias("_kurt"))
    flat = (F.col("sd") == 0) | F.col("sd").isNull()
    return agg.select(*group_cols, "n", "mean", "sd",
                      F.when(~flat, F.col("_skew")).alias("skewness"),
                      F.when(~flat, F.col("_kurt")).alias("kurtosis"))


def histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width bins between min and max; bin k holds lo + k w <= x < lo + (k + 1) w.

    The last bin also holds the maximum; when all values are equal every value
    is in bin 0.  Empty bins are reported with count 0.
    """
    spark = df.sparkSession
    x = F.col(value)
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"),
                               F.lit(0).cast("long").alias("count"))
    width = (float(hi) - float(lo)) / bins
    lo_l, w_l = F.lit(float(lo)), F.lit(width)
    if width > 0:
        k = F.floor((x - lo_l) / w_l).cast("int")
        k = F.when(x < lo_l + k * w_l, k - 1).when(x >= lo_l + (k + 1) * w_l, k + 1).otherwise(k)
        k = F.least(F.greatest(k, F.lit(0)), F.lit(bins - 1))
    else:
        k = F.lit(0)
    counts = df.where(x.isNotNull()).groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    b = F.col("bin")
    return all_bins.join(counts, "bin", "left").select(
        "bin", (lo_l + b * w_l).alias("lower"), (lo_l + (b + 1) * w_l).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def centered_deviations(df: DataFrame, value: str, group_cols: Sequence[str],
                        exponent: float = 2.0) -> DataFrame:
    """(x - group mean)^exponent beside each non-NULL value.

    The group means are stored and joined back on the group key (NULL keys match
    each other), so the planner knows their size and a hot group isn't shuffled.
    """
    means = materialize(df.groupBy(*group_cols).agg(F.avg(value).alias("_mean")), df.sparkSession, "group_means")
    rows = df.where(F.col(value).isNotNull())
    if group_cols:
        cond = [rows[c].eqNullSafe(means[c]) for c in group_cols]
        joined = rows.join(means, on=cond, how="left").select(rows["*"], means["_mean"])
    else:
        mean = means.first()["_mean"]
        joined = rows.withColumn("_mean", F.lit(mean))
    return joined.withColumn("deviation", F.pow(F.col(value) - F.col("_mean"), F.lit(exponent))) \
        .drop("_mean")


def _gram_pass(means: list[float]):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        mu = np.asarray(means, dtype=np.float64)
        d = len(mu)
        gram = np.zeros((d, d))
        n = 0
        for batch in batches:
            vecs = batch.column(0).to_pylist()
            rows = [v for v in vecs if v is not None]
            if not rows:
                continue
            x = np.asarray(rows, dtype=np.float64) - mu
            gram += x.T @ x
            n += x.shape[0]
        if n:
            ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
            yield pa.RecordBatch.from_arrays(
                [pa.array(ii.ravel().astype(np.int32)), pa.array(jj.ravel().astype(np.int32)),
                 pa.array(gram.ravel())], names=["i", "j", "s"])

    return run


def covariance_matrix(df: DataFrame, vector: str) -> DataFrame:
    """Sample covariance (i, j, covariance) of a fixed-width vector column, both orders.

    Means come from one aggregate; each partition then adds up its centred
    Gram matrix in NumPy and emits d x d partial sums, which Spark adds up per
    (i, j).  Shuffled data is d^2 numbers per partition, independent of rows.
    """
    spark = df.sparkSession
    vecs = df.select(F.transform(vector, lambda v: v.cast("double")).alias("v")) \
        .where(F.col("v").isNotNull())
    per_dim = vecs.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("m"))
    dims = sorted((r["i"], r["m"]) for r in per_dim.collect())
    n = vecs.count()
    means = [m for _, m in dims]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                           T.StructField("s", T.DoubleType())])
    sums = vecs.mapInArrow(_gram_pass(means), schema).groupBy("i", "j").agg(F.sum("s").alias("s"))
    cov = F.col("s") / F.lit(n - 1) if n >= 2 else F.lit(None).cast("double")
    if not means:
        return spark.createDataFrame([], "i int, j int, covariance double")
    return sums.select("i", "j", cov.alias("covariance"))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls) for every column, from one aggregate pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return agg.unpivot([], df.columns, "column_name", "nulls") if df.columns else agg
