"""Products of the user-by-movie rating matrix, cut into blocks that Spark deals over its tasks.

A block holds the ratings of some hundred users for some hundred movies.  However many movies one
user has rated, or users one movie has, no task gets more than a block of them at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklab.operators.ordering import running_totals
from ranklab.session import materialize

USERS, MOVIES = 512, 512
BLOCK_ROWS = 32  # blocks that a Python worker gets at a time


def numbered(ids: DataFrame, column: str, out: str) -> DataFrame:
    """The distinct values of ``column`` with a number from 0 in their order."""
    values = running_totals(ids.select(column).distinct(), order_by=[F.col(column).asc()])
    return materialize(values.select(column, (F.col("position") - 1).cast("int").alias(out)), ids.sparkSession, "numbered")


def rating_blocks(ratings: DataFrame, movie_number: str = "m") -> DataFrame:
    """``ub``, ``mb`` and the block's ratings as arrays ``users``, ``movies`` (places in the block) and ``ratings``."""
    blocks = max(1, -(-ratings.select("user_id").distinct().count() // USERS))
    return ratings.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("ub"), F.expr(f"{movie_number} div {MOVIES}").alias("mb")) \
        .agg(F.collect_list(F.struct(F.col("user_id").alias("u"), (F.col(movie_number) % MOVIES).alias("m"), F.col("rating").alias("r")))
             .alias("own")) \
        .select("ub", "mb", F.col("own.u").alias("users"), F.col("own.m").alias("movies"), F.col("own.r").alias("ratings"))


def _dense(users: np.ndarray, batch: pa.RecordBatch, row: int, side: str) -> np.ndarray:
    """Ratings by user and movie of one block; 0 where there is none."""
    own, movies, ratings = (batch.column(f"{c}_{side}")[row].values.to_numpy() for c in ("users", "movies", "ratings"))
    out = np.zeros((len(users), MOVIES), np.float32)
    out[np.searchsorted(users, own), movies] = ratings
    return out


def _products(batches):
    """Sums the products of all user blocks for one pair of movie blocks before it emits them."""
    now, total = None, None

    def rows():
        a, b = np.nonzero(total[1])
        if now[0] == now[1]:
            a, b = a[a < b], b[a < b]
        return pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (a + now[0] * MOVIES, b + now[1] * MOVIES, total[0][a, b], total[1][a, b])],
            ["a", "b", "dot", "common"])

    for batch in batches:
        for i, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ("mb_a", "mb_b", "slice")), strict=True)):
            if key != now:
                if now:
                    yield rows()
                now, total = key, np.zeros((2, MOVIES, MOVIES))
            users = np.unique(np.concatenate([batch.column(f"users_{s}")[i].values.to_numpy() for s in "ab"]))
            a, b = _dense(users, batch, i, "a"), _dense(users, batch, i, "b")
            total[0] += a.T @ b
            total[1] += (a > 0).astype(np.float32).T @ (b > 0).astype(np.float32)
    if now:
        yield rows()


def common_ratings(ratings: DataFrame, movie_number: str = "m") -> DataFrame:
    """For movie numbers ``a`` < ``b``: ``dot``, the sum of the products of users' ratings, and ``common`` users.

    ``ratings`` has one positive whole ``rating`` per ``user_id`` and movie number.  This is the matrix of
    ratings multiplied by itself: each pair of movie blocks is one product, summed over the user blocks.
    """
    spark = ratings.sparkSession
    blocks = materialize(rating_blocks(ratings, movie_number), spark, "rating_blocks")
    across = (blocks.agg(F.max("mb")).first()[0] or 0) + 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, 2 * tasks // (across * (across + 1) // 2))
    sides = [blocks.select("ub", *[F.col(c).alias(f"{c}_{s}") for c in blocks.columns if c != "ub"]) for s in "ab"]
    key = ["mb_a", "mb_b", "slice"]
    pairs = sides[0].join(sides[1], "ub").where("mb_a <= mb_b").withColumn("slice", F.col("ub") % slices) \
        .repartition(tasks, *key).sortWithinPartitions(*key)
    products = materialize(pairs.mapInArrow(_products, "a long, b long, dot long, common long"), spark, "rating_products", BLOCK_ROWS)
    return products.groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("common").alias("common"))


def best_unrated(users: DataFrame, movies: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """The ``k`` movies with the highest products of vectors per user, rated ones left out.

    ``users`` has ``user_id`` and ``vector``, ``movies`` has ``movie_id`` and ``vector``, ``rated`` pairs of ids.
    Ties go to the smaller ``movie_id``.  Every user block meets every movie block once; each such
    meeting leaves at most ``k`` movies a user.
    """
    spark = users.sparkSession
    numbers = numbered(movies, "movie_id", "m")
    across = max(1, -(-numbers.count() // MOVIES))
    blocks = max(1, -(-users.count() // USERS))
    block = F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("ub")
    movie_blocks = movies.join(numbers, "movie_id").groupBy(F.expr(f"m div {MOVIES}").alias("mb")) \
        .agg(F.array_sort(F.collect_list(F.struct("movie_id", "vector"))).alias("movies"))
    seen = rated.select("user_id", "movie_id").distinct().join(users, "user_id", "left_semi").join(numbers, "movie_id") \
        .groupBy(block, F.expr(f"m div {MOVIES}").alias("mb")) \
        .agg(F.collect_list(F.struct("user_id", (F.col("m") % MOVIES).alias("m"))).alias("rated"))
    meetings = users.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("user_id", "vector"))).alias("users")) \
        .withColumn("mb", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))).join(movie_blocks, "mb").join(seen, ["ub", "mb"], "left")

    def column(rows, name):
        flat = rows.values.field(name)
        return (flat.flatten().to_numpy().reshape(len(flat), -1)) if name == "vector" else flat.to_numpy()

    def choose(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                own, on_offer, gone = (batch.column(c)[i] for c in ("users", "movies", "rated"))
                ids, names = column(own, "user_id"), column(on_offer, "movie_id")
                scores = column(own, "vector") @ column(on_offer, "vector").T
                if gone.is_valid:
                    scores[np.searchsorted(ids, column(gone, "user_id")), column(gone, "m")] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                value = np.take_along_axis(scores, best, 1)
                keep = np.isfinite(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, keep.sum(axis=1))), pa.array(names[best][keep]), pa.array(value[keep])],
                    ["user_id", "movie_id", "predicted_rating"])

    best = materialize(meetings.select("users", "movies", "rated").mapInArrow(
        choose, "user_id long, movie_id long, predicted_rating double"), spark, "best_of_blocks", BLOCK_ROWS)
    order = Window.partitionBy("user_id").orderBy(F.col("predicted_rating").desc(), "movie_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("user_id", "rank", "movie_id", "predicted_rating")
