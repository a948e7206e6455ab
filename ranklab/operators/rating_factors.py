"""A factorization machine for ratings, whose design rows hold one user and one movie.

For such rows the model is the mean rating, a weight for the user and one for the movie, and the
product of their factors.  With the movies given, a user's weights are a least-squares solution over
the user's own ratings, which lie in one row, so they are worked out anew where they are needed.
Only the movies are common: Spark adds up their equations, and solving these gives the next round.
A round takes one pass over the ratings, however many users there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklab.operators.ordering import running_totals
from ranklab.session import materialize

ROUNDS = 10
USERS_AT_A_TIME = 32  # each rating adds a matrix of the weights


def _equations(other: np.ndarray, rating: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owners, and for each the sums over its ratings of the normal equations' matrix and right side.

    ``other`` has the weights of the other side of each rating, and ``rating`` is less the mean.
    """
    order = np.argsort(owner, kind="stable")
    other, rating, owner = other[order], rating[order], owner[order]
    known = np.column_stack([np.ones(len(other)), other[:, 1:]])
    terms = np.column_stack([(known[:, :, None] * known[:, None, :]).reshape(len(known), known.shape[1] ** 2),
                             known * (rating - other[:, 0])[:, None]])
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return owner[starts], np.add.reduceat(terms, starts)


def _solved(sums: np.ndarray, penalty: float) -> np.ndarray:
    size = int(sums.shape[1] ** 0.5)
    return np.linalg.solve(sums[:, :-size].reshape(-1, size, size) + penalty * np.eye(size), sums[:, -size:, None])[:, :, 0]


def _users(batches, movies: np.ndarray, penalty: float):
    """Some rows, the weights of their users, and the user, movie and value of each of their ratings."""
    for batch in batches:
        for at in range(0, len(batch), USERS_AT_A_TIME):
            part = batch.slice(at, USERS_AT_A_TIME)
            movie, rating = (part.column(c).flatten().to_numpy() for c in ("movies", "ratings"))
            user = np.repeat(np.arange(len(part)), part.column("movies").value_lengths().to_numpy())
            yield part, _solved(_equations(movies[movie], rating, user)[1], penalty), user, movie, rating


def _next_movies(rows: DataFrame, movies: np.ndarray, penalty: float) -> np.ndarray:
    shared = rows.sparkSession.sparkContext.broadcast(movies)
    size = movies.shape[1] * (movies.shape[1] + 1)
    names = [f"sum_{i}" for i in range(size)]

    def add(batches):
        total = np.zeros((len(shared.value), size))
        for _, users, user, movie, rating in _users(batches, shared.value, penalty):
            met, sums = _equations(users[user], rating, movie)
            total[met] += sums
        met = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, total[met].T)], ["movie", *names])

    sums = rows.mapInArrow(add, "movie long, " + ", ".join(f"{n} double" for n in names)) \
        .groupBy("movie").agg(*[F.sum(n).alias(n) for n in names]).toPandas().sort_values("movie")
    shared.unpersist()
    return _solved(sums[names].to_numpy(), penalty)


def fit(ratings: DataFrame, factors: int, penalty: float, rounds: int = ROUNDS, seed: int = 7) -> tuple[float, DataFrame, DataFrame]:
    """The mean rating, and the ``weights`` of every user and of every movie: the weight, then the factors.

    They minimise the mean squared error plus half the ``penalty`` times the sum of all squared weights.
    """
    spark = ratings.sparkSession
    ratings = ratings.where("rating IS NOT NULL")
    mean, count = ratings.agg(F.avg("rating"), F.count("rating")).first()
    mean, penalty = mean or 0.0, penalty * max(count, 1) / 2
    known = materialize(running_totals(ratings.select("movie_id").distinct(), order_by=[F.col("movie_id").asc()]), spark, "rated_movies")
    index = F.broadcast(known.select(F.col("movie_id").alias("_movie"), (F.col("position") - 1).cast("int").alias("movie")))
    movies = np.random.default_rng(seed).normal(0, 0.1, (known.count(), 1 + factors))
    rows = materialize(
        ratings.join(index, F.col("movie_id").eqNullSafe(F.col("_movie")))
        .groupBy("user_id").agg(F.collect_list(F.struct("movie", (F.col("rating") - mean).alias("rating"))).alias("r"))
        .select("user_id", F.col("r.movie").alias("movies"), F.col("r.rating").alias("ratings")), spark, "ratings_by_user")
    for _ in range(rounds if count else 0):
        movies = _next_movies(rows, movies, penalty)
    shared = spark.sparkContext.broadcast(movies)

    def solve(batches):
        for part, users, *_ in _users(batches, shared.value, penalty):
            yield pa.RecordBatch.from_arrays([part.column("user_id"), pa.array(list(users), pa.list_(pa.float64()))], ["user_id", "weights"])

    weights = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(movies)], "movie int, weights array<double>")
    return mean, rows.mapInArrow(solve, "user_id long, weights array<double>"), \
        known.join(weights, F.col("position") - 1 == F.col("movie")).select("movie_id", "weights")
