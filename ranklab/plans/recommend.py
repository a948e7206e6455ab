"""Similar movies, and movies recommended to every user by a model of the ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklab.operators import rating_blocks, splits
from ranklab.plans.ratings import distinct_ratings, recency_rank
from ranklab.session import materialize, work_path
from ranklab.sources.tables import read_table

BEST = 10
LEAST_COMMON_USERS = 3
FACTORS = 8
# Ratings that a movie's and a user's mean count besides their own, which pulls rare ones to the average.
MOVIE_PRIOR, USER_PRIOR = 5, 10


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per user and movie: the latest, of equally late ones the highest."""
    return ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating")).alias("r")) \
        .select("user_id", "movie_id", F.col("r.rating").alias("rating"))


def most_similar(ratings: DataFrame, k: int = BEST, least_common: int = LEAST_COMMON_USERS) -> DataFrame:
    """For each movie the ``k`` with the highest cosine of their ratings, from ``least_common`` common users on.

    ``ratings`` has one rating per user and movie.  Ties go to more common users, then to the smaller id.
    """
    spark = ratings.sparkSession
    numbers = rating_blocks.numbered(ratings, "movie_id", "m")
    ratings = materialize(ratings.join(numbers, "movie_id"), spark, "numbered_ratings")
    lengths = ratings.groupBy("m", "movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
    sides = [lengths.select(F.col("m").alias(s), F.col("movie_id").alias(f"id_{s}"), F.col("length").alias(f"length_{s}")) for s in "ab"]
    pairs = rating_blocks.common_ratings(ratings).where(F.col("common") >= least_common).join(sides[0], "a").join(sides[1], "b") \
        .withColumn("similarity", F.round(F.col("dot") / (F.col("length_a") * F.col("length_b")), 9))
    both = pairs.select(F.explode(F.array(*[F.struct(
        F.col(f"id_{x}").alias("movie_id"), F.col(f"id_{y}").alias("similar_id"), "similarity", F.col("common").alias("common_users"))
        for x, y in ("ab", "ba")])).alias("p")).select("p.*")
    order = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), F.col("common_users").desc(), "similar_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("movie_id", "rank", "similar_id", "similarity", "common_users")


def rating_model(ratings: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors of ``users`` and of the rated movies whose products are the ratings expected.

    A rating is the general mean, plus how far the movie and the user lie from it, plus the product of
    factors fitted to what remains by alternating least squares.  Users without ratings get the first two.
    """
    spark = ratings.sparkSession
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    movies = materialize(ratings.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mean) / (F.count("*") + MOVIE_PRIOR)).alias("movie_bias")), spark, "movie_means")
    rest = ratings.join(movies, "movie_id").withColumn("rest", F.col("rating") - mean - F.col("movie_bias"))
    people = materialize(rest.groupBy("user_id").agg((F.sum("rest") / (F.count("*") + USER_PRIOR)).alias("user_bias")), spark, "user_means")
    u, m = rating_blocks.numbered(people, "user_id", "u"), rating_blocks.numbered(movies, "movie_id", "m")
    rest = rest.join(people, "user_id").join(u, "user_id").join(m, "movie_id") \
        .select("u", "m", (F.col("rest") - F.col("user_bias")).cast("float").alias("rest"))
    model = ALS(rank=FACTORS, maxIter=8, regParam=0.3, userCol="u", itemCol="m", ratingCol="rest", seed=7) \
        .fit(materialize(rest, spark, "rating_rests"))
    none = F.array(*[F.lit(0.0)] * FACTORS)

    def vectors(rows, numbers, key, factors, number, tail):
        known = factors.select(F.col("id").alias(number), F.col("features").cast("array<double>").alias("f"))
        rows = rows.join(numbers, key, "left").join(known, number, "left")
        return materialize(rows.select(key, F.concat(F.coalesce("f", none), F.array(*tail)).alias("vector")), spark, "rating_vectors")

    everyone = users.select("user_id").distinct().join(people, "user_id", "left")
    own = F.coalesce("user_bias", F.lit(0.0)) + mean
    return (vectors(everyone, u, "user_id", model.userFactors, "u", [own, F.lit(1.0)]),
            vectors(movies, m, "movie_id", model.itemFactors, "m", [F.lit(1.0), F.col("movie_bias")]))


def held_out_error(ratings: DataFrame, seed: int = 42) -> DataFrame:
    """Root mean squared error of the model and of the mean alone, on the fifth of the rows not fitted."""
    rows = splits.random_split(ratings, ["user_id", "movie_id", "ts", "rating"], 0.2, seed)
    rows = materialize(rows, ratings.sparkSession, "split_ratings")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    users, movies = rating_model(train, test)
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    product = F.aggregate(F.zip_with("vector", "other", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    scored = test.join(users, "user_id").join(movies.withColumnRenamed("vector", "other"), "movie_id", "left") \
        .withColumn("predicted", F.coalesce(product, F.lit(mean)))
    return scored.agg(F.count("*").alias("rows"), F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("rating"), 2))).alias("rmse"),
                      F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("rmse_of_mean"))


def newest_held_out(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): the newest fifth of each user's rows, rounded down, is held out."""
    many = ranked.groupBy("user_id").agg(F.count("*").alias("_n"))
    rows = materialize(ranked.join(many, "user_id").withColumn("held", F.col("recency") <= F.floor(F.col("_n") / 5)).drop("_n"),
                       ranked.sparkSession, "ratings_by_age")
    return rows.where("NOT held"), rows.where("held")


def backtest(train: DataFrame, held: DataFrame, k: int = BEST) -> DataFrame:
    """Hits and discounted gain of ``k`` recommendations per user, by the rating model and by popularity.

    Relevant are the movies that a user rated 4 or 5 in ``held`` and not at all in ``train``; users without
    one are left out.  Both ways see ``train`` only and recommend movies that the user has not rated there.
    """
    spark = train.sparkSession
    new = held.where("rating >= 4").join(train, ["user_id", "movie_id"], "left_anti")
    relevant = materialize(new.groupBy("user_id").agg(F.array_sort(F.collect_set("movie_id")).alias("relevant")), spark, "relevant_movies")
    users = relevant.select("user_id")
    raters = train.groupBy("movie_id").agg(F.array(F.count_distinct("user_id").cast("double")).alias("vector"))
    ways = {"personal": rating_model(train, users), "popular": (users.withColumn("vector", F.array(F.lit(1.0))), raters)}
    best = None
    for name, (people, movies) in ways.items():
        own = rating_blocks.best_unrated(people, movies, train, k).groupBy("user_id") \
            .agg(F.array_sort(F.collect_list(F.struct("rank", "movie_id"))).alias("own")) \
            .select("user_id", F.col("own.movie_id").alias("recommended"))
        own = relevant.join(own, "user_id", "left").withColumn("model", F.lit(name))
        best = own if best is None else best.unionByName(own)

    def total(gains):
        return F.aggregate(gains, F.lit(0.0), lambda a, b: a + b)

    found = total(F.transform("recommended", lambda m, i: F.when(F.array_contains("relevant", m), 1 / F.log2(i + 2.0)).otherwise(0.0)))
    ideal = total(F.transform(F.sequence(F.lit(1), F.least(F.lit(k), F.size("relevant"))), lambda place: 1 / F.log2(place + 1.0)))
    return best.withColumn("recommended", F.coalesce("recommended", F.array().cast("array<bigint>"))).select(
        "model", "user_id", "recommended", "relevant", F.size(F.array_intersect("recommended", "relevant")).alias("hits"), (found / ideal).alias("ndcg"))


# ---------------------------------------------------------------- registered jobs


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies most similar to each by the ratings of the users who rated both."""
    return most_similar(latest_ratings(read_table(spark, root, "movie_ratings")))


def movie_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unrated movies for every user, best first; the model's held-out error is written beside them."""
    ratings = materialize(distinct_ratings(spark, root), spark, "distinct_ratings")
    held_out_error(ratings).write.json(work_path(spark, "recommendation_error"))
    users, movies = rating_model(ratings, read_table(spark, root, "movie_users"))
    movies = movies.join(read_table(spark, root, "movies").select("movie_id"), "movie_id", "left_semi")
    return rating_blocks.best_unrated(users, movies, ratings, BEST)


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations tested on each user's newest ratings; the mean gain of both ways is written beside them."""
    tested = materialize(backtest(*newest_held_out(recency_rank(spark, root))), spark, "recommendation_backtest")
    tested.groupBy("model").agg(F.avg("ndcg").alias("mean_ndcg"), F.count("*").alias("users")) \
        .write.json(work_path(spark, "recommendation_gain"))
    return tested


# ------------------------------------------------------- reference SQL (DuckDB dialect)

SIMILAR_MOVIES_SQL = """
WITH r AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating FROM movie_ratings GROUP BY ALL),
l AS (SELECT movie_id, sqrt(sum(rating * rating)) AS length FROM r GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.rating * b.rating) AS dot, count(*) AS common_users
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT p.movie_id, similar_id, round(dot / (x.length * y.length), 9) AS similarity, common_users
      FROM p JOIN l x ON x.movie_id = p.movie_id JOIN l y ON y.movie_id = similar_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, common_users DESC, similar_id) AS INTEGER) AS rank,
  similar_id, similarity, common_users
FROM s QUALIFY rank <= 10"""
