"""Movie-rating jobs: vocabularies, the joined training set, recency ranks,
one-hot design rows, a factorization machine, pooled genre vectors and
reproducible batch orders.

Users and movies are dimensions; each is transformed once per entity
(recoding, title cleaning, tokenising, padding) before it is joined to the
ratings fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.functions import arrays as A
from ranklab.operators import embeddings, rating_factors, splits
from ranklab.operators.ordering import running_totals
from ranklab.session import materialize, work_path
from ranklab.sources.tables import read_table

PAD = "<PAD>"
GENRE_LENGTH = 18
TITLE_LENGTH = 15
# Age bracket codes of the rating users, in ascending order; the rank is the model input.
AGE_CODES = [1, 18, 25, 35, 45, 50, 56]
SPLIT_SEED = 42
FACTORS, PENALTY = 10, 0.001


def strip_title_year(title: F.Column) -> F.Column:
    """Remove a final '(digits)', keeping the space before it; other titles stay."""
    return F.regexp_replace(title, r"\([0-9]+\)$", "")


def genre_tokens(genres: F.Column) -> F.Column:
    return F.filter(F.split(genres, r"\|"), lambda t: t != "")


def title_tokens(title_clean: F.Column) -> F.Column:
    return F.filter(F.split(title_clean, " "), lambda t: t != "")


def distinct_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with exact copy rows removed (distinct ratings of one pair all stay)."""
    return read_table(spark, root, "movie_ratings").distinct()


def vocabularies(movies: DataFrame) -> DataFrame:
    """(kind, token, token_id): '<PAD>' is 0, tokens 1.. in ascending binary order per kind."""
    spark = movies.sparkSession
    tokens = (movies.select(F.lit("genre").alias("kind"),
                            F.explode(genre_tokens(F.col("genres"))).alias("token"))
              .unionByName(movies.select(F.lit("title").alias("kind"), F.explode(
                  title_tokens(strip_title_year(F.col("title")))).alias("token")))
              .distinct())
    numbered = running_totals(tokens, order_by=[F.col("token").asc()], partition_by=["kind"])
    pads = spark.createDataFrame([("genre", PAD, 0), ("title", PAD, 0)],
                                 "kind string, token string, token_id int")
    return pads.unionByName(numbered.select("kind", "token",
                                            F.col("position").cast("int").alias("token_id")))


def token_ids(movies: DataFrame, vocab: DataFrame, kind: str, tokens: F.Column,
              length: int, out: str) -> DataFrame:
    """Per movie: token ids in token order, right-padded with 0 to ``length``, longer cut."""
    exploded = movies.select("movie_id", F.posexplode(tokens).alias("_pos", "token"))
    ids = vocab.where(F.col("kind") == kind).select("token", "token_id")
    joined = exploded.join(ids, "token", "left")
    grouped = joined.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "token_id"))).alias("_items"))
    padded = F.slice(F.concat(F.transform("_items", lambda s: s["token_id"]),
                              F.array_repeat(F.lit(0), length)), 1, length)
    return grouped.select("movie_id", padded.alias(out))


def encoded_movies(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """Movies with the cleaned title and padded genre and title id arrays (once per movie)."""
    cleaned = movies.select("movie_id", "genres",
                            strip_title_year(F.col("title")).alias("title_clean"))
    g = token_ids(cleaned, vocab, "genre", genre_tokens(F.col("genres")), GENRE_LENGTH,
                  "genre_ids")
    t = token_ids(cleaned, vocab, "title", title_tokens(F.col("title_clean")), TITLE_LENGTH,
                  "title_ids")
    def empty(n: int) -> F.Column:
        return F.array_repeat(F.lit(0), n)

    return (cleaned.join(g, "movie_id", "left").join(t, "movie_id", "left")
            .select("movie_id", "title_clean",
                    F.coalesce("genre_ids", empty(GENRE_LENGTH)).alias("genre_ids"),
                    F.coalesce("title_ids", empty(TITLE_LENGTH)).alias("title_ids")))


def encoded_users(users: DataFrame) -> DataFrame:
    """Gender M 0 / F 1 and age code rank 0..6."""
    codes = F.array(*[F.lit(c) for c in AGE_CODES])
    return users.select(
        "user_id",
        F.when(F.col("gender") == "M", 0).when(F.col("gender") == "F", 1).cast("int")
        .alias("gender"),
        (F.array_position(codes, F.col("age")) - 1).cast("int").alias("age"),
        "occupation_id")


def training_set(spark: SparkSession, root: str) -> DataFrame:
    movies = read_table(spark, root, "movies")
    vocab = vocabularies(movies)
    enc_movies = materialize(encoded_movies(movies, vocab), spark, "encoded_movies")
    users = encoded_users(read_table(spark, root, "movie_users"))
    ratings = distinct_ratings(spark, root)
    joined = ratings.join(users, "user_id", "inner").join(enc_movies, "movie_id", "inner")
    return joined.select("user_id", "movie_id", "gender", "age", "occupation_id", "title_clean",
                         "genre_ids", "title_ids", "rating", "ts")


def design_rows(ratings: DataFrame) -> DataFrame:
    """90/10 split by (user, movie, ts) and one-hot indices fixed by the training rows."""
    split = splits.random_split(ratings, ["user_id", "movie_id", "ts"], 0.1, SPLIT_SEED)
    split = materialize(split, ratings.sparkSession, "rating_split")
    train = split.where(F.col("split") == "train")
    users = running_totals(train.select("user_id").distinct(), order_by=[F.col("user_id").asc()])
    movies = running_totals(train.select("movie_id").distinct(),
                            order_by=[F.col("movie_id").asc()])
    n_users = users.count()
    u = users.select("user_id", (F.col("position") - 1).cast("int").alias("_u"))
    m = movies.select("movie_id", (F.col("position") - 1 + n_users).cast("int").alias("_m"))
    joined = split.join(u, "user_id", "left").join(m, "movie_id", "left")
    indices = F.filter(F.array(F.col("_u"), F.col("_m")), lambda x: x.isNotNull())
    return joined.select("user_id", "movie_id", "ts", "split", indices.alias("indices"), "rating")


# ---------------------------------------------------------------- registered jobs


def token_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Genre and title-word vocabularies with padding as id 0."""
    return vocabularies(read_table(spark, root, "movies"))


def rating_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Ratings joined with recoded users and tokenised movies, written and read back."""
    return materialize(training_set(spark, root), spark, "rating_training_set")


def recency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ratings numbered 1.. newest first (ties: movie_id, then rating)."""
    ranked = running_totals(distinct_ratings(spark, root),
                            order_by=[F.col("ts").desc(), F.col("movie_id").asc(),
                                      F.col("rating").asc()],
                            partition_by=["user_id"], position_col="recency")
    return ranked.select("user_id", "movie_id", "rating", "ts",
                         F.col("recency").cast("int").alias("recency"))


def interaction_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One-hot user and movie indices per rating; the column space comes from training rows."""
    return design_rows(distinct_ratings(spark, root))


def fm_rating_regression(spark: SparkSession, root: str) -> DataFrame:
    """Second-order factorization machine (k = 10, L2 0.001) on user and movie one-hot rows.

    Test-rating predictions are returned; per-feature factors are written as
    tab-separated text lines, and the test MSE and RMSE beside them.
    """
    split = splits.random_split(distinct_ratings(spark, root), ["user_id", "movie_id", "ts"],
                                0.1, SPLIT_SEED)
    split = materialize(split, spark, "fm_rating_split")
    mean, users, movies = rating_factors.fit(split.where(F.col("split") == "train"), FACTORS, PENALTY)
    users, movies = (materialize(t, spark, "rating_weights") for t in (users, movies))
    out = work_path(spark, "fm_rating_regression")

    def lines(table: DataFrame, kind: str) -> DataFrame:
        name = F.concat(F.lit(f"{kind}_"), F.coalesce(F.col(f"{kind}_id").cast("string"), F.lit("")))
        return table.select(F.concat_ws("\t", name, F.transform(F.slice("weights", 2, FACTORS), lambda v: F.format_string("%.6f", v))))

    lines(users, "user").unionByName(lines(movies, "movie").toDF(*lines(users, "user").columns)).write.mode("overwrite").text(f"{out}/factors")
    # A user or movie that no training row has counts nothing.
    test = split.where(F.col("split") == "test")
    for table, key in ((users, "user_id"), (movies, "movie_id")):
        table = table.select(F.col(key).alias("_key"), F.col("weights").alias(f"_{key}"))
        test = test.join(table, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    u, m = F.col("_user_id"), F.col("_movie_id")
    pairs = A.dot(F.slice(u, 2, FACTORS), F.slice(m, 2, FACTORS))
    scored = materialize(test.select("user_id", "movie_id", "ts", "rating", (
        F.lit(mean) + F.coalesce(F.get(u, F.lit(0)), F.lit(0.0)) + F.coalesce(F.get(m, F.lit(0)), F.lit(0.0))
        + F.coalesce(pairs, F.lit(0.0))).alias("prediction")), spark, "fm_rating_predictions")
    scored.agg(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)).alias("mse")) \
        .withColumn("rmse", F.sqrt("mse")).write.mode("overwrite").json(f"{out}/report")
    return scored


def genre_vectors(spark: SparkSession, root: str, vocab: DataFrame) -> DataFrame:
    """Genre token id i >= 1 takes the embedding of the i-th smallest vec_id, as doubles."""
    emb = running_totals(read_table(spark, root, "embeddings").select("vec_id", "embedding"),
                         order_by=[F.col("vec_id").asc()])
    genres = vocab.where((F.col("kind") == "genre") & (F.col("token_id") >= 1))
    return genres.join(emb, genres["token_id"] == emb["position"]).select(
        "token_id", A.as_doubles(F.col("embedding")).alias("vector"))


def pool_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: element-wise mean and sum of its genre vectors; padding never counts."""
    movies = read_table(spark, root, "movies")
    vocab = vocabularies(movies)
    ids = movies.select("movie_id", genre_tokens(F.col("genres")).alias("tokens"))
    exploded = ids.select("movie_id", F.posexplode("tokens").alias("_pos", "token"))
    with_ids = exploded.join(vocab.where(F.col("kind") == "genre"), "token").select(
        "movie_id", "_pos", "token_id")
    per_movie = with_ids.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "token_id"))).alias("_items")).select(
        "movie_id", F.transform("_items", lambda s: s["token_id"]).alias("genre_ids"))
    looked = embeddings.lookup(per_movie, "movie_id", "genre_ids",
                               genre_vectors(spark, root, vocab), "token_id", "vector")
    pooled = looked.select("movie_id", embeddings.pool("vectors", "mean").alias("mean_vector"),
                           embeddings.pool("vectors", "sum").alias("sum_vector"))
    return movies.select("movie_id").join(pooled, "movie_id", "left")


def shuffle_batches(spark: SparkSession, root: str, seed: int = 42, epochs: int = 2,
                    batch_size: int = 256, drop_last: bool = False) -> DataFrame:
    """Per epoch: a seeded order of the training rows, positions and batch numbers."""
    rows = rating_training_set(spark, root).select("user_id", "movie_id", "ts", "rating")
    per_epoch = rows.select(F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"),
                            "*")
    keyed = per_epoch.withColumn("_draw", splits.seeded_hash(seed, "epoch", "user_id", "movie_id",
                                                             "ts", "rating"))
    ranked = running_totals(keyed, order_by=[F.col("_draw").asc(), F.col("user_id").asc(),
                                             F.col("movie_id").asc(), F.col("ts").asc(),
                                             F.col("rating").asc()],
                            partition_by=["epoch"])
    out = ranked.select(F.col("epoch").cast("int").alias("epoch"),
                        (F.col("position") - 1).alias("position"),
                        ((F.col("position") - 1) / batch_size).cast("long").alias("batch"),
                        "user_id", "movie_id", "ts", "rating")
    if drop_last:
        n = rows.count()
        out = out.where(F.col("position") < (n // batch_size) * batch_size)
    return out


# ------------------------------------------------------- reference SQL (DuckDB dialect)

TOKEN_VOCABULARY_SQL = r"""
WITH t AS (
  SELECT DISTINCT 'genre' AS kind, unnest(string_split(genres, '|')) AS token FROM movies
  UNION
  SELECT DISTINCT 'title', unnest(string_split(regexp_replace(title, '\([0-9]+\)$', ''), ' '))
  FROM movies),
n AS (SELECT kind, token FROM t WHERE token <> '')
SELECT kind, token,
  CAST(row_number() OVER (PARTITION BY kind ORDER BY token) AS INTEGER) AS token_id
FROM n
UNION ALL SELECT 'genre', '<PAD>', 0
UNION ALL SELECT 'title', '<PAD>', 0"""

RECENCY_RANK_SQL = """
SELECT user_id, movie_id, rating, ts,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id, rating) AS INTEGER)
    AS recency
FROM (SELECT DISTINCT * FROM movie_ratings)"""
