import numpy as np
import pytest
from pyspark.sql import functions as F

from ranklab.operators import rating_factors
from ranklab.plans import ratings
from tests.oracle import assert_matches

JOBS = [
    ("token_vocabulary", ratings.TOKEN_VOCABULARY_SQL),
    ("recency_rank", ratings.RECENCY_RANK_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, mid_root, name, sql):
    assert_matches(getattr(ratings, name)(spark, mid_root), mid_root, sql)


def test_strip_title_year(spark):
    df = spark.createDataFrame([("Toy Story (1995)",), ("Brackets (a) (12)",), ("No year",)], "t string")
    got = [r.c for r in df.select(ratings.strip_title_year(F.col("t")).alias("c")).collect()]
    assert got == ["Toy Story ", "Brackets (a) ", "No year"]


def test_training_set_shapes(spark, small_root):
    ts = ratings.rating_training_set(spark, small_root)
    rows = ts.collect()
    assert rows and all(len(r.genre_ids) == 18 and len(r.title_ids) == 15 for r in rows)
    distinct = ratings.distinct_ratings(spark, small_root)
    users = spark.read.parquet(f"{small_root}/movie_users.parquet").select("user_id")
    assert len(rows) == distinct.join(users, "user_id").count()


def test_interaction_matrix_indices(spark, small_root):
    rows = ratings.interaction_matrix(spark, small_root).collect()
    train = [r for r in rows if r.split == "train"]
    assert all(len(r.indices) == 2 for r in train)
    width = max(i for r in train for i in r.indices) + 1
    n_users = len({r.user_id for r in train})
    assert all(r.indices[0] < n_users <= r.indices[1] < width for r in train)


def test_shuffle_batches_is_a_permutation(spark, small_root):
    out = ratings.shuffle_batches(spark, small_root, epochs=2, batch_size=7)
    n = ratings.rating_training_set(spark, small_root).count()
    per_epoch = {r.epoch: (r.c, r.mx) for r in out.groupBy("epoch").agg(
        F.count("*").alias("c"), F.max("position").alias("mx")).collect()}
    assert per_epoch == {0: (n, n - 1), 1: (n, n - 1)}
    dropped = ratings.shuffle_batches(spark, small_root, epochs=1, batch_size=7, drop_last=True)
    assert dropped.count() == (n // 7) * 7


def test_fm_beats_mean(spark, mid_root):
    out = ratings.fm_rating_regression(spark, mid_root).toPandas()
    rmse = ((out.prediction - out.rating) ** 2).mean() ** 0.5
    base = ((out.rating - out.rating.mean()) ** 2).mean() ** 0.5
    assert rmse < base


def test_pool_embeddings(spark, small_root):
    rows = ratings.pool_embeddings(spark, small_root).collect()
    with_vec = [r for r in rows if r.sum_vector is not None]
    assert with_vec and all(len(r.mean_vector) == 64 for r in with_vec)


def test_factors_express_tastes_and_minimise_the_penalised_error(spark):
    """Made-up ratings: each half of the users likes the movies that the other half dislikes."""
    rows = [(u if u else None, m, 4 if u % 2 == m % 2 else 2) for u in range(30) for m in range(12) if (u + m) % 5]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int").repartition(3)
    penalty = 0.002
    mean, users, movies = rating_factors.fit(df, 2, penalty, rounds=30)
    u, m = ({r[0]: np.array(r.weights) for r in t.collect()} for t in (users, movies))
    assert len(u) == 30 and len(m) == 12 and mean == pytest.approx(sum(r[2] for r in rows) / len(rows))
    error = {(a, b): mean + u[a][0] + m[b][0] + u[a][1:] @ m[b][1:] - r for a, b, r in rows}
    assert max(map(abs, error.values())) < 0.3
    for a in u:
        slope = sum(e * np.append(1, m[b][1:]) for (c, b), e in error.items() if c == a) + penalty * len(rows) / 2 * u[a]
        assert np.allclose(slope, 0, atol=1e-9)
