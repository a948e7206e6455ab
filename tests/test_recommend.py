import math
import random

from pyspark.sql import functions as F

from ranklab.operators import rating_blocks
from ranklab.plans import recommend
from ranklab.plans.ratings import distinct_ratings
from ranklab.sources.tables import read_table
from tests.oracle import assert_matches


def test_similar_movies_match_reference_sql(spark, small_root):
    assert assert_matches(recommend.similar_movies(spark, small_root), small_root, recommend.SIMILAR_MOVIES_SQL, digits=8) > 20


def test_products_with_a_user_who_rated_everything(spark):
    rng = random.Random(1)
    rows = {(0, m): rng.randint(1, 5) for m in range(1200)}  # made-up ratings; three blocks of movies
    rows |= {(rng.randrange(1, 1500), rng.randrange(1200)): rng.randint(1, 5) for _ in range(9000)}
    own = {}
    for (u, m), r in rows.items():
        own.setdefault(u, []).append((m, r))
    want = {}
    for rated in own.values():
        for a, x in rated:
            for b, y in rated:
                if a < b:
                    dot, common = want.get((a, b), (0, 0))
                    want[a, b] = dot + x * y, common + 1
    table = spark.createDataFrame([(u, m, r) for (u, m), r in rows.items()], "user_id long, m int, rating int")
    got = rating_blocks.common_ratings(table).toPandas()
    assert dict(zip(zip(got.a, got.b), zip(got["dot"], got.common))) == want


def test_recommendations(spark, mid_root):
    got = recommend.movie_recommendations(spark, mid_root).cache()
    users = read_table(spark, mid_root, "movie_users")
    assert got.groupBy("user_id").count().where("count = 10").count() == users.count()
    assert got.select("user_id", "movie_id").distinct().count() == got.count() == 10 * users.count()
    ratings = distinct_ratings(spark, mid_root)
    assert got.join(ratings, ["user_id", "movie_id"], "left_semi").count() == 0
    error = recommend.held_out_error(ratings).first()
    assert error.rows > 1000 and error.rmse < error.rmse_of_mean, error


def test_best_unrated_matches_a_full_sort(spark):
    rng = random.Random(3)
    users = {u: [rng.randint(0, 3) * 1.0, 1.0] for u in range(40)}
    movies = {m: [1.0, rng.randint(0, 4) * 1.0] for m in range(0, 2400, 2)}
    rated = {(u, m) for u in users for m in rng.sample(sorted(movies), rng.choice([0, 3, 1195]))}
    got = rating_blocks.best_unrated(spark.createDataFrame(list(users.items()), "user_id long, vector array<double>"),
                                     spark.createDataFrame(list(movies.items()), "movie_id long, vector array<double>"),
                                     spark.createDataFrame([*rated, (-1, 0), (99, 2)], "user_id long, movie_id long"), 10)  # two raters not asked about
    want = set()
    for u, x in users.items():
        free = sorted((-(x[0] + v[1]), m) for m, v in movies.items() if (u, m) not in rated)
        want |= {(u, n + 1, m, -s) for n, (s, m) in enumerate(free[:10])}
    assert {tuple(r) for r in got.collect()} == want
    assert got.where(F.col("rank") > 10).count() == 0


def test_backtest_matches_a_direct_version(spark):
    rng = random.Random(5)
    rows = {(u, m): (rng.randint(1, 5), rng.randrange(50)) for u in range(30) for m in rng.sample(range(40), rng.randint(2, 30))}  # made-up ratings
    ranked, train, held = [], {}, {}
    for u in range(30):
        own = sorted((-ts, m, r) for (v, m), (r, ts) in rows.items() if v == u)
        for i, (ts, m, r) in enumerate(own):
            ranked.append((u, m, r, -ts, i + 1))
            (held if i < len(own) // 5 else train).setdefault(u, {})[m] = r
    table = spark.createDataFrame(ranked, "user_id long, movie_id long, rating int, ts long, recency int")
    got = {(r.model, r.user_id): r for r in recommend.backtest(*recommend.newest_held_out(table)).collect()}
    relevant = {u: sorted(m for m, r in own.items() if r >= 4) for u, own in held.items()}
    assert set(got) == {(model, u) for u, own in relevant.items() if own for model in ("personal", "popular")}
    raters = {m: sum(m in own for own in train.values()) for own in train.values() for m in own}
    for (model, u), r in got.items():
        best = sorted((-n, m) for m, n in raters.items() if m not in train[u])[:10]
        assert model == "personal" or r.recommended == [m for _, m in best]
        assert len(set(r.recommended)) == len(best) and not set(r.recommended) & set(train[u]) and r.relevant == relevant[u]
        gains = [1 / math.log2(i + 2) for i, m in enumerate(r.recommended) if m in relevant[u]]
        assert r.hits == len(gains)
        assert abs(r.ndcg - sum(gains) / sum(1 / math.log2(i + 2) for i in range(min(10, len(relevant[u]))))) < 1e-9
