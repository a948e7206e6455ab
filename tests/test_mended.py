"""Cases that small or odd inputs bring up in shared operators."""

import pytest
from pyspark.sql import functions as F
from ranklab.operators.ordering import position_sums, running_totals
from ranklab.plans import scoring
from tests.oracle import assert_matches


def test_large_neighbouring_keys_stay_apart_beside_null(spark):
    big = 2 ** 60
    df = spark.createDataFrame([(k, n) for k in (None, big, big + 1) for n in range(3)], "k long, n int")
    got = running_totals(df, [F.col("n").asc()], ["k"], num_partitions=1).collect()
    assert all(r.position == r.n + 1 for r in got) and len(got) == 9


def test_roc_curve_matches_reference_sql(spark, small_root):
    assert_matches(scoring.roc_curve(spark, small_root), small_root, scoring.ROC_CURVE_SQL)


def test_position_sums_store_no_rows(spark, monkeypatch):
    rows = [(g, n, (n * 7) % 3) for g in (None, 1, 2) for n in range(40 if g == 1 else 5)]
    df = spark.createDataFrame(rows, "k long, n int, v int").repartition(4)
    want = {g: (sum(1 for r in rows if r[0] == g), sum(r[2] for r in rows if r[0] == g), sum(r[2] * (r[1] + 1) for r in rows if r[0] == g))
            for g in (None, 1, 2)}
    monkeypatch.setattr("ranklab.operators.ordering.materialize", None)
    for parts in (1, 7):
        got = position_sums(df, [F.col("n").asc()], "v", ["k"], parts).collect()
        assert {r.k: (r.rows, r.total, r.weighted) for r in got} == want
    assert position_sums(df.where("k = 1"), [F.col("n").asc()], "v").first()[:] == want[1]
