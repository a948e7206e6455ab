import pytest
from ranklab.plans import coupon
from tests.oracle import assert_matches

JOBS = [
    ("label_encode", coupon.LABEL_ENCODE_SQL),
    ("one_hot", coupon.ONE_HOT_SQL),
    ("narrow_types", coupon.NARROW_TYPES_SQL),
    ("user_recency_profile", coupon.USER_RECENCY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, small_root, name, sql):
    assert_matches(getattr(coupon, name)(spark, small_root), small_root, sql)


def test_narrow_integer_type_bounds():
    assert coupon.narrow_integer_type(-127, 126) == "TINYINT"
    assert coupon.narrow_integer_type(0, 127) == "SMALLINT"
    assert coupon.narrow_integer_type(None, None) == "TINYINT"
    assert coupon.narrow_integer_type(0, 2 ** 31) == "BIGINT"


def test_stratified_split_is_exact(spark, small_root):
    out = coupon.stratified_split(spark, small_root)
    counts = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    for label in {k[0] for k in counts}:
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) == int(n * 0.2 + 0.5)
    again = coupon.stratified_split(spark, small_root)
    assert out.exceptAll(again).count() == 0
