import datetime as dt

import pytest
from pyspark.sql import Row

from ranklab.functions.coupon import coupon_row_feature_columns, parse_day
from ranklab.plans import coupon
from ranklab.sources.coupon_log import normalize_coupon_log
from tests.oracle import assert_matches

JOBS = [
    ("coupon_log_ingest", coupon.COUPON_LOG_INGEST_SQL),
    ("coupon_row_features", coupon.COUPON_ROW_FEATURES_SQL),
    ("coupon_history_cut", coupon.COUPON_HISTORY_CUT_SQL),
    ("user_profile", coupon.USER_PROFILE_SQL),
    ("merchant_profile", coupon.MERCHANT_PROFILE_SQL),
    ("user_merchant_profile", coupon.USER_MERCHANT_PROFILE_SQL),
    ("coupon_training_set", coupon.COUPON_TRAINING_SET_SQL),
    ("daily_coupon_counts", coupon.DAILY_COUPON_COUNTS_SQL),
    ("label_distribution", coupon.LABEL_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, small_root, name, sql):
    assert_matches(getattr(coupon, name)(spark, small_root), small_root, sql)


def test_training_set_mid_scale(spark, mid_root):
    n = assert_matches(coupon.coupon_training_set(spark, mid_root), mid_root,
                       coupon.COUPON_TRAINING_SET_SQL)
    assert n > 0


def test_worked_examples(spark):
    rows = [Row(discount_rate="20:5", date_received="20160515", date_used="20160530"),
            Row(discount_rate="0.95", date_received="20160516.0", date_used="20160601"),
            Row(discount_rate=None, date_received=None, date_used="20160601"),
            Row(discount_rate="fixed", date_received="20160516", date_used=None)]
    df = spark.createDataFrame(rows).select(
        "discount_rate",
        parse_day("date_received").alias("date_received"),
        parse_day("date_used").alias("date_used"))
    out = df.withColumns(coupon_row_feature_columns()).collect()
    assert (out[0].discount_rate_value, out[0].discount_threshold, out[0].discount_reduction,
            out[0].discount_type) == (0.75, 20.0, 5.0, 1)
    assert (out[0].weekday, out[0].day, out[0].weekday_type, out[0].label) == (7, 15, 1, 1)
    assert (out[1].discount_rate_value, out[1].discount_type) == (0.95, 0)
    assert (out[1].weekday, out[1].day, out[1].weekday_type, out[1].label) == (1, 16, 0, 0)
    assert (out[2].discount_rate_value, out[2].discount_type, out[2].weekday_type,
            out[2].label) == (1.0, None, 0, -1)
    assert (out[3].discount_rate_value, out[3].discount_threshold, out[3].discount_type) == \
        (None, 0.0, None)


def test_bad_dates_are_quarantined(spark):
    rows = [(1, 10, 20, 5, " NULL ", 3, "20160231", None, dt.datetime(2016, 3, 1)),
            (2, 10, 20, 5, "20:5", None, "20160301.0", "null", dt.datetime(2016, 3, 2)),
            (3, 10, 20, None, None, 1, None, "2016-03-05", dt.datetime(2016, 3, 6))]
    raw = spark.createDataFrame(rows, "row_id long, user_id long, merchant_id long, "
                                "coupon_id long, discount_rate string, distance int, "
                                "date_received string, date_used string, loaded_at timestamp_ntz")
    out = {r.row_id: r for r in normalize_coupon_log(raw).collect()}
    assert out[1].status == "quarantine" and out[1].discount_rate is None
    assert out[2].status == "clean" and out[2].date_received == dt.date(2016, 3, 1)
    assert out[2].date_used is None
    assert out[3].status == "quarantine"
