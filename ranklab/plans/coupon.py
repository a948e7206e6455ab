"""Coupon-redemption jobs: ingest, row features, time cut, profiles and the training set.

The question these jobs answer: for each coupon received in the sample
window, what was known beforehand about the user, the merchant and the pair,
and was the coupon used within 15 days?

Every job takes the data root that holds ``coupon_log.parquet`` and writes its
tables under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.functions.coupon import coupon_row_feature_columns
from ranklab.operators import profiles
from ranklab.session import materialize, work_path
from ranklab.sources.coupon_log import ingest_coupon_log
from ranklab.sources.tables import table_path

# History ends the day before CUT; samples are coupons received CUT..END inclusive.
CUT = dt.date(2016, 5, 16)
END = dt.date(2016, 6, 15)

ROW_FEATURE_COLUMNS = ["discount_rate_value", "discount_threshold", "discount_reduction",
                       "discount_type", "weekday", "day", "weekday_type", "label"]


def clean_log(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw log under ``root`` and return the clean table (written once)."""
    return ingest_coupon_log(spark, table_path(root, "coupon_log"),
                             work_path(spark, "coupon_log_clean"))


def with_row_features(clean: DataFrame) -> DataFrame:
    """Clean rows plus discount, receipt-date and label columns."""
    return clean.withColumns(coupon_row_feature_columns())


def history_rows(clean: DataFrame, cut: dt.date = CUT) -> DataFrame:
    """Rows known before ``cut``: bought before it, or never bought and received before it."""
    cut_lit = F.lit(cut)
    return clean.where(
        (F.col("date_used") < cut_lit)
        | (F.col("date_used").isNull() & (F.col("date_received") < cut_lit)))


def sample_rows(clean: DataFrame, cut: dt.date = CUT, end: dt.date = END) -> DataFrame:
    """Coupons received from ``cut`` to ``end``, both inclusive."""
    return clean.where(F.col("date_received").between(F.lit(cut), F.lit(end)))


def history_cut(clean: DataFrame, cut: dt.date = CUT, end: dt.date = END) -> DataFrame:
    """(row_id, set) for every row in the history set, the sample set, or both."""
    hist = history_rows(clean, cut).select("row_id", F.lit("history").alias("set"))
    samp = sample_rows(clean, cut, end).select("row_id", F.lit("sample").alias("set"))
    return hist.unionByName(samp)


def build_profiles(spark: SparkSession, clean: DataFrame, cut: dt.date = CUT):
    """(users, merchants, pairs) profiles from history rows via one written activity cube."""
    cube = materialize(profiles.activity_cube(history_rows(clean, cut)), spark, "activity_cube")
    return (profiles.user_profile(cube), profiles.merchant_profile(cube),
            profiles.user_merchant_profile(cube))


def training_set(spark: SparkSession, clean: DataFrame, cut: dt.date = CUT,
                 end: dt.date = END) -> DataFrame:
    """Sample rows with row features, label and the three history profiles."""
    users, merchants, pairs = build_profiles(spark, clean, cut)
    samples = with_row_features(sample_rows(clean, cut, end)).select(
        "row_id", "user_id", "merchant_id", "coupon_id", "distance", *ROW_FEATURE_COLUMNS)
    joined = profiles.attach_profiles(samples, users, merchants, pairs)
    return joined.select("row_id", "user_id", "merchant_id", "coupon_id", "distance",
                         *ROW_FEATURE_COLUMNS, *profiles.PROFILE_COLUMNS)


# ---------------------------------------------------------------- registered jobs


def coupon_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated coupon log; unreadable rows are quarantined beside it."""
    return clean_log(spark, root)


def coupon_row_features(spark: SparkSession, root: str) -> DataFrame:
    """Per row: discount rate, threshold, reduction, type; receipt weekday, day, weekend; label."""
    return with_row_features(clean_log(spark, root)).select("row_id", *ROW_FEATURE_COLUMNS)


def coupon_history_cut(spark: SparkSession, root: str) -> DataFrame:
    """History and sample membership of each row at the cut date."""
    return history_cut(clean_log(spark, root))


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    return build_profiles(spark, clean_log(spark, root))[0]


def merchant_profile(spark: SparkSession, root: str) -> DataFrame:
    return build_profiles(spark, clean_log(spark, root))[1]


def user_merchant_profile(spark: SparkSession, root: str) -> DataFrame:
    return build_profiles(spark, clean_log(spark, root))[2]


def coupon_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The point-in-time training set, written under the checkpoint folder and read back."""
    return materialize(training_set(spark, clean_log(spark, root)), spark, "coupon_training_set")


def daily_coupon_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt day: coupons received and how many of them were later used."""
    clean = clean_log(spark, root)
    return (clean.where(F.col("date_received").isNotNull())
            .groupBy("date_received")
            .agg(F.count(F.lit(1)).alias("received"), F.count("date_used").alias("used")))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per redemption label, leaving out rows without a coupon."""
    feats = with_row_features(clean_log(spark, root))
    return (feats.where(F.col("label") != -1)
            .groupBy("label").agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------- reference SQL (DuckDB dialect)
# Independent statements of what the jobs above return, over the raw table
# registered as view ``coupon_log``; tests compare each job with its statement.

CLEAN_COUPON_LOG_SQL = r"""
WITH txt AS (
  SELECT row_id, user_id, merchant_id, coupon_id,
    CASE WHEN discount_rate IS NULL OR lower(trim(discount_rate)) IN ('null', '') THEN NULL
         ELSE trim(discount_rate) END AS discount_rate,
    distance,
    CASE WHEN date_received IS NULL OR lower(trim(date_received)) IN ('null', '') THEN NULL
         ELSE trim(date_received) END AS rec_txt,
    CASE WHEN date_used IS NULL OR lower(trim(date_used)) IN ('null', '') THEN NULL
         ELSE trim(date_used) END AS used_txt
  FROM coupon_log),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(substr(rec_txt, 1, 8), '^[0-9]{8}$')
         THEN CAST(try_strptime(substr(rec_txt, 1, 8), '%Y%m%d') AS DATE) END AS date_received,
    CASE WHEN regexp_matches(substr(used_txt, 1, 8), '^[0-9]{8}$')
         THEN CAST(try_strptime(substr(used_txt, 1, 8), '%Y%m%d') AS DATE) END AS date_used
  FROM txt)
SELECT DISTINCT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
  date_received, date_used
FROM parsed
WHERE (rec_txt IS NULL OR date_received IS NOT NULL)
  AND (used_txt IS NULL OR date_used IS NOT NULL)
"""

COUPON_LOG_INGEST_SQL = CLEAN_COUPON_LOG_SQL

_WITH_CLEAN = "WITH clean AS (" + CLEAN_COUPON_LOG_SQL + ")"

_ROW_FEATURES_SELECT = r"""
    CASE WHEN discount_rate IS NULL THEN 1.0
         WHEN regexp_matches(discount_rate, '^[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?$')
           THEN 1.0 - CAST(split_part(discount_rate, ':', 2) AS DOUBLE)
                      / nullif(CAST(split_part(discount_rate, ':', 1) AS DOUBLE), 0)
         WHEN regexp_matches(discount_rate, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
           THEN CAST(discount_rate AS DOUBLE)
    END AS discount_rate_value,
    CASE WHEN regexp_matches(coalesce(discount_rate, ''), '^[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?$')
         THEN CAST(split_part(discount_rate, ':', 1) AS DOUBLE) ELSE 0.0 END AS discount_threshold,
    CASE WHEN regexp_matches(coalesce(discount_rate, ''), '^[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?$')
         THEN CAST(split_part(discount_rate, ':', 2) AS DOUBLE) ELSE 0.0 END AS discount_reduction,
    CAST(CASE WHEN regexp_matches(coalesce(discount_rate, ''), '^[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?$') THEN 1
         WHEN regexp_matches(coalesce(discount_rate, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 0
    END AS INTEGER) AS discount_type,
    CAST(isodow(date_received) AS INTEGER) AS weekday,
    CAST(day(date_received) AS INTEGER) AS day,
    CASE WHEN isodow(date_received) >= 6 THEN 1 ELSE 0 END AS weekday_type,
    CASE WHEN date_received IS NULL THEN -1
         WHEN date_used IS NOT NULL AND date_used - date_received <= 15 THEN 1
         ELSE 0 END AS label
"""

COUPON_ROW_FEATURES_SQL = _WITH_CLEAN + "SELECT row_id," + _ROW_FEATURES_SELECT + "FROM clean"

_HISTORY_WHERE = """(date_used < DATE '2016-05-16'
  OR (date_used IS NULL AND date_received < DATE '2016-05-16'))"""
_SAMPLE_WHERE = "date_received BETWEEN DATE '2016-05-16' AND DATE '2016-06-15'"

COUPON_HISTORY_CUT_SQL = (_WITH_CLEAN + f"""
SELECT row_id, 'history' AS set FROM clean WHERE {_HISTORY_WHERE}
UNION ALL
SELECT row_id, 'sample' AS set FROM clean WHERE {_SAMPLE_WHERE}""")

_PROFILE_CTES = _WITH_CLEAN + f""",
hist AS (
  SELECT *, date_received IS NOT NULL AND date_used IS NOT NULL AS rb
  FROM clean WHERE {_HISTORY_WHERE}),
u AS (
  SELECT user_id,
    count(date_received) AS u_coupon_count,
    count(date_used) AS u_buy_count,
    count(*) FILTER (WHERE rb) AS u_buy_with_coupon,
    count(DISTINCT merchant_id) FILTER (WHERE date_used IS NOT NULL) AS u_merchant_count,
    coalesce(CAST(min(distance) FILTER (WHERE rb) AS DOUBLE), 0) AS u_min_distance,
    coalesce(CAST(max(distance) FILTER (WHERE rb) AS DOUBLE), 0) AS u_max_distance,
    coalesce(avg(distance) FILTER (WHERE rb), 0) AS u_mean_distance,
    coalesce(median(CAST(distance AS DOUBLE)) FILTER (WHERE rb), 0) AS u_median_distance
  FROM hist GROUP BY user_id),
users AS (
  SELECT *,
    coalesce(u_buy_with_coupon / nullif(u_coupon_count, 0), 0.0) AS u_use_coupon_rate,
    coalesce(u_buy_with_coupon / nullif(u_buy_count, 0), 0.0) AS u_buy_with_coupon_rate
  FROM u),
m AS (
  SELECT merchant_id,
    count(date_received) AS m_coupon_count,
    count(date_used) AS m_sale_count,
    count(*) FILTER (WHERE rb) AS m_sale_with_coupon,
    coalesce(CAST(min(distance) FILTER (WHERE rb) AS DOUBLE), 0) AS m_min_distance,
    coalesce(CAST(max(distance) FILTER (WHERE rb) AS DOUBLE), 0) AS m_max_distance,
    coalesce(avg(distance) FILTER (WHERE rb), 0) AS m_mean_distance,
    coalesce(median(CAST(distance AS DOUBLE)) FILTER (WHERE rb), 0) AS m_median_distance
  FROM hist GROUP BY merchant_id),
merchants AS (
  SELECT *,
    coalesce(m_sale_with_coupon / nullif(m_coupon_count, 0), 0.0) AS m_coupon_use_rate,
    coalesce(m_sale_with_coupon / nullif(m_sale_count, 0), 0.0) AS m_sale_with_coupon_rate
  FROM m),
um AS (
  SELECT user_id, merchant_id,
    count(*) AS um_count,
    count(date_used) AS um_buy_count,
    count(date_received) AS um_coupon_count,
    count(*) FILTER (WHERE rb) AS um_buy_with_coupon
  FROM hist GROUP BY user_id, merchant_id),
pairs AS (
  SELECT *,
    coalesce(um_buy_count / nullif(um_count, 0), 0.0) AS um_buy_rate,
    coalesce(um_buy_with_coupon / nullif(um_coupon_count, 0), 0.0) AS um_coupon_use_rate,
    coalesce(um_buy_with_coupon / nullif(um_buy_count, 0), 0.0) AS um_buy_with_coupon_rate
  FROM um)
"""

USER_PROFILE_SQL = _PROFILE_CTES + "SELECT * FROM users"
MERCHANT_PROFILE_SQL = _PROFILE_CTES + "SELECT * FROM merchants"
USER_MERCHANT_PROFILE_SQL = _PROFILE_CTES + "SELECT * FROM pairs"

COUPON_TRAINING_SET_SQL = _PROFILE_CTES + f""",
samples AS (
  SELECT row_id, user_id, merchant_id, coupon_id, distance, {_ROW_FEATURES_SELECT}
  FROM clean WHERE {_SAMPLE_WHERE})
SELECT s.row_id, s.user_id, s.merchant_id, s.coupon_id, s.distance,
  s.discount_rate_value, s.discount_threshold, s.discount_reduction, s.discount_type,
  s.weekday, s.day, s.weekday_type, s.label,
  coalesce(u_coupon_count, 0) AS u_coupon_count, coalesce(u_buy_count, 0) AS u_buy_count,
  coalesce(u_buy_with_coupon, 0) AS u_buy_with_coupon,
  coalesce(u_merchant_count, 0) AS u_merchant_count,
  coalesce(u_min_distance, 0) AS u_min_distance, coalesce(u_max_distance, 0) AS u_max_distance,
  coalesce(u_mean_distance, 0) AS u_mean_distance,
  coalesce(u_median_distance, 0) AS u_median_distance,
  coalesce(u_use_coupon_rate, 0) AS u_use_coupon_rate,
  coalesce(u_buy_with_coupon_rate, 0) AS u_buy_with_coupon_rate,
  coalesce(m_coupon_count, 0) AS m_coupon_count, coalesce(m_sale_count, 0) AS m_sale_count,
  coalesce(m_sale_with_coupon, 0) AS m_sale_with_coupon,
  coalesce(m_min_distance, 0) AS m_min_distance, coalesce(m_max_distance, 0) AS m_max_distance,
  coalesce(m_mean_distance, 0) AS m_mean_distance,
  coalesce(m_median_distance, 0) AS m_median_distance,
  coalesce(m_coupon_use_rate, 0) AS m_coupon_use_rate,
  coalesce(m_sale_with_coupon_rate, 0) AS m_sale_with_coupon_rate,
  coalesce(um_count, 0) AS um_count, coalesce(um_buy_count, 0) AS um_buy_count,
  coalesce(um_coupon_count, 0) AS um_coupon_count,
  coalesce(um_buy_with_coupon, 0) AS um_buy_with_coupon,
  coalesce(um_buy_rate, 0) AS um_buy_rate, coalesce(um_coupon_use_rate, 0) AS um_coupon_use_rate,
  coalesce(um_buy_with_coupon_rate, 0) AS um_buy_with_coupon_rate
FROM samples s
LEFT JOIN users USING (user_id)
LEFT JOIN merchants USING (merchant_id)
LEFT JOIN pairs USING (user_id, merchant_id)
"""

DAILY_COUPON_COUNTS_SQL = _WITH_CLEAN + """
SELECT date_received, count(*) AS received, count(date_used) AS used
FROM clean WHERE date_received IS NOT NULL GROUP BY date_received"""

LABEL_DISTRIBUTION_SQL = (_WITH_CLEAN + ", feats AS (SELECT row_id," + _ROW_FEATURES_SELECT
                          + "FROM clean) SELECT label, count(*) AS rows FROM feats "
                          "WHERE label <> -1 GROUP BY label")


# ------------------------------------------------------- encodings of the training set

TRAINING_SPLIT_SEED = 42

INTEGER_TYPES = {"tinyint": "TINYINT", "smallint": "SMALLINT", "int": "INT", "bigint": "BIGINT"}


def narrow_integer_type(lo, hi) -> str:
    """Smallest integer type whose range strictly contains [lo, hi]; all-NULL gives TINYINT."""
    if lo is None or hi is None:
        return "TINYINT"
    for name, bound in (("TINYINT", 2 ** 7), ("SMALLINT", 2 ** 15), ("INT", 2 ** 31)):
        if -bound < lo and hi < bound - 1:
            return name
    return "BIGINT"


def narrow_types_of(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Cast every integer column to its narrowest type; one aggregate finds all ranges."""
    ints = [f.name for f in df.schema.fields
            if f.dataType.simpleString() in INTEGER_TYPES]
    row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(ints)],
                 *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(ints)]).first() if ints else None
    chosen = {}
    for f in df.schema.fields:
        if f.name in ints:
            i = ints.index(f.name)
            chosen[f.name] = narrow_integer_type(row[f"lo_{i}"], row[f"hi_{i}"])
        else:
            chosen[f.name] = f.dataType.simpleString().upper()
    narrowed = df.select(*[F.col(c).cast(t.lower() if t != "INT" else "int").alias(c)
                           if c in ints else F.col(c) for c, t in chosen.items()])
    return narrowed, chosen


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact 20% of each label's training-set rows to test, chosen by a seeded hash."""
    from ranklab.operators import splits

    ts = coupon_training_set(spark, root).select("row_id", "label")
    return splits.stratified_split(ts, "row_id", "label", 0.2, TRAINING_SPLIT_SEED)


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """User, merchant and coupon ids as codes 0..n-1 in ascending order (NULL last)."""
    from ranklab.operators import encoders

    ts = coupon_training_set(spark, root).select("row_id", "user_id", "merchant_id", "coupon_id")
    out = encoders.label_encode(ts, "user_id", "user_code")
    out = encoders.label_encode(out, "merchant_id", "merchant_code")
    out = encoders.label_encode(out, "coupon_id", "coupon_code")
    return out.select("row_id", "user_code", "merchant_code", "coupon_code")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Seven 0/1 weekday columns per row; a missing weekday gives all zeros."""
    from ranklab.operators import encoders

    feats = coupon_row_features(spark, root)
    return feats.select("row_id", *[c.alias(n) for n, c in
                                    encoders.one_hot(F.col("weekday"), range(1, 8),
                                                     "weekday").items()])


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    """Chosen type per training-set column; the narrowed table is written beside it."""
    narrowed, chosen = narrow_types_of(coupon_training_set(spark, root))
    narrowed.write.mode("overwrite").parquet(work_path(spark, "coupon_training_set_narrow"))
    return spark.createDataFrame(list(chosen.items()), "column_name string, type_name string")


def user_recency_profile(spark: SparkSession, root: str, cut: dt.date = CUT) -> DataFrame:
    """Per user at the cut: recency of the last use and discount and distance of coupons."""
    hist = with_row_features(history_rows(clean_log(spark, root), cut))
    has_coupon = F.col("coupon_id").isNotNull()
    used = has_coupon & F.col("date_used").isNotNull()
    dist = F.when(has_coupon, F.col("distance"))
    return hist.groupBy("user_id").agg(
        F.datediff(F.lit(cut), F.max(F.when(has_coupon, F.col("date_used")))).cast("int")
        .alias("days_since_last_use"),
        F.coalesce(F.max_by(F.col("date_used").isNotNull().cast("int"),
                            F.when(F.col("date_received").isNotNull(),
                                   F.struct(F.col("date_received"), F.col("row_id")))),
                   F.lit(0)).cast("int").alias("latest_coupon_used"),
        F.avg(F.when(has_coupon, F.col("discount_rate_value"))).alias("mean_rate_received"),
        F.avg(F.when(used, F.col("discount_rate_value"))).alias("mean_rate_used"),
        F.min(dist).cast("int").alias("min_distance_received"),
        F.max(dist).cast("int").alias("max_distance_received"),
        F.avg(dist.cast("double")).alias("mean_distance_received"))


_TRAINING_SET_CTE = "WITH ts AS (" + COUPON_TRAINING_SET_SQL + ")"

LABEL_ENCODE_SQL = _TRAINING_SET_CTE + """
SELECT row_id,
  CAST(dense_rank() OVER (ORDER BY user_id NULLS LAST) - 1 AS INTEGER) AS user_code,
  CAST(dense_rank() OVER (ORDER BY merchant_id NULLS LAST) - 1 AS INTEGER) AS merchant_code,
  CAST(dense_rank() OVER (ORDER BY coupon_id NULLS LAST) - 1 AS INTEGER) AS coupon_code
FROM ts"""

ONE_HOT_SQL = ("WITH rf AS (" + COUPON_ROW_FEATURES_SQL + ")\nSELECT row_id, "
               + ", ".join(f"CASE WHEN weekday = {k} THEN 1 ELSE 0 END AS weekday_{k}"
                           for k in range(1, 8)) + " FROM rf")

_INTEGER_TRAINING_COLUMNS = ["row_id", "user_id", "merchant_id", "coupon_id", "distance",
                             "discount_type", "weekday", "day", "weekday_type", "label",
                             "u_coupon_count", "u_buy_count", "u_buy_with_coupon",
                             "u_merchant_count", "m_coupon_count", "m_sale_count",
                             "m_sale_with_coupon", "um_count", "um_buy_count", "um_coupon_count",
                             "um_buy_with_coupon"]
_DOUBLE_TRAINING_COLUMNS = [c for c in ["discount_rate_value", "discount_threshold",
                                        "discount_reduction"] + profiles.PROFILE_COLUMNS
                            if c not in _INTEGER_TRAINING_COLUMNS]

NARROW_TYPES_SQL = _TRAINING_SET_CTE + ",\nr AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS BIGINT) AS lo, CAST(max({c}) AS BIGINT) AS hi "
    "FROM ts" for c in _INTEGER_TRAINING_COLUMNS) + """)
SELECT column_name,
  CASE WHEN lo IS NULL THEN 'TINYINT'
       WHEN lo > -128 AND hi < 127 THEN 'TINYINT'
       WHEN lo > -32768 AND hi < 32767 THEN 'SMALLINT'
       WHEN lo > -2147483648 AND hi < 2147483647 THEN 'INT' ELSE 'BIGINT' END AS type_name
FROM r
UNION ALL
SELECT unnest([""" + ", ".join(f"'{c}'" for c in _DOUBLE_TRAINING_COLUMNS) + """]), 'DOUBLE'"""

USER_RECENCY_PROFILE_SQL = ("WITH rf AS (" + COUPON_ROW_FEATURES_SQL + "),\n"
                            + "c AS (" + CLEAN_COUPON_LOG_SQL + "),\n" + f"""
h AS (SELECT c.*, rf.discount_rate_value FROM c JOIN rf USING (row_id)
      WHERE {_HISTORY_WHERE})
SELECT user_id,
  CAST(DATE '2016-05-16' - max(date_used) FILTER (WHERE coupon_id IS NOT NULL) AS INTEGER)
    AS days_since_last_use,
  CAST(coalesce(arg_max(CASE WHEN date_used IS NOT NULL THEN 1 ELSE 0 END,
                        (date_received, row_id)) FILTER (WHERE date_received IS NOT NULL), 0)
       AS INTEGER) AS latest_coupon_used,
  avg(discount_rate_value) FILTER (WHERE coupon_id IS NOT NULL) AS mean_rate_received,
  avg(discount_rate_value) FILTER (WHERE coupon_id IS NOT NULL AND date_used IS NOT NULL)
    AS mean_rate_used,
  CAST(min(distance) FILTER (WHERE coupon_id IS NOT NULL) AS INTEGER) AS min_distance_received,
  CAST(max(distance) FILTER (WHERE coupon_id IS NOT NULL) AS INTEGER) AS max_distance_received,
  avg(CAST(distance AS DOUBLE)) FILTER (WHERE coupon_id IS NOT NULL) AS mean_distance_received
FROM h GROUP BY user_id""")
