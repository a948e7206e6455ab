"""Raw input tables and their explicit schemas.

Each raw table is one Parquet dataset named ``<name>.parquet`` under a data
root.  Readers pass an explicit schema so that a file with drifting types
fails loudly instead of silently changing the plan, and so that no job pays
for schema inference on a large input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUPON_LOG_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("coupon_id", T.LongType()),
    T.StructField("discount_rate", T.StringType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date_used", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SPARSE_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

KEYED_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

FEATURE_MAP_SCHEMA = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("dense_id", T.IntegerType()),
])

CENSUS_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("workclass", T.StringType()),
    T.StructField("fnlwgt", T.IntegerType()),
    T.StructField("education", T.StringType()),
    T.StructField("education_num", T.IntegerType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("capital_gain", T.IntegerType()),
    T.StructField("capital_loss", T.IntegerType()),
    T.StructField("hours_per_week", T.IntegerType()),
    T.StructField("native_country", T.StringType()),
    T.StructField("income_bracket", T.StringType()),
])

MOVIE_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation_id", T.IntegerType()),
    T.StructField("zip", T.StringType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("ts", T.LongType()),
])

SCHEMAS = {
    "coupon_log": COUPON_LOG_SCHEMA,
    "sparse_lines": SPARSE_LINES_SCHEMA,
    "keyed_lines": KEYED_LINES_SCHEMA,
    "feature_map": FEATURE_MAP_SCHEMA,
    "census": CENSUS_SCHEMA,
    "movie_users": MOVIE_USERS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "movie_ratings": MOVIE_RATINGS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root``, with its explicit schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
