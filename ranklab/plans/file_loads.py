"""Loads of raw text files: '::'-separated rating files and the survey as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ranklab.session import work_path
from ranklab.sources.tables import MOVIE_RATINGS_SCHEMA, MOVIE_USERS_SCHEMA, MOVIES_SCHEMA
from ranklab.sources.text_tables import read_csv, read_delimited

USER_FILE_SCHEMA = T.StructType([MOVIE_USERS_SCHEMA[c] for c in ("user_id", "gender", "age", "occupation_id", "zip")])

_TYPES = {"survey_time": T.TimestampNTZType(), "id": T.LongType()} \
    | dict.fromkeys(("edu_other", "property_other", "invest_other"), T.StringType()) \
    | dict.fromkeys(("income", "family_income", "floor_area"), T.DoubleType())
SURVEY_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.IntegerType())) for c in """
    id happiness survey_type province city county survey_time gender birth nationality religion edu edu_other income
    political floor_area height_cm weight_jin health depression marital family_income family_m house car inc_ability
    view status_peer status_3_before equity property_other invest_other""".split()])


def load_ratings(spark: SparkSession, users: str, movies: str, ratings: str) -> DataFrame:
    """Every rating line with its user and movie; malformed lines of the three files are written aside.

    Ratings of users or movies that were not read are left out.  Repeated rating lines all stay.
    """
    tables = []
    for path, schema in ((users, USER_FILE_SCHEMA), (movies, MOVIES_SCHEMA), (ratings, MOVIE_RATINGS_SCHEMA)):
        rows, malformed = read_delimited(spark, path, schema)
        malformed.write.text(work_path(spark, "rating_files_quarantine"))
        tables.append(rows)
    users, movies, ratings = tables
    return ratings.join(users.dropDuplicates(["user_id"]), "user_id").join(movies.dropDuplicates(["movie_id"]), "movie_id") \
        .select("user_id", "movie_id", "rating", "gender", "age", "occupation_id", "title", "genres")


def load_survey(spark: SparkSession, path: str, encoding: str = "gb18030") -> DataFrame:
    """The survey from CSV files in a Chinese encoding; malformed records are written aside."""
    rows, malformed = read_csv(spark, path, SURVEY_SCHEMA, encoding)
    malformed.write.parquet(work_path(spark, "survey_quarantine"))
    return rows
