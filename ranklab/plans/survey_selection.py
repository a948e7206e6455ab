"""Model selection on the happiness survey: a boosted-tree parameter sweep on one
fixed split, and a linear stack over out-of-fold boosted and linear predictions.

Settings and folds are independent Spark jobs, so they are submitted from a small
thread pool (as MLlib's own tuning does with ``parallelism``) and share one
cached training table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.operators import boosting, models, splits
from ranklab.plans.survey import (CODED_COLUMNS, DERIVED_COLUMNS, SPLIT_SEED, _features,
                                  boosted_settings, labelled_split)
from ranklab.session import materialize
from ranklab.sources.tables import read_table

# Free-text answers that carry a code of their own: 1 when the respondent wrote something.
TEXT_COLUMNS = ["edu_other", "property_other", "invest_other"]
TEXT_CODES = [f"{c}_given" for c in TEXT_COLUMNS]
FEATURE_SETS = {"all": DERIVED_COLUMNS + CODED_COLUMNS + TEXT_CODES,
                "no_text_codes": DERIVED_COLUMNS + CODED_COLUMNS}
SWEEP_DEPTHS = [4, 6, 8]
SWEEP_RATES = [0.05, 0.1]
SWEEP_TREES = 200
STACK_FOLDS = 5
STACK_TREES = 100
STACK_DEPTH = 4
PARALLEL_FITS = 4


def coded_inputs(spark: SparkSession, root: str) -> DataFrame:
    """id, happiness (double) and every candidate input, missing numbers filled with 0."""
    raw = read_table(spark, root, "survey").select("id", *TEXT_COLUMNS)
    feats = _features(spark, root).join(raw, "id", "left")
    cols = DERIVED_COLUMNS + CODED_COLUMNS
    return feats.select(
        "id", F.col("happiness").cast("double").alias("happiness"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols],
        *[F.when(F.length(F.trim(F.col(c))) > 0, 1.0).otherwise(0.0).alias(f"{c}_given")
          for c in TEXT_COLUMNS])


def _assembled(df: DataFrame, columns: list[str]) -> DataFrame:
    return models.assemble(columns).transform(df)


def _mse(scored: DataFrame, label: str = "happiness", pred: str = "prediction") -> float:
    return scored.agg(F.avg(F.pow(F.col(pred) - F.col(label), 2))).first()[0]


# ---------------------------------------------------------------- registered jobs


def parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Validation MSE of 200-tree squared-error boosting per feature set, depth and rate.

    One reproducible 80/20 split of the labelled rows (hash of id) is shared by
    every setting; a node keeps at least 3 rows.
    """
    split = materialize(labelled_split(coded_inputs(spark, root)), spark, "survey_sweep_rows")
    tables, settings = {}, []
    for name, cols in FEATURE_SETS.items():
        data = _assembled(split, cols)
        tables[name] = (data.where(F.col("split") == "train").persist(),
                        data.where(F.col("split") == "test").persist())
        settings += [(name, d, r) for d in SWEEP_DEPTHS for r in SWEEP_RATES]

    def one(setting):
        name, depth, rate = setting
        train, valid = tables[name]
        learner = GBTRegressor(labelCol="happiness", featuresCol=models.FEATURES,
                               maxIter=SWEEP_TREES, maxDepth=depth, stepSize=rate,
                               lossType="squared", minInstancesPerNode=3, seed=SPLIT_SEED,
                               maxBins=64)
        return name, depth, rate, float(_mse(learner.fit(train).transform(valid)))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        records = list(pool.map(one, settings))
    for train, valid in tables.values():
        train.unpersist()
        valid.unpersist()
    return spark.createDataFrame(records, "feature_set string, max_depth int, "
                                          "learning_rate double, valid_mse double")


def stack_models(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold boosted and least-squares predictions and their least-squares stack.

    Labelled rows get one of five folds from a seeded hash of the id; each fold
    is predicted by both base models fitted on the other four.  The stack is a
    least-squares fit with intercept of happiness on the two predictions.
    """
    cols = FEATURE_SETS["all"]
    rows = coded_inputs(spark, root).where(F.col("happiness").isNotNull()).withColumn(
        "fold", F.floor(splits.seeded_uniform(SPLIT_SEED, "id") * STACK_FOLDS).cast("int"))
    data = _assembled(materialize(rows, spark, "survey_stack_rows"), cols).persist()
    settings = boosted_settings(STACK_DEPTH, rate=0.1, trees=STACK_TREES, seed=SPLIT_SEED)
    linear = LinearRegression(labelCol="happiness", featuresCol=models.FEATURES, regParam=0.0,
                              solver="normal", predictionCol="linear")

    def fold(k: int) -> DataFrame:
        train, held = data.where(F.col("fold") != k), data.where(F.col("fold") == k)
        boosted, lin = boosting.fit(train, cols, "happiness", settings), linear.fit(train)
        return materialize(lin.transform(held).select(
            "id", "happiness", boosted.prediction().alias("boosted"), "linear"), spark, "survey_stack_fold")

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(fold, range(STACK_FOLDS)))
    data.unpersist()
    oof = parts[0]
    for part in parts[1:]:
        oof = oof.unionByName(part)
    stacker = Pipeline(stages=[models.assemble(["boosted", "linear"], "stack_features"),
                               LinearRegression(labelCol="happiness", featuresCol="stack_features",
                                                regParam=0.0, solver="normal",
                                                predictionCol="stacked")]).fit(oof)
    return stacker.transform(oof).select("id", "boosted", "linear", "stacked")
