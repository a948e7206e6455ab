"""Evaluation, loss and vector jobs over scored events and embedding vectors.

The scored table is derived from ``events``: one row per event with a group
(the user), a 0/1 label (a purchase by a known user), a score in (0, 1) and a
weight 0..2.  It has tied scores, zero weights and groups with one label
value, which is what the metrics must handle.  Vector jobs read
``embeddings`` and use leading entries of each vector as logits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklab.functions import arrays as A
from ranklab.operators import metrics, stats
from ranklab.session import work_path
from ranklab.sources.tables import read_table

CLASS_NAMES = ("setosa", "versicolor", "virginica")


def scored_events(events: DataFrame) -> DataFrame:
    """(row_id, group_id, weight, label, score) derived from the events table."""
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return events.select(
        F.col("event_id").alias("row_id"),
        F.col("user_id").alias("group_id"),
        (F.col("event_id") % 3).cast("long").alias("weight"),
        F.when(purchase & (F.col("user_id") > 0), F.lit(1)).otherwise(F.lit(0)).alias("label"),
        ((1 + F.col("event_id") % 47 + F.when(purchase, F.lit(16)).otherwise(F.lit(0)))
         .cast("double") / 64).alias("score"),
    )


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return scored_events(read_table(spark, root, "events"))


def _with_scope(per_group: DataFrame, overall: DataFrame, cols: list[str]) -> DataFrame:
    return (per_group.select(F.lit("group").alias("scope"), "group_id", *cols)
            .unionByName(overall.select(F.lit("all").alias("scope"),
                                        F.lit(None).cast("long").alias("group_id"), *cols)))


# ---------------------------------------------------------------- registered jobs


def normalized_gini(spark: SparkSession, root: str) -> DataFrame:
    """Per group: Gini and normalised Gini of scores, ties by row_id."""
    return metrics.normalized_gini(_scored(spark, root), group_cols=["group_id"])


def cumulative_gain(spark: SparkSession, root: str) -> DataFrame:
    """Position and running label total over all rows by score descending, ties by row_id."""
    return metrics.cumulative_gain(_scored(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC with positives and negatives per group and over all rows."""
    scored = _scored(spark, root)
    cols = ["auc", "positives", "negatives"]
    return _with_scope(metrics.roc_auc(scored, group_cols=["group_id"]),
                       metrics.roc_auc(scored), cols)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the scores, one per distinct score, per group and over all rows."""
    scored = _scored(spark, root)
    cols = ["threshold", "false_positive_rate", "true_positive_rate"]
    return _with_scope(metrics.roc_curve(scored, group_cols=["group_id"]), metrics.roc_curve(scored), cols)


def grouped_auc(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-group AUC over groups holding both labels."""
    return metrics.grouped_auc(_scored(spark, root), group_cols=["group_id"])


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the class score > 0.5, per group and overall."""
    scored = _scored(spark, root)
    predicted = F.when(F.col("score") > 0.5, F.lit(1)).otherwise(F.lit(0))
    cols = ["accuracy", "rows"]
    return _with_scope(metrics.accuracy(scored, predicted=predicted, group_cols=["group_id"]),
                       metrics.accuracy(scored, predicted=predicted), cols)


def regression_error(spark: SparkSession, root: str) -> DataFrame:
    """MSE and RMSE of p = 0.9 value + event_id % 5 against value, raw and rounded."""
    events = read_table(spark, root, "events")
    y = F.col("value")
    p = F.col("value") * 0.9 + (F.col("event_id") % 5)
    return metrics.regression_error(events, y, p)


def weighted_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Weighted log loss per group and overall."""
    scored = _scored(spark, root)
    return _with_scope(metrics.weighted_log_loss(scored, group_cols=["group_id"]),
                       metrics.weighted_log_loss(scored), ["log_loss"])


def blend_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per event: weighted mean of four model/epoch predictions with weight 2^epoch."""
    events = read_table(spark, root, "events")
    runs = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(e).alias("e"))
                     for m in (0, 1) for e in (0, 1)])
    long = events.select(F.col("event_id").alias("row_id"), F.explode(runs).alias("r")).select(
        "row_id",
        ((F.col("row_id") * (3 + F.col("r.m") + 2 * F.col("r.e"))) % 100 / 100.0).alias("p"),
        F.pow(F.lit(2.0), F.col("r.e")).alias("w"))
    return metrics.blend(long)


def format_score(score) -> F.Column:
    """Score with exactly five decimals, halves rounded away from zero."""
    return F.format_string("%.5f", F.round(score, 5))


def prediction_lines(scored: DataFrame) -> DataFrame:
    s5 = format_score(F.col("score"))
    return scored.select(
        "row_id",
        F.concat_ws(",", F.col("row_id").cast("string"), s5).alias("submission_line"),
        F.concat_ws(",", F.coalesce(F.col("group_id").cast("string"), F.lit("")),
                    F.col("row_id").cast("string"), s5).alias("keyed_line"),
        F.concat_ws(" ", F.col("label").cast("string"), s5).alias("label_score_line"),
        s5.alias("_score5"))


def write_prediction_files(lines: DataFrame, out: str) -> None:
    """Three text folders: 'id,target' CSV with header, keyed CSV without, 'label score'."""
    (lines.select(F.col("row_id").alias("id"), F.col("_score5").alias("target"))
     .write.mode("overwrite").option("header", True).csv(f"{out}/submission"))
    lines.select("keyed_line").write.mode("overwrite").text(f"{out}/keyed")
    lines.select("label_score_line").write.mode("overwrite").text(f"{out}/label_score")


def write_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Formatted prediction lines, also written as three text folders."""
    lines = prediction_lines(_scored(spark, root))
    write_prediction_files(lines, work_path(spark, "predictions"))
    return lines.drop("_score5")


def _logits(n: int) -> F.Column:
    return A.head(F.col("embedding"), n)


def decode_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Sigmoid probability and class, softmax winner and its name from three logits."""
    emb = read_table(spark, root, "embeddings")
    l0 = F.element_at("embedding", 1).cast("double") + 0.1
    logits = F.array(l0, F.element_at("embedding", 2).cast("double"),
                     F.element_at("embedding", 3).cast("double"))
    prob = A.sigmoid(l0)
    probs = A.softmax(logits)
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    class_id = A.argmax(probs)
    return emb.select(
        "vec_id", prob.alias("probability"),
        F.when(prob.isNull(), F.lit(None)).when(prob > 0.5, F.lit(1)).otherwise(F.lit(0))
        .cast("int").alias("binary_class"),
        class_id.alias("class_id"),
        F.element_at(names, class_id + 1).alias("class_name"),
        F.array_max(probs).alias("class_probability"))


def logit_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean multi-class and binary cross-entropy from logits."""
    emb = read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull())
    z = _logits(10)
    multi = A.log_sum_exp(z) - F.try_element_at(z, F.col("label") + 1)
    z0 = F.element_at(z, 1)
    y = F.when(F.col("label") % 2 == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    binary = F.greatest(z0, F.lit(0.0)) - z0 * y + F.log1p(F.exp(-F.abs(z0)))
    return emb.agg(F.avg(multi).alias("multiclass_loss"), F.avg(binary).alias("binary_loss"))


def focal_loss(spark: SparkSession, root: str, alpha: float = 0.75,
               gamma: float = 2.0) -> DataFrame:
    """Mean over rows of the multi-label focal loss from sigmoid logits."""
    emb = read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull())

    def per_class(z, c):
        p = A.sigmoid(z)
        pos = -alpha * F.pow(1 - p, gamma) * F.log(A.clip(p, 1e-8, 1.0))
        neg = -(1 - alpha) * F.pow(p, gamma) * F.log(A.clip(1 - p, 1e-8, 1.0))
        return F.when(F.coalesce(c == F.col("label"), F.lit(False)), pos).otherwise(neg)

    row_loss = A.total(F.transform(_logits(10), per_class))
    return emb.agg(F.avg(row_loss).alias("focal_loss"))


def class_weighted_focal_loss(spark: SparkSession, root: str, gamma: float = 2.0) -> DataFrame:
    """Mean over rows of sum_c alpha_c (1 - t_c)^gamma (-ln t_c), alpha_c = (c + 1) / 55."""
    emb = read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull())
    probs = F.transform(A.softmax(_logits(10)), lambda p: A.clip(p, 1e-7, 1 - 1e-7))

    def per_class(p, c):
        y = F.when(F.coalesce(c == F.col("label"), F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))
        t = y * p + (1 - y) * (1 - p)
        return (c + 1) / 55.0 * F.pow(1 - t, gamma) * -F.log(t)

    return emb.agg(F.avg(A.total(F.transform(probs, per_class))).alias("focal_loss"))


def cross_features(spark: SparkSession, root: str) -> DataFrame:
    """Two explicit cross layers over each embedding vector."""
    emb = read_table(spark, root, "embeddings")
    x0 = F.col("x0")
    w1 = A.indexed(x0, lambda i: 1.0 / (i + 1))
    b1 = A.indexed(x0, lambda i: F.lit(0.01))
    w2 = A.indexed(x0, lambda i: F.when(i % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) / 64)
    b2 = A.indexed(x0, lambda i: F.lit(0.0))
    step = emb.select("vec_id", A.as_doubles(F.col("embedding")).alias("x0"))
    step = step.select("vec_id", "x0", A.cross_layer(x0, x0, w1, b1).alias("x1"))
    return step.select("vec_id", A.cross_layer(x0, F.col("x1"), w2, b2).alias("crossed"))


def covariance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sample covariance of the embedding dimensions."""
    return stats.covariance_matrix(read_table(spark, root, "embeddings"), "embedding")


def distribution_moments(spark: SparkSession, root: str) -> DataFrame:
    """Per event type: n, mean, population sd, skewness and excess kurtosis of value."""
    events = read_table(spark, root, "events").where(F.col("value").isNotNull())
    return stats.moments(events, "value", ["event_type"])


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """50 equal-width bins of event value."""
    return stats.histogram(read_table(spark, root, "events"), "value", 50)


def centered_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Squared deviation of each event value from its event-type mean."""
    events = read_table(spark, root, "events")
    return stats.centered_deviations(events, "value", ["event_type"], 2.0) \
        .select("event_id", "value", "deviation")


def analogy_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k vectors by multiplicative cosine analogy score.

    Queries: the two smallest vec_ids are positives and the third is the
    negative ("a is to b as c is to ?").
    """
    from ranklab.operators.embeddings import analogy_scores

    vectors = (read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull())
               .dropDuplicates(["vec_id"]))
    ids = [r["vec_id"] for r in vectors.select("vec_id").orderBy("vec_id").limit(3).collect()]
    scored = analogy_scores(vectors, "vec_id", "embedding", positive=ids[:2], negative=ids[2:])
    top = scored.orderBy(F.col("score").desc(), F.col("vec_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("vec_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "vec_id", "score")


# ------------------------------------------------------- reference SQL (DuckDB dialect)

_SCORED_CTE = """
WITH scored AS (
  SELECT event_id AS row_id, user_id AS group_id, event_id % 3 AS weight,
    CASE WHEN event_type = 'purchase' AND user_id > 0 THEN 1 ELSE 0 END AS label,
    CAST(1 + event_id % 47 + CASE WHEN event_type = 'purchase' THEN 16 ELSE 0 END AS DOUBLE)
      / 64 AS score
  FROM events)"""

NORMALIZED_GINI_SQL = _SCORED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY score DESC, row_id) AS pos,
         row_number() OVER (PARTITION BY group_id ORDER BY label DESC, row_id) AS best_pos
  FROM scored),
run AS (
  SELECT *, sum(label) OVER (PARTITION BY group_id ORDER BY pos) AS cum,
            sum(label) OVER (PARTITION BY group_id ORDER BY best_pos) AS best_cum
  FROM ranked),
g AS (
  SELECT group_id,
    (sum(cum) / nullif(sum(label), 0) - (count(*) + 1) / 2.0) / count(*) AS gini,
    (sum(best_cum) / nullif(sum(label), 0) - (count(*) + 1) / 2.0) / count(*) AS best
  FROM run GROUP BY group_id)
SELECT group_id, gini, gini / nullif(best, 0) AS normalized_gini FROM g"""

CUMULATIVE_GAIN_SQL = _SCORED_CTE + """
SELECT row_id, row_number() OVER w AS position, CAST(sum(label) OVER w AS BIGINT) AS cum_label
FROM scored
WINDOW w AS (ORDER BY score DESC, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_AUC_CTE = _SCORED_CTE + """,
pairs AS (
  SELECT p.group_id,
    sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
  FROM scored p JOIN scored n
    ON p.group_id IS NOT DISTINCT FROM n.group_id AND p.label = 1 AND n.label = 0
  GROUP BY p.group_id),
counts AS (
  SELECT group_id, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives
  FROM scored GROUP BY group_id),
per_group AS (
  SELECT c.group_id,
    CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc,
    positives, negatives
  FROM counts c LEFT JOIN pairs p ON c.group_id IS NOT DISTINCT FROM p.group_id),
all_pairs AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
  FROM scored p JOIN scored n ON p.label = 1 AND n.label = 0),
all_counts AS (
  SELECT count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives FROM scored)"""

ROC_AUC_SQL = _AUC_CTE + """
SELECT 'group' AS scope, group_id, auc, positives, negatives FROM per_group
UNION ALL
SELECT 'all', NULL,
  CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END,
  positives, negatives
FROM all_counts, all_pairs"""

GROUPED_AUC_SQL = _AUC_CTE + """
SELECT avg(auc) AS grouped_auc, count(auc) AS groups FROM per_group"""

ROC_CURVE_SQL = _SCORED_CTE + """,
scoped AS (SELECT 'group' AS scope, group_id, label, score FROM scored
           UNION ALL SELECT 'all', NULL, label, score FROM scored),
counts AS (SELECT scope, group_id, score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
           FROM scoped GROUP BY ALL)
SELECT scope, group_id, score AS threshold,
       sum(neg) OVER above / nullif(sum(neg) OVER whole, 0) AS false_positive_rate,
       sum(pos) OVER above / nullif(sum(pos) OVER whole, 0) AS true_positive_rate
FROM counts WINDOW above AS (PARTITION BY scope, group_id ORDER BY score DESC), whole AS (PARTITION BY scope, group_id)"""

ACCURACY_SQL = _SCORED_CTE + """,
hits AS (SELECT *, CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label
                        THEN 1.0 ELSE 0.0 END AS hit FROM scored)
SELECT 'group' AS scope, group_id, avg(hit) AS accuracy, count(*) AS rows
FROM hits GROUP BY group_id
UNION ALL
SELECT 'all', NULL, avg(hit), count(*) FROM hits"""

REGRESSION_ERROR_SQL = """
WITH d AS (SELECT value AS y, value * 0.9 + event_id % 5 AS p FROM events WHERE value IS NOT NULL),
e AS (SELECT count(*) AS rows, avg(pow(p - y, 2)) AS mse,
             avg(pow(round_even(p, 0) - y, 2)) AS mse_rounded FROM d)
SELECT rows, mse, sqrt(mse) AS rmse, mse_rounded, sqrt(mse_rounded) AS rmse_rounded FROM e"""

WEIGHTED_LOG_LOSS_SQL = _SCORED_CTE + """,
l AS (SELECT group_id, weight,
        weight * (-label * ln(score + 1e-7) - (1 - label) * ln(1 - score + 1e-7)) AS wl
      FROM scored)
SELECT 'group' AS scope, group_id,
  sum(wl) / nullif(count(*) FILTER (WHERE weight <> 0), 0) AS log_loss
FROM l GROUP BY group_id
UNION ALL
SELECT 'all', NULL, sum(wl) / nullif(count(*) FILTER (WHERE weight <> 0), 0) FROM l"""

BLEND_PREDICTIONS_SQL = """
WITH runs AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(m, e)),
p AS (SELECT event_id AS row_id, ((event_id * (3 + m + 2 * e)) % 100) / 100.0 AS p,
             pow(2.0, e) AS w
      FROM events, runs)
SELECT row_id, sum(w * p) / sum(w) AS score FROM p GROUP BY row_id"""

WRITE_PREDICTIONS_SQL = _SCORED_CTE + """
SELECT row_id,
  concat(CAST(row_id AS VARCHAR), ',', printf('%.5f', round(score, 5))) AS submission_line,
  concat(coalesce(CAST(group_id AS VARCHAR), ''), ',', CAST(row_id AS VARCHAR), ',',
         printf('%.5f', round(score, 5))) AS keyed_line,
  concat(CAST(label AS VARCHAR), ' ', printf('%.5f', round(score, 5))) AS label_score_line
FROM scored"""

DECODE_PREDICTIONS_SQL = """
WITH b AS (
  SELECT vec_id, CAST(embedding[1] AS DOUBLE) + 0.1 AS a0, CAST(embedding[2] AS DOUBLE) AS a1,
         CAST(embedding[3] AS DOUBLE) AS a2
  FROM embeddings),
m AS (SELECT *, greatest(a0, a1, a2) AS mx FROM b),
s AS (SELECT *, exp(a0 - mx) + exp(a1 - mx) + exp(a2 - mx) AS z FROM m)
SELECT vec_id, 1 / (1 + exp(-a0)) AS probability,
  CASE WHEN a0 IS NULL THEN NULL WHEN 1 / (1 + exp(-a0)) > 0.5 THEN 1 ELSE 0 END AS binary_class,
  CASE WHEN a0 IS NULL THEN NULL WHEN a0 >= a1 AND a0 >= a2 THEN 0 WHEN a1 >= a2 THEN 1
       ELSE 2 END AS class_id,
  CASE WHEN a0 IS NULL THEN NULL WHEN a0 >= a1 AND a0 >= a2 THEN 'setosa'
       WHEN a1 >= a2 THEN 'versicolor' ELSE 'virginica' END AS class_name,
  1 / z AS class_probability
FROM s"""

_LOGITS_CTE = """
WITH l AS (
  SELECT vec_id, label, list_transform(embedding[1:10], lambda x: CAST(x AS DOUBLE)) AS z
  FROM embeddings WHERE embedding IS NOT NULL),
c AS (
  SELECT vec_id, label, unnest(z) AS zc, unnest(generate_series(0, len(z) - 1)) AS cls FROM l)"""

LOGIT_CROSS_ENTROPY_SQL = """
WITH l AS (
  SELECT vec_id, label, list_transform(embedding[1:10], lambda x: CAST(x AS DOUBLE)) AS z
  FROM embeddings WHERE embedding IS NOT NULL),
m AS (SELECT *, list_max(z) AS mx FROM l),
r AS (
  SELECT mx + ln(list_sum(list_transform(z, lambda x: exp(x - mx)))) - z[label + 1] AS mc,
    greatest(z[1], 0) - z[1] * (CASE WHEN label % 2 = 0 THEN 1.0 ELSE 0.0 END)
      + ln(1 + exp(-abs(z[1]))) AS bc
  FROM m)
SELECT avg(mc) AS multiclass_loss, avg(bc) AS binary_loss FROM r"""

FOCAL_LOSS_SQL = _LOGITS_CTE + """,
p AS (SELECT vec_id, label, cls, 1 / (1 + exp(-zc)) AS p FROM c),
r AS (
  SELECT vec_id, sum(CASE WHEN cls = label
      THEN -0.75 * pow(1 - p, 2) * ln(least(greatest(p, 1e-8), 1))
      ELSE -0.25 * pow(p, 2) * ln(least(greatest(1 - p, 1e-8), 1)) END) AS loss
  FROM p GROUP BY vec_id)
SELECT avg(loss) AS focal_loss FROM r"""

CLASS_WEIGHTED_FOCAL_LOSS_SQL = _LOGITS_CTE + """,
mx AS (SELECT vec_id, max(zc) AS m FROM c GROUP BY vec_id),
den AS (SELECT c.vec_id, sum(exp(zc - m)) AS d FROM c JOIN mx USING (vec_id) GROUP BY c.vec_id),
p AS (
  SELECT c.vec_id, label, cls,
    least(greatest(exp(zc - m) / d, 1e-7), 1 - 1e-7) AS p
  FROM c JOIN mx USING (vec_id) JOIN den USING (vec_id)),
t AS (SELECT vec_id, cls, CASE WHEN cls = label THEN p ELSE 1 - p END AS t FROM p),
r AS (SELECT vec_id, sum((cls + 1) / 55.0 * pow(1 - t, 2) * -ln(t)) AS loss FROM t GROUP BY vec_id)
SELECT avg(loss) AS focal_loss FROM r"""

CROSS_FEATURES_SQL = """
WITH x AS (
  SELECT vec_id, list_transform(embedding, lambda v: CAST(v AS DOUBLE)) AS x0 FROM embeddings),
d1 AS (
  SELECT *, list_sum(list_transform(generate_series(1, len(x0)), lambda i: x0[i] / i)) AS s1
  FROM x),
l1 AS (
  SELECT vec_id, x0,
    list_transform(generate_series(1, len(x0)), lambda i: x0[i] * s1 + 0.01 + x0[i]) AS x1
  FROM d1),
d2 AS (
  SELECT *, list_sum(list_transform(generate_series(1, len(x1)),
         lambda i: x1[i] * (CASE WHEN i % 2 = 1 THEN 1.0 ELSE -1.0 END) / 64)) AS s2
  FROM l1)
SELECT vec_id,
  list_transform(generate_series(1, len(x0)), lambda i: x0[i] * s2 + x1[i]) AS crossed
FROM d2"""

COVARIANCE_MATRIX_SQL = """
WITH v AS (SELECT row_number() OVER () AS r, embedding FROM embeddings WHERE embedding IS NOT NULL),
x AS (SELECT r, unnest(generate_series(0, len(embedding) - 1)) AS i,
             CAST(unnest(embedding) AS DOUBLE) AS val FROM v)
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.i AS INTEGER) AS j, covar_samp(a.val, b.val) AS covariance
FROM x a JOIN x b USING (r) GROUP BY a.i, b.i"""

DISTRIBUTION_MOMENTS_SQL = """
WITH s AS (
  SELECT event_type, value, avg(value) OVER (PARTITION BY event_type) AS mu
  FROM events WHERE value IS NOT NULL),
m AS (
  SELECT event_type, count(*) AS n, avg(value) AS mean, avg(pow(value - mu, 2)) AS m2,
    avg(pow(value - mu, 3)) AS m3, avg(pow(value - mu, 4)) AS m4
  FROM s GROUP BY event_type)
SELECT event_type, n, mean, sqrt(m2) AS sd,
  CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
  CASE WHEN m2 > 0 THEN m4 / pow(m2, 2) - 3 END AS kurtosis
FROM m"""

VALUE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(value) AS lo, max(value) AS hi FROM events),
w AS (SELECT lo, hi, (hi - lo) / 50 AS width FROM b),
bins AS (SELECT CAST(k AS INTEGER) AS bin FROM range(0, 50) t(k))
SELECT bin, lo + bin * width AS lower, lo + (bin + 1) * width AS upper,
  (SELECT count(*) FROM events e WHERE e.value IS NOT NULL AND (
     CASE WHEN width = 0 THEN bin = 0
          ELSE (e.value >= lo + bin * width AND e.value < lo + (bin + 1) * width)
               OR (bin = 49 AND e.value >= lo + 49 * width) END)) AS count
FROM bins, w"""

CENTERED_DEVIATIONS_SQL = """
SELECT event_id, value, pow(value - avg(value) OVER (PARTITION BY event_type), 2) AS deviation
FROM events WHERE value IS NOT NULL"""

ANALOGY_TOP_K_SQL = """
WITH v AS (
  SELECT DISTINCT ON (vec_id) vec_id, list_transform(embedding, lambda x: CAST(x AS DOUBLE)) AS e
  FROM embeddings WHERE embedding IS NOT NULL ORDER BY vec_id),
q AS (SELECT vec_id, e, row_number() OVER (ORDER BY vec_id) AS k FROM v),
p1 AS (SELECT e FROM q WHERE k = 1), p2 AS (SELECT e FROM q WHERE k = 2),
n1 AS (SELECT e FROM q WHERE k = 3),
s AS (
  SELECT v.vec_id,
    ((1 + list_cosine_similarity(v.e, p1.e)) / 2) * ((1 + list_cosine_similarity(v.e, p2.e)) / 2)
      / ((1 + list_cosine_similarity(v.e, n1.e)) / 2 + 1e-6) AS score
  FROM v, p1, p2, n1
  WHERE v.vec_id NOT IN (SELECT vec_id FROM q WHERE k <= 3))
SELECT CAST(row_number() OVER (ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM s ORDER BY score DESC, vec_id LIMIT 10"""
