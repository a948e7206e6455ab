import pytest
from pyspark.sql import functions as F
from ranklab.plans import scoring
from tests.oracle import assert_matches

JOBS = [
    ("normalized_gini", scoring.NORMALIZED_GINI_SQL),
    ("cumulative_gain", scoring.CUMULATIVE_GAIN_SQL),
    ("roc_auc", scoring.ROC_AUC_SQL),
    ("grouped_auc", scoring.GROUPED_AUC_SQL),
    ("accuracy", scoring.ACCURACY_SQL),
    ("regression_error", scoring.REGRESSION_ERROR_SQL),
    ("weighted_log_loss", scoring.WEIGHTED_LOG_LOSS_SQL),
    ("blend_predictions", scoring.BLEND_PREDICTIONS_SQL),
    ("write_predictions", scoring.WRITE_PREDICTIONS_SQL),
    ("decode_predictions", scoring.DECODE_PREDICTIONS_SQL),
    ("logit_cross_entropy", scoring.LOGIT_CROSS_ENTROPY_SQL),
    ("focal_loss", scoring.FOCAL_LOSS_SQL),
    ("class_weighted_focal_loss", scoring.CLASS_WEIGHTED_FOCAL_LOSS_SQL),
    ("cross_features", scoring.CROSS_FEATURES_SQL),
    ("covariance_matrix", scoring.COVARIANCE_MATRIX_SQL),
    ("distribution_moments", scoring.DISTRIBUTION_MOMENTS_SQL),
    ("value_histogram", scoring.VALUE_HISTOGRAM_SQL),
    ("centered_deviations", scoring.CENTERED_DEVIATIONS_SQL),
    ("analogy_top_k", scoring.ANALOGY_TOP_K_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, mid_root, name, sql):
    assert_matches(getattr(scoring, name)(spark, mid_root), mid_root, sql)
