"""Unit tests for transformers and models, cross-checked against MLlib."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F
from foldwise.features.stages import RoleAssigner
from foldwise.models.linear import ElasticNet, LeastSquares
from foldwise.models.many_fits import least_squares_by_group, leave_one_out_predictions
from foldwise.operators import metrics
from foldwise.runtime import create_summary_df
from tests.support import brute
from tests.support.tables import assert_rows_equal

PREDICTORS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame(
        rng.normal([0, 50, 2000], [1, 10, 3], (300, 3)), columns=PREDICTORS
    )
    y = 2 * pdf.a + pdf.b / 10 + rng.normal(size=300)
    kind = rng.choice(["1. low", "High", "high"], 300)
    return pdf.assign(
        id=range(300),
        twin=pdf.a + rng.normal(0, 0.1, 300),
        kind=kind,
        y=y + (kind == "High"),
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame).withColumn(
        "class", F.expr("if(y > 5, 'yes', 'no')")
    )


def test_least_squares_matches_mllib(spark, rows):
    mllib_model = LinearRegression(labelCol="y").fit(
        VectorAssembler(inputCols=PREDICTORS, outputCol="features").transform(rows)
    )
    model = LeastSquares("y", PREDICTORS).fit(rows)
    summary = mllib_model.summary
    mllib_stats = (
        [*mllib_model.coefficients, mllib_model.intercept],
        summary.coefficientStandardErrors,
        summary.tValues,
    )
    assert_rows_equal(
        model.coefficients(spark),
        zip([*PREDICTORS, "(Intercept)"], *mllib_stats, summary.pValues),
        rtol=1e-6,
    )
    assert model.fit_summary(spark).first().adj_r_squared == pytest.approx(
        summary.r2adj
    )


def test_stage_supports_param_maps_and_mllib_cross_validator(rows):
    estimator = ElasticNet("y")
    pipeline = Pipeline(stages=[RoleAssigner("y", PREDICTORS), estimator])
    penalty = estimator.getParam("penalty")
    assert (
        pipeline.fit(rows, {penalty: 100.0}).stages[-1].estimates[1:] == [0, 0, 0]
        and estimator.penalty == 0
    )
    grid = ParamGridBuilder().addGrid(penalty, [100.0, 0.01]).build()
    evaluator = RegressionEvaluator(predictionCol="pred", labelCol="y")
    cv_model = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=2
    ).fit(rows)
    assert cv_model.bestModel.stages[-1].estimates == pytest.approx(
        ElasticNet("y", PREDICTORS, 0.01).fit(rows).estimates
    )


def test_collinear_level_has_no_estimate(spark, rows, frame):
    rank_by_kind = {"1. low": 1.0, "High": 4.0, "high": 2.0}
    design = pd.DataFrame(
        {
            "a": frame.a,
            "rank": frame.kind.map(rank_by_kind),
            "kind_High": frame.kind == "High",
        }
    )
    ranked_df = spark.createDataFrame(frame.assign(rank=design["rank"]))
    coefficients = (
        LeastSquares("y", ["a", "rank", "kind"])
        .fit(ranked_df)
        .coefficients(spark)
        .toPandas()
    )
    assert coefficients.term[coefficients.estimate.isna()].tolist() == ["kind_high"]
    assert_rows_equal(coefficients.dropna(), brute.coefficient_table(design, frame.y))


def test_elastic_net_predicts_on_original_scale(rows, frame):
    z = brute.fit_standardizer(frame[PREDICTORS])(frame[PREDICTORS])
    expected = frame.y.mean() + z @ brute.fit_elastic_net(z, frame.y, 0.3, 0.5)
    assert_rows_equal(
        ElasticNet("y", PREDICTORS, 0.3, 0.5)
        .fit(rows)
        .transform(rows)
        .select("id", "pred"),
        zip(frame.id, expected),
    )


def test_least_squares_by_group_supports_any_number_of_predictors(rows, frame):
    expected = [
        (kind, *brute.coefficient_table(group[PREDICTORS], group.y).estimate)
        for kind, group in frame.groupby("kind")
    ]
    assert_rows_equal(
        least_squares_by_group(rows, ["kind"], "y", PREDICTORS).drop(
            "n", "r_squared", "sigma"
        ),
        expected,
    )


def test_leave_one_out_prediction_is_null_when_leverage_is_one(rows):
    flagged_df = rows.withColumn("flag", F.expr("double(id = 7)"))
    null_predictions_df = leave_one_out_predictions(
        flagged_df, "y", ["a", "flag"]
    ).filter("pred IS NULL")
    assert [row.id for row in null_predictions_df.collect()] == [7]


def test_confusion_metrics_do_not_overflow_with_trillions_of_rows(spark):
    counts = [("a", "a", 16), ("b", "a", 3), ("a", "b", 2), ("b", "b", 21)]
    confusion_df = create_summary_df(
        spark,
        [(t, p, n * 10**12) for t, p, n in counts],
        "truth string, prediction string, n long",
    )
    summary = metrics.confusion_summary(confusion_df, "a").first()
    assert (summary.kap, summary.mcc, summary.f_meas) == pytest.approx(
        (0.758621, 0.759506, 0.864865), abs=1e-6
    )
