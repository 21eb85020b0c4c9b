"""Cross-validation of logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import finite
from foldwise.models.logistic import LogisticRegression
from foldwise.operators.metrics import roc_auc
from foldwise.operators.resampling import Resamples
from foldwise.runtime import materialize, create_summary_df, ensure_parallelism


def cross_validate_logistic(
    resamples: Resamples, estimator: LogisticRegression
) -> DataFrame:
    """Return the holdout `n_positive`, `n_negative` and `roc_auc` for each `rep` and `fold`.

    The first level is the positive class. `roc_auc` is null for resamples where the model could not be fitted.
    """
    spark = resamples.rows.sparkSession
    membership_df = materialize(resamples.membership)
    groups = [
        (rep, fold)
        for rep in range(1, resamples.repeats + 1)
        for fold in range(resamples.folds + 1)
    ]
    train_mask = np.array(
        [[r == rep and f != fold for r, f in groups] for rep, fold in resamples.ids]
    )
    models = estimator.fit_many(
        ensure_parallelism(membership_df),
        F.expr(f"(rep - 1) * {resamples.folds + 1} + fold"),
        train_mask,
    )

    models_df = create_summary_df(
        spark,
        [
            (
                *resample,
                not np.isnan(model.estimates[0]),
                np.nan_to_num(model.estimates[1:]),
            )
            for resample, model in zip(resamples.ids, models)
        ],
        "rep int, fold int, _fitted boolean, _slopes array<double>",
    )
    score = -sum(
        F.col("_slopes")[i] * finite(name)
        for i, name in enumerate(models[0].predictors)
    )
    scored_df = membership_df.join(F.broadcast(models_df), ["rep", "fold"]).withColumn(
        "_score", score
    )
    auc_df = roc_auc(
        scored_df,
        F.col(estimator.outcome) == estimator.levels[0],
        "_score",
        ["rep", "fold"],
    )
    metrics_df = models_df.join(auc_df, ["rep", "fold"], "left").fillna(
        0, ["n_positive", "n_negative"]
    )
    return metrics_df.selectExpr(
        "rep",
        "fold",
        "n_positive",
        "n_negative",
        "if(_fitted, roc_auc, NULL) AS roc_auc",
    )
