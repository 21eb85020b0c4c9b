"""Model evaluation metrics. Rows with a missing truth or prediction are skipped; undefined metrics are null."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.aggregates import pearson
from foldwise.functions.columns import column
from foldwise.operators.cleaning import drop_incomplete, is_complete
from foldwise.operators.ordering import with_running_totals
from foldwise.operators.splits import split_count_exprs
from foldwise.runtime import create_summary_df

# Binary classification metrics as SQL expressions over the confusion matrix counts.
CONFUSION_METRICS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "kap": "try_divide(2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn))",
    "sens": "try_divide(tp, tp + fn)",
    "spec": "try_divide(tn, tn + fp)",
    "ppv": "try_divide(tp, tp + fp)",
    "npv": "try_divide(tn, tn + fn)",
    "mcc": "try_divide(tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))",
    "j_index": "sens + spec - 1",
    "bal_accuracy": "(sens + spec) / 2",
    "detection_prevalence": "try_divide(tp + fp, tp + fp + fn + tn)",
    "precision": "ppv",
    "recall": "sens",
    "f_meas": "try_divide(2 * ppv * sens, ppv + sens)",
}
RSQ_PARTIAL_SCHEMA = (
    "n double, y double, p double, yy double, pp double, yp double, "
    "y_min double, y_max double, p_min double, p_max double"
)


def _with_truth_and_estimate(
    df: DataFrame, truth: str, estimate: str, condition: Column
) -> DataFrame:
    is_valid = condition & is_complete(df, [truth, estimate])
    aliases = {"_truth": truth, "_estimate": estimate}
    return df.withColumns(
        {
            alias: F.when(is_valid, column(name).cast("double"))
            for alias, name in aliases.items()
        }
    )


def _regression_aggregates() -> list[Column]:
    return [
        F.expr("sqrt(avg((_truth - _estimate) * (_truth - _estimate))) AS rmse"),
        F.expr("avg(abs(_truth - _estimate)) AS mae"),
        F.pow(pearson("_truth", "_estimate"), 2).alias("rsq"),
    ]


def regression_metrics(
    df: DataFrame,
    truth: str,
    estimate: str = "pred",
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute `n`, `rmse`, `mae`, `rsq` (the squared correlation of truth and estimate) and any `extra_aggs`.

    Supports streaming DataFrames.
    """
    paired = _with_truth_and_estimate(df, truth, estimate, F.lit(True))
    return paired.groupBy(*by).agg(
        F.count("_truth").alias("n"), *_regression_aggregates(), *extra_aggs
    )


def holdout_report(
    scored_split: DataFrame, truth: str, estimate: str = "pred"
) -> DataFrame:
    """Summarize a scored split in one row: `n_train`, `n_test`, and the test set's `rmse`, `mae` and `rsq`."""
    return _with_truth_and_estimate(
        scored_split, truth, estimate, ~F.col("is_train")
    ).agg(*split_count_exprs(), *_regression_aggregates())


def compute_rsq_partial(y: np.ndarray, p: np.ndarray) -> dict[str, float | np.ndarray]:
    """Compute partial aggregates for `pooled_rsq` from true values `y` and predictions `p` (one row per model)."""
    sums = dict(
        n=float(len(y)),
        y=y.sum(),
        p=p.sum(axis=1),
        yy=y @ y,
        pp=np.vecdot(p, p),
        yp=p @ y,
    )
    return sums | dict(
        y_min=y.min(), y_max=y.max(), p_min=p.min(axis=1), p_max=p.max(axis=1)
    )


def pooled_rsq(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `rsq` for each group by merging partial aggregates.

    Each partial covers `n` rows with truth `y` and estimate `p`, and holds the sums `y`, `p`, `yy`, `pp` and `yp`
    and the bounds `y_min`, `y_max`, `p_min` and `p_max`. Centre both variables near zero before summing.
    """

    def comoment_sql(a: str, b: str) -> str:
        return f"(sum({a}{b}) - sum({a}) * sum({b}) / sum(n))"

    rsq_sql = f"try_divide(pow({comoment_sql('y', 'p')}, 2), {comoment_sql('y', 'y')} * {comoment_sql('p', 'p')})"
    has_variance = "max(y_max) > min(y_min) AND max(p_max) > min(p_min)"
    return partials.groupBy(*by).agg(
        F.expr(f"if({has_variance}, {rsq_sql}, NULL) AS rsq")
    )


def classification_metrics(
    df: DataFrame,
    truth: str,
    levels: Sequence[str],
    estimate: str = "pred_class",
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Compute multiclass `accuracy` and Cohen's kappa `kap`, weighting each row by `weight`."""

    def count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0)).cast("double")

    actual = column(truth)
    predicted = column(estimate)
    n = count_if(F.lit(True))
    correct = count_if(actual == predicted)
    chance = sum(
        count_if(actual == level) * count_if(predicted == level) for level in levels
    )
    return (
        drop_incomplete(df, [truth, estimate])
        .groupBy(*by)
        .agg(
            F.try_divide(correct, n).alias("accuracy"),
            F.try_divide(correct * n - chance, n * n - chance).alias("kap"),
        )
    )


def confusion_matrix(
    df: DataFrame, truth: str, levels: Sequence[str], estimate: str = "pred_class"
) -> DataFrame:
    """Return the row count `n` for every (`truth`, `prediction`) pair of levels, including zero counts."""
    schema = "truth string, prediction string, n bigint"
    zero_counts = create_summary_df(
        df.sparkSession, [(*cell, 0) for cell in product(levels, repeat=2)], schema
    )
    observed = drop_incomplete(df, [truth, estimate]).select(
        column(truth), column(estimate), F.lit(1)
    )
    return (
        zero_counts.union(observed)
        .groupBy("truth", "prediction")
        .agg(F.sum("n").alias("n"))
    )


def confusion_summary(matrix: DataFrame, positive_class: str) -> DataFrame:
    """Return one row with the one-vs-rest `tp`, `fp`, `fn`, `tn` and `CONFUSION_METRICS` for `positive_class`."""
    actual = F.col("truth") == positive_class
    predicted = F.col("prediction") == positive_class
    cells = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    # Use doubles: products of counts overflow 64-bit integers long before the counts do.
    counts = matrix.agg(
        *(
            F.sum(F.col("n") * cell.cast("double")).alias(name)
            for name, cell in cells.items()
        )
    )
    summary = counts.selectExpr(
        "*", *(f"{sql} AS `{name}`" for name, sql in CONFUSION_METRICS.items())
    )
    return summary.withColumns({name: F.col(name).cast("bigint") for name in cells})


def unpivot_metrics(
    metrics_df: DataFrame, metric_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metric columns into `metric` and `estimate`."""
    return metrics_df.unpivot(list(by), list(metric_cols), "metric", "estimate")


def roc_auc(
    df: DataFrame, is_positive: Column, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact `roc_auc`, the probability a positive outscores a negative.

    Ties count as half. Pairs are counted from running totals over the distinct scores, avoiding a cross join.
    """
    counts = _counts_by_score(df, is_positive, score_col, by)
    u_statistic = "sum(positives * (negatives_before + negatives / 2))"
    return (
        with_running_totals(counts, by, ["score"], ["negatives"])
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(positives), 0) AS n_positive"),
            F.expr("coalesce(sum(negatives), 0) AS n_negative"),
            F.expr(
                f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS roc_auc"
            ),
        )
    )


def roc_curve(df: DataFrame, is_positive: Column, score_col: str) -> DataFrame:
    """Return one ROC point per distinct score (`threshold`), numbered by `point_no` in descending score order.
    `tp`, `fp`, `sensitivity` and `specificity` treat scores at or above the threshold as positive predictions.
    """
    counts = _counts_by_score(df, is_positive, score_col).selectExpr(
        "*", "-score AS descending", "1 AS points"
    )
    return with_running_totals(
        counts, [], ["descending"], ["points", "positives", "negatives"]
    ).selectExpr(
        "points_before + 1 AS point_no",
        "score AS threshold",
        "positives_before + positives AS tp",
        "negatives_before + negatives AS fp",
        "try_divide(tp, positives_total) AS sensitivity",
        "1 - try_divide(fp, negatives_total) AS specificity",
    )


def _counts_by_score(
    df: DataFrame, is_positive: Column, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    grouped = drop_incomplete(df, [score_col]).groupBy(
        *by, column(score_col).alias("score")
    )
    return grouped.agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
