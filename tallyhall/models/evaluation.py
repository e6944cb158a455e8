"""Precision, recall and F1 metrics for any prediction column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("precision", "recall", "f1_score")


def classification_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per class, followed by ``accuracy``, ``macro avg`` and ``weighted avg``.

    ``label`` and ``prediction`` are SQL expressions. Metrics are computed separately for each
    ``by`` group. Undefined metrics (0/0) are reported as 0.
    """
    confusion_df = (
        df.selectExpr(
            *by, f"string({label}) AS truth", f"string({prediction}) AS predicted"
        )
        .groupBy(*by, "truth", "predicted")
        .count()
    )
    class_metrics_df = (
        confusion_df.selectExpr(
            "*", "explode(array_distinct(array(truth, predicted))) AS report_row"
        )
        .groupBy(*by, "report_row")
        .agg(
            F.expr("sum(if(truth = predicted, count, 0)) AS correct"),
            F.expr("sum(if(predicted = report_row, count, 0)) AS predictions"),
            F.expr("sum(if(truth = report_row, count, 0)) AS support"),
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, predictions), 0) AS precision",
            "coalesce(try_divide(correct, support), 0) AS recall",
            "coalesce(try_divide(2 * correct, predictions + support), 0) AS f1_score",
        )
    )
    summary_formulas = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({0})",
        "weighted avg": "sum({0} * support) / sum(support)",
    }
    summary_exprs = (
        f"struct('{name}' AS report_row, "
        + "".join(f"{formula.format(metric)} AS {metric}, " for metric in MEASURES)
        + "sum(support) AS support)"
        for name, formula in summary_formulas.items()
    )
    report_df = class_metrics_df.groupBy(*by).agg(
        F.expr(
            f"collect_list(struct(report_row, {', '.join(MEASURES)}, support)) AS per_class"
        ),
        F.expr(f"array({', '.join(summary_exprs)}) AS overall"),
    )
    return report_df.filter("size(per_class) > 0").selectExpr(
        *by, "inline(sort_array(per_class) || overall)"
    )
