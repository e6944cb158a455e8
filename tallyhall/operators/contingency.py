"""Contingency tables of attributes against a label, and the chi-square test of independence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.distributions import chi_square_upper_tail
from tallyhall.operators.columns import quoted, sql_text
from tallyhall.operators.joins import lookup
from tallyhall.operators.reshaping import local_table
from tallyhall.sources.scratch import materialize


def build_contingency_table(
    df: DataFrame, attributes: Sequence[str], label_col: str
) -> DataFrame:
    """Compute ``observed`` and ``expected`` counts per ``attribute``, ``level`` and ``label``.

    All attributes are counted in one pass. Rows with a null level or label are excluded from that
    attribute's table, and unobserved combinations get a count of 0. The label should have low
    cardinality, because the list of its distinct values is joined to every level.
    """
    stack_args = ", ".join(
        f"{sql_text(name)}, string({quoted(name)})" for name in attributes
    )
    counts = materialize(
        df.selectExpr(
            f"stack({len(attributes)}, {stack_args}) AS (attribute, level)",
            f"{quoted(label_col)} AS label",
        )
        .dropna()
        .groupBy("attribute", "level", "label")
        .count()
    )
    level_totals = counts.groupBy("attribute", "level").agg(
        F.expr("sum(count) AS level_total"),
        F.expr("map_from_entries(collect_list(struct(label, count))) AS counts"),
    )
    attribute_totals = (
        counts.groupBy("attribute", "label")
        .agg(F.expr("sum(count) AS label_total"))
        .groupBy("attribute")
        .agg(
            F.expr("sum(label_total) AS total"),
            F.expr("collect_list(struct(label, label_total)) AS labels"),
        )
    )
    return (
        lookup(level_totals, attribute_totals, ["attribute"], spread_by=["level"])
        .selectExpr("*", "inline(labels)")
        .selectExpr(
            "attribute",
            "level",
            "label",
            "coalesce(try_element_at(counts, label), 0) AS observed",
            "double(level_total) * label_total / total AS expected",
        )
    )


def run_chi_square_tests(
    contingency_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Test each attribute using ``build_contingency_table`` output, even if it has no cells.

    Yates' correction applies at one degree of freedom. Zero degrees give a p-value of 1.
    """
    attributes_df = local_table(
        contingency_df.sparkSession, [[name] for name in attributes], "attribute string"
    )
    stats_df = (
        contingency_df.unionByName(attributes_df, allowMissingColumns=True)
        .selectExpr("*", "abs(observed - expected) AS gap")
        .groupBy("attribute")
        .agg(
            F.expr("coalesce(sum(observed), 0) AS n"),
            F.expr("count(observed) AS cell_count"),
            F.expr("size(collect_set(label)) AS labels"),
            F.expr("sum(pow(gap, 2) / expected) AS plain"),
            F.expr("sum(pow(greatest(gap - 0.5, 0), 2) / expected) AS corrected"),
        )
    )
    dof_expr = "int(if(labels = 0, 0, (cell_count DIV labels - 1) * (labels - 1)))"
    return stats_df.selectExpr(
        "attribute",
        "n",
        f"CASE {dof_expr} WHEN 0 THEN 0D WHEN 1 THEN corrected ELSE plain END AS chi2",
        f"{dof_expr} AS degrees_of_freedom",
    ).withColumn("p_value", chi_square_upper_tail("chi2", "degrees_of_freedom"))
