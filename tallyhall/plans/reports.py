"""Report tables for the charts, built from the client summary or the model dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.outcomes import OUTCOMES
from tallyhall.functions.schedule import WEEKDAYS
from tallyhall.operators.reshaping import matrix_cells, with_rank
from tallyhall.operators.sizes import reusable


def outcome_by_postcode(summary: DataFrame) -> DataFrame:
    """Count clients per postcode, with one column for each outcome."""
    return summary.groupBy("postcode").agg(*_outcome_count_exprs())


def outcome_by_class(dataset: DataFrame) -> DataFrame:
    """Roll up outcomes and missed-payment rate by class type and weekday, by type, and overall."""
    grain = (
        "CASE grouping_id() WHEN 0 THEN 'type_day' WHEN 1 THEN 'type' ELSE 'all' END"
    )
    rollup = dataset.rollup("class_type", "class_day").agg(
        F.expr(f"{grain} AS grain"),
        F.expr("count(*) AS client_count"),
        *_outcome_count_exprs(),
        F.expr("avg(missed_payment) AS missed_rate"),
    )
    return rollup.selectExpr("grain", "* EXCEPT (grain)")


def rank_postcodes_by_avg_payments(summary: DataFrame) -> DataFrame:
    """Rank postcodes by the mean number of payments per client."""
    postcode_stats = summary.groupBy("postcode").agg(
        F.expr("count(*) AS client_count"),
        F.expr("avg(payments_count) AS avg_payments"),
    )
    return with_rank(postcode_stats, F.desc("avg_payments"), "postcode")


def lifetime_vs_spend(summary: DataFrame, group_column: str = "postcode") -> DataFrame:
    """Return a scatter point and colour group per paying client with a lifetime of a day or more."""
    paying_clients = summary.filter(
        "payments_count > 0 AND lifetime_months > 0 AND total_amount_paid > 0"
    )
    return paying_clients.select(
        "client_id", group_column, "lifetime_months", "total_amount_paid"
    )


def bin_lifetime_spend(
    points: DataFrame, group_column: str = "postcode", months: int = 1, spend: int = 50
) -> DataFrame:
    """Count the ``lifetime_vs_spend`` points in 2D bins of size ``months`` by ``spend``."""
    return points.groupBy(
        group_column,
        F.expr(
            f"floor(double(floor(lifetime_months / {months})) * {months}) AS lifetime_from"
        ),
        F.expr(
            f"floor(double(floor(total_amount_paid / {spend})) * {spend}) AS spend_from"
        ),
    ).agg(F.expr("count(*) AS client_count"))


def pivot_spend_by_weekday(dataset: DataFrame) -> DataFrame:
    """Pivot mean client spend to one row per postcode and one column per class weekday."""
    avg_exprs = (
        f"avg(total_amount_paid) FILTER (WHERE class_day = '{day}') AS {day}"
        for day in WEEKDAYS
    )
    return dataset.groupBy("postcode").agg(*map(F.expr, avg_exprs))


def build_spend_heat_map(dataset: DataFrame) -> DataFrame:
    """Return ``pivot_spend_by_weekday`` in long format, with one row per heat map cell."""
    return matrix_cells(pivot_spend_by_weekday(dataset), "postcode")


def top_clients_by_postcode(summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` clients by spend per postcode, with their share of its total spend.

    Spark keeps only the top rows of each partition before it shuffles them for the ranking.
    """
    summary = reusable(
        summary.select(
            "postcode", "client_id", "payments_count", "total_amount_paid", "outcome"
        )
    )
    rank_window = Window.partitionBy("postcode").orderBy(
        F.desc("total_amount_paid"), "client_id"
    )
    top_clients = summary.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(f"rank_no <= {top_n}")
    postcode_totals = summary.groupBy("postcode").agg(
        F.expr("sum(total_amount_paid) AS postcode_spend")
    )
    return top_clients.join(postcode_totals, "postcode").selectExpr(
        "postcode",
        "rank_no",
        "client_id",
        "payments_count",
        "total_amount_paid",
        "outcome",
        "try_divide(total_amount_paid, postcode_spend) AS spend_share",
    )


def _outcome_count_exprs() -> list[Column]:
    return [
        F.expr(f"count_if(outcome = '{name}') AS {name.lower()}") for name in OUTCOMES
    ]
