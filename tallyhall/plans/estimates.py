"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.times import month_number, month_start
from tallyhall.operators.columns import blanks_to_null
from tallyhall.operators.profiling import SKETCH_BITS, approx_profile_columns
from tallyhall.operators.reshaping import union_all
from tallyhall.operators.sizes import limit_sketch_partitions
from tallyhall.plans.cleaning import (
    DEFAULT_RULES,
    EnrichmentRules,
    clean,
    enrich_payments,
    tidy,
    filter_derived_not_null,
)
from tallyhall.sources.tables import Exports

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def profile_exports(exports: Exports) -> DataFrame:
    """Compute null counts and approximate distinct counts for every column of the raw exports."""
    return union_all(
        approx_profile_columns(table).select(F.lit(name).alias("dataset"), "*")
        for name, table in exports._asdict().items()
    )


def estimate_median_payments(payments: DataFrame) -> DataFrame:
    """Estimate the median payment amount per customer account."""
    cleaned = blanks_to_null(tidy(limit_sketch_partitions(payments)), ["customer_id"])
    return cleaned.groupBy("customer_id").agg(
        F.expr("count(amount) AS amount_count"),
        F.percentile_approx("amount", 0.5, RANK_ACCURACY).alias(
            "approx_monthly_payment"
        ),
    )


def estimate_spend_quantiles(
    summary: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of client spend and lifetime, per postcode and overall (``ALL``)."""
    measures = ["total_amount_paid", "lifetime_months"]
    unpivoted = limit_sketch_partitions(summary).unpivot(
        "postcode", measures, "measure", "value"
    )
    grouped = unpivoted.groupingSets(
        [["postcode", "measure"], ["measure"]], "postcode", "measure"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = grouped.agg(
        F.expr("count(value) AS value_count"),
        F.percentile_approx("value", probabilities, RANK_ACCURACY).alias("values"),
    )
    return quantiles.select("*", F.posexplode(F.lit(list(percentiles)))).selectExpr(
        "coalesce(postcode, 'ALL') AS postcode",
        "measure",
        "col AS percent",
        "value_count",
        "values[pos] AS approx_value",
    )


def active_clients(
    payments: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct clients per postcode.

    Each payment is added to one monthly HLL sketch; longer periods are unions of those sketches.
    """
    monthly_sketches = (
        filter_derived_not_null(
            enrich_payments(clean(limit_sketch_partitions(payments)), rules),
            ["client_id", "created"],
        )
        .groupBy("postcode", month_start("created").alias("month_start"))
        .agg(
            F.expr("count(*) AS payment_rows"),
            F.hll_sketch_agg("client_id", SKETCH_BITS).alias("clients"),
        )
    )
    postcode_window = Window.partitionBy("postcode").orderBy("month")
    sketch_exprs = {
        "clients_month": F.col("clients"),
        "clients_three_months": F.hll_union_agg("clients").over(
            postcode_window.rangeBetween(-2, 0)
        ),
        "clients_to_date": F.hll_union_agg("clients").over(postcode_window),
    }
    return monthly_sketches.withColumn("month", month_number("month_start")).select(
        "postcode",
        "month_start",
        "payment_rows",
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in sketch_exprs.items()
        ),
    )
