"""Correlations between customer features, and tests of association with missed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs.analysis import chi_square_by_postcode
from tallyhall.models.inputs import CATEGORICAL_FEATURES, LABEL
from tallyhall.operators.contingency import (
    run_chi_square_tests,
    build_contingency_table,
)
from tallyhall.operators.correlation import to_symmetric_matrix
from tallyhall.plans import customers
from tallyhall.queries.analysis import client_summary, customer_rollup, model_dataset
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.scratch import new_scratch_path


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise Pearson correlations across customer metrics, postcodes and classes."""
    return customers.correlation_matrix(customer_rollup(spark, data_dir, settings))


def correlation_lower_triangle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the entries below the diagonal of ``correlation_matrix``, with their positions."""
    return customers.compute_off_diagonal_correlations(
        customer_rollup(spark, data_dir, settings)
    )


def correlation_known_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute correlations excluding the outlier account that aggregates all guest payments."""
    known_customers_df = customer_rollup(spark, data_dir, settings).filter(
        "customer_id IS NOT NULL"
    )
    return to_symmetric_matrix(
        customers.compute_feature_correlations(known_customers_df)
    )


def contingency_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count clients by postcode and missed payment, with the counts expected under independence."""
    contingency_df = build_contingency_table(
        client_summary(spark, data_dir, settings), ["postcode"], LABEL
    )
    return contingency_df.selectExpr(
        "level AS postcode", f"label AS {LABEL}", "observed", "expected"
    )


def chi_square(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Test whether missed payments are independent of postcode, and write the contingency table."""
    output_dir = output_dir or new_scratch_path(spark, "chi_square")
    return chi_square_by_postcode(client_summary(spark, data_dir, settings), output_dir)


def expected_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return observed and expected counts for ``chi_square_by_attribute``, to spot sparse cells."""
    return build_contingency_table(
        model_dataset(spark, data_dir, settings), CATEGORICAL_FEATURES, LABEL
    )


def chi_square_by_attribute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test postcode and class day, time and type separately for association with missed payments."""
    return run_chi_square_tests(
        expected_counts(spark, data_dir, settings), CATEGORICAL_FEATURES
    )
