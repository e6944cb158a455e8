"""Export model inputs as wide tables with one named column per feature, for use in other tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.models.experiments import IS_TEST, IS_TRAIN
from tallyhall.models.inputs import LABEL, prepare_inputs, with_split
from tallyhall.operators.columns import quoted
from tallyhall.operators.reshaping import local_table, union_all
from tallyhall.plans.clients import CLIENT_KEYS
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.stored import store

# Row filter for each ``<split>_features`` output table.
SPLIT_FILTERS = {"all": "true", "train": IS_TRAIN, "test": IS_TEST}


def publish_features(
    dataset: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Write the keys, features and label for each split in ``SPLIT_FILTERS``.

    The number of excluded rows is written to ``set_aside``.
    """
    spark = dataset.sparkSession
    inputs_df, encoding, excluded_count = prepare_inputs(dataset)
    wide_df = encoding.widen(
        with_split(inputs_df, settings).withColumn("_keys", F.struct(*CLIENT_KEYS))
    )
    columns = ["_keys.*", f"* EXCEPT (_keys, client_id, split, {LABEL})", LABEL]
    write_tasks = (
        partial(
            store,
            wide_df.filter(predicate).selectExpr(*columns),
            output_dir,
            f"{split}_features",
        )
        for split, predicate in SPLIT_FILTERS.items()
    )
    store(
        local_table(spark, [[excluded_count]], "row_count bigint"),
        output_dir,
        "set_aside",
    )
    return dict(zip(SPLIT_FILTERS, run_concurrently(spark, *write_tasks)))


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return row counts and sums by split for each feature column and the label."""
    column_names = tables["all"].columns[len(CLIENT_KEYS) :]
    values = F.posexplode(F.array(*map(quoted, column_names)).cast("array<double>"))
    unpivoted_dfs = (
        df.select(F.lit(split).alias("part"), values) for split, df in tables.items()
    )
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy((F.col("pos") + 1).alias("column_no"))
        .agg(
            *(
                F.expr(f"count_if(part = '{split}') AS {split}_rows")
                for split in SPLIT_FILTERS
            ),
            F.expr("count_if(part = 'all' AND col != 0) AS nonzero_rows"),
            *(
                F.expr(f"sum(if(part = '{split}', col, 0)) AS {split}_total")
                for split in SPLIT_FILTERS
            ),
        )
    )
    schema = "column_no int, column_name string"
    columns_df = local_table(stats_df.sparkSession, enumerate(column_names, 1), schema)
    return columns_df.join(stats_df, "column_no", "left").fillna(0)
