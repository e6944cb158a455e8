"""Random forest classifier, bundled with the feature encoding it was fitted on.

MLlib holds every node on the driver, and deep trees grow with the row count, so it is only used
for small datasets. Larger ones produce a `LargeForest`, which follows the same algorithm but
stores its trees in a DataFrame.

Much of MLlib's work on deep trees is done node by node, in one thread per fit. The forest is
therefore trained as concurrent subforests (``groves``), whose votes are weighted by tree count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from random import Random
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.models.inputs import (
    LABEL,
    is_complete,
    require_both_classes,
    add_prediction_columns,
)
from tallyhall.models.large_forest import LargeForest, fit_large_forest
from tallyhall.operators.encoding import Encoding
from tallyhall.operators.reshaping import with_rank
from tallyhall.plans.clients import CLIENT_KEYS
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.folders import Folder
from tallyhall.sources.scratch import materialize

_TREES_PER_SUBFOREST = 40

# Limit on rows times trees, which bounds the number of nodes MLlib holds on the driver.
_MAX_DRAWS_FOR_MLLIB = 500_000


class ForestModel(NamedTuple):
    encoding: Encoding
    groves: Sequence[RandomForestClassificationModel]

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``probability`` and ``prediction``; both are null if any numeric feature is null."""
        scored_df = self.encoding.locate(df).withColumn(
            "_features", self.encoding.sparse_vector()
        )
        scored_df = scored_df.withColumn("_votes", F.lit(0.0))
        for subforest in self.groves:
            votes = (
                F.col("_votes") + subforest.getNumTrees * vector_to_array("_chances")[1]
            )
            scored_df = (
                subforest.transform(scored_df)
                .withColumn("_votes", votes)
                .drop("_chances")
            )
        mean_vote = F.col("_votes") / sum(
            subforest.getNumTrees for subforest in self.groves
        )
        probability = F.when(F.expr(is_complete(self.encoding.numeric)), mean_vote)
        return add_prediction_columns(scored_df, probability, prefix).drop(
            "_features", "_votes"
        )

    def importance_table(self) -> DataFrame:
        """Return features ranked by importance (normalized decrease in impurity)."""
        totals = sum(
            model.getNumTrees * model.featureImportances.toArray()
            for model in self.groves
        )
        importance_df = self.encoding.named(totals / (totals.sum() or 1), "importance")
        return with_rank(importance_df, F.desc("importance"), "feature")

    def write(self, spark: SparkSession, path: str) -> None:
        writers = (subforest.write().session(spark) for subforest in self.groves)
        run_concurrently(
            spark,
            *(partial(writer.save, f"{path}/{i}") for i, writer in enumerate(writers)),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str, encoding: Encoding) -> ForestModel:
        reader = RandomForestClassificationModel.read().session(spark)
        subdirs = sorted(Folder(spark, path).names(), key=int)
        load_jobs = (partial(reader.load, f"{path}/{subdir}") for subdir in subdirs)
        return cls(encoding, run_concurrently(spark, *load_jobs))


Forest = ForestModel | LargeForest


def fit_forest(
    train: DataFrame, encoding: Encoding, settings: Settings = DEFAULT_SETTINGS
) -> Forest:
    """Fit a random forest with Gini impurity, bootstrap samples and sqrt(n) features per split."""
    num_rows = require_both_classes(train, "training rows")
    if num_rows * settings.forest_trees > _MAX_DRAWS_FOR_MLLIB:
        return fit_large_forest(train, encoding, settings)

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    examples_df = materialize(
        encoding.locate(train).select(
            *CLIENT_KEYS,
            encoding.sparse_vector().alias("_features"),
            F.col(LABEL).cast("double").alias("label", metadata=label_metadata),
        )
    )
    # Bootstrap sampling depends on row position. Deterministic partitioning and ordering keep the
    # samples reproducible across input file layouts, clusters and task retries.
    num_partitions = math.ceil(num_rows / settings.forest_task_rows)
    sorted_df = examples_df.repartition(
        num_partitions, *CLIENT_KEYS
    ).sortWithinPartitions(*CLIENT_KEYS)

    def fit_subforest(tree_offset: int) -> RandomForestClassificationModel:
        classifier = RandomForestClassifier(
            numTrees=min(_TREES_PER_SUBFOREST, settings.forest_trees - tree_offset),
            maxDepth=settings.forest_depth,
            featureSubsetStrategy="sqrt",
            seed=Random(f"{settings.seed}/{tree_offset}").getrandbits(62),
            cacheNodeIds=True,
            featuresCol="_features",
            probabilityCol="_chances",
            predictionCol="",
            rawPredictionCol="",
        )
        # Copy to drop the training summary, which would serialize the session into every task.
        return classifier.fit(sorted_df).copy()

    fit_jobs = (
        partial(fit_subforest, n)
        for n in range(0, settings.forest_trees, _TREES_PER_SUBFOREST)
    )
    return ForestModel(encoding, run_concurrently(train.sparkSession, *fit_jobs))
