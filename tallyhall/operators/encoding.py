"""One-hot encoding that drops the first level of each categorical column.

Levels are stored in a lookup table and joined to the input, so columns may have any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhall.operators.columns import get_existing_columns, quoted, sql_text
from tallyhall.operators.joins import lookup
from tallyhall.operators.reshaping import local_table
from tallyhall.sources.scratch import materialize

# Columns added by `Encoding.locate`.
ONES = "indicator_positions"
HAS_UNSEEN_LEVEL = "has_unseen_level"

_FEATURES_SCHEMA = (
    "feature_no int, feature string, source_column string, category string"
)


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding: numeric columns, then each categorical column's levels in sorted order.

    ``levels`` has ``source_column``, ``category`` and the level's ``indicator`` index,
    which is 1-based across all columns and null for each column's first level.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    levels: DataFrame
    indicator_count: int

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> Encoding:
        """Learn the categorical levels from ``df``, skipping missing columns."""
        existing_cols = get_existing_columns(df, categorical_cols)
        values = F.array(*map(_cast_to_string, existing_cols)).cast("array<string>")
        distinct_levels = df.select(F.posexplode(values)).dropna().distinct()
        # This unpartitioned window only processes one row per model feature.
        window = Window.orderBy("pos", "col")
        has_indicator = F.lag("pos").over(window) == F.col("pos")
        indexed_levels = distinct_levels.withColumn("counts", has_indicator).select(
            F.get(F.lit(existing_cols).cast("array<string>"), "pos").alias(
                "source_column"
            ),
            F.col("col").alias("category"),
            F.when(F.col("counts"), F.count_if("counts").over(window)).alias(
                "indicator"
            ),
        )
        return cls._of(
            get_existing_columns(df, numeric_cols),
            existing_cols,
            materialize(indexed_levels),
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Encoding:
        """Restore an encoding from the output of ``to_table``."""
        metadata = df.schema["source_column"].metadata
        indicator = (F.col("feature_no") - len(metadata["numeric"])).alias("indicator")
        levels = df.dropna(subset="category").select(
            "source_column", "category", indicator
        )
        return cls._of(metadata["numeric"], metadata["categorical"], levels)

    @classmethod
    def _of(
        cls,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        levels: DataFrame,
    ) -> Encoding:
        return cls(
            numeric_cols,
            categorical_cols,
            levels,
            levels.dropna(subset="indicator").count(),
        )

    @property
    def size(self) -> int:
        return len(self.numeric) + self.indicator_count

    def to_table(self) -> DataFrame:
        """Return the `features` rows, plus a row with a null feature for each dropped level."""
        numeric_rows = (
            (position, name, name, None)
            for position, name in enumerate(self.numeric, 1)
        )
        levels = self.levels.selectExpr(
            f"int(indicator + {len(self.numeric)})",
            "nvl2(indicator, source_column || '_' || category, NULL)",
            "source_column",
            "category",
        )
        features_df = local_table(
            levels.sparkSession, numeric_rows, _FEATURES_SCHEMA
        ).union(levels)
        metadata = {
            "numeric": list(self.numeric),
            "categorical": list(self.categorical),
        }
        return features_df.withMetadata("source_column", metadata)

    def features(self) -> DataFrame:
        """Return ``feature_no`` (1-based), ``feature``, ``source_column`` and any ``category``."""
        return self.to_table().dropna(subset="feature_no")

    def without(self, *numeric_cols: str) -> Encoding:
        """Return a copy of the encoding without the given numeric columns."""
        return replace(
            self, numeric=[name for name in self.numeric if name not in numeric_cols]
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the feature numbers of each row's active indicators and an unseen-level flag.

        Null and unseen levels are encoded as all zeros.
        """
        joined_df = df
        position_exprs = []
        unseen_exprs = ["false"]
        for i, name in enumerate(self.categorical):
            column_levels = self.levels.filter(
                f"source_column = {sql_text(name)}"
            ).selectExpr("category AS _level", f"struct(indicator) AS _found{i}")
            joined_df = joined_df.withColumn("_level", _cast_to_string(name))
            joined_df = lookup(
                joined_df, column_levels, ["_level"], spread_by=df.columns
            )
            position_exprs.append(f"_found{i}.indicator + {len(self.numeric)}")
            unseen_exprs.append(f"(_found{i} IS NULL AND {quoted(name)} IS NOT NULL)")
        return joined_df.selectExpr(
            *map(quoted, df.columns),
            f"array_compact(CAST(array({', '.join(position_exprs)}) AS array<int>)) AS {ONES}",
            f"{' OR '.join(unseen_exprs)} AS {HAS_UNSEEN_LEVEL}",
        )

    def numbers(self) -> Column:
        return F.array(*map(quoted, self.numeric)).cast("array<double>")

    def vector(self) -> Column:
        """All features of a located row as ``array<double>``."""
        if not self.indicator_count:
            return self.numbers()
        positions = f"sequence({len(self.numeric) + 1}, {self.size})"
        indicators = F.expr(
            f"transform({positions}, number -> double(array_contains({ONES}, number)))"
        )
        return F.concat(self.numbers(), indicators)

    def sparse_vector(self) -> Column:
        """Build an MLlib sparse vector from the output of `locate`, with numeric nulls as 0.

        No SQL function constructs one, but ``from_json`` can parse its serialized form.
        """
        # Import lazily so that Python workers loading this module skip the slow MLlib import.
        from pyspark.ml.linalg import VectorUDT

        numeric_indices = F.lit(list(range(len(self.numeric)))).cast("array<int>")
        indicator_values = F.array_repeat(F.lit(1.0), F.size(ONES))
        vector_struct = F.struct(
            F.lit(0).alias("type"),
            F.lit(self.size).alias("size"),
            F.concat(
                numeric_indices, F.transform(ONES, lambda position: position - 1)
            ).alias("indices"),
            F.concat(F.transform(self.numbers(), F.zeroifnull), indicator_values).alias(
                "values"
            ),
        )
        vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
        return F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]

    def weighted_sum(self, weights: Column) -> Column:
        """Compute the dot product of a row from `locate` and an array of per-feature weights."""
        total = F.aggregate(
            ONES, F.lit(0.0), lambda acc, position: acc + F.get(weights, position - 1)
        )
        for i, name in enumerate(self.numeric):
            total += F.col(quoted(name)) * weights[i]
        return total

    def widen(self, df: DataFrame) -> DataFrame:
        """Drop the categorical columns and append one 0/1 column per indicator."""
        indicators = (
            _cast_to_string(column).eqNullSafe(category).cast("int").alias(name)
            for _, name, column, category in sorted(self.features().collect())[
                len(self.numeric) :
            ]
        )
        passthrough_cols = (
            quoted(name) for name in df.columns if name not in self.categorical
        )
        return df.select(*passthrough_cols, *indicators)

    def named(self, values: Sequence[float], name: str) -> DataFrame:
        """Pair each ``feature`` with its entry in ``values``, in a column called ``name``."""
        spark = self.levels.sparkSession
        schema = f"feature_no int, {name} double"
        values_df = local_table(spark, enumerate(values, 1), schema)
        return self.features().join(values_df, "feature_no").select("feature", name)


def _cast_to_string(name: str) -> Column:
    return F.expr(f"string({quoted(name)})")
