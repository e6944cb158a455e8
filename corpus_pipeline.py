"""Corpus pipeline: language and toxicity filtering, exact and near deduplication, and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. Every stage except the last filters rows and leaves all columns unchanged.
Empty input produces empty output, and texts are evaluated in full without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.exact_copies import drop_duplicates
from tallyhall.llm.languages import identify_languages, learn_languages
from tallyhall.llm.near_copies import drop_near_copies
from tallyhall.llm.queries import toxicity_model, training_sequences
from tallyhall.llm.toxicity import score_toxicity
from tallyhall.sources.scratch import materialize
from tallyhall.sources.tables import read_table

# Set below 0.5 to retain documents that mix two known languages.
MIN_LANGUAGE_SCORE = 0.4

# A text's language is unknown if it needs over this many times the phrases of known languages.
MAX_LANGUAGE_COST = 1.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the corpus languages.

    Language identification is trained on rows with a ``lang`` label and applied to all rows. If no
    row is labelled, the result is empty. A text must also fit the model about as well as the
    training texts do, regardless of the number of languages. False positives are possible for
    closely related languages, and for any text in the script of a language with little data.
    """
    scored_df = identify_languages(
        _wrap_rows(docs), learn_languages(docs), max_cost=MAX_LANGUAGE_COST
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    scored_df = score_toxicity(_wrap_rows(docs), toxicity_model(spark, sf_dir))
    return scored_df.filter("predicted = 0").select("row.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and texts that differ only in whitespace, keeping the lowest id."""
    return drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (shingle similarity threshold 0.75)."""
    return drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into sequences of token ids whose lengths are powers of two."""
    return training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct, so added columns cannot overwrite the originals."""
    return docs.select("text", F.struct("*").alias("row"))
