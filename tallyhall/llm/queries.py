"""Entry points that run each corpus operator on a full table as ``query(spark, data_dir)``.

For operators with large outputs, the query returns sizes and digests instead of the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import neighbours, warc
from tallyhall.llm.documents import text_or_empty
from tallyhall.llm.exact_copies import mark_duplicates, single_spaced
from tallyhall.llm.html_text import extract_main_text
from tallyhall.llm.languages import identify_languages, learn_languages
from tallyhall.llm.near_copies import find_near_duplicate_components
from tallyhall.llm.packing import pack_documents
from tallyhall.llm.pieces import encode_pieces
from tallyhall.llm.token_store import read_tokens, write_tokens
from tallyhall.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tallyhall.llm.word_table import resolve_tokenizer_path
from tallyhall.operators.sizes import ensure_parallelism
from tallyhall.sources.scratch import new_scratch_path
from tallyhall.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC, then look each one up in the capture index and read it back."""
    archive_path = new_scratch_path(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archive(pages, archive_path)
    return warc.read_captures(
        warc.find_captures(pages, archive_path), archive_path
    ).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search_index(index, vectors.filter("vec_id % 20 = 0"), 20)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and mark the document to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(single_spaced(text_or_empty()), 256).alias("text_sha256")
    return mark_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    is_held_out = _in_fold(2, of=4)
    automata = learn_languages(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), automata)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and decode it again."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    return encode_pieces(
        _read_texts(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through the token store and return offsets, counts and checksums."""
    store_path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_tokens(docs, store_path, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)
    tokens = read_tokens(spark, store_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into training sequences with power-of-two lengths."""
    return training_sequences(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 80% of the labels."""
    scores = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 5-word-shingle Jaccard similarity >= 0.75."""
    return find_near_duplicate_components(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, holding out 20% of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return learn_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build sequences of up to 2048 word-BPE tokens, each with a checksum of its ``ids``."""
    sequences = pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
