"""SentencePiece encoding backed by a per-word token cache, and decoding.

Normalised text marks each space with ``▁``. If no piece contains a marker after a non-marker
character, pieces cannot cross word boundaries, so a word's token ids are independent of context.
Spark finds the corpus's frequent words, encodes each once and broadcasts the result. Tasks look
up the ids for each word position and add rarer words to their local cache on a miss. Neither
document text nor word positions are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhall.llm.arrays import (
    flatten_bytes,
    list_array,
    make_text_udf,
    struct_array,
    text_slices,
)
from tallyhall.llm.documents import text_or_empty, with_struct_fields
from tallyhall.llm.word_table import (
    TOKEN_IDS_TYPE,
    SLICE_BYTES,
    WordTokenCache,
    split_words,
)
from tallyhall.shipping import ship_library

MARKER = "▁"

# Limit the word count and the bytes per word to bound the size of the broadcast table.
MAX_BROADCAST_WORDS = 300_000
_MAX_BROADCAST_WORD_LENGTH = 32

# Appending these protobuf fields to a model disables its normaliser: no character map, dummy
# prefix or whitespace trimming. Words are split from text that is already normalised.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    add_end: bool = True,
    round_trip: bool = False,
    shared_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add an ``ids`` column matching SentencePiece's ``encode`` of the full ``text``.

    ``add_end`` appends the EOS id. ``round_trip`` also adds the ``decoded`` column produced by
    `decode_pieces`, without a second Python worker per task. ``shared_words`` limits the number
    of broadcast words and only affects performance. Raises ``ValueError`` if the model's pieces
    can cross word boundaries.

    Null or empty text produces no tokens other than EOS. Rows are encoded independently, so
    duplicates are preserved and empty input produces no rows. Existing columns with the same
    names as the output columns are replaced.
    """
    model = _broadcast_model(docs, model_path)
    _get_segmenter(model.value).check_words_are_independent()
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        _encode_frequent_words(docs, model, shared_words)
    )

    def encode(texts: pa.Array) -> pa.Array:
        segmenter = _get_segmenter(model.value)
        ids, offsets = _table(segmenter, frequent_words).encode(*segmenter.words(texts))
        if add_end:
            ids = np.insert(ids, offsets[1:], segmenter.processor.eos_id())
            offsets = offsets + np.arange(len(offsets))
        id_lists = list_array(ids, offsets)
        return struct_array(
            ids=id_lists,
            **{"decoded": segmenter.decode(id_lists)} if round_trip else {},
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_struct_fields(
        docs, make_text_udf(encode, schema, SLICE_BYTES)(text_or_empty())
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null or empty ids decode to an empty string."""
    model = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_segmenter(model.value).decode(id_lists)

    return df.withColumn("decoded", decode("ids"))


def _broadcast_model(df: DataFrame, path: str) -> Broadcast:
    ship_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


def _encode_frequent_words(docs: DataFrame, model: Broadcast, limit: int) -> pa.Table:
    """Return ``word`` and ``ids`` for the most frequent words.

    A word is only counted in slices of the corpus where it occurs more than once.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                words, _ = _get_segmenter(model.value).words(batch["text"][row_slice])
                counts = pa.record_batch(
                    words.value_counts().flatten(), ["word", "uses"]
                )
                yield counts.filter(pc.greater(counts["uses"], 1))

    segment_udf = make_text_udf(
        lambda words: _get_segmenter(model.value).segment(words), "array<int>"
    )
    return (
        docs.select(text_or_empty())
        .mapInArrow(count_words, "word string, uses long")
        .filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "word")
        .limit(limit)
        .select("word", segment_udf("word").alias("ids"))
        .toArrow()
    )


class _Segmenter:
    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        self._verbatim = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )

    def check_words_are_independent(self) -> None:
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        if MARKER not in pieces or any(
            re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces
        ):
            raise ValueError("This model has pieces that cross the start of a word.")

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them into words before each run of markers."""
        normalized = [
            self.processor.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.binary()))
        byte0, byte1, byte2 = MARKER.encode()
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-2] = (
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        return split_words(data, offsets, is_word_start)

    def segment(self, words: pa.Array) -> pa.Array:
        return pa.array(
            self._verbatim.encode(words.to_pylist(), num_threads=1), TOKEN_IDS_TYPE
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        decode = self.processor.decode
        texts = [
            decode(ids.values.to_numpy()) if ids.values else "" for ids in id_lists
        ]
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _get_segmenter(model: bytes) -> _Segmenter:
    return _Segmenter(model)


@lru_cache(maxsize=1)
def _table(segmenter: _Segmenter, shared: Broadcast) -> WordTokenCache:
    return WordTokenCache(segmenter.segment, shared.value)
