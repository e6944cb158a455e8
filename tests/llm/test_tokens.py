"""Tests that encoding, storage and packing match the tokenizer libraries' token IDs exactly."""

import gc
import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhall.llm import queries, word_table
from tallyhall.llm.packing import pack_documents, write_buckets
from tallyhall.llm.pieces import decode_pieces, encode_pieces
from tallyhall.llm.plane_file import DOCUMENT_DTYPE, Layout, PlaneReader, PlaneWriter
from tallyhall.llm.token_store import read_tokens, write_tokens
from tallyhall.llm.tokenizing import Encoder
from tallyhall.llm.word_table import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, rows_of

EDGE_CASE_FRAGMENTS = st.sampled_from([*"aAJé×.,'s1 \n\ť́ İΣ", "<|endoftext|>", "'LL"])
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def words_path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def word_ids(words_path):
    tokenizer = Tokenizer.from_file(words_path)
    return lambda text, eos_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture(scope="module")
def encoder(words_path):
    return Encoder(Tokenizer.from_file(words_path).to_str())


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None, database=None)
def test_cached_encoding_matches_reference_tokenizer(encoder, word_ids, texts):
    assert encode_texts(encoder, texts) == [word_ids(text, 2) for text in texts]


def test_encoding_is_correct_after_word_cache_eviction(encoder, word_ids, monkeypatch):
    monkeypatch.setattr(word_table, "TABLE_BYTES", 2000)
    for texts in ([generate_text(1, 500)], EDGE_CASE_TEXTS, [generate_text(1, 900)]):
        assert encode_texts(encoder, texts) == [word_ids(text, 2) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(Encoder(tokenizer.to_str()), EDGE_CASE_TEXTS) == [
        [*ids, 2] for ids in expected
    ]


@pytest.mark.parametrize("shared_words", [0, 50])
def test_sentencepiece_round_trip_on_edge_cases(spark, processor, shared_words):
    model_path = resolve_tokenizer_path(queries.PIECE_MODEL)
    rows = make_edge_case_rows()
    encoded_df = encode_pieces(
        documents(spark, rows), model_path, shared_words=shared_words
    )
    expected_ids = [processor.encode(text or "", add_eos=True) for _, text in rows]
    assert_same_rows(
        decode_pieces(encoded_df, model_path).select(
            "doc_id", "text", "ids", "decoded", "key"
        ),
        [
            (*row, ids, processor.decode(ids), "own")
            for row, ids in zip(rows, expected_ids)
        ],
    )


def test_null_or_empty_ids_decode_to_empty_string(spark):
    ids_df = spark.sql(
        "SELECT explode(array(NULL, CAST(array() AS array<int>))) AS ids"
    )
    decoded_df = decode_pieces(ids_df, resolve_tokenizer_path(queries.PIECE_MODEL))
    assert rows_of(decoded_df.select("decoded")) == [("",), ("",)]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, processor, tmp_path):
    piece = "of▁the".encode()
    piece_proto = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "model").write_bytes(processor.serialized_model_proto() + piece_proto)
    with pytest.raises(ValueError, match="cross"):
        encode_pieces(documents(spark, []), str(tmp_path / "model"))


def test_sentencepiece_digests_on_sample_data(spark, tiny_dir, processor):
    def build_expected_row(doc_id, text):
        ids = processor.encode(text or "", add_eos=True)
        outputs = (" ".join(map(str, ids)), processor.decode(ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(tiny_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.piece_round_trip(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    "layout", [Layout(64, 2, False), Layout(50, 3, True), Layout(1000, 2, True)]
)
def test_plane_file_supports_range_reads(layout):
    ids = np.random.default_rng(1).integers(
        1 << 8 * layout.id_bytes, size=500, dtype=np.int32
    )
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout, level=1)
    for doc_id, token_ids in enumerate(np.split(ids, [1, 130])):
        writer.add(
            np.array([(doc_id, False, len(token_ids))], DOCUMENT_DTYPE), token_ids
        )
    writer.finish()
    content = sink.getvalue()
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.offsets.tolist() == [0, 1, 130, 500]
    for start, stop in [(0, 500), (63, 65), (128, 128), (499, 500)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_are_stored_in_doc_id_order(
    spark, tmp_path, words_path, word_ids
):
    rows = make_edge_case_rows()
    path = str(tmp_path / "a store")
    write_tokens(
        documents(spark, rows), path, words_path, end_id=2, block_ids=256, file_ids=10
    )
    stored_rows = sorted(rows_of(read_tokens(spark, path)), key=lambda row: row[1])
    assert [row[0] for row in stored_rows] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]
    assert [row[1] for row in stored_rows] == [
        0,
        *np.cumsum([row[2] for row in stored_rows])[:-1],
    ]
    expected = [(doc_id, pack_token_ids(word_ids(text, 2))) for doc_id, text in rows]
    assert Counter((row[0], row[3]) for row in stored_rows) == Counter(expected)
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), path, words_path, end_id=2)


def test_stored_tokens_on_sample_data(spark, tiny_dir, word_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(tiny_dir, "documents", "doc_id", "text")
    ):
        ids = word_ids(text, 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, tiny_dir), expected)


def split_into_power_of_two_chunks(doc_id, ids, max_length):
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        yield doc_id, start, length, pack_token_ids(ids[start : start + length]), len(
            ids
        )
        start += length


def test_edge_case_rows_are_split_into_power_of_two_chunks(
    spark, tmp_path, words_path, word_ids
):
    rows = make_edge_case_rows()
    chunks_df = pack_documents(
        documents(spark, rows), words_path, end_id=1, max_length=64
    )
    expected = [
        chunk
        for i, text in rows
        for chunk in split_into_power_of_two_chunks(i, word_ids(text, 1), 64)
    ]
    assert_same_rows(
        chunks_df.select("doc_id", "start", "length", "ids", "doc_tokens"), expected
    )
    assert_same_rows(
        chunks_df.select("sequence_id", "offset"),
        [(n, 0) for n in range(len(expected))],
    )
    write_buckets(chunks_df, f"{tmp_path}/buckets")
    assert len(list(tmp_path.glob("buckets/length=*"))) == 7
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, rows), words_path, end_id=1, max_length=100)


def test_packed_sequences_are_numbered_by_length_bucket(spark, tiny_dir, word_ids):
    rows = read_table_rows(tiny_dir, "documents", "doc_id", "text")
    chunks = [
        chunk
        for i, text in rows
        for chunk in split_into_power_of_two_chunks(i, word_ids(text, 1), 2048)
    ]
    chunks.sort(key=lambda chunk: (-chunk[2], chunk[:2]))
    expected = [
        (*chunk[:3], zlib.crc32(chunk[3]), chunk[4], n, 0)
        for n, chunk in enumerate(chunks)
    ]
    assert_same_rows(queries.packed_sequences(spark, tiny_dir), expected)


def test_empty_input_returns_no_rows(spark, tmp_path, words_path):
    empty_df = documents(spark, [])
    write_tokens(empty_df, str(tmp_path), words_path, end_id=2)
    assert not rows_of(read_tokens(spark, str(tmp_path)))
    assert not rows_of(pack_documents(empty_df, words_path, end_id=1))
    assert not rows_of(
        encode_pieces(empty_df, resolve_tokenizer_path(queries.PIECE_MODEL))
    )


def test_reused_workers_release_encoder(spark, words_path):
    def count_encoders(batches):
        for _ in batches:
            yield pa.record_batch(
                {"held": [sum(type(obj) is Encoder for obj in gc.get_objects())]}
            )

    docs_df = spark.range(32, numPartitions=32).selectExpr(
        "id AS doc_id", "'word ' || id AS text"
    )
    assert pack_documents(docs_df, words_path, end_id=1).count() >= 32
    assert set(rows_of(docs_df.mapInArrow(count_encoders, "held long"))) == {(0,)}
