"""Test that pipeline stages drop the expected rows, preserve the rest and can be chained."""

import pytest

import corpus_pipeline
from tallyhall.operators.reshaping import local_table
from tallyhall.sources.scratch import materialize
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, rows_of

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Synthetic documents (the insult is made up). Rejected rows are keyed by the stage that drops them.
CLEAN_ROWS = [(n, generate_text(n, 60), "xx") for n in range(60)] + [
    (60, generate_text(60, 30_000), None)
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(100, None, "xx"), (101, "", None), (102, "12 34 !!", "xx")],
    "toxicity": [
        (n, f"{generate_text(n, 30)}. You grumbolt!", "xx") for n in range(200, 215)
    ],
    "exact_dedup": [
        CLEAN_ROWS[0],
        (300, CLEAN_ROWS[1][1].replace(" ", "\n"), None),
        (None, *CLEAN_ROWS[2][1:]),
    ],
    "near_dedup": [
        (400, f"{CLEAN_ROWS[3][1]} kalo", "xx"),
        (401, CLEAN_ROWS[60][1].upper(), "xx"),
    ],
}
ROWS = CLEAN_ROWS + [row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in DROPPED_ROWS_BY_STAGE["toxicity"])) for row in ROWS]
    local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    add_conflicting_columns(local_table(spark, ROWS, DOCUMENT_SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_rows(spark, data_dir):
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_rows = list(ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        for row in DROPPED_ROWS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert docs.dtypes == input_df.dtypes
        expected = [(*row, "own") for row in remaining_rows]
        assert_same_rows(docs.select("doc_id", "text", "lang", "score"), expected)


@pytest.mark.parametrize("learned", [1, 2, 4])
def test_drops_languages_unseen_in_training(spark, learned):
    # Synthetic languages, each using a different letter substitution.
    def generate_language_text(language, seed, num_words):
        letters = [
            "klmnpaoiue",
            "bdfghoieau",
            "wcjxqeuaoi",
            "lkdbmiaueo",
            "srtzvueoia",
        ][language]
        return generate_text(seed, num_words).translate(
            str.maketrans("klmnpaoiue", letters)
        )

    known_rows = [
        (generate_language_text(lang, n, 60), f"l{lang}")
        for lang in range(learned)
        for n in range(60)
    ]
    known_rows += [
        (
            f"{generate_language_text(0, n, 1 + n % 30)} {generate_language_text(0, 99, 300)}",
            "l0",
        )
        for n in range(100)
    ]
    known_rows += [
        (generate_language_text(0, 100 + num_words, num_words), None)
        for num_words in (3, 10, 500)
    ]
    known_rows += [
        (
            ". ".join(
                generate_language_text(n % min(learned, 2), 200 + n, 8)
                for n in range(20)
            ),
            None,
        )
    ]
    # The hex string is a dummy key.
    known_rows += [
        (
            f"{generate_language_text(0, 300, 8)} 4fa0c1d9e27b8a3f5c6d0e1b2a9f8c7d6e5b4a3c",
            None,
        )
    ]
    unknown_rows = [
        (generate_language_text(4, 400 + num_words, num_words), None)
        for num_words in (10, 60, 3000)
    ]
    unknown_rows += [
        ("日本語のテキスト", None),
        ("This sentence is in none of them.", None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(known_rows + unknown_rows)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, local_table(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert_same_rows(filtered_df, rows[: len(known_rows)])


def test_full_pipeline_packs_clean_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    token_totals = rows_of(packed_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert sorted(row[0] for row in token_totals) == [row[0] for row in CLEAN_ROWS]
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_totals
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    local_table(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    local_table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert not rows_of(corpus_pipeline.run(spark, str(tmp_path)))
