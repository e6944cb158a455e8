"""Test language and toxicity classifiers against reference implementations and held-out data."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm import queries
from tallyhall.llm.languages import SuffixAutomaton, identify_languages, learn_languages
from tallyhall.llm.toxicity import learn_toxicity, find_toxic_sentences, score_toxicity
from tallyhall.operators.reshaping import local_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, rows_of

LABELLED_TEXT_SCHEMA = "text string, lang string"
TOXICITY_LABEL_SCHEMA = "doc_id long, toxic int"

# A made-up insult.
TOXIC_WORD = "grumbolt"


def to_synthetic_language(text):
    return text.translate(str.maketrans("kmpaou", "шжgéäy"))


@given(
    reference=st.text("abc", max_size=60), text=st.text("abcd", min_size=1, max_size=60)
)
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_automaton_counts_longest_matches(reference, text):
    phrase_count = start = 0
    while start < len(text):
        match_ends = (
            end
            for end in range(start + 1, len(text) + 1)
            if text[start:end] in reference
        )
        phrase_count, start = phrase_count + 1, max(match_ends, default=start + 1)
    byte_column = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert SuffixAutomaton.of(reference.encode()).count_phrases(
        byte_column
    ).tolist() == [phrase_count]


@pytest.fixture(scope="module")
def automata(spark):
    rows = [
        (generate_text(1, 3000), "big"),
        (to_synthetic_language(generate_text(2, 100)), "small"),
        ("q", "tiny"),
    ]
    rows += [
        (generate_text(3, 50), None),
        (None, "mute"),
        ("123", "mute"),
        *[rows[1]] * 300,
    ]
    return learn_languages(
        local_table(spark, rows, LABELLED_TEXT_SCHEMA), reference_bytes=4000
    )


def test_reference_texts_are_size_limited_and_deduplicated(automata):
    assert list(automata) == ["big", "small", "tiny"]
    assert automata["big"].reference_bytes == 4000
    assert automata["small"].reference_bytes == len(
        to_synthetic_language(generate_text(2, 100)).encode()
    )


def test_language_id_handles_edge_cases(spark, automata):
    mixed_language_text = (
        f"{generate_text(4, 2000)} {to_synthetic_language(generate_text(5, 300_000))}"
    )
    cases = {None: "und", "": "und", "12 + 3 😀": "und", mixed_language_text: "small"}
    cases |= {
        generate_text(6, 9).upper(): "big",
        to_synthetic_language(generate_text(7, 9)): "small",
    }
    rows = [*make_edge_case_rows(), *enumerate(cases), (0, "日本語のテキスト")]
    predictions = identify_languages(documents(spark, rows), automata)
    predictions = rows_of(
        predictions.select("doc_id", "text", "key", "lang_pred", "score")
    )
    assert_same_rows([row[:3] for row in predictions], [(*row, "own") for row in rows])
    assert cases.items() <= {row[1]: row[3] for row in predictions}.items()
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for *_, lang, score in predictions
    )
    assert {row[1]: row[4] for row in predictions}["日本語のテキスト"] == pytest.approx(
        1 / 3
    )


def test_language_id_breaks_ties_alphabetically(spark, automata):
    identical_automata = {"b": automata["big"], "a": automata["big"]}
    predictions = identify_languages(
        documents(spark, [(1, generate_text(8, 20))]), identical_automata
    )
    assert rows_of(predictions.select("lang_pred", "score")) == [("a", 0.5)]


def test_language_id_handles_empty_tables(spark, automata):
    assert learn_languages(local_table(spark, [], LABELLED_TEXT_SCHEMA)) == {}
    predictions = identify_languages(documents(spark, [(1, "text")]), {})
    assert rows_of(predictions.select("lang_pred", "score")) == [("und", 0)]
    assert not rows_of(identify_languages(documents(spark, []), automata))


def test_language_id_accuracy_on_held_out_data(spark, small_dir):
    labels = dict(read_table_rows(small_dir, "documents", "doc_id", "lang"))
    predictions = rows_of(queries.document_languages(spark, small_dir))
    assert {row[:2] for row in predictions} == {
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in labels
    }
    assert (
        np.mean([lang == labels[i] for i, held_out, lang, _ in predictions if held_out])
        > 0.98
    )


@pytest.fixture(scope="module")
def model(spark):
    def make_training_text(doc_id):
        sentences = [
            generate_text(100 * doc_id + index, 6) for index in range(2 + doc_id % 9)
        ]
        sentences[doc_id % len(sentences)] += f" {TOXIC_WORD}{'aeiou'[doc_id % 5]}" * (
            doc_id % 8 == 0
        )
        return ". ".join(sentences)

    rows = [
        *((doc_id, make_training_text(doc_id)) for doc_id in range(100, 500)),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(100, 500)]
    labels += [(-2, 0), (-1, 0), (8, 0), (9, None), (None, 1), (104, 0), (9999, 1)]
    return learn_toxicity(
        documents(spark, rows), local_table(spark, labels, TOXICITY_LABEL_SCHEMA)
    )


def test_toxicity_handles_edge_cases(spark, model):
    long_clean_text = ". ".join(generate_text(seed, 5) for seed in range(500))
    rows = [
        *make_edge_case_rows(),
        (50, long_clean_text),
        (51, f"{generate_text(9, 400_000)}. “{TOXIC_WORD.upper()}Y”"),
    ]
    predictions = score_toxicity(documents(spark, rows), model)
    predictions = rows_of(predictions.select("doc_id", "key", "predicted", "score"))
    assert_same_rows(
        [row[:3] for row in predictions], [(i, "own", int(i == 51)) for i, _ in rows]
    )
    scores = {row[0]: row[3] for row in predictions}
    assert scores[-2] == scores[-1] == pytest.approx(1 / (1 + math.exp(-model.leak)))


def test_locates_toxic_sentence_and_combines_scores_by_noisy_or(spark, model):
    prefix = "İ café is open. Kalo mira!\n"
    toxic_sentence = f"What a {TOXIC_WORD}o you are"
    docs = documents(spark, [(1, f"{prefix}{toxic_sentence}? Tuve zoka."), (2, None)])
    assert_same_rows(
        find_toxic_sentences(docs, model).drop("score"),
        [(1, len(prefix), toxic_sentence)],
    )
    probabilities = [
        row[-1] for row in rows_of(find_toxic_sentences(docs, model, threshold=0))
    ]
    scores = dict(rows_of(score_toxicity(docs, model).select("doc_id", "score")))
    assert len(probabilities) == 4
    assert 1 - scores[1] == pytest.approx(
        (1 - scores[2]) * math.prod(1 - p for p in probabilities)
    )


def test_near_duplicates_of_long_toxic_text_do_not_mask_other_insults(spark):
    # Synthetic texts; the long one has thousands of unique words and a different made-up insult.
    long_text = ". ".join(
        " ".join(f"{n:03}{digit}" for digit in range(10)) for n in range(450)
    )
    clean_texts = [generate_text(seed, 20) for seed in range(300)]
    toxic_texts = [f"{text}. {TOXIC_WORD}!" for text in clean_texts[:20]]
    toxic_texts += [
        f"{long_text}. Snarfwit! {generate_text(seed, 1)} {seed}" for seed in range(200)
    ]
    rows = list(enumerate(clean_texts + toxic_texts))
    labels = [(doc_id, int(doc_id >= len(clean_texts))) for doc_id, _ in rows]
    trained_model = learn_toxicity(
        documents(spark, rows), local_table(spark, labels, TOXICITY_LABEL_SCHEMA)
    )
    cases = [
        (1, f"{generate_text(900, 20)}. What a {TOXIC_WORD}"),
        (2, generate_text(900, 20)),
        (3, toxic_texts[-1]),
    ]
    predictions = score_toxicity(documents(spark, cases), trained_model)
    assert_same_rows(
        predictions.select("doc_id", "predicted"), [(1, 1), (2, 0), (3, 1)]
    )


def test_toxicity_handles_empty_tables(spark, model):
    empty_model = learn_toxicity(
        documents(spark, []), local_table(spark, [], TOXICITY_LABEL_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, [(1, TOXIC_WORD)]), empty_model).first().score
        < 0.01
    )
    assert not rows_of(score_toxicity(documents(spark, []), model))


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    predictions = rows_of(queries.toxicity_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, held_out, *_ in predictions
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in predictions
    )
    pairs = [
        (labels[i], predicted)
        for i, held_out, _, predicted in predictions
        if held_out and i in labels
    ]
    assert np.mean([predicted for label, predicted in pairs if label]) > 0.8
    assert np.mean([predicted for label, predicted in pairs if not label]) < 0.01
