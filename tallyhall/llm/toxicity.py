"""Toxicity classification with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. A logistic model scores each
sentence from its words and their stems, and a leaky noisy-OR combines the scores:

    P(document) = 1 - (1 - leak) * prod(1 - P(sentence))

Labels are document-level only. Maximizing their likelihood attributes each label to the sentences
that explain it, so the same model also locates toxic sentences. The leak term absorbs labels that
no sentence explains, which would otherwise make every long document look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import (
    flatten_bytes,
    hash_spans,
    is_space,
    list_array,
    lengths_to_offsets,
    make_text_udf,
    lookup_hashes,
    find_run_starts,
    find_true_spans,
    struct_array,
    text_slices,
    in_byte_range,
)
from tallyhall.llm.documents import text_or_empty, with_struct_fields
from tallyhall.shipping import ship_library
from tallyhall.sources.scratch import materialize

# Maximum number of labelled documents in the training sample.
SAMPLE_ROWS = 40_000

THRESHOLD = 0.5

# A word's features are the word itself, its prefix, and each stem left by stripping a short
# suffix. Stems let the model generalize to inflected forms.
_PREFIX_BYTES = 5
_SUFFIX_BYTES = (1, 2, 3, 4)
_MIN_STEM_BYTES = 4

_MIN_TOXIC_DOCUMENTS = 2
_SPARSITY = 0.3
_STEPS = 600
_MIN_BIAS = -20.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, the sentence-level bias and the leak log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


class _Sentences:
    """A batch of texts split into words and sentences.

    A sentence ends at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = data, offsets = flatten_bytes(pc.utf8_lower(texts))
        in_word = (
            in_byte_range(data, "a", "z")
            | in_byte_range(data, "0", "9")
            | (data >= 0x80)
        )
        # Exclude symbols by UTF-8 lead byte: C2 for U+0080 to U+00BF, E2 for those from U+2000,
        # and F0 for emoji.
        for lead, width in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
            in_word[np.flatnonzero(data == lead)[:, None] + np.arange(width)] = False
        self.starts, self.lengths = find_true_spans(in_word, offsets)

        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_terminator[:-1] &= is_space(data[1:])
        boundaries = np.concatenate(
            [np.flatnonzero(is_terminator | (data == ord("\n"))), offsets]
        )
        self.first_words = np.unique(np.searchsorted(self.starts, boundaries))
        self.owners = (
            np.searchsorted(offsets, self.starts[self.first_words[:-1]], "right") - 1
        )

    def __len__(self) -> int:
        return len(self.owners)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every feature occurrence."""
        word_to_sentence = np.repeat(np.arange(len(self)), np.diff(self.first_words))
        prefix_lengths = np.minimum(self.lengths, _PREFIX_BYTES)
        specs = [(0, self.lengths, 1), (1, prefix_lengths, _PREFIX_BYTES)]
        specs += [
            (2, self.lengths - suffix_len, _MIN_STEM_BYTES)
            for suffix_len in _SUFFIX_BYTES
        ]
        sentence_idx, hashes = [], []
        for kind, lengths, min_length in specs:
            word_idx = np.flatnonzero(lengths >= min_length)
            sentence_idx.append(word_to_sentence[word_idx])
            hashes.append(
                hash_spans(self.data, self.starts[word_idx], lengths[word_idx]) + kind
            )
        return np.concatenate(sentence_idx), np.concatenate(hashes)

    def matches(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (sentence, feature) index pairs for hashes in ``vocabulary``."""
        sentence_idx, hashes = self.features()
        found, feature_idx = lookup_hashes(vocabulary, hashes)
        return np.divmod(np.unique(sentence_idx[found] << 32 | feature_idx), 1 << 32)

    def logits(self, model: ToxicityModel) -> np.ndarray:
        sentence_idx, feature_idx = self.matches(model.features)
        return model.bias + np.bincount(
            sentence_idx, model.weights[feature_idx], len(self)
        )


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Train the model on document texts and ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Samples at most ``sample_rows`` labelled ids by hash and uses their full texts. Null labels
    and ids are dropped. Repeated ids and texts are deduplicated, and count as toxic if any of
    their labels is toxic. Without toxic examples the model scores everything near 0.
    """
    ship_library(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    sample = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(sample.groupBy("text").agg(F.max("toxic").alias("toxic")))

    features, feature_scores = _select_toxic_features(sample)
    bag_udf = make_text_udf(
        partial(_build_bags, features=features),
        "size long, sentences array<int>, features array<int>",
    )
    bags = sample.select(
        "toxic", F.xxhash64("text").alias("draw"), bag_udf("text").alias("bag")
    )
    bags = bags.orderBy("draw").limit(sample_rows).select("toxic", "bag.*")
    return ToxicityModel(features, *_fit(bags.toArrow(), feature_scores))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and the 0/1 label ``predicted``.

    Null or empty text has no sentences, so its score is the leak probability. A score of exactly
    0.5 predicts 1. Rows are scored independently, so duplicates are preserved and empty input
    gives empty output. Existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        hazards = np.bincount(
            sentences.owners, _softplus(sentences.logits(model)), len(texts)
        )
        scores = -np.expm1(-hazards - _softplus(model.leak))
        return struct_array(
            score=scores, predicted=(scores >= THRESHOLD).astype(np.int32)
        )

    return with_struct_fields(
        docs, make_text_udf(score_batch, "score double, predicted int")(text_or_empty())
    )


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``sentence`` and ``score`` for each toxic sentence.

    A sentence spans its first word to its last, and ``start`` is its zero-based character offset.
    Documents with no toxic sentences produce no rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield _extract_toxic_sentences(batch[row_slice], model, threshold)

    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        process_partition, "doc_id long, start long, sentence string, score double"
    )


def _extract_toxic_sentences(
    batch: pa.RecordBatch, model: ToxicityModel, threshold: float
) -> pa.RecordBatch:
    sentences = _Sentences(batch["text"])
    scores = _sigmoid(sentences.logits(model))
    toxic_idx = np.flatnonzero(scores >= threshold)
    doc_idx = sentences.owners[toxic_idx]
    last_words = sentences.first_words[toxic_idx + 1] - 1
    # Lowercasing preserves the character count, but not always the byte count.
    char_offsets = lengths_to_offsets(sentences.data & 0xC0 != 0x80)
    doc_starts = char_offsets[sentences.offsets[doc_idx]]
    starts = (
        char_offsets[sentences.starts[sentences.first_words[toxic_idx]]] - doc_starts
    )
    ends = (
        char_offsets[sentences.starts[last_words] + sentences.lengths[last_words]]
        - doc_starts
    )
    texts = batch["text"].to_pylist()
    excerpts = [texts[i][start:end] for i, start, end in zip(doc_idx, starts, ends)]
    columns = [
        batch["doc_id"].take(doc_idx),
        starts,
        pa.array(excerpts, pa.string()),
        scores[toxic_idx],
    ]
    return pa.record_batch(columns, ["doc_id", "start", "sentence", "score"])


def _select_toxic_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all toxicity-associated features and their Wilson lower bounds.

    A feature qualifies if its documents' toxic rate is at least midway between the base rate and
    1. Only training can tell which ones matter: by counts alone, ordinary words in a heavily
    duplicated toxic text score higher than real insults.
    """
    base_rate = sample.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    counts = (
        sample.mapInArrow(_count_features, "feature long, toxic long, seen long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .filter(F.col("toxic") >= _MIN_TOXIC_DOCUMENTS)
        .filter(F.col("toxic") >= F.col("seen") * (1 + base_rate) / 2)
    )
    strength = _wilson_lower_bound(F.col("toxic"), F.col("seen")).alias("strength")
    candidates = counts.select("feature", strength).toArrow()
    features = candidates["feature"].to_numpy().view(np.uint64)
    return np.sort(features), candidates["strength"].to_numpy()[np.argsort(features)]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    return (
        successes + 2 - 2 * F.sqrt(successes * (trials - successes) / trials + 1)
    ) / (trials + 4)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per slice, in total (``seen``) and for ``toxic``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            sentences = _Sentences(batch["text"][row_slice])
            sentence_idx, hashes = sentences.features()
            features, feature_idx = np.unique(hashes, return_inverse=True)
            pairs = np.sort(feature_idx << 32 | sentences.owners[sentence_idx])
            feature_idx, doc_idx = np.divmod(pairs[find_run_starts(pairs)], 1 << 32)
            is_toxic = batch["toxic"][row_slice].to_numpy(False)[doc_idx]
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "toxic": np.bincount(
                        feature_idx[is_toxic], minlength=len(features)
                    ),
                    "seen": np.bincount(feature_idx, minlength=len(features)),
                }
            )


def _build_bags(texts: pa.Array, features: np.ndarray) -> pa.Array:
    """Return each text's sentence count and its (sentence, feature) index pairs."""
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.matches(features)
    doc_starts = np.searchsorted(sentences.owners, np.arange(len(texts) + 1))
    offsets = np.searchsorted(sentence_idx, doc_starts)
    return struct_array(
        size=np.diff(doc_starts),
        sentences=list_array(
            (sentence_idx - doc_starts[sentences.owners[sentence_idx]]).astype(
                np.int32
            ),
            offsets,
        ),
        features=list_array(feature_idx.astype(np.int32), offsets),
    )


def _fit(bags: pa.Table, feature_scores: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Maximize the likelihood of the bag labels with Adam and return the weights, bias and leak.

    Weights are initialized from the feature scores, constrained to be non-negative and lightly
    L1-regularized, so features that merely co-occur with toxic ones shrink toward zero.
    """
    is_toxic = bags["toxic"].to_numpy()
    sizes = bags["size"].to_numpy()
    feature_idx = pc.list_flatten(bags["features"]).to_numpy()
    parent_idx = pc.list_parent_indices(bags["features"]).to_numpy().astype(np.int64)
    sentence_keys, sentence_idx = np.unique(
        parent_idx << 32 | pc.list_flatten(bags["sentences"]).to_numpy(),
        return_inverse=True,
    )
    bag_idx = sentence_keys >> 32
    num_featureless = sizes - np.bincount(bag_idx, minlength=len(sizes))

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        logits = bias + np.bincount(
            sentence_idx, weights[feature_idx], len(sentence_keys)
        )
        hazards = np.bincount(bag_idx, _softplus(logits), len(sizes))
        hazards = hazards + num_featureless * _softplus(bias) + _softplus(leak)
        grad_hazards = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        grad_logits = grad_hazards[bag_idx] * _sigmoid(logits)
        grad_weights = (
            np.bincount(feature_idx, grad_logits[sentence_idx], len(weights))
            + _SPARSITY
        )
        grad_bias = grad_logits.sum() + grad_hazards @ num_featureless * _sigmoid(bias)
        return np.append(grad_weights, [grad_bias, grad_hazards.sum() * _sigmoid(leak)])

    params = np.append(16 * np.sqrt(feature_scores), [-12.0, -6.0])
    lower_bounds = np.append(np.zeros(len(feature_scores)), [_MIN_BIAS, _MIN_BIAS])
    moment1, moment2 = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.01 * (grad**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(
            params - 0.2 * (1 - step / _STEPS) * direction, lower_bounds
        )
    return params[:-2], float(params[-2]), float(params[-1])


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    """Return -log(1 - p) for p = sigmoid(logits). These terms are additive under a noisy-OR."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-_softplus(-logits))
