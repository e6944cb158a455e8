"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

A text is greedily split into the longest phrases that occur in a language's reference text. Each
phrase costs the bits needed to encode a position in that reference, which makes references of
different sizes comparable, and the language with the lowest cost is selected. The reference's
suffix automaton finds the longest matches with one table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import (
    binary_array,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
    make_text_udf,
    struct_array,
    text_slices,
    in_byte_range,
)
from tallyhall.llm.documents import text_or_empty, with_struct_fields
from tallyhall.shipping import ship_library

UNDETERMINED = "und"

# Size limits for the labelled sample in bytes, per language and across all languages.
REFERENCE_BYTES = 64 << 10
TOTAL_REFERENCE_BYTES = 8 << 20

# Texts are split into passages of this many bytes for vectorised parsing. Each split adds at most
# one phrase, and this applies to every language.
_PASSAGE_BYTES = 256
_PASSAGE_SCHEMA = "lang string, draw double, size long, passage binary"

# Mixed-language text may switch language after any span, with a penalty of about one word's bytes.
_STRETCH_BYTES, _SWITCH_BYTES = 4, 8

# URLs and tokens containing a digit or an @ are language-neutral.
_NON_WORD_TOKEN_PATTERN = r"[!-~]*(?:[0-9@]|://)[!-~]*"

# In phrases per byte: a passage below the first rate duplicates the reference, and even a language
# with little training data is expected to achieve the second. An unknown script has a rate of 1.
_COPY_RATE, _HIGHEST_USUAL_RATE = 1 / 24, 0.5


@dataclass(frozen=True, eq=False)
class SuffixAutomaton:
    """Automaton that accepts a reference's substrings. ``edges`` holds (state, byte, next state).

    ``usual_rate`` is the baseline number of phrases per byte for unseen text in the same language.
    """

    edges: np.ndarray
    reference_bytes: int
    usual_rate: float = _HIGHEST_USUAL_RATE

    @classmethod
    def of(cls, reference: bytes) -> SuffixAutomaton:
        """Build the automaton using the online construction of Blumer et al. (1985)."""
        transitions = [{}]
        links = [-1]
        depths = [0]
        last = 0

        def add_state(state_transitions: dict[int, int], link: int, depth: int) -> int:
            transitions.append(state_transitions)
            links.append(link)
            depths.append(depth)
            return len(transitions) - 1

        for byte in reference:
            state, last = last, add_state({}, 0, depths[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = links[state]
            if state < 0:
                continue
            links[last] = target = transitions[state][byte]
            if depths[target] > depths[state] + 1:
                clone = add_state(
                    dict(transitions[target]), links[target], depths[state] + 1
                )
                links[target] = links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = links[state]
        edges = [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ]
        return cls(np.array(edges, np.int32).reshape(-1, 3), len(reference))

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase: a position in the reference or an unknown byte."""
        return np.log2(self.reference_bytes + 256)

    def count_phrases(self, passages: np.ndarray) -> np.ndarray:
        """Count the longest matches in each column of bytes. An unknown byte counts as one."""
        return self.phrase_starts(passages).sum(axis=0, dtype=np.int32)

    def phrase_starts(self, passages: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each column that start a longest match."""
        table, symbols, width = _build_transition_table(self)
        states = np.zeros(passages.shape[1], np.int32)
        starts = np.empty(passages.shape, bool)
        for position, current_bytes in enumerate(passages):
            states = table.take(states + symbols.take(current_bytes))
            starts[position] = states < width * width
        return starts


def learn_languages(
    labelled: DataFrame,
    *,
    reference_bytes: int = REFERENCE_BYTES,
    all_references_bytes: int = TOTAL_REFERENCE_BYTES,
) -> dict[str, SuffixAutomaton]:
    """Build one automaton per ``lang`` from a bounded sample of distinct ``text`` passages.

    Passages are sampled from the full texts by content hash, so the result does not depend on ids,
    row order or partitioning. Rows with a null ``lang`` or no letters are ignored.
    """
    ship_library(labelled.sparkSession)
    train_df = labelled.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\pL")
    )
    distinct_bytes = F.approx_count_distinct("draw") * F.avg("size")
    all_passages = train_df.mapInArrow(_sample_passages, _PASSAGE_SCHEMA)
    sizes = dict(all_passages.groupBy("lang").agg(distinct_bytes).collect())
    budget = min(reference_bytes, all_references_bytes // max(len(sizes), 1))
    fractions = {
        lang: 2 * max(budget, 8 * _PASSAGE_BYTES) / size for lang, size in sizes.items()
    }

    def build_automaton(passages: pa.Table) -> pa.Table:
        data = flatten_bytes(passages.sort_by("draw")["passage"])[0]
        data = data[data > 0]
        automaton = SuffixAutomaton.of(data[:budget].tobytes())
        edges = automaton.edges.tobytes()
        size = automaton.reference_bytes
        lang = passages["lang"][:1]
        rate = _estimate_baseline_rate(automaton, data)
        return pa.table(
            {"lang": lang, "edges": [edges], "size": [size], "rate": [rate]}
        )

    sample = train_df.mapInArrow(
        partial(_sample_passages, shares=fractions), _PASSAGE_SCHEMA
    ).distinct()
    schema = "lang string, edges binary, size long, rate double"
    automata_df = sample.groupBy("lang").applyInArrow(build_automaton, schema)
    return {
        lang: SuffixAutomaton(np.frombuffer(edges, np.int32).reshape(-1, 3), size, rate)
        for lang, edges, size, rate in sorted(automata_df.collect())
    }


def identify_languages(
    docs: DataFrame,
    automata: dict[str, SuffixAutomaton],
    *,
    max_cost: float | None = None,
) -> DataFrame:
    """Classify ``text``, adding ``lang_pred`` and a ``score`` normalised across all languages.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if ``automata``
    is empty. Ties are broken by language name. Each row is scored independently on its full text,
    so duplicate rows are preserved and empty input produces empty output. Existing columns with
    these names are replaced.

    The score is relative, so it cannot detect that no language fits. With ``max_cost``, a text is
    also ``und`` if its phrase count exceeds ``max_cost`` times the baseline, both for its best
    language and for every mixture of languages.
    """
    automata_bc = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(automata.items()))
    )
    schema = "lang_pred string, score double"
    predict_udf = make_text_udf(
        lambda texts: _predict(texts, automata_bc.value, max_cost), schema
    )
    return with_struct_fields(docs, predict_udf(text_or_empty()))


def _predict(
    texts: pa.Array, automata: dict[str, SuffixAutomaton], max_cost: float | None
) -> pa.Array:
    if not automata:
        return struct_array(
            lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    passages, text_indices, lengths = _split_passages(texts)
    transposed = np.ascontiguousarray(passages.T)
    bits = np.empty((len(automata), len(texts)))
    for row, automaton in enumerate(automata.values()):
        phrase_counts = np.bincount(
            text_indices, automaton.count_phrases(transposed), len(texts)
        )
        bits[row] = (phrase_counts - -lengths % _PASSAGE_BYTES) * automaton.phrase_bits

    # Cap the cost at the raw size: a language that cannot compress a text has no evidence for it.
    # Phrases are highly correlated, so evidence is assumed to grow only with sqrt(length).
    evidence = np.minimum(bits, 8 * lengths) / np.sqrt(np.maximum(lengths, 1))
    scores = 1 / np.exp2(evidence.min(axis=0) - evidence).sum(axis=0)
    best_langs = pa.array(list(automata)).take(bits.argmin(axis=0))
    is_known = pc.match_substring_regex(texts, r"\pL").to_numpy(False, writable=True)
    if max_cost is not None:
        baseline_bits = np.array(
            [model.usual_rate * model.phrase_bits for model in automata.values()]
        )
        over_limit = (
            bits.min(axis=0) > max_cost * baseline_bits[bits.argmin(axis=0)] * lengths
        )
        if len(uncertain := np.flatnonzero(is_known & over_limit)):
            is_known[uncertain] = (
                _mixture_costs(texts.take(uncertain), automata) <= max_cost
            )
    return struct_array(
        lang_pred=pc.if_else(is_known, best_langs, UNDETERMINED),
        score=np.where(is_known, scores, 0.0),
    )


def _mixture_costs(texts: pa.Array, automata: dict[str, SuffixAutomaton]) -> np.ndarray:
    """Return each text's phrase count relative to the baseline under its best language mixture."""
    passages, text_indices, lengths = _split_passages(
        pc.replace_substring_regex(texts, _NON_WORD_TOKEN_PATTERN, " ")
    )
    transposed = np.ascontiguousarray(passages.T)
    span_shape = (_PASSAGE_BYTES // _STRETCH_BYTES, _STRETCH_BYTES, len(passages))
    # Skip each passage's first byte: it always starts a phrase, which would penalise short texts.
    is_counted = transposed > 0
    is_counted[0] = False
    starts = (
        automaton.phrase_starts(transposed) & is_counted
        for automaton in automata.values()
    )
    phrase_counts = np.stack(
        [mask.reshape(span_shape).sum(axis=1, dtype=np.uint8) for mask in starts], 1
    )
    baseline_rates = np.array(
        [[automaton.usual_rate] for automaton in automata.values()]
    )
    costs = np.zeros((len(automata), len(passages)))
    for span_counts in phrase_counts:
        costs = (
            np.minimum(costs, costs.min(axis=0) + _SWITCH_BYTES)
            + span_counts / baseline_rates
        )
    totals = np.bincount(text_indices, costs.min(axis=0), len(texts))
    # Allow for random variation of about sqrt(length) in each total.
    return np.where(
        lengths, (totals - np.sqrt(lengths)) / np.maximum(lengths, 1), np.inf
    )


def _estimate_baseline_rate(automaton: SuffixAutomaton, sample: np.ndarray) -> float:
    """Return the 75th percentile of phrases per byte over the sample's held-out passages.

    The sample starts with the automaton's reference. If that leaves less than a quarter held out,
    the estimate uses a shorter reference instead.
    """
    train_bytes = min(automaton.reference_bytes, 3 * len(sample) // 4)
    num_passages = (len(sample) - train_bytes) // _PASSAGE_BYTES
    if not num_passages:
        return _HIGHEST_USUAL_RATE
    if train_bytes < automaton.reference_bytes:
        automaton = SuffixAutomaton.of(sample[:train_bytes].tobytes())
    holdout = sample[-num_passages * _PASSAGE_BYTES :].reshape(
        num_passages, _PASSAGE_BYTES
    )
    rates = automaton.count_phrases(holdout.T) / _PASSAGE_BYTES
    rates = np.minimum(rates[rates > _COPY_RATE], _HIGHEST_USUAL_RATE)
    return float(np.quantile(rates, 0.75)) if len(rates) else _HIGHEST_USUAL_RATE


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into zero-padded passages of lowercase, single-spaced words.

    Return the passages, each passage's source text index and the normalised text lengths.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = in_byte_range(data, "a", "z") | (data >= 0x80)
    after_word = np.append(False, in_word)
    after_word[offsets] = False
    keep_indices = np.flatnonzero(in_word | after_word[:-1])
    lengths = np.diff(np.searchsorted(keep_indices, offsets))

    counts = -(-lengths // _PASSAGE_BYTES)
    sizes = np.full(counts.sum(), _PASSAGE_BYTES)
    sizes[lengths_to_offsets(counts)[1:][counts > 0] - 1] -= (
        -lengths % _PASSAGE_BYTES
    )[counts > 0]
    passages = np.zeros((len(sizes), _PASSAGE_BYTES), np.uint8)
    passages[np.arange(_PASSAGE_BYTES) < sizes[:, None]] = np.where(
        in_word, data, ord(" ")
    )[keep_indices]
    return passages, np.repeat(np.arange(len(texts)), counts), lengths


def _sample_passages(
    batches: Iterator[pa.RecordBatch], shares: dict[str, float] | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield the passages whose hash (``draw``) is within their language's sampling fraction.

    If ``shares`` provides no fractions, yield every passage's metadata with empty content.
    """
    for batch in batches:
        for rows in text_slices(batch["text"]):
            passages, text_indices, _ = _split_passages(batch["text"][rows])
            langs, offsets = (
                batch["lang"][rows],
                np.arange(len(passages) + 1) * _PASSAGE_BYTES,
            )
            draws = (
                hash_spans(passages.ravel(), offsets[:-1], np.diff(offsets)) / 2.0**64
            )
            candidates = pa.record_batch(
                {
                    "lang": langs.take(text_indices),
                    "draw": draws,
                    "size": np.count_nonzero(passages, axis=1),
                    "passage": binary_array(
                        passages.ravel(), offsets if shares else 0 * offsets
                    ),
                }
            )
            thresholds = np.array(
                [shares[lang] if shares else 1 for lang in langs.to_pylist()]
            )
            yield candidates.filter(draws <= thresholds[text_indices])


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a dense transition table, its byte-to-column mapping and its width.

    Entries are row offsets, and a failed match starts the next phrase. The first ``width`` rows
    represent a phrase that has just started with the corresponding column's byte, and column 0
    represents bytes missing from the reference. The table is cheap to build, so a task holds only
    one at a time regardless of the number of languages.
    """
    states, labels, targets = automaton.edges.T
    alphabet = np.unique(labels)
    width = len(alphabet) + 1
    symbols = np.zeros(256, np.int32)
    symbols[alphabet] = np.arange(1, width)
    restart = np.arange(width, dtype=np.int32) * width
    table = np.tile(restart, (width + targets.max(initial=0) + 1, 1))
    table[width + states, symbols[labels]] = (width + targets) * width
    table[1:width] = table[table[width, 1:] // width]
    return table.ravel(), symbols, width
