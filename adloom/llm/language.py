"""Word-level language identification with a linear-chain conditional random field.

A word's features are its affixes, its character n-grams and its entry in a lexicon of frequent words.
Learned transition weights propagate evidence between adjacent words, so ambiguous words are resolved
from context while real language switches are still detected.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from adloom.functions.sql import look_up
from adloom.llm.batches import append_columns
from adloom.llm.crf import SequenceBatch
from adloom.llm.selection import is_sampled, filter_by_derived_columns
from adloom.llm.words import (
    TokenizedTexts,
    offsets,
    tokenize_words,
    concat_ranges,
    mix64,
)
from adloom.operators.frames import collect_bounded

UNDETERMINED = "und"
HASHED_FEATURES = 1 << 17
MAX_NGRAM_LENGTH = 3
LEXICON_SIZE = 20_000

EXCERPT_CHARS = 600
EPOCHS = 3
BATCH_SEQUENCES = 128
LEARNING_RATE = 0.2


class LanguageModel(NamedTuple):
    """CRF transition weights per language pair, and emission weights per feature and language.

    The features are the hashed n-grams, the lexicon entries and an out-of-vocabulary indicator.
    """

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray


def train(docs: DataFrame, max_examples: int = 4000, seed: int = 0) -> LanguageModel:
    """Train the model on mostly monolingual documents (text, lang).

    Samples up to `max_examples` documents, stratified evenly by language, and takes one excerpt of
    `EXCERPT_CHARS` characters from a random offset in each. Excerpts are spliced into code-switched
    sequences, with each word labelled by its source document's language. Duplicates count once, and rows
    with no language or no letters are ignored. If no rows remain, the model has no languages.
    """
    language_counts = collect_bounded(
        docs.select("lang").dropna().groupBy("lang").count(), "languages"
    )
    fractions = {
        language: max_examples / len(language_counts) / count
        for language, count in language_counts
    }
    fraction = expr(look_up("lang", fractions) if fractions else "0")
    excerpt_sql = f"substr(text, int(pmod(draw, greatest(1, length(text) - {EXCERPT_CHARS}))) + 1, {EXCERPT_CHARS})"
    candidates = docs.select("lang", "text", xxhash64("text", lit(seed)).alias("draw"))
    candidates = (
        candidates.filter(is_sampled(col("draw"), fraction))
        .withColumn("text", expr(excerpt_sql))
        .distinct()
    )
    sample = (
        candidates.filter(col("text").rlike(r"\p{L}"))
        .orderBy("draw", "lang")
        .limit(max_examples)
        .toArrow()
    )
    return fit(sample["text"].combine_chunks(), sample["lang"].to_pylist(), seed)


def fit(texts: pa.Array, labels: list[str], seed: int = 0) -> LanguageModel:
    """Maximise the conditional likelihood of spliced sequences with mini-batch AdaGrad."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    words = tokenize_words(texts)
    word_labels = np.repeat(
        np.array([languages.index(label) for label in labels], int), words.counts
    )
    frequency = np.bincount(words.codes, minlength=len(words.spellings))
    lexicon_codes = np.argsort(-frequency, kind="stable")[
        : min(LEXICON_SIZE, (frequency > 2).sum())
    ]
    weights = np.zeros(
        (HASHED_FEATURES + len(lexicon_codes) + 1, len(languages)), np.float32
    )
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    model = LanguageModel(
        languages, words.spellings.take(lexicon_codes), weights, transitions
    )
    accumulators = np.ones_like(weights), np.ones_like(transitions)

    for _ in range(EPOCHS):
        for word_indices, lengths in _iter_spliced_batches(len(word_labels), rng):
            unique_codes, codes = np.unique(
                words.codes[word_indices], return_inverse=True
            )
            features, feature_counts = _extract_features(
                words.spellings.take(unique_codes), model.lexicon
            )
            marginals, transition_grads = SequenceBatch(lengths).expectations(
                _compute_emission_scores(weights, features, feature_counts)[codes],
                transitions,
            )
            batch_labels = word_labels[word_indices]
            marginals[np.arange(len(batch_labels)), batch_labels] -= 1
            next_indices = concat_ranges(offsets(lengths)[:-1] + 1, lengths - 1)
            np.subtract.at(
                transition_grads,
                (batch_labels[next_indices - 1], batch_labels[next_indices]),
                1,
            )
            word_errors = (np.bincount(codes, error) for error in marginals.T)
            emission_grads = [
                np.bincount(features, error.repeat(feature_counts), len(weights))
                for error in word_errors
            ]
            for params, gradient, accumulator in zip(
                (weights, transitions),
                (np.stack(emission_grads, axis=1), transition_grads),
                accumulators,
            ):
                accumulator += gradient**2
                params -= LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every word in `text`, and add `language`, `confidence` and `language_spans` columns.

    `language` has the largest expected fraction of the words, with ties broken alphabetically, and
    `confidence` is that fraction. A span covers consecutive words in one language; words are runs of
    letters, indexed from 0. The result is `UNDETERMINED` with confidence 0 if the text is null or has no
    letters, or if the model has no languages. Rows are labelled independently, duplicates are preserved,
    and empty input produces empty output.
    """
    language_names = pa.array([*model.languages, UNDETERMINED])

    def identify_batch(texts: pa.Array) -> list:
        is_scorable = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(
            False
        ) & bool(model.languages)
        words = tokenize_words(
            texts.take(pa.array(np.arange(len(texts)), mask=~is_scorable))
        )
        fractions = np.zeros((len(texts), len(language_names)))
        labels = np.zeros(0, int)
        if len(words.codes):
            scores = _compute_emission_scores(
                model.weights, *_extract_features(words.spellings, model.lexicon)
            )
            marginals = SequenceBatch(words.counts).marginals(
                scores.take(words.codes, axis=0), model.transitions
            )
            has_words = words.counts > 0
            totals = np.add.reduceat(
                marginals, offsets(words.counts)[:-1][has_words], dtype=float
            )
            fractions[has_words, :-1], labels = totals / totals.sum(
                axis=1, keepdims=True
            ), marginals.argmax(axis=1)
        predictions = np.where(
            words.counts > 0, fractions.argmax(axis=1), len(model.languages)
        )
        return [
            language_names.take(predictions),
            fractions.max(axis=1),
            _build_language_spans(words, labels, language_names),
        ]

    spans_type = "array<struct<language: string, first_word: long, n_words: long>>"
    return append_columns(
        docs,
        col("text"),
        f"language string, confidence double, language_spans {spans_type}",
        identify_batch,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Keep the rows for which `identify` detects a language with at least `min_confidence`."""
    is_identified = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return filter_by_derived_columns(
        docs, lambda df: identify(df, model), is_identified
    )


def _extract_features(
    words: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices of all words, flattened in word order, and the feature count per word.

    Words are padded as `<word>`, so n-grams that include a boundary marker are prefixes and suffixes.
    """
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    padded = (
        "<"
        + pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "><")[
            0
        ].as_py()
        + ">"
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    features = np.empty((len(code_points), MAX_NGRAM_LENGTH), np.int64)
    ngram_hashes = np.zeros_like(code_points)
    next_chars = code_points
    for offset in range(MAX_NGRAM_LENGTH):
        ngram_hashes = mix64(ngram_hashes + next_chars)
        features[:, offset] = ngram_hashes & np.uint64(HASHED_FEATURES - 1)
        next_chars = np.where(
            code_points == ord(">"), code_points, np.roll(next_chars, -1)
        )
    # The "<" unigram is uninformative, so reuse its slot for the lexicon feature.
    lexicon_indices = pc.index_in(words, lexicon).fill_null(len(lexicon)).to_numpy()
    features[offsets(lengths)[:-1], 0] = HASHED_FEATURES + lexicon_indices
    return features.ravel(), lengths * MAX_NGRAM_LENGTH


def _compute_emission_scores(
    weights: np.ndarray, features: np.ndarray, feature_counts: np.ndarray
) -> np.ndarray:
    starts = offsets(feature_counts)[:-1]
    return np.stack(
        [np.add.reduceat(column.take(features), starts) for column in weights.T.copy()],
        axis=1,
    )


def _iter_spliced_batches(n_words: int, rng: np.random.Generator):
    """Split the words into short segments, shuffle them, and yield batches of three-segment sequences."""
    split_points = np.flatnonzero(rng.random(n_words) < 1 / 12)
    bounds = np.unique([0, *split_points, n_words])
    order = rng.permutation(len(bounds) - 1)
    starts = bounds[:-1][order]
    lengths = np.diff(bounds)[order]
    step = 3 * int(np.clip(len(order) // 60, 1, BATCH_SEQUENCES))
    for offset in range(0, len(order), step):
        batch_lengths = lengths[offset : offset + step]
        yield concat_ranges(
            starts[offset : offset + step], batch_lengths
        ), np.add.reduceat(batch_lengths, np.arange(0, len(batch_lengths), 3))


def _build_language_spans(
    words: TokenizedTexts, labels: np.ndarray, language_names: pa.Array
) -> pa.Array:
    bounds = offsets(words.counts)
    span_starts = np.union1d(
        np.flatnonzero(np.diff(labels)) + 1, bounds[:-1][words.counts > 0]
    )
    relative_starts = (
        span_starts - bounds[np.searchsorted(bounds, span_starts, "right") - 1]
    )
    columns = [
        language_names.take(labels[span_starts]),
        pa.array(relative_starts),
        pa.array(np.diff(span_starts, append=len(labels))),
    ]
    spans = pa.StructArray.from_arrays(columns, ["language", "first_word", "n_words"])
    return pa.ListArray.from_arrays(np.searchsorted(span_starts, bounds), spans)
