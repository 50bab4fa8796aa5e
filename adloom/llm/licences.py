"""Licence detection using logistic regression on each paragraph's unigrams and bigrams.

There is one class per licence family, plus ordinary text and unknown licence. A family is reported only
if its calibrated probability is high and the paragraph is similar to one of its notices.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adloom.llm.batches import append_columns
from adloom.llm.licence_notices import (
    GRANT_PHRASES,
    HARD_NEGATIVES,
    NOTICES,
    UNKNOWN_NOTICES,
)
from adloom.llm.selection import is_sampled
from adloom.llm.words import (
    TokenizedTexts,
    find,
    lookup_token_ids,
    offsets,
    tokenize_words,
)

ORDINARY, UNKNOWN = "none", "unknown"
EXAMPLES_PER_NOTICE = 40
EXAMPLE_CHARS = 1000
TRAINING_STEPS = 120
LEARNING_RATE = 0.4
L2_PENALTY = 0.05
_GRANT_PATTERN = re.compile("(?i)(this work is )?(licensed|distributed) under")


class FeatureVocabulary(NamedTuple):
    """The unigram vocabulary and the sorted codes of the known bigrams."""

    words: pa.Array
    pairs: np.ndarray

    def of(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the (paragraph, feature) indices of a sparse binary feature matrix, sorted by paragraph."""
        words = tokenize_words(paragraphs, digits=True)
        token_ids = lookup_token_ids(words, self.words, -1)
        paragraph_ids = words.owners()
        starts, codes = _encode_bigrams(token_ids, paragraph_ids, len(self.words))
        bigram_ids = find(self.pairs, codes)
        rows = np.concatenate(
            [paragraph_ids[token_ids >= 0], paragraph_ids[starts[bigram_ids >= 0]]]
        )
        columns = np.concatenate(
            [token_ids[token_ids >= 0], len(self.words) + bigram_ids[bigram_ids >= 0]]
        )
        return np.divmod(
            np.sort(pc.unique(rows * self.size() + columns).to_numpy()), self.size()
        )

    def size(self) -> int:
        """Return the number of features."""
        return len(self.words) + len(self.pairs)


class LicenceModel(NamedTuple):
    """Weights per feature and class, with the bias in the last row, and the bigram sets of each family's notices."""

    classes: list[str]
    features: FeatureVocabulary
    weights: np.ndarray
    templates: dict[str, list[frozenset[int]]]


def train(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_examples: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Train the classifier on augmented `notices`, with ordinary paragraphs from `docs` as negatives.

    Samples one paragraph, truncated to `EXAMPLE_CHARS`, from each of up to `max_examples` documents. The
    sample may itself contain licence statements, so a preliminary model trained without it filters them out.
    A fifth of the examples is held out for probability calibration. Null texts and empty input are supported.
    """
    candidates = docs.filter("text IS NOT NULL").selectExpr(
        f"xxhash64(text, {seed}) AS draw", r"split(text, '\n') AS lines"
    )
    candidates = candidates.filter(
        is_sampled(col("draw"), max_examples / max(docs.count(), 1))
    )
    candidates = candidates.selectExpr(
        "draw", f"left(lines[int(pmod(draw, size(lines)))], {EXAMPLE_CHARS}) AS line"
    )
    sample = [
        row["line"]
        for row in candidates.distinct().orderBy("draw").limit(max_examples).collect()
    ]

    classes = [ORDINARY, UNKNOWN, *notices]
    rng = np.random.default_rng(seed)
    variants = {
        family: _expand_grant_variants(texts)
        for family, texts in {UNKNOWN: UNKNOWN_NOTICES, **notices}.items()
    }
    features = _build_vocabulary(
        tokenize_words(
            pa.array([text for texts in variants.values() for text in texts]),
            digits=True,
        )
    )
    filler_words = [word for line in sample for word in line.split()] or ["text"]
    examples = [
        (_augment_notice(text, filler_words, rng), classes.index(family))
        for family, texts in {
            ORDINARY: ("", *HARD_NEGATIVES),
            UNKNOWN: UNKNOWN_NOTICES,
            **notices,
        }.items()
        for text in texts
        for _ in range(EXAMPLES_PER_NOTICE)
    ]
    # Add random bags of notice words as negatives: without a "licen*" word they do not indicate a licence.
    neutral_words = [
        word for word in features.words.to_pylist() if not word.startswith("licen")
    ]
    examples += [
        (" ".join(rng.choice(neutral_words, i % 9)), 0)
        for i in range(len(examples) // 2)
    ]
    initial_logits = _compute_logits(
        _fit(features, examples, len(classes)),
        *features.of(pa.array(sample, pa.string())),
        len(sample),
    )
    examples += [
        (line, 0)
        for line, prediction in zip(sample, initial_logits.argmax(axis=1))
        if prediction == 0
    ]

    weights = _fit(
        features, [example for i, example in enumerate(examples) if i % 5], len(classes)
    )
    weights /= _fit_temperature(weights, features, examples[::5])
    templates = {
        family: _build_bigram_sets(features, variants[family]) for family in notices
    }
    return LicenceModel(classes, features, weights, templates)


def scan(
    docs: DataFrame,
    model: LicenceModel,
    separator: str = "\n",
    min_probability: float = 0.6,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Classify every paragraph in `text`, and add `licence_findings` and `licences` (their sorted, distinct families).

    Each finding has the zero-based paragraph index, the family, the class probability and the similarity:
    the largest fraction of a notice's bigrams found in the paragraph. A likely licence that falls below
    either threshold is reported as `UNKNOWN`. For hard-wrapped text, use a blank line as `separator`.
    Null and empty texts have no findings. Rows are scanned independently, duplicates are preserved, and
    empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        split_texts = pc.split_pattern(texts.fill_null(""), separator)
        paragraphs = split_texts.flatten()
        doc_offsets = offsets(pc.list_value_length(split_texts).to_numpy())
        rows, columns = model.features.of(paragraphs)
        probabilities = _softmax(
            _compute_logits(model.weights, rows, columns, len(paragraphs))
        )
        findings = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(probabilities[:, 0] < 0.5):
            best_class = 1 + probabilities[row, 1:].argmax()
            doc_index = doc_offsets.searchsorted(row, "right") - 1
            feature_ids, family = (
                set(columns[slice(*rows.searchsorted([row, row + 1]))].tolist()),
                model.classes[best_class],
            )
            similarity = max(
                (
                    len(feature_ids & bigrams) / len(bigrams)
                    for bigrams in model.templates.get(family, ())
                ),
                default=0.0,
            )
            if (
                probabilities[row, best_class] < min_probability
                or similarity < min_similarity
            ):
                family = UNKNOWN
            findings[doc_index].append(
                (
                    row - doc_offsets[doc_index],
                    family,
                    probabilities[row, best_class],
                    similarity,
                )
            )
        return [
            [
                sorted({finding[1] for finding in doc_findings})
                for doc_findings in findings
            ],
            findings,
        ]

    finding_type = "struct<paragraph: long, family: string, probability: double, similarity: double>"
    return append_columns(
        docs,
        col("text"),
        f"licences array<string>, licence_findings array<{finding_type}>",
        scan_batch,
    )


def _encode_bigrams(
    token_ids: np.ndarray, paragraph_ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(
        (token_ids[:-1] >= 0)
        & (token_ids[1:] >= 0)
        & (paragraph_ids[:-1] == paragraph_ids[1:])
    )
    return starts, token_ids[starts] * vocab_size + token_ids[starts + 1]


def _build_vocabulary(words: TokenizedTexts) -> FeatureVocabulary:
    _, bigrams = _encode_bigrams(
        words.codes.astype(np.int64), words.owners(), len(words.spellings)
    )
    return FeatureVocabulary(words.spellings, np.unique(bigrams))


def _build_bigram_sets(
    features: FeatureVocabulary, texts: list[str]
) -> list[frozenset[int]]:
    rows, columns = features.of(pa.array(texts))
    sets = (
        frozenset(columns[(rows == row) & (columns >= len(features.words))].tolist())
        for row in range(len(texts))
    )
    return [bigrams for bigrams in sets if bigrams]


def _expand_grant_variants(notices: Sequence[str]) -> list[str]:
    return sorted(
        {
            _GRANT_PATTERN.sub(grant, notice)
            for notice in notices
            for grant in GRANT_PHRASES
        }
    )


def _augment_notice(
    notice: str, filler_words: list[str], rng: np.random.Generator
) -> str:
    """Augment a notice with a random grant phrase, word dropout and, often, surrounding filler text."""

    def sample_filler(count: int) -> list[str]:
        return [filler_words[i] for i in rng.integers(len(filler_words), size=count)]

    words = (
        _GRANT_PATTERN.sub(GRANT_PHRASES[rng.integers(len(GRANT_PHRASES))], notice)
        .replace("{}", *sample_filler(1))
        .split()
    )
    retained_words = [
        word for word in words if rng.random() > 0.04 or not word.islower()
    ]
    n_before, n_after = rng.integers(20, size=2) * (rng.random(2) < 0.4)
    return " ".join(
        [*sample_filler(n_before), *retained_words, *sample_filler(n_after)]
    )


def _compute_logits(
    weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(rows, class_weights[columns], n_rows) + class_weights[-1]
            for class_weights in weights.T
        ],
        axis=1,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    features: FeatureVocabulary, examples: list[tuple[str, int]], n_classes: int
) -> np.ndarray:
    """Fit an L2-regularised multinomial logistic regression with Adam."""
    texts, labels = zip(*examples)
    rows, columns = features.of(pa.array(texts))
    weights = np.zeros((features.size() + 1, n_classes))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(TRAINING_STEPS):
        errors = (
            _softmax(_compute_logits(weights, rows, columns, len(texts)))
            - np.eye(n_classes)[list(labels)]
        )
        gradient = np.stack(
            [
                np.bincount(columns, class_errors[rows], len(weights))
                for class_errors in errors.T
            ],
            axis=1,
        )
        gradient += L2_PENALTY * weights
        gradient[-1] = errors.sum(axis=0)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / np.sqrt(second_moment + 1e-8)
        )
    return weights


def _fit_temperature(
    weights: np.ndarray, features: FeatureVocabulary, examples: list[tuple[str, int]]
) -> float:
    """Fit the softmax temperature on held-out examples, using Platt's smoothed targets to avoid overconfidence."""
    texts, labels = zip(*examples)
    logits = _compute_logits(weights, *features.of(pa.array(texts)), len(texts))
    smoothing = 1 / (np.bincount(labels)[list(labels), None] + 2)
    targets = (
        np.eye(weights.shape[1])[list(labels)] * (1 - smoothing)
        + smoothing / weights.shape[1]
    )
    return max(
        np.geomspace(0.5, 4, 25),
        key=lambda temperature: (
            targets * np.log(_softmax(logits / temperature) + 1e-300)
        ).sum(),
    )
