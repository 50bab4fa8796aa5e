"""Quality rules learned as a decision list: readable threshold rules that Spark evaluates as one CASE expression."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from adloom.llm.batches import append_columns
from adloom.llm.selection import sample_ids
from adloom.llm.words import TokenizedTexts, from_token_lists, tokenize_whitespace

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_lines long, n_letter_words long, n_capital_words long"""
BASE_REJECT_CONDITION = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)

# Features that a rule can compare against a threshold, as SQL expressions.
STATISTICS = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "letter_word_share": "n_letter_words / greatest(n_words, 1)",
    "capital_word_share": "n_capital_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


class Condition(NamedTuple):
    """A threshold predicate: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of feature names to NumPy arrays or Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add exact counts over the full `text`, tokenized on ASCII whitespace.

    `word_chars` counts code points in words, `n_symbols` characters in `SYMBOLS`, `n_lines` non-blank
    lines, `n_dup_lines` those that duplicate an earlier line, and `n_repeat_words` words in repeated
    trigrams. `n_letter_words` counts alphabetic words, and `n_capital_words` words with uppercase but
    no lowercase letters. `base_failed` flags texts rejected as too short or repetitive, regardless of
    the learned rules. Null and empty texts have all-zero counts and therefore fail.
    """
    return append_columns(
        docs, col("text"), COUNTS_SCHEMA, _compute_text_counts
    ).withColumn("base_failed", expr(BASE_REJECT_CONDITION))


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, min_cover: int = 3
) -> list[Rule]:
    """Learn document rejection rules from `labels` (doc_id, quality), where a quality of 0 is bad.

    Uses at most `max_examples` labelled documents and collects only their features. Null labels, null
    ids and documents that fail the base checks are ignored. Returns an empty list if there are no
    examples. Each rule must cover at least `min_cover` bad examples.
    """
    sampled_labels_df = sample_ids(
        labels.select("doc_id", "quality").dropna(), "doc_id", max_examples
    )
    examples_df = add_text_counts(
        docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    ).filter("NOT base_failed")
    feature_cols = [expr(formula).alias(name) for name, formula in STATISTICS.items()]
    examples_df = examples_df.select(
        xxhash64("doc_id", lit(1)).alias("draw"), "quality", *feature_cols
    ).distinct()
    table = examples_df.orderBy(*examples_df.columns).limit(max_examples).toArrow()
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_sequential_covering(
        features, table["quality"].to_numpy() == 0, min_cover
    )


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `add_text_counts` columns, `kept`, and `rejected_by` ('base', the first matching rule, or null).

    Rows are evaluated independently, regardless of length. Duplicates are kept, and empty input returns no rows.
    """
    evaluated_df = add_text_counts(docs).withColumn(
        "rejected_by", compile_decision_list(rules)
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def compile_decision_list(rules: Sequence[Rule]) -> Column:
    """Compile the decision list into a CASE WHEN expression over the `add_text_counts` columns."""
    features = {name: expr(formula) for name, formula in STATISTICS.items()}
    rejection_reason = when(col("base_failed"), "base")
    for rule in rules:
        rejection_reason = rejection_reason.when(
            _matches_rule(rule, features), " and ".join(map(str, rule))
        )
    return rejection_reason


def fit_sequential_covering(
    features: dict[str, np.ndarray], is_bad: np.ndarray, min_cover: int
) -> list[Rule]:
    """Fit rules by sequential covering: add one rule at a time and remove the examples it covers.

    The remaining examples are split into three folds. For each fold, a candidate is grown on the other
    two and pruned on that fold. The candidate with the largest error reduction is added.
    """
    rules, remaining, folds = [], np.ones(len(is_bad), bool), np.arange(len(is_bad)) % 3

    def error_reduction(rule: Rule, mask: np.ndarray) -> int:
        covered = _matches_rule(rule, features) & mask
        return int((covered & is_bad).sum() - (covered & ~is_bad).sum())

    while True:
        candidates = []
        for fold in range(3):
            prune_mask = remaining & (folds == fold)
            if grown := _grow_rule(features, is_bad, remaining & ~prune_mask):
                rule = max(
                    (grown[:size] for size in range(1, len(grown) + 1)),
                    key=lambda r: error_reduction(r, prune_mask),
                )
                if (
                    error_reduction(rule, prune_mask) > 0
                    and error_reduction(rule, remaining) >= min_cover
                ):
                    candidates.append(rule)
        if not candidates:
            return rules
        rules.append(max(candidates, key=lambda rule: error_reduction(rule, remaining)))
        remaining &= ~_matches_rule(rules[-1], features)


def _matches_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _grow_rule(
    features: dict[str, np.ndarray], is_bad: np.ndarray, covered: np.ndarray
) -> Rule:
    """Greedily add the highest-gain condition until no good example is covered or no gain is positive."""
    rule = ()
    while (covered & is_bad).any() and (covered & ~is_bad).any():
        splits = [
            split
            for name in features
            for split in _find_best_splits(
                name, features[name][covered], is_bad[covered]
            )
        ]
        gain, condition = max(splits, default=(0, None))
        if gain <= 0:
            break
        rule, covered = (*rule, condition), covered & condition.holds(features)
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the split with the highest FOIL gain in each direction, using midpoints between observed values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.bincount(inverse).cumsum()[:-1]
    n_bad_below = np.bincount(inverse, is_bad).cumsum()[:-1]
    splits = []
    for above, n_covered, n_bad in (
        (False, n_below, n_bad_below),
        (True, len(is_bad) - n_below, is_bad.sum() - n_bad_below),
    ):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        best = gains.argmax()
        splits.append(
            (
                float(gains[best]),
                Condition(name, above, float(unique_values[best : best + 2].mean())),
            )
        )
    return splits


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize_whitespace(texts)
    lines = from_token_lists(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words.spellings).to_numpy()
    n_symbols = pc.count_substring_regex(texts, f"[{SYMBOLS}]").fill_null(0).to_numpy()

    has_word = ~pc.ascii_is_space(lines.spellings).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(lines.owners() << 32 | lines.codes, return_index=True)[1]
    ] = False
    word_chars = words.total(word_lengths[words.codes])
    n_repeat_words = words.total(_flag_repeated_windows(words))
    category_masks = (
        predicate(words.spellings).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper)
    )
    category_counts = [words.total(mask[words.codes]) for mask in category_masks]
    return [
        words.counts,
        word_chars,
        n_symbols,
        lines.total(is_duplicate),
        n_repeat_words,
        lines.total(has_word),
        *category_counts,
    ]


def _flag_repeated_windows(words: TokenizedTexts, window_size: int = 3) -> np.ndarray:
    """Flag words in n-grams that repeat within a text, pruning candidates with a unique prefix one word at a time."""
    text_indices = words.owners()
    starts = np.flatnonzero(
        text_indices[: 1 - window_size] == text_indices[window_size - 1 :]
    )
    groups = text_indices[starts]
    for offset in range(window_size):
        groups = (
            pc.dictionary_encode(groups << 32 | words.codes[starts + offset])
            .indices.to_numpy()
            .astype(np.int64)
        )
        is_repeated = np.bincount(groups)[groups] > 1
        starts = starts[is_repeated]
        groups = groups[is_repeated]
    mask = np.zeros(len(text_indices), bool)
    mask[starts[:, None] + np.arange(window_size)] = True
    return mask
