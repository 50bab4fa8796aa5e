"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on ordinary text.

Every word, stem (word prefix) and bigram in the training set is counted. Both models back off to their pooled
counts, so a term that is rare in one class affects the score only as much as the pooled evidence supports.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    when,
)

from adloom.llm.batches import append_columns, map_pieces
from adloom.llm.blocks import block_schema, sum_blocks, sum_records, to_blocks
from adloom.llm.passes import count_buckets, count_passes, count_tasks
from adloom.llm.selection import join_with_auto_broadcast, filter_by_derived_columns
from adloom.llm.term_sums import NO_TERM, Terms, sum_weights
from adloom.llm.words import (
    offsets,
    tokenize_words,
    concat_ranges,
    mix64,
    shingle_hashes,
    tokenize_whitespace,
)
from adloom.operators.frames import empty_frame, union_by_name
from adloom.sinks.scratch import Scratch, short_lived_shuffles

DISCOUNT = 0.75
# Minimum interpolation weight of the pooled model, which caps the influence of any single word.
SHARED_WEIGHT = 0.1
# The log-odds of longer texts are normalised to this many words.
TYPICAL_WORDS = 100
# Prior odds that a term's frequency differs between the two classes.
DIFFERENCE_ODDS = 0.001

STEM_LENGTHS = range(3, 9)
# Bigrams are larger than their source text, so they are shuffled sequentially in up to this many shards.
MAX_COUNTING_PASSES = 3

_CLASSES = ("ordinary", "toxic")
_COUNT_FIELDS = dict.fromkeys(
    ("ordinary", "toxic", "ordinary_texts", "toxic_texts"), np.int32
)
_TOTAL_FIELDS = dict.fromkeys(_COUNT_FIELDS, np.int64)
# A form is a word or a stem. It has `depth` ancestor stems, from the empty stem to its parent `stem`.
_FORM_FIELDS = {
    "stem": np.int64,
    "form": np.int64,
    "depth": np.int8,
    "is_word": np.bool_,
}
_BIGRAM_FIELDS = {"word": np.int64, "history": np.int64}
# `head` is a UTF-8 prefix covering all of a form's stems; `tail` is the hash contribution of the remaining characters.
_SPELLING_FIELDS = {
    "head": np.dtype((np.bytes_, 4 * max(STEM_LENGTHS))),
    "tail": np.int64,
    "is_word": np.bool_,
}
_SHUFFLED_BYTES_PER_WORD = 25
_TEXT_BYTES_PER_FORM = 4
_START = 1
_EMPTY_STEM = 2
_WORD_END = 0x1E3779B97F4A7C15


class ToxicityModel(NamedTuple):
    """Both language models in one `terms` table: key, training frequency (`uses`), and a log weight per class.

    A word's conditional log-probability is the sum of the terms present for its stems, the word itself, its
    history and the bigram. Keys are 64-bit hashes. Bigram terms are computed on read from their stored
    counts, which need far less storage. `size` is the total number of terms.
    """

    terms: DataFrame
    prior_log_odds: float
    size: int | None = None


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train both models in Spark on the full text of the documents in `labels` (doc_id, toxic).

    The model is persisted in the shared directory until Spark exits. Most near-duplicates are removed so that
    harmless words in a widely copied toxic text don't appear toxic. Rows with a null id, label or text are
    ignored. If either class has no examples, the model classifies nothing as toxic.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    labelled = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labelled = join_with_auto_broadcast(texts, labelled, "doc_id").filter(
        "text IS NOT NULL"
    )
    minhashed = append_columns(
        labelled, col("text"), "family long", _compute_min_shingle
    )
    with short_lived_shuffles(spark), Scratch(spark) as scratch:
        deduplicated = scratch.stage(
            minhashed.groupBy("family", "toxic")
            .agg(F.min("doc_id").alias("doc_id"))
            .drop("family")
        )
        n_ordinary, n_toxic = deduplicated.selectExpr(
            "count_if(NOT toxic)", "count_if(toxic)"
        ).first()
        if not n_ordinary or not n_toxic:
            return ToxicityModel(
                empty_frame(
                    spark, "key long, uses long, ordinary double, toxic double"
                ),
                -1.0,
                0,
            )
        examples = join_with_auto_broadcast(texts, deduplicated, "doc_id").select(
            "toxic", "text"
        )
        forms = scratch.stage(_aggregate_form_counts(examples))
        model_store = Scratch(spark)
        buckets = count_buckets(spark, forms.count())
        bigrams = model_store.stage_bucketed(
            _iter_bigram_shards(examples, forms), "word", buckets
        )
        terms, n_terms = _estimate_kneser_ney(
            forms, bigrams, buckets, scratch, model_store
        )
        return ToxicityModel(terms, math.log(n_toxic / n_ordinary), n_terms)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `log_ratio`, the per-word log-likelihood ratio (toxic vs. ordinary) of the full `text`, and `toxicity`.

    `toxicity` ranges from 0 to 1, with 0.5 as the decision boundary after applying the class
    prior. Null texts and texts without words get a ratio of 0 and the prior probability.
    Rows are scored independently. Duplicates are preserved, and empty input produces empty output.
    """

    def build_score_columns(log_ratio: Column, n_words: Column) -> dict[str, Column]:
        log_odds = (
            (log_ratio + model.prior_log_odds)
            * TYPICAL_WORDS
            / greatest(n_words, lit(TYPICAL_WORDS))
        )
        return {
            "log_ratio": log_ratio / greatest(n_words, lit(1)),
            "toxicity": _sigmoid(log_odds),
        }

    weights = model.terms.selectExpr("key", "uses", "toxic - ordinary AS weight")
    return sum_weights(docs, weights, text_terms, build_score_columns, model.size)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose toxicity is below `threshold`."""
    return filter_by_derived_columns(
        docs, lambda rows: score(rows, model), col("toxicity") < threshold
    )


def text_terms(texts: pa.Array) -> Terms:
    """Return the keys of the terms that sum to each word's log-probability."""
    vocabulary, token_ids, doc_indices = _build_word_sequence(texts)
    *stem_keys, word_keys = _hash_forms(vocabulary)
    term_groups = [
        (np.array([_EMPTY_STEM]), np.zeros_like(token_ids)),
        *((keys, token_ids) for keys in (*stem_keys, word_keys)),
    ]
    history_keys, history_ids = _build_history_keys(word_keys, token_ids, doc_indices)
    return Terms(
        doc_indices,
        [
            *term_groups,
            (history_keys, history_ids),
            (
                history_keys[history_ids] ^ word_keys[token_ids],
                np.arange(len(token_ids)),
            ),
        ],
    )


def _aggregate_form_counts(examples: DataFrame) -> DataFrame:
    """Aggregate the counts of all words and stems.

    Stems outnumber words, so words are aggregated first and stems are derived once for the whole vocabulary.
    """
    (text_bytes,) = examples.selectExpr("zeroifnull(sum(octet_length(text)))").first()
    n_tasks = count_tasks(examples.sparkSession, text_bytes // _TEXT_BYTES_PER_FORM)
    word_blocks = map_pieces(
        examples,
        block_schema(_SPELLING_FIELDS | _COUNT_FIELDS),
        partial(_count_words, n_tasks),
    )
    form_blocks = word_blocks.groupBy("bucket").applyInArrow(
        lambda blocks: _count_forms(n_tasks, blocks),
        block_schema(_FORM_FIELDS | _TOTAL_FIELDS),
    )
    return sum_blocks(form_blocks, _FORM_FIELDS, _TOTAL_FIELDS)


def _iter_bigram_shards(examples: DataFrame, forms: DataFrame) -> Iterator[DataFrame]:
    """Yield the counts of all bigrams in disjoint shards."""
    (n_words,) = (
        forms.filter("is_word").selectExpr("zeroifnull(sum(ordinary + toxic))").first()
    )
    passes = count_passes(_SHUFFLED_BYTES_PER_WORD * n_words, MAX_COUNTING_PASSES)
    for shard in range(passes):
        count_shard = partial(
            _count_bigrams,
            shard,
            passes,
            count_tasks(examples.sparkSession, n_words // passes),
        )
        yield sum_blocks(
            map_pieces(
                examples, block_schema(_BIGRAM_FIELDS | _COUNT_FIELDS), count_shard
            ),
            _BIGRAM_FIELDS,
            _COUNT_FIELDS,
        )


def _estimate_kneser_ney(
    forms: DataFrame,
    bigrams: DataFrame,
    buckets: int,
    scratch: Scratch,
    model_store: Scratch,
) -> tuple[DataFrame, int]:
    """Estimate an interpolated Kneser-Ney model per class from that class's fraction of each discounted count.

    Bigrams back off to word continuation counts. The mass discounted from words goes to their stems to cover
    out-of-vocabulary words. Both classes share the backoff weights, so a word with no known stem is neutral.
    Returns the terms, which depend only on `bigrams` and tables in `model_store`, and the term count.
    """
    is_word = col("is_word")
    frequency = (col("ordinary") + col("toxic")).alias("uses")
    counts = [col(name) for name in _COUNT_FIELDS]
    base_rate, smooth_toxic_fraction = _fit_class_prior(
        *(
            total or 1
            for total in _sum_by_keys(forms.filter(is_word).select(counts)).first()
        )
    )
    class_fractions = {"ordinary": 1 - col("part"), "toxic": col("part")}

    def smooth_toward_stems(rows: DataFrame, parent_stems: DataFrame) -> DataFrame:
        rows = rows.join(parent_stems.toDF("stem", "backoff", "stems"), "stem", "left")
        toxic_fraction = smooth_toxic_fraction(
            coalesce("backoff", lit(base_rate)), counts
        )
        return rows.withColumns(
            {
                "part": toxic_fraction,
                "stems": coalesce("stems", array(lit(_EMPTY_STEM))),
            }
        )

    levels = [
        empty_frame(forms.sparkSession, "form long, part double, stems array<long>")
    ]
    for depth, _ in enumerate(STEM_LENGTHS, 1):
        level = smooth_toward_stems(
            forms.filter(~is_word & (col("depth") == depth)), levels[-1]
        )
        levels.append(
            scratch.stage(
                level.select(
                    "form", "part", concat("stems", array("form")).alias("stems")
                )
            )
        )
    # Join the continuation counts first, before the stem arrays widen the rows.
    words = forms.filter(is_word).join(
        bigrams.groupBy("word").count().toDF("form", "count"), "form"
    )
    words = smooth_toward_stems(words, union_by_name(levels)).select(
        "form", "stem", "stems", "depth", "part", "count", frequency
    )
    words = scratch.stage(words).withColumn("word", col("form"))

    count = col("count")
    stem_mass = DISCOUNT / col("depth")
    normalisers = [
        F.sum(class_fractions[name] * (count - stem_mass))
        * F.sum(count)
        / F.sum(count - stem_mass)
        for name in _CLASSES
    ]
    oov_probability, *normalisers = (
        total or 1.0
        for total in words.select(F.sum(stem_mass) / F.sum(count), *normalisers).first()
    )

    def compute_class_probabilities(mass: Column) -> dict[str, Column]:
        return {
            name: class_fractions[name] * mass / normaliser
            for name, normaliser in zip(_CLASSES, normalisers)
        }

    seen = words.withColumns(compute_class_probabilities(count - DISCOUNT))
    unseen = words.withColumns(compute_class_probabilities(stem_mass)).select(
        "stems", "uses", *_CLASSES
    )
    unseen = unseen.select("*", posexplode("stems").alias("depth", "form"))
    unseen = unseen.selectExpr(
        "form", "get(stems, depth - 1) AS stem", "uses", *_CLASSES
    )
    stem_probabilities = {
        name: when(col("form") == _EMPTY_STEM, oov_probability).otherwise(col(name))
        for name in _CLASSES
    }
    stems = scratch.stage(
        _sum_by_keys(unseen, "form", "stem").withColumns(stem_probabilities)
    )
    lower_order_cols = [col(name).alias(f"lower_{name}") for name in _CLASSES]
    unigrams = seen.select(*stems.columns).union(stems)
    unigrams = unigrams.join(
        stems.select(col("form").alias("stem"), *lower_order_cols), "stem", "left"
    )
    unigrams = model_store.stage(
        _build_log_terms(
            unigrams, "form", lambda name: expr(f"{name} / nvl(lower_{name}, 1)")
        )
    )

    bucketed_words = model_store.stage_bucketed(
        [seen.select("word", "part", *lower_order_cols)], "word", buckets
    )
    bigram_stats = bigrams.join(bucketed_words.hint("shuffle_hash"), "word").select(
        "history",
        "word",
        frequency,
        smooth_toxic_fraction(col("part"), counts).alias("part"),
        "lower_ordinary",
        "lower_toxic",
    )
    bigram_stats = bigram_stats.coalesce(count_tasks(forms.sparkSession, forms.count()))
    discounted_counts = {
        name: class_fractions[name] * (col("uses") - DISCOUNT) for name in _CLASSES
    }
    mass_cols = [
        lit(DISCOUNT).alias("freed"),
        *(discounted_counts[name].alias(f"kept_{name}") for name in _CLASSES),
    ]
    histories = _sum_by_keys(
        bigram_stats.select("history", "uses", *mass_cols), "history"
    )
    histories = histories.withColumn("backoff", expr("freed / uses")).drop("freed")
    histories = model_store.stage_bucketed([histories], "history", buckets)

    def compute_bigram_factor(name: str) -> Column:
        return 1 + discounted_counts[name] * expr(
            f"(1 - backoff) / kept_{name} / (backoff * lower_{name})"
        )

    backoff_terms = _build_log_terms(histories, "history", lambda name: col("backoff"))
    bigram_terms = _build_log_terms(
        bigram_stats.join(histories.drop("uses").hint("shuffle_hash"), "history"),
        "history ^ word",
        compute_bigram_factor,
    )
    return union_by_name([unigrams, backoff_terms, bigram_terms]), sum(
        df.count() for df in (unigrams, histories, bigrams)
    )


def _build_log_terms(
    rows: DataFrame, key: str, factor_fn: Callable[[str], Column]
) -> DataFrame:
    return rows.select(
        expr(key).alias("key"),
        "uses",
        *(log(factor_fn(name)).alias(name) for name in _CLASSES),
    )


def _fit_class_prior(
    ordinary: int, toxic: int, ordinary_doc_freq: int, toxic_doc_freq: int
) -> tuple[float, Callable]:
    """Return the toxic base rate over all words, and a function that smooths a term's toxic fraction.

    A bigram shrinks toward its word's fraction, a word toward its stem's, and the shortest stem toward the base rate.
    A term's own counts are weighted by the probability that they differ from that prior, estimated with the Bayesian
    information criterion. The estimate uses document frequencies, since one text can repeat a word arbitrarily often.
    """
    base_rate = toxic / (toxic + ordinary)
    doc_odds_scale = toxic_doc_freq / ordinary_doc_freq * ordinary / toxic

    def smooth_toxic_fraction(prior: Column, counts: list[Column]) -> Column:
        odds = doc_odds_scale * prior / (1 - prior)
        doc_freq = counts[2] + counts[3]
        observed_expected = (counts[2], doc_freq / (1 + odds)), (
            counts[3],
            doc_freq * odds / (1 + odds),
        )
        log_likelihood_ratio = sum(
            observed * log(greatest(observed, lit(1)) / expected)
            for observed, expected in observed_expected
        )
        term_fraction = (1 - SHARED_WEIGHT) * counts[1] / (
            counts[0] + counts[1]
        ) + SHARED_WEIGHT * base_rate
        return prior + (term_fraction - prior) * _sigmoid(
            log_likelihood_ratio - log(doc_freq) / 2 + math.log(DIFFERENCE_ODDS)
        )

    return base_rate, smooth_toxic_fraction


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _compute_min_shingle(texts: pa.Array) -> list[np.ndarray]:
    hashes, counts = shingle_hashes(tokenize_whitespace(texts), 5)
    min_hashes = np.zeros(len(texts), np.int64)
    min_hashes[counts > 0] = np.minimum.reduceat(
        hashes.view(np.int64), offsets(counts)[:-1][counts > 0]
    )
    return [min_hashes]


def _count_by_class(
    term_ids: np.ndarray, toxic: pa.Array, doc_indices: np.ndarray, size: int
) -> np.ndarray:
    """Return each term's occurrence counts in ordinary and toxic texts, then its document frequency in each class."""
    term_class_ids = (
        term_ids.astype(np.int64) * 2
        + toxic.to_numpy(zero_copy_only=False)[doc_indices]
    )
    doc_term_pairs = np.sort(doc_indices << 32 | term_class_ids)
    unique_per_doc = (
        doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) != 0] & 0xFFFFFFFF
    )
    return np.vstack(
        [
            np.bincount(ids, minlength=2 * size).reshape(-1, 2).T
            for ids in (term_class_ids, unique_per_doc)
        ]
    )


def _count_words(buckets: int, toxic: pa.Array, texts: pa.Array) -> list[pa.Array]:
    """Return blocks of word counts and document frequency corrections for their stems.

    A stem's counts are summed from its words, which overcounts documents containing several words with that stem.
    The excess is emitted as negative counts for the stem.
    """
    vocabulary, token_ids, doc_indices = _build_word_sequence(texts)
    *stem_keys, word_keys = _hash_forms(vocabulary)
    counts = _count_by_class(token_ids, toxic, doc_indices, len(word_keys))
    suffix_hashes = np.where(
        stem_keys[-1] == NO_TERM, 0, word_keys - stem_keys[-1] - _WORD_END
    )
    chunks = [
        (
            word_keys,
            _extract_prefixes(vocabulary, max(STEM_LENGTHS)),
            suffix_hashes,
            np.ones_like(suffix_hashes),
            *counts,
        )
    ]
    for length, keys in zip(STEM_LENGTHS, stem_keys):
        stem_ids, unique_indices = _factorize_keys(keys)
        token_indices = np.flatnonzero((keys != NO_TERM)[token_ids])
        exact_counts = _count_by_class(
            stem_ids[token_ids[token_indices]],
            toxic,
            doc_indices[token_indices],
            len(unique_indices),
        )
        corrections = exact_counts - _sum_by_group(counts, stem_ids)
        overcounted = np.flatnonzero(
            corrections.any(axis=0) & (keys[unique_indices] != NO_TERM)
        )
        prefixes = _extract_prefixes(
            vocabulary.take(unique_indices[overcounted]), length
        )
        zeros = np.zeros_like(overcounted)
        chunks.append(
            (
                keys[unique_indices[overcounted]],
                prefixes,
                zeros,
                zeros,
                *corrections[:, overcounted],
            )
        )
    keys, *columns = map(np.concatenate, zip(*chunks))
    return to_blocks(_SPELLING_FIELDS | _COUNT_FIELDS, columns, keys, buckets)


def _count_forms(buckets: int, blocks: pa.Table) -> pa.Table:
    """Return blocks of word and stem counts. Words roll up to all their stems; a correction applies only to its own."""
    prefixes, *numeric_cols = sum_records(blocks, _SPELLING_FIELDS, _COUNT_FIELDS)
    suffix_hashes, is_word, *counts = (column.to_numpy() for column in numeric_cols)
    prefixes = prefixes.combine_chunks().cast(pa.string())
    counts = np.array(counts)
    lengths = pc.utf8_length(prefixes).to_numpy()
    form_keys = _hash_forms(prefixes)
    form_keys[-1] += suffix_hashes
    level_masks = [
        *(np.where(is_word, lengths >= n, lengths == n) for n in STEM_LENGTHS),
        is_word,
    ]
    parent_keys = np.full(len(prefixes), _EMPTY_STEM)
    depths = np.ones(len(prefixes), np.int8)
    chunks = []
    for level, keys in enumerate(form_keys):
        row_indices = np.flatnonzero(level_masks[level])
        has_form = keys != NO_TERM
        group_ids, unique_indices = _factorize_keys(keys[row_indices])
        unique_indices, word_flags = row_indices[unique_indices], np.full(
            len(unique_indices), level == len(STEM_LENGTHS)
        )
        sums = _sum_by_group(counts[:, row_indices], group_ids)
        chunks.append(
            (
                parent_keys[unique_indices],
                keys[unique_indices],
                depths[unique_indices],
                word_flags,
                *sums,
            )
        )
        parent_keys = np.where(has_form, keys, parent_keys)
        depths = depths + has_form
    columns = list(map(np.concatenate, zip(*chunks)))
    return pa.table(
        to_blocks(_FORM_FIELDS | _TOTAL_FIELDS, columns, columns[1], buckets),
        ["bucket", *_FORM_FIELDS, *_TOTAL_FIELDS],
    )


def _extract_prefixes(tokens: pa.Array, length: int) -> np.ndarray:
    return (
        pc.utf8_slice_codeunits(tokens, 0, length)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dictionary code, and the index of one occurrence of each distinct key."""
    encoded = pc.dictionary_encode(keys)
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def _sum_by_group(counts: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(group_ids, row) for row in counts], np.int64)


def _count_bigrams(
    share: int, passes: int, buckets: int, toxic: pa.Array, texts: pa.Array
) -> list[pa.Array]:
    """Return blocks of counts for the bigrams whose word hashes to shard `share` out of `passes` shards."""
    vocabulary, token_ids, doc_indices = _build_word_sequence(texts)
    (word_keys,) = _hash_forms(vocabulary, ())
    history_keys, history_ids = _build_history_keys(word_keys, token_ids, doc_indices)
    token_indices = np.flatnonzero((word_keys % passes == share)[token_ids])
    bigrams = pc.dictionary_encode(
        history_ids[token_indices] << 32 | token_ids[token_indices]
    )
    packed_pairs = bigrams.dictionary.to_numpy()
    counts = _count_by_class(
        bigrams.indices.to_numpy(), toxic, doc_indices[token_indices], len(packed_pairs)
    )
    word_keys = word_keys[packed_pairs & 0xFFFFFFFF]
    history_keys = history_keys[packed_pairs >> 32]
    return to_blocks(
        _BIGRAM_FIELDS | _COUNT_FIELDS,
        [word_keys, history_keys, *counts],
        history_keys ^ word_keys,
        buckets,
    )


def _sum_by_keys(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )


def _build_word_sequence(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and each token's id and document index, collapsing consecutive duplicate tokens."""
    words = tokenize_words(texts)
    doc_indices = words.owners()
    keep_mask = (np.diff(doc_indices, prepend=-1) != 0) | (
        np.diff(words.codes, prepend=-1) != 0
    )
    return (
        words.spellings,
        words.codes[keep_mask].astype(np.int64),
        doc_indices[keep_mask],
    )


def _hash_forms(
    tokens: pa.Array, stem_lengths: Sequence[int] = STEM_LENGTHS
) -> list[np.ndarray]:
    """Return an array of hash keys per stem length (`NO_TERM` where a token is too short), then the whole-word keys.

    A key is the sum of the hashes of each (position, byte) pair, so one prefix sum yields the keys of all stems.
    """
    byte_lengths = pc.binary_length(tokens).to_numpy()
    char_lengths = pc.utf8_length(tokens).to_numpy()
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(tokens)], tokens), pa.scalar("", tokens.type)
    )
    data = np.frombuffer(concatenated[0].as_buffer(), np.uint8)
    prefix_sums = offsets(
        mix64(
            (concat_ranges(np.ones_like(byte_lengths), byte_lengths) << 8 | data).view(
                np.uint64
            )
        ).view(np.int64)
    )
    # In UTF-8, every byte except a continuation byte (10xxxxxx) starts a character.
    prefix_sums, starts = (
        prefix_sums[np.append(data & 0xC0 != 0x80, True)],
        offsets(char_lengths)[:-1],
    )
    start_sums = prefix_sums[starts]
    stem_keys = (
        np.where(
            char_lengths >= n,
            prefix_sums.take(starts + n, mode="clip") - start_sums,
            NO_TERM,
        )
        for n in stem_lengths
    )
    return [*stem_keys, prefix_sums[starts + char_lengths] - start_sums + _WORD_END]


def _build_history_keys(
    words: np.ndarray, token_ids: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return history keys for `words` and the start-of-text marker, and the key index of each token's predecessor."""
    keys = mix64(np.append(words, _START).view(np.uint64)).view(np.int64)
    return keys, np.where(
        np.diff(doc_indices, prepend=-1) != 0, len(words), np.roll(token_ids, 1)
    )
