"""Vectorized tokenization and hashing of text batches using flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens in order: token `i` is `spellings[codes[i]]`, and text `t` has `counts[t]` tokens."""

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer `values` for each text."""
        prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(prefix_sums[offsets(self.counts)])


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `counts[i]`."""
    return np.repeat(starts - offsets(counts)[:-1], counts) + np.arange(counts.sum())


def from_token_lists(token_lists: pa.Array) -> TokenizedTexts:
    """Flatten and dictionary-encode token lists, dropping empty strings. A null list has no tokens."""
    tokens = pc.list_flatten(token_lists)
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = pc.dictionary_encode(tokens.filter(is_non_empty))
    counts = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy(),
        minlength=len(token_lists),
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, leaving the tokens unchanged."""
    return from_token_lists(pc.ascii_split_whitespace(texts))


def tokenize_words(texts: pa.Array, digits: bool = False) -> TokenizedTexts:
    """Split texts into lowercase tokens of letters and combining marks, including digits if `digits` is set."""
    raw_tokens = tokenize_whitespace(texts)
    # The regex is slow, so apply it only once per distinct token.
    separator = r"[^\pL\pM\pN]+" if digits else r"[^\pL\pM]+"
    subtokens = from_token_lists(
        pc.split_pattern_regex(pc.utf8_lower(raw_tokens.spellings), separator)
    )
    counts = subtokens.counts[raw_tokens.codes]
    return TokenizedTexts(
        subtokens.spellings,
        subtokens.codes[
            concat_ranges(offsets(subtokens.counts)[raw_tokens.codes], counts)
        ],
        raw_tokens.total(counts),
    )


def lookup_token_ids(
    tokens: TokenizedTexts, vocabulary: pa.Array, unknown_id: int
) -> np.ndarray:
    """Return each token's index in `vocabulary`, or `unknown_id` if it is out of vocabulary."""
    indices = pc.index_in(tokens.spellings.cast(vocabulary.type), vocabulary)
    return indices.fill_null(unknown_id).to_numpy().astype(np.int64)[tokens.codes]


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in `sorted_keys`, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(tokens: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all `width`-token shingles and their count per text. A shorter, non-empty text is one shingle."""
    vocabulary = tokens.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that shingles don't cross text boundaries.
    padded_offsets = offsets(tokens.counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], tokens.counts)] = token_hashes[
        tokens.codes
    ]
    window_sums = np.zeros(padded_offsets[-1], np.uint64)
    for position, multiplier in enumerate(
        mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        window_sums += padded[position : position + len(window_sums)] * multiplier
    counts = np.maximum(tokens.counts - width + 1, tokens.counts > 0)
    return mix64(window_sums[concat_ranges(padded_offsets[:-1], counts)]), counts
