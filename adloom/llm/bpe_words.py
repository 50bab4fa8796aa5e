"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes independently.

A word is a run of letters, digits or other visible characters with an optional leading space, one of
`CONTRACTIONS`, or whitespace. Word boundaries depend only on neighbouring characters, so they can be
computed for a whole batch of texts at once.
"""

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adloom.llm.words import offsets, concat_ranges

# English contraction suffixes that are split off as separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_words(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened UTF-8 words of `texts` and per-text offsets, including the final end offset.

    Each special token is a single word and terminates the preceding text. Null texts yield no words.
    """
    strings = texts.fill_null("").to_pylist()
    joined = "".join(strings)
    text_offsets = offsets([len(text) for text in strings])
    special_starts, special_ends = _find_special_token_spans(
        strings, text_offsets, special_tokens
    )
    is_segment_boundary = np.zeros(len(joined) + 1, bool)
    is_segment_boundary[
        np.concatenate([text_offsets, special_starts, special_ends])
    ] = True

    is_start = _find_word_starts(
        np.frombuffer(f"{joined}\0".encode("utf-32-le"), np.uint32), is_segment_boundary
    )
    is_start[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    word_starts = np.flatnonzero(is_start)

    data = np.frombuffer(f"{joined}\0".encode(), np.uint8)
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[word_starts]
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    return words, word_starts.searchsorted(text_offsets)


def _find_special_token_spans(
    texts: list[str], text_offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    find_matches = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or r"\A(?!)"
    ).finditer
    spans = [
        offset + match.span()
        for text, offset in zip(texts, text_offsets)
        for match in find_matches(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _find_word_starts(
    code_points: np.ndarray, is_segment_boundary: np.ndarray
) -> np.ndarray:
    char_classes = _build_char_class_table().take(code_points)
    is_start = is_segment_boundary.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace before a visible character is a separate word; a plain space prefixes the next word instead.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & is_start[1:] & ~is_segment_boundary[1:]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_segment_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, since Python's lag behind the tokenizers'."""
    data = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
        .encode()
    )
    byte_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    characters = pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        char_classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four ASCII separator characters as whitespace, but Unicode does not.
    char_classes[0x1C:0x20] = _OTHER
    return char_classes
