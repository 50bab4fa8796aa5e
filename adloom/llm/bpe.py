"""Byte-level BPE: split text into words, then tokenize each word by following its unique path through an automaton."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adloom.llm.batches import append_columns
from adloom.llm.bpe_automaton import Automaton, VectorizedAutomaton, compile_merges
from adloom.llm.bpe_words import split_words
from adloom.llm.words import offsets


def load_automaton(path: str) -> Automaton:
    """Compile an automaton from a `tokenizers` byte-level BPE file. Executors don't need the file.

    Raises ValueError for unsupported settings that would change the output, such as a normaliser.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = list(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from 256 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=256)
    )
    vocabulary = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    labels = {token_id: text.encode() for text, token_id in special_tokens.items()}
    for text, token_id in vocabulary.items():
        if token_id not in labels:
            labels[token_id] = text.translate(codepoint_to_byte).encode("latin-1")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    return compile_merges(
        [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
        merges,
        special_tokens,
    )


class Encoder:
    """Encodes texts within a task, running the automaton once per distinct word in a batch."""

    def __init__(self, automaton: Automaton):
        self.special = automaton.special
        self.walker = VectorizedAutomaton(automaton)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        words, first_word_indices = split_words(texts, self.special)
        words = pc.dictionary_encode(words)
        token_ids, token_offsets = self.walker.paths(words.dictionary)
        word_tokens = pa.ListArray.from_arrays(token_offsets, token_ids).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(first_word_indices), word_tokens.values
        )


class Decoder:
    """Decodes token ids within a task by concatenating their byte labels from the automaton."""

    def __init__(self, automaton: Automaton):
        self.labels = pa.array([*automaton.labels, b""], pa.binary())

    def decode(self, token_lists: pa.Array) -> list[str]:
        """Return the decoded text for each list of token ids."""
        unknown_id = len(self.labels) - 1
        token_ids = pc.list_flatten(token_lists).fill_null(unknown_id).to_numpy()
        token_bytes = self.labels.take(
            np.where((token_ids >= 0) & (token_ids < unknown_id), token_ids, unknown_id)
        )
        grouped_bytes = pa.ListArray.from_arrays(
            offsets(pc.list_value_length(token_lists).fill_null(0).to_numpy()),
            token_bytes,
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(grouped_bytes, b"").to_pylist()
        ]


def encode(docs: DataFrame, automaton: Automaton, column: str = "text") -> DataFrame:
    """Add `token_ids` for the whole text in `column`, without truncation, padding or added tokens.

    Special tokens in the text are encoded as their ids. Null and empty texts produce no tokens. Rows are
    encoded independently, duplicates are preserved, and empty input produces empty output.
    """
    encoder = Encoder(automaton)
    return append_columns(
        docs, col(column), "token_ids array<int>", lambda texts: [encoder.encode(texts)]
    )


def decode(df: DataFrame, automaton: Automaton, column: str = "token_ids") -> DataFrame:
    """Add `decoded` by concatenating the bytes of the tokens in `column` and decoding them as UTF-8.

    Null and unknown ids are skipped, a null list decodes to '', and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = Decoder(automaton)
    return append_columns(
        df,
        col(column),
        "decoded string",
        lambda token_lists: [decoder.decode(token_lists)],
    )


def round_trip(
    docs: DataFrame, automaton: Automaton, column: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single UDF, and add `ids_sha256` for comparing token sequences.

    `ids_sha256` is the hex digest of the ids serialised as little-endian unsigned 32-bit integers.
    """
    encoder = Encoder(automaton)
    decoder = Decoder(automaton)

    def encode_and_decode(texts: pa.Array) -> list:
        token_lists = encoder.encode(texts)
        digests = [
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in token_lists
        ]
        return [token_lists, digests, decoder.decode(token_lists)]

    return append_columns(
        docs,
        col(column),
        "token_ids array<int>, ids_sha256 string, decoded string",
        encode_and_decode,
    )
