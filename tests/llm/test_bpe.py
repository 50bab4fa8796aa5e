import hashlib
import os
import random
import struct
import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adloom.llm import bpe, queries
from adloom.llm.bpe_automaton import (
    MAX_VECTORIZED_LENGTH,
    VectorizedAutomaton,
    compile_merges,
)
from adloom.llm.bpe_words import split_words
from tests.llm.support import EDGE_CASE_TEXTS, make_df, collect_sorted

FRAGMENTS = [
    *" \n\t\r\x1c\x85 　aaeéß漢😀1²'s.!",
    "  ",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|endof",
]
FRAGMENTS += [*"'''rvlmdtS\0", "text|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def apply_merges_in_order(
    tokens: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(tokens))):
            index = pairs.index((left, right))
            tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    labels = [bytes([byte]) for byte in range(256)]
    merges = []
    tokens = [*b"ab"]
    for left, right in (rng.choices(tokens, k=2) for _ in range(12)):
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            tokens.append(len(labels))
            labels.append(labels[left] + labels[right])

    automaton = compile_merges(labels, merges, {})

    words = [bytes(word) for size in range(9) for word in product(b"ab", repeat=size)]
    flat_token_ids, offsets = VectorizedAutomaton(automaton).paths(pa.array(words))
    for word, (start, stop) in zip(words, pairwise(offsets), strict=True):
        assert (
            automaton.path(word)
            == flat_token_ids[start:stop].tolist()
            == apply_merges_in_order(list(word), merges)
        )
    for pair in product(
        [token for token in tokens if automaton.arcs.get(labels[token]) == token],
        repeat=2,
    ):
        pair_bytes = [byte for token in pair for byte in labels[token]]
        assert automaton.has_arc(*pair) == (
            apply_merges_in_order(pair_bytes, merges) == list(pair)
        )


def test_random_texts_match_reference_tokenizer_and_round_trip(automaton, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]

    token_ids = bpe.Encoder(automaton).encode(pa.array(texts))

    assert token_ids.to_pylist() == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert bpe.Decoder(automaton).decode(token_ids) == texts


def test_split_words_matches_reference_tokenizer_for_all_code_points(library):
    # The skipped Unicode planes contain only unassigned and private-use code points.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"a{c}1{c}!{c}" for c in map(chr, code_points[start::500]))
        for start in range(500)
    ]

    words, _ = split_words(pa.array(texts), ())

    spans = (
        (text, span)
        for text in texts
        for _, span in library.pre_tokenizer.pre_tokenize_str(text)
    )
    assert words.equals(
        pa.array(
            [text[start:stop].encode() for text, (start, stop) in spans], words.type
        )
    )


def test_encodes_words_around_max_vectorized_length(automaton, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("thein", k=MAX_VECTORIZED_LENGTH + delta))
        for delta in (-1, 0, 1, 1000)
    ]

    assert bpe.Encoder(automaton).encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", None]])
def test_batch_without_words_produces_no_tokens(automaton, texts):
    assert bpe.Encoder(automaton).encode(pa.array(texts, pa.string())).to_pylist() == [
        [] for _ in texts
    ]


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    documents, automaton, library
):
    rows = collect_sorted(
        bpe.decode(bpe.encode(documents(EDGE_CASE_TEXTS), automaton), automaton)
    )

    assert [row.token_ids for row in rows] == [
        library.encode(text or "").ids for text in EDGE_CASE_TEXTS
    ]
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, automaton):
    token_ids = [None, [], [64, None, -1, 10**6, 65], [automaton.arcs[b"\xc3"]]]

    rows = collect_sorted(
        bpe.decode(
            make_df(
                spark, list(enumerate(token_ids)), "doc_id long, token_ids array<int>"
            ),
            automaton,
        )
    )

    assert [row.decoded for row in rows] == ["", "", "ab", "�"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_automaton(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_document_digests_match_reference_tokenizer(
    spark, data_dir, sample, library
):
    texts = [document["text"] for document in sample("documents")]
    expected = [
        (
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
            ),
        )
        for ids, text in zip(
            (encoding.ids for encoding in library.encode_batch(texts)), texts
        )
    ]

    assert [
        row[1:] for row in collect_sorted(queries.token_round_trip(spark, data_dir))
    ] == expected
