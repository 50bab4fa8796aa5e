"""DataFrame test helpers and pure-Python reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "123 -- 456",
    "\x00",
    "é́ 漢字 😀 x",
    "x" * 50_000,
    "ab cd ef " * 20_000,
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(ngrams(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_near_duplicate_groups(
    texts: list[str | None], shingle_size: int = 5, threshold_percent: int = 75
) -> list[tuple[int, int, int]]:
    words_by_doc = [
        split_on_whitespace(text and text.translate(_LOWER)) for text in texts
    ]
    shingle_sets = [
        set(ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in words_by_doc
    ]
    groups = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if groups[left_id] != groups[right_id] and 100 * min(
            len(left), len(right)
        ) >= threshold_percent * max(len(left), len(right), 1):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_percent * (
                len(left) + len(right) - intersection_size
            ):
                min_group, max_group = sorted((groups[left_id], groups[right_id]))
                groups = [
                    min_group if group == max_group else group for group in groups
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group)
        for doc_id, group in enumerate(groups)
    ]


def contamination(
    texts: list[str | None], items: list[tuple]
) -> list[tuple[int, list[int], list[str]]]:
    def extract_words(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index = {}
    for item_id, text in items:
        if words := extract_words(text):
            for ngram in ngrams(words, min(10, len(words))):
                ngram_index.setdefault(ngram, set()).add(str(item_id))
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for words in map(extract_words, texts):
        matches = [
            (start, ngram)
            for n in ngram_sizes
            for start, ngram in enumerate(ngrams(words, n))
            if ngram in ngram_index
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        results.append(
            (
                len(words),
                sorted(hit_positions),
                sorted(
                    {
                        matched_id
                        for _, ngram in matches
                        for matched_id in ngram_index[ngram]
                    }
                ),
            )
        )
    return results
