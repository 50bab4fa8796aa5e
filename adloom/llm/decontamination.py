"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in functions.

Each window of a benchmark item is represented as a set of positional shingles. A document span can meet
the containment threshold only if it contains one of the window's rarest shingles (its prefix). Only
prefixes are joined, and documents are matched map-side, so document text is never shuffled.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    lower,
    pmod,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from adloom.llm.selection import join_with_auto_broadcast
from adloom.sinks.scratch import Scratch

# Matches runs of non-alphanumeric ASCII characters.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment_percent: int = 100,
    shingles_per_pass: int = 4_000_000,
) -> DataFrame:
    """Report which words of each document (doc_id, text) fall in a matching `benchmark` (item_id, text) window.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches
    a document span of equal length that has at least `containment_percent` of its shingles at the same
    offsets; 100 requires an exact match. Words are split on `SEPARATOR` and compared ignoring ASCII case.
    The benchmark is counted and broadcast in batches of about `shingles_per_pass` shingles, and each batch
    scans the documents twice.

    Returns doc_id, n_words, n_hit (number of words inside a match), hit_words (their zero-based positions),
    item_ids (sorted, as strings) and contaminated. Null and empty texts have no words in either input.
    Items with a null id produce hits but are omitted from item_ids. Rows with the same doc_id, including
    null, are reported as one document with their hits combined. Other columns are ignored, and an empty
    benchmark produces no hits.
    """
    if window_words < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "a window needs a word, and containment must be above 0 and at most 100 percent"
        )
    scratch = Scratch(docs.sparkSession)
    windows = scratch.stage(
        _build_windows(benchmark, window_words, containment_percent)
    )
    num_shingles, widths = windows.agg(F.sum("shingles"), collect_set("width")).first()
    doc_shingles = _explode_shingles(
        docs.select("doc_id", _split_words(col("text")).alias("words")),
        sorted(widths) or [1],
    )

    num_passes = max(1, math.ceil((num_shingles or 0) / shingles_per_pass))
    batches = (
        windows.filter(pmod(xxhash64("window"), lit(num_passes)) == batch_id)
        for batch_id in range(num_passes)
    )
    matches = reduce(
        DataFrame.union,
        (
            _find_verified_matches(
                doc_shingles,
                scratch.stage(_select_prefix_shingles(batch, doc_shingles)),
            )
            for batch in batches
        ),
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        collect_set("span").alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_words = expr(
        "sort_array(array_distinct(flatten(transform(spans, s -> sequence(s.first, s.last)))))"
    )
    report = matches_by_doc.withColumn("hit_words", hit_words).withColumn(
        "n_hit", size("hit_words").cast("long")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "hit_words",
        "item_ids",
        "n_hit > 0 AS contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by `find_contamination`. Rows with the same id, including null, are dropped together."""
    contaminated_ids = (
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    contaminated_ids, null_id_count = Scratch(docs.sparkSession).stage_and_count(
        contaminated_ids, "doc_id IS NULL"
    )
    return join_with_auto_broadcast(
        docs.dropna(subset="doc_id") if null_id_count else docs,
        contaminated_ids,
        "doc_id",
        "left_anti",
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), SEPARATOR), "")


def _fold_case(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _build_windows(
    benchmark: DataFrame, window_words: int, containment_percent: int
) -> DataFrame:
    """Return each item's distinct windows with their shingle width, shingle count and required match count."""
    items = benchmark.select(
        col("item_id").cast("string"),
        _split_words(_fold_case(col("text"))).alias("words"),
    )
    return (
        items.filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(1, size(words) - {window_words - 1}))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {window_words}) AS window")
        .distinct()
        .withColumn("width", expr(f"least(size(window), {SHINGLE_WORDS})"))
        .withColumn("shingles", expr("size(window) - width + 1"))
        .withColumn("needed", expr(f"(shingles * {containment_percent} + 99) div 100"))
    )


def _explode_shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode `words` into one `shingle` hash per start `position` and width (`span_words`) in `widths`.

    Hashing uses Unicode lowercasing, which is faster than folding only A-Z and can only add candidates.
    """
    hashed = df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(lower(word)))
    )
    exploded = hashed.withColumn("span_words", explode(lit(widths))).selectExpr(
        "*", "explode(sequence(0, greatest(0, size(words) - span_words))) AS position"
    )
    word_hashes = [
        expr(f"if({offset} < span_words, get(hashes, position + {offset}), NULL)")
        for offset in range(SHINGLE_WORDS)
    ]
    return exploded.withColumn("shingle", xxhash64("span_words", *word_hashes)).drop(
        "hashes"
    )


def _select_prefix_shingles(windows: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles by corpus frequency, where k is the allowed mismatch count."""
    window_shingles = _explode_shingles(
        windows.withColumn("words", col("window")), list(range(1, SHINGLE_WORDS + 1))
    )
    window_shingles = (
        window_shingles.filter("span_words = width")
        .withColumnRenamed("position", "offset")
        .drop("words", "span_words")
    )
    shingle_keys = broadcast(window_shingles.select("shingle").distinct())
    frequencies = (
        doc_shingles.join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    rarest_first = Window.partitionBy("item_id", "window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    return ranked.filter("rank <= shingles - needed + 1 AND count IS NOT NULL").drop(
        "rank", "count"
    )


def _find_verified_matches(doc_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return verified matches, plus a row at position 0 of every document so clean ones are also reported."""
    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (start >= 0) & (start + length <= size("words"))
    word_matches = zip_with(
        "stretch",
        "window",
        lambda doc_word, window_word: _fold_case(doc_word) == window_word,
    )

    def count_matching_shingles(acc: Column, is_match: Column) -> Column:
        run_length = when(is_match, acc["run"] + 1).otherwise(0)
        return struct(
            run_length.alias("run"),
            (acc["found"] + (run_length >= col("width")).cast("int")).alias("found"),
        )

    match_count = aggregate(
        word_matches,
        expr("named_struct('run', 0, 'found', 0)"),
        count_matching_shingles,
    )["found"]
    # Keep verification out of the join so the scan over all words uses whole-stage codegen.
    candidates = doc_shingles.join(broadcast(prefixes), "shingle", "left").filter(
        in_bounds | (col("position") == 0)
    )
    candidate_spans = candidates.select(
        "doc_id",
        size("words").alias("n_words"),
        when(in_bounds, F.slice("words", start + 1, length)).alias("stretch"),
        struct(start.alias("first"), (start + length - 1).alias("last")).alias("span"),
        *prefixes.columns,
    )
    verified_match = when(match_count >= col("needed"), struct("span", "item_id"))
    return candidate_spans.withColumn("occurrence", verified_match).select(
        "doc_id", "n_words", "occurrence.*"
    )
