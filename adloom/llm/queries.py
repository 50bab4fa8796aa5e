"""Queries that run each operator on a full table. Each takes a SparkSession and a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha1

from adloom.llm import (
    bpe,
    decontamination,
    extraction,
    jaccard,
    language,
    licences,
    quality,
    toxicity,
    warc,
)
from adloom.llm.selection import assign_fold
from adloom.sinks.scratch import Scratch

TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_tokenizer(folder: str | None = None) -> bpe.Automaton:
    """Load the BPE automaton from `TOKENIZER_FILE` in `folder`, which defaults to $TOKENIZER_DIR."""
    return bpe.load_automaton(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = table(spark, folder, "pages")
    extracted_df = extraction.extract_main_text(
        pages, extraction.infer_templates(pages)
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training for evaluation."""
    docs = table(spark, folder, "documents").withColumn(
        "held_out", assign_fold("doc_id", 3) == 1
    )
    return language.identify(
        docs, language.train(docs.filter("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "language AS lang_pred",
        "confidence AS score",
        "size(language_spans) AS n_spans",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap_df = decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return overlap_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return jaccard.find_similar_groups(table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence families declared in each document, along with the matching paragraphs."""
    docs = table(spark, folder, "documents")
    return licences.scan(docs, licences.train(docs)).select(
        "doc_id", "licences", "licence_findings"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        table(spark, folder, "documents"), load_tokenizer(tokenizer_folder)
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding a fifth of the labels out of training for evaluation."""
    docs = table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    scored_df = toxicity.score(
        docs, toxicity.train(docs, table(spark, folder, "labels").filter(~held_out))
    )
    return scored_df.withColumn("held_out", held_out).selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
        "log_ratio",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in shared scratch storage, read it back and return per-record metadata."""
    path = Scratch(spark).path
    warc.write_archive(warc.build_page_records(table(spark, folder, "pages")), path)
    record = col("record")
    return warc.read_archive(spark, path).select(
        warc.extract_header_field(record, "Page-ID").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.extract_header_field(record, "WARC-Type").alias("record_type"),
        warc.extract_header_field(record, "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts, whether it passes the learned rules, and any rejection reason."""
    docs = table(spark, folder, "documents")
    evaluated_df = quality.apply_rules(
        docs, quality.learn_rules(docs, table(spark, folder, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )
