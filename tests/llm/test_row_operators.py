"""Contract tests shared by all row-wise operators."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from adloom.llm import bpe, language, licences, quality, selection, toxicity
from adloom.llm.batches import iter_chunk_slices
from tests.llm.support import make_df
from tests.support import collect_rows


@pytest.fixture(scope="module")
def no_toxicity(spark, documents) -> toxicity.ToxicityModel:
    return toxicity.train(documents([]), make_df(spark, [], "doc_id long, toxic int"))


@pytest.fixture(params=["bpe", "language", "licences", "quality", "toxicity"])
def operator(request, documents, automaton, no_toxicity):
    transform, build_model = {
        "bpe": (bpe.round_trip, lambda: automaton),
        "language": (
            language.identify,
            lambda: language.fit(pa.array(["some words"]), ["en"]),
        ),
        "licences": (licences.scan, lambda: licences.train(documents([]))),
        "quality": (quality.apply_rules, list),
        "toxicity": (toxicity.score, lambda: no_toxicity),
    }[request.param]
    model = build_model()
    return lambda docs_df: transform(docs_df, model)


def test_handles_duplicates_null_ids_column_name_collisions_and_empty_input(
    spark, documents, operator
):
    docs_df = make_df(
        spark,
        [(1, "some words"), (1, "some words"), (None, "more")],
        "doc_id long, text string",
    )
    baseline_df = operator(docs_df)
    colliding_df = docs_df.withColumns(
        {name: lit("old") for name in ["a.b", *baseline_df.columns[2:]]}
    )

    assert [row[:2] for row in baseline_df.collect()] == docs_df.collect()
    assert collect_rows(operator(colliding_df)) == [
        row | {"a.b": "old"} for row in collect_rows(baseline_df)
    ]
    assert len(operator(documents([None, None])).collect()) == 2
    assert operator(documents([])).collect() == []


def test_filter_preserves_columns_with_colliding_names(documents, no_toxicity):
    docs_df = documents(["some words"]).withColumns(
        {name: lit("old") for name in ("toxicity", "row", "a.b")}
    )

    assert toxicity.drop_toxic(docs_df, no_toxicity).collect() == docs_df.collect()


def test_chunks_cover_each_value_once_without_splitting_it():
    texts = pa.array(["abc", None, "x" * 50, "", "abcd", "abcd", "abcd"])

    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 10)
    ]

    assert sum(chunks, []) == texts.to_pylist() and len(chunks) > 2


def test_joins_ids_above_broadcast_threshold(documents, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 0)

    unmatched_df = selection.join_with_auto_broadcast(
        documents(["a", "b"]), documents(["a"]).select("doc_id"), "doc_id", "left_anti"
    )

    assert unmatched_df.collect() == [(1, "b")]
