import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from adloom.llm import bpe
from tests.llm.support import contamination, collect_sorted, find_near_duplicate_groups

TABLES = ("documents", "labels", "benchmark")


def write_tables(folder, data_dir: str, **rows: list[dict]) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_only_expected_rows(
    spark, data_dir, sample, automaton, tmp_path
):
    tables = {name: sample(name) for name in TABLES}
    unreadable_docs = [
        {"doc_id": 5000 + i, "text": text} for i, text in enumerate([None, "", "1 2 3"])
    ]
    folder = write_tables(
        tmp_path,
        data_dir,
        **tables | {"documents": tables["documents"] + unreadable_docs},
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    snapshots = [collect_sorted(docs_df)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        snapshots.append(collect_sorted(docs_df))
    raw, non_toxic, readable, deduplicated, decontaminated, tokenized = snapshots

    non_toxic_ids = {row.doc_id for row in non_toxic}
    misclassified = [
        label
        for label in tables["labels"]
        if (label["doc_id"] in non_toxic_ids) == label["toxic"]
    ]
    assert set(non_toxic) < set(raw) and len(misclassified) < 0.04 * len(
        tables["labels"]
    )
    assert readable == non_toxic[: -len(unreadable_docs)]
    groups = find_near_duplicate_groups([row.text for row in readable])
    assert (
        deduplicated
        == [readable[i] for i, _, group_id in groups if i == group_id]
        != readable
    )
    hits = contamination(
        [row.text for row in deduplicated],
        [tuple(item.values()) for item in tables["benchmark"]],
    )
    assert (
        decontaminated
        == [row for row, (_, hit, _) in zip(deduplicated, hits) if not hit]
        != deduplicated
    )
    assert bpe.Decoder(automaton).decode(
        pa.array([row.token_ids for row in tokenized])
    ) == [row.text for row in decontaminated]
    assert all(row.round_trips for row in tokenized)


def test_empty_input_produces_no_tokens(spark, data_dir, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, data_dir)).collect() == []
