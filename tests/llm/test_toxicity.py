import random
import re
from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter

from adloom.llm import passes, queries, selection, term_sums, toxicity
from adloom.llm.batches import map_pieces
from adloom.llm.blocks import to_blocks
from adloom.sinks.scratch import Scratch
from tests.llm.support import EDGE_CASE_TEXTS, make_df, collect_sorted

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LABELS_SCHEMA = "doc_id long, toxic int"
WORDS = [
    first + second
    for first in ("ba", "ke", "mi", "no", "su")
    for second in ("la", "re", "ti", "vo", "pu")
]


def prose(seed: int, *extra: str, size: int = 60) -> str:
    """Generate random synthetic text with `extra` shuffled in. Words starting with 'grump' represent insults."""
    rng = random.Random(seed)
    words = [*rng.choices(WORDS, k=size), *extra]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark, documents) -> toxicity.ToxicityModel:
    toxic_texts = [
        prose(seed, f"grump{WORDS[seed % 25]}", "grumpy") for seed in range(40)
    ]
    duplicate_texts = [prose(99, "grumpy", "grumpy", "teapot")] * 30
    texts = [*toxic_texts, *duplicate_texts, *map(prose, range(100, 400))]
    return toxicity.train(
        documents(texts),
        make_df(spark, [(n, int(n < 70)) for n in range(len(texts))], LABELS_SCHEMA),
    )


def train_model(
    spark, documents, toxic_texts: list[str], non_toxic_texts: list[str]
) -> toxicity.ToxicityModel:
    labels = [
        (n, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts + non_toxic_texts))
    ]
    return toxicity.train(
        documents(toxic_texts + non_toxic_texts), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_probabilities_sum_to_one_for_each_class_and_context(model):
    seen = [*WORDS, *(f"grump{word}" for word in WORDS), "grumpy", "teapot"]
    unseen = {
        f"{word[:length]}z" for word in seen for length in (0, *toxicity.STEM_LENGTHS)
    }
    term_weights = {row.key: (row.ordinary, row.toxic) for row in model.terms.collect()}

    for context in ["", "unheard", *seen]:
        text_indices, term_kinds = toxicity.text_terms(pa.array([*seen, *unseen]))
        keys = [keys[codes] for keys, codes in term_kinds[:-2]]
        context_keys, context_codes = toxicity.text_terms(
            pa.array([f"{context} next"])
        ).kinds[-2]
        keys += [
            np.full(len(text_indices), context_keys[context_codes[-1]]),
            context_keys[context_codes[-1]] ^ keys[-1],
        ]
        log_weights = np.array(
            [[term_weights.get(key, (0, 0)) for key in kind_keys] for kind_keys in keys]
        )
        np.testing.assert_allclose(np.exp(log_weights.sum(axis=0)).sum(axis=0), 1)


def test_rare_word_and_phrase_scores_increase_with_training_frequency(spark, documents):
    rare_terms = ["zonk", *["quib"] * 2, *["wump"] * 3, *["go away"] * 4]
    toxic_texts = [
        prose(seed, extra) for seed, extra in enumerate([*rare_terms, *["grumpy"] * 10])
    ]
    non_toxic_texts = [
        f"away {prose(seed)} go {prose(-seed, size=3)}" for seed in range(100, 400)
    ]
    base_text = prose(1000, size=20)
    texts = [
        f"{extra} {base_text} {extra}"
        for extra in ("unheard", "zonk", "quib", "wump", "go away", "away go")
    ]

    rows = collect_sorted(
        toxicity.score(
            documents(texts),
            train_model(spark, documents, toxic_texts, non_toxic_texts),
        )
    )

    unseen, seen_once, seen_twice, seen_three_times, phrase, reversed_phrase = (
        row.toxicity for row in rows
    )
    assert unseen < seen_once < seen_twice < seen_three_times
    assert max(unseen, reversed_phrase) < 0.5 <= min(seen_three_times, phrase)


def test_detects_thousands_of_distinct_insults(spark, documents):
    insults = ["".join(letters) for letters in product("cdfghjlpqrtvwx", repeat=3)]
    toxic_texts = [prose(seed, *insults[seed % 28 :: 28]) for seed in range(28 * 8)]
    non_toxic_words = ["".join(pair) for pair in product(WORDS, repeat=2)]
    model = train_model(
        spark,
        documents,
        toxic_texts,
        [prose(seed, *non_toxic_words[seed % 2 :: 2]) for seed in range(1000, 2000)],
    )
    texts = [
        prose(5000, *non_toxic_words[::2]),
        *(f"{insult} bala {insult}" for insult in insults),
    ]

    assert [
        row.doc_id for row in toxicity.drop_toxic(documents(texts), model).collect()
    ] == [0]


@pytest.mark.parametrize("bound", [0, 300])
def test_shuffle_join_scores_match_broadcast_scores(spark, model, monkeypatch, bound):
    toxic_text = prose(1000, "grumpy", "grumpoid")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1001), toxic_text]),
        (50, toxic_text),
        (50, toxic_text),
        (None, "teapot"),
    ]
    docs_df = make_df(
        spark,
        [(*row, 7, 7) for row in rows],
        "doc_id long, text string, `a.b` int, toxicity int",
    )
    expected = collect_sorted(toxicity.score(docs_df, model))
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_WEIGHTS", bound)
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", bound)

    assert model.terms.count() > bound
    assert collect_sorted(toxicity.score(docs_df, model)) == expected
    assert toxicity.drop_toxic(docs_df.limit(0), model).collect() == []


def test_multi_pass_run_matches_single_pass_and_cleans_up(
    spark, documents, monkeypatch
):
    texts = [
        *(prose(seed, "grumpy") for seed in range(20)),
        *map(prose, range(100, 280)),
    ]
    expected = collect_sorted(
        toxicity.score(
            documents(texts), train_model(spark, documents, texts[:20], texts[20:])
        )
    )
    tables_before = spark.catalog.listTables()
    original_stage = Scratch.stage
    scored_counts = []

    def spy_stage(scratch, df):
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        staged_df = original_stage(scratch, df)
        if "text_id" in df.columns:
            scored_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(Scratch, "stage", spy_stage)
    monkeypatch.setattr(passes, "PASS_BYTES", 1)
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_WEIGHTS", 100)

    model = train_model(spark, documents, texts[:20], texts[20:])
    rows = collect_sorted(toxicity.score(documents(texts), model))

    assert [row.log_ratio for row in rows] == pytest.approx(
        [row.log_ratio for row in expected], abs=1e-9
    )
    assert sum(scored_counts) == 200 and max(scored_counts) < 50
    assert model.size == model.terms.count()
    assert (
        spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
        and spark.catalog.listTables() == tables_before
    )


def test_shuffle_row_counts_are_bounded_and_scores_are_independent_of_batch_size(
    spark, documents, monkeypatch, settings
):
    docs_df = documents(
        [*(prose(seed, "grumpy") for seed in range(20)), *map(prose, range(100, 280))]
    ).coalesce(1)
    shuffle_row_counts = []

    def spy_map_pieces(*args):
        df = map_pieces(*args)
        shuffle_row_counts.append(df.count())
        return df

    monkeypatch.setattr(toxicity, "map_pieces", spy_map_pieces)
    monkeypatch.setattr(term_sums, "map_pieces", spy_map_pieces)
    model = toxicity.train(
        docs_df, make_df(spark, [(n, int(n < 20)) for n in range(200)], LABELS_SCHEMA)
    )
    expected = collect_sorted(toxicity.score(docs_df, model))
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_WEIGHTS", 0)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})

    assert collect_sorted(toxicity.score(docs_df, model)) == expected
    num_form_rows, num_bigram_rows, num_term_rows = shuffle_row_counts
    num_buckets = spark.sparkContext.defaultParallelism
    num_batches = 200 // 3 + 1
    assert (
        max(num_form_rows, num_bigram_rows) <= num_buckets
        and num_term_rows <= num_batches * num_buckets + 200
    )


@pytest.mark.parametrize("buckets", [10, 50])
def test_emits_one_row_per_distinct_text_regardless_of_bucket_count(
    spark, documents, monkeypatch, buckets
):
    rng = random.Random(0)
    original_map_in_arrow = type(spark.range(0)).mapInArrow
    row_counts = []
    weight_by_key = {rng.getrandbits(63): n / 8 for n in range(10 * buckets)}
    doc_keys = [rng.choices(list(weight_by_key), k=60) for _ in range(2000)]
    doc_keys += doc_keys[:3] * 20
    weights_df = make_df(
        spark,
        [(key, 1, weight) for key, weight in weight_by_key.items()],
        "key long, uses long, weight double",
    )
    docs_df = documents([" ".join(map(str, keys)) for keys in doc_keys]).coalesce(1)

    def extract_terms(texts):
        words = pc.split_pattern(texts, " ")
        keys = words.flatten().cast(pa.int64()).to_numpy()
        return term_sums.Terms(
            pc.list_parent_indices(words).to_numpy(), [(keys, np.arange(len(keys)))]
        )

    def spy_map_in_arrow(*args):
        df = original_map_in_arrow(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_WEIGHTS", 0)
    monkeypatch.setattr(
        term_sums,
        "count_tasks",
        lambda _, num_keys: buckets if num_keys == len(weight_by_key) else 4,
    )

    sums_df = term_sums.sum_weights(
        docs_df,
        weights_df,
        extract_terms,
        lambda total, words: {"total": total, "words": words},
    )

    assert [(row.total, row.words) for row in collect_sorted(sums_df)] == [
        (sum(map(weight_by_key.get, keys)), 60) for keys in doc_keys
    ]
    assert max(row_counts) == 2000


@pytest.mark.parametrize("at_once", [1, 7, 1000])
def test_running_sums_are_independent_of_merge_frequency(monkeypatch, at_once):
    def make_batch(*records):
        columns = list(map(np.array, zip(*records)))
        return pa.record_batch(
            to_blocks(term_sums._TEXT_FIELDS, columns, columns[0], 3),
            ["bucket", *term_sums._TEXT_FIELDS],
        )

    batches = [make_batch((-1, 0.5, 0, 0), (2, 0.25, 0, 0))] * 10
    batches.insert(
        4, make_batch((-1, 1.0, 9, 1), (-1, 1.0, 9, 1), (2, -3.0, 5, 1), (3, 0.0, 0, 1))
    )
    monkeypatch.setattr(term_sums, "_SUMS_AT_ONCE", at_once)

    rows = [
        tuple(row.values())
        for batch in term_sums._finalize_sums(iter(batches))
        for row in batch.to_pylist()
    ]

    assert sorted(rows) == [(-1, 3.5, 9), (2, -0.5, 5), (3, 0.0, 0)]
    assert list(term_sums._finalize_sums(iter([]))) == []


@pytest.mark.parametrize("partitions", [1, 8])
def test_word_and_stem_counts_match_reference_implementation(spark, partitions):
    shared_stem_text = "abc abcd ab abcd abcd abcdefgh abcdefghi abcdefghj abc"
    texts = [
        None,
        "",
        "12",
        shared_stem_text,
        shared_stem_text,
        "abcdefghi",
        "éèêë éèêé 日本語 日本語版",
        "𐐨" * 8 + " " + "𐐨" * 5000,
    ]
    rows = [(n % 3 == 0, text) for n, text in enumerate(texts * 2)]
    expected = defaultdict(lambda: [0] * 4)
    for is_toxic, text in rows:
        form_counts = Counter()
        for word, _ in groupby(re.findall(r"[^\d ]+", text or "")):
            keys = [
                toxicity._EMPTY_STEM,
                *(int(key) for (key,) in toxicity._hash_forms(pa.array([word])) if key),
            ]
            form_counts.update(
                (keys[n - 1], keys[n], n, n == len(keys) - 1)
                for n in range(1, len(keys))
            )
        for form, count in form_counts.items():
            expected[form][is_toxic] += count
            expected[form][2 + is_toxic] += 1

    counts_df = toxicity._aggregate_form_counts(
        make_df(spark, rows, "toxic boolean, text string").repartition(partitions)
    )

    assert sorted(counts_df.collect()) == sorted(
        (*form, *counts) for form, counts in expected.items()
    )


def test_stem_is_emitted_only_when_shared_by_multiple_words_in_one_text():
    texts = pa.array(["watermelon pineapple", "watermelons pint", "pinch pine"])

    _, prefix_blocks, *_ = toxicity._count_words(
        1, pa.array([True, False, False]), texts
    )

    emitted_prefixes = np.frombuffer(
        prefix_blocks[0].as_py(), toxicity._SPELLING_FIELDS["head"]
    )
    assert sorted(emitted_prefixes) == [
        b"pin",
        b"pinch",
        b"pine",
        b"pineappl",
        b"pint",
        b"watermel",
        b"watermel",
    ]


def test_writes_bucketed_weights_with_one_shuffle(
    spark, documents, monkeypatch, capsys
):
    weights_df = spark.range(1, 1000).selectExpr(
        "xxhash64(id) AS key", "id AS uses", "double(id) AS weight"
    )
    original_save_as_table = DataFrameWriter.saveAsTable
    files = []

    def spy_save_as_table(writer, name, *args, **kwargs):
        writer._df.explain()
        original_save_as_table(writer, name, *args, **kwargs)
        files.extend(spark.table(name).inputFiles())

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_WEIGHTS", 0)

    term_sums.sum_weights(
        documents(["a b"]),
        weights_df,
        toxicity.text_terms,
        lambda total, _: {"total": total},
    )

    assert capsys.readouterr().out.count("Exchange") == 1
    assert 0 < len(files) <= spark.sparkContext.defaultParallelism


def test_word_and_stem_keys_do_not_collide():
    words = [
        "ab",
        "abc",
        "cba",
        "abcd",
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "éèêë",
        "éèêé",
        "éèé",
        "日本語",
        "日本語版",
    ]

    term_kinds = toxicity.text_terms(pa.array(words)).kinds[1:-2]

    forms = [
        word[:n] if len(word) >= n else None
        for n in toxicity.STEM_LENGTHS
        for word in words
    ]
    forms += [f"{word}$" for word in words]
    keys = np.concatenate([keys[codes] for keys, codes in term_kinds]).tolist()
    assert len(set(forms)) == len(set(keys)) == len(set(zip(forms, keys, strict=True)))
    assert keys[forms.index(None)] == term_sums.NO_TERM


@pytest.mark.parametrize("bound", [0, 100])
def test_weight_lookup_handles_clustered_and_extreme_keys(
    spark, documents, monkeypatch, bound
):
    weight_by_key = {
        key: float(n)
        for n, key in enumerate([-(2**63), *range(-19, 20, 2), 2**63 - 2], 1)
    }
    lookup_keys = [*weight_by_key, 1 - 2**63, -20, 2, 20, 2**63 - 1]
    weights_df = make_df(
        spark,
        [(key, 1, weight) for key, weight in weight_by_key.items()],
        "key long, uses long, weight double",
    )
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_WEIGHTS", bound)

    def extract_terms(texts):
        return term_sums.Terms(
            np.arange(len(texts)),
            [(texts.cast(pa.int64()).to_numpy(), np.arange(len(texts)))],
        )

    sums_df = term_sums.sum_weights(
        documents(list(map(str, lookup_keys))),
        weights_df,
        extract_terms,
        lambda total, _: {"total": total},
    )

    assert [row.total for row in collect_sorted(sums_df)] == [
        weight_by_key.get(key, 0) for key in lookup_keys
    ]


def test_flags_unseen_words_with_toxic_stems_but_not_words_from_duplicated_text(
    documents, model
):
    texts = [
        prose(1000, "Grumpish!", "grumpoid"),
        prose(1001, "teapot", "teapot"),
        prose(1002),
    ]

    assert [
        row.toxicity >= 0.5
        for row in collect_sorted(toxicity.score(documents(texts), model))
    ] == [True, False, False]


def test_log_ratio_is_length_normalized_and_long_texts_are_not_truncated(
    documents, model
):
    toxic_text = prose(1000, "grumpy", "grumpy")
    texts = [
        toxic_text,
        f"{toxic_text} " * 200,
        prose(1001, size=5000) + f" {toxic_text}" * 100,
    ]

    short_row, long_row, toxic_suffix_row = collect_sorted(
        toxicity.score(documents(texts), model)
    )

    assert long_row.log_ratio == pytest.approx(short_row.log_ratio, rel=0.1)
    assert toxic_suffix_row.toxicity > 0.5


def test_edge_case_texts_are_not_toxic_and_empty_texts_score_the_prior(
    documents, model
):
    rows = collect_sorted(toxicity.score(documents(EDGE_CASE_TEXTS), model))

    assert all(0 <= row.toxicity < 0.5 for row in rows)
    assert rows[0].toxicity == rows[1].toxicity == pytest.approx(41 / 341, abs=0.01)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (None, 0), (1, None)], [(0, 1), (1, 0), (2, 1), (2, 1)]]
)
def test_drops_nothing_when_training_data_has_no_toxic_terms(spark, documents, labels):
    docs_df = documents(["", "1", None, "a b c", "d e f"])
    model = toxicity.train(
        docs_df,
        make_df(spark, [*labels, (3, 0), (4, 0)][: 2 * len(labels)], LABELS_SCHEMA),
    )

    assert toxicity.drop_toxic(docs_df, model).count() == 5


def test_accuracy_and_recall_on_held_out_sample_documents(spark, data_dir, sample):
    rows = collect_sorted(queries.toxicity_scores(spark, data_dir))
    held_out = [label for label in sample("labels") if rows[label["doc_id"]].held_out]

    assert (
        np.mean(
            [rows[label["doc_id"]].predicted == label["toxic"] for label in held_out]
        )
        > 0.93
    )
    assert (
        np.mean(
            [rows[label["doc_id"]].predicted for label in held_out if label["toxic"]]
        )
        > 0.6
    )
