import hashlib
import random

from pyspark.sql.functions import lit

from adloom.llm import queries
from adloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import EDGE_CASE_TEXTS, contamination, make_df, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def test_matches_ngrams_and_short_items_ignoring_ascii_case_and_punctuation(
    spark, documents
):
    items_df = make_df(
        spark,
        [
            (10, TWELVE_WORDS),
            (9, "É b"),
            (9, "É b"),
            (None, "zed"),
            (3, None),
            (4, "..."),
        ],
        ITEMS_SCHEMA,
    )
    texts = [
        "x TWO,three_four five six\nseven eight nine ten eleven! É B",
        TWELVE_WORDS[:44],
        "é b",
        "a zed",
        None,
    ]

    rows = collect_sorted(find_contamination(documents(texts), items_df))

    assert [row[1:] for row in rows] == [
        (13, 12, list(range(1, 13)), ["10", "9"], True),
        (9, 0, [], [], False),
        (2, 0, [], [], False),
        (2, 1, [1], [], True),
        (0, 0, [], [], False),
    ]


def test_multi_pass_search_matches_reference_on_random_and_edge_case_texts(
    spark, documents
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices(["a", "B", "b"], k=rng.randrange(40)))
            for _ in range(200)
        ),
    ]
    items = [
        (size, " ".join(rng.choices("ab", k=size))) for size in (7, 9, 10, 11, 25)
    ] + [(1, "123"), (2, "漢字 x")]

    rows = collect_sorted(
        find_contamination(
            documents(texts), make_df(spark, items, ITEMS_SCHEMA), shingles_per_pass=100
        )
    )

    assert [
        (row.n_words, row.hit_words, row.item_ids) for row in rows
    ] == contamination(texts, items)


def test_lower_containment_threshold_matches_ngram_with_one_changed_word(
    spark, documents
):
    words = TWELVE_WORDS.split()[:10]
    changed_positions = [{position} for position in range(10)] + [{2, 7}]
    texts = [
        " ".join(
            "other" if position in positions else word
            for position, word in enumerate(words)
        )
        for positions in changed_positions
    ]

    result_df = find_contamination(
        documents(texts),
        make_df(spark, [(1, " ".join(words))], ITEMS_SCHEMA),
        containment_percent=60,
    )

    assert [row.n_hit for row in collect_sorted(result_df)] == [10] * 10 + [0]


def test_drop_contaminated_preserves_columns_and_treats_null_ids_as_one_document(spark):
    rows = [
        (1, TWELVE_WORDS),
        (1, TWELVE_WORDS),
        (2, "clean"),
        (2, "clean"),
        (None, TWELVE_WORDS),
        (3, None),
    ]
    docs = make_df(spark, rows, "doc_id long, text string").withColumns(
        {"words": lit(7), "contaminated": lit(True)}
    )

    clean_df = drop_contaminated(
        docs,
        make_df(spark, [(1, TWELVE_WORDS)], ITEMS_SCHEMA).withColumn("doc_id", lit(2)),
    )

    assert collect_sorted(clean_df) == [
        (2, "clean", 7, True),
        (2, "clean", 7, True),
        (3, None, 7, True),
    ]


def test_handles_empty_tables(spark, documents):
    assert find_contamination(
        documents([TWELVE_WORDS]), make_df(spark, [], ITEMS_SCHEMA)
    ).collect() == [(0, 12, 0, [], [], False)]
    assert (
        find_contamination(
            documents([]), make_df(spark, [(1, TWELVE_WORDS)], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_documents_match_reference_without_python_udfs(spark, data_dir, sample):
    items = [(item["item_id"], item["text"]) for item in sample("benchmark")]
    expected = [
        (
            word_count,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for word_count, hit_positions, item_ids in contamination(
            [document["text"] for document in sample("documents")], items
        )
    ]

    result_df = queries.benchmark_overlap(spark, data_dir)

    assert [row[1:] for row in collect_sorted(result_df)] == expected
    assert any(row[-1] for row in expected)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
