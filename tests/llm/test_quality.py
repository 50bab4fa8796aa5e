import numpy as np

from adloom.llm import quality, queries
from adloom.llm.quality import Condition
from tests.llm.support import EDGE_CASE_TEXTS, make_df, collect_sorted, text_counts

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_computes_counts_for_short_text(documents):
    [row] = quality.add_text_counts(
        documents(["a b c\n\n\na b c\n \nd # é$"])
    ).collect()

    assert [row[name] for name in COUNT_COLUMNS] == [9, 10, 2, 1, 6]


def test_edge_case_counts_match_reference_implementation(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b c",
        "a b c",
        "x\r\nx\nx\r\n",
        "a\x0bb\x0cc\x1fd",
    ]

    rows = collect_sorted(quality.add_text_counts(documents(texts)))

    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        text_counts(text) for text in texts
    ]


def test_base_checks_at_threshold_boundaries(documents):
    unique = [f"w{i}" for i in range(50)]
    repeated = [f"r{i}" for i in range(25)]
    texts = [
        unique[:49],
        unique,
        repeated + unique + repeated,
        repeated + unique[:49] + repeated,
    ]

    rows = collect_sorted(
        quality.add_text_counts(documents([" ".join(words) for words in texts]))
    )

    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)

    def make_dataset() -> tuple[dict, np.ndarray]:
        features = {name: rng.random(3000) for name in "abcd"}
        return features, (features["a"] > 0.8) | (features["b"] <= 0.3) & (
            features["c"] > 0.5
        )

    features, is_low_quality = make_dataset()
    rules = quality.fit_sequential_covering(
        features, is_low_quality ^ (rng.random(3000) < 0.05), min_cover=10
    )
    features, is_low_quality = make_dataset()
    is_rejected = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )

    assert (is_rejected == is_low_quality).mean() > 0.98
    assert len(rules) <= 4


def test_rejected_by_reports_first_matching_rule(documents):
    words = [f"w{i}" for i in range(60)]
    rules = [
        (Condition("symbols_per_word", True, 0.5),),
        (Condition("words", False, 60),),
    ]
    texts = ["short", "# ".join(words), " ".join(words), " ".join([*words, "more"])]

    rows = collect_sorted(quality.apply_rules(documents(texts), rules))

    assert [row.rejected_by for row in rows] == [
        "base",
        "symbols_per_word > 0.5",
        "words <= 60",
        None,
    ]
    assert [row.kept for row in rows] == [False, False, False, True]


def test_learns_no_rules_without_usable_labels(spark, documents):
    labels_df = make_df(
        spark, [(None, 0), (0, None), (1, 0), (1, 0)], "doc_id long, quality int"
    )

    assert quality.learn_rules(documents(EDGE_CASE_TEXTS), labels_df) == []


def test_sample_counts_match_reference_and_predictions_match_labels(
    spark, data_dir, sample
):
    rows = collect_sorted(queries.quality_verdicts(spark, data_dir))
    labelled_rows = [
        (rows[label["doc_id"]], label["quality"]) for label in sample("labels")
    ]

    assert [row[1:6] for row in rows] == [
        text_counts(document["text"]) for document in sample("documents")
    ]
    assert (
        np.mean(
            [
                row.kept == expected
                for row, expected in labelled_rows
                if not row.base_failed
            ]
        )
        > 0.98
    )
