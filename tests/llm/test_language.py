from itertools import pairwise, product

import numpy as np
import pytest

from adloom.llm import language, queries
from adloom.llm.crf import SequenceBatch
from tests.llm.support import EDGE_CASE_TEXTS, make_df, collect_sorted

# Synthetic sentences; 'die' is a valid word in both languages.
ENGLISH = (
    "the children walk through the woods where old things die while the weather changes"
)
GERMAN = "die kinder gehen durch den wald und schauen nach ob die sonne noch scheint"


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [(ENGLISH, "en"), (GERMAN, "de")] * 50 + [
        (None, "fr"),
        ("123", "es"),
        (GERMAN, None),
    ]
    return language.train(make_df(spark, rows, "text string, lang string"))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4, 3])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        scores = [
            emissions[positions, path].sum()
            + sum(transitions[pair] for pair in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability

    for actual, expected in zip(
        SequenceBatch(lengths).expectations(emissions, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)
    np.testing.assert_allclose(
        SequenceBatch(lengths).marginals(emissions, transitions), marginals
    )


def test_detects_code_switching_and_resolves_ambiguous_words_from_context(
    documents, model
):
    [row] = language.identify(
        documents([f"{ENGLISH}: Und ob die Sonne scheint!"]), model
    ).collect()

    assert row.language_spans == [("en", 0, 14), ("de", 14, 5)]
    assert (row.language, row.confidence) == ("en", pytest.approx(14 / 19, abs=0.03))
    assert model.languages == ["de", "en"]


def test_texts_without_letters_are_undetermined(documents, model):
    rows = collect_sorted(language.identify(documents([*EDGE_CASE_TEXTS, "́"]), model))

    assert [row.language == "und" for row in rows] == [True] * 5 + [False] * 3 + [True]
    assert all(
        row.confidence == 0 if row.language == "und" else 0.5 <= row.confidence <= 1
        for row in rows
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark, documents):
    model = language.train(make_df(spark, [], "text string, lang string"))

    assert language.identify(documents([ENGLISH]), model).collect() == [
        (0, ENGLISH, "und", 0, [])
    ]


def test_accuracy_on_held_out_sample_documents(spark, data_dir, sample):
    rows = zip(
        collect_sorted(queries.document_languages(spark, data_dir)),
        sample("documents"),
        strict=True,
    )

    assert (
        np.mean(
            [
                row.lang_pred == document["lang"]
                for row, document in rows
                if row.held_out
            ]
        )
        > 0.98
    )
