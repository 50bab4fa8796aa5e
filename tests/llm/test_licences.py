import pytest

from adloom.llm import licences, queries
from adloom.llm.licence_notices import NOTICES
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted

# Synthetic statements whose wording does not appear in the classifier's training data.
STATEMENTS = {
    "The code in this folder is available under the MIT license, see the file COPYING.": [
        "MIT"
    ],
    "Copyright 2021 Example Ltd. ALL RIGHTS RESERVED": ["Proprietary"],
    "Photo: released under CC BY-SA 3.0": ["CC-BY-SA"],
    "Text is available under CC BY 4.0 unless noted.": ["CC-BY"],
    "This plug-in is released under the GNU Lesser General Public License.": ["LGPL"],
    "Distributed under the Frobnitz License, version 7.": ["unknown"],
    "The MIT team reserved all rooms under the roof.": [],
    "My fishing license expired in May.": [],
}
SAMPLE_LICENCE_MARKERS = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "Proprietary",
}


@pytest.fixture(scope="module")
def model(documents) -> licences.LicenceModel:
    return licences.train(documents([]))


def test_classifies_unseen_wording_unknown_licences_and_hard_negatives(
    documents, model
):
    rows = collect_sorted(licences.scan(documents(list(STATEMENTS)), model))

    assert {row.text: row.licences for row in rows} == STATEMENTS


def test_each_reference_notice_matches_its_licence_family(documents, model):
    expected = {
        notice: [family] for family, notices in NOTICES.items() for notice in notices
    }

    assert {
        row.text: row.licences
        for row in licences.scan(documents(list(expected)), model).collect()
    } == expected


def test_findings_report_paragraph_index_in_long_documents(documents, model):
    text = (
        "All rights reserved.\n"
        + "plain words\n" * 30_000
        + "Licensed under the MIT License."
    )

    [row] = licences.scan(documents([text]), model).collect()

    assert [
        (finding.paragraph, finding.family, finding.similarity)
        for finding in row.licence_findings
    ] == [
        (0, "Proprietary", 1),
        (30_001, "MIT", 1),
    ]


def test_prediction_below_min_similarity_is_unknown(documents, model):
    docs_df = documents(["Licensed under the Apache License, Version 1.1."])

    assert licences.scan(docs_df, model).first().licences == ["Apache"]
    assert licences.scan(docs_df, model, min_similarity=0.9).first().licences == [
        "unknown"
    ]


def test_training_and_scanning_edge_case_texts_finds_no_licences(documents):
    docs_df = documents(EDGE_CASE_TEXTS)

    assert [
        row.licences
        for row in licences.scan(docs_df, licences.train(docs_df)).collect()
    ] == [[]] * len(EDGE_CASE_TEXTS)


def test_sample_document_licences_match_substring_search(spark, data_dir, sample):
    texts = [document["text"] for document in sample("documents")]
    expected = [
        [family for marker, family in SAMPLE_LICENCE_MARKERS.items() if marker in text]
        for text in texts
    ]

    assert [
        row.licences
        for row in collect_sorted(queries.document_licences(spark, data_dir))
    ] == expected
