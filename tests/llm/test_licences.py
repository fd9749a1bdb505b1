import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwork.llm.licences import train_licence_model, with_licences
from tillwork.llm.queries import document_licences, read_table

# Synthetic notices, phrased differently from the model's training data.
NOTICES = {
    "Our library ships under the permissive MIT licence.": "MIT",
    "# Copyright 2021 Example Ltd. All rights reserved. Provided to you under the\n# Apache License 2.0": "Apache",
    "You may share this tool according to the GNU General Public\nLicense, v2 only.": "GPL",
    "The plug-in is covered by the GNU Lesser General Public License 2.1.": "LGPL",
    "Server code: GNU Affero General Public License v3.0": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Offered according to the Mozilla Public License 2.0.": "MPL",
    "Photo by A. Person, CC BY-SA 3.0, via a free archive.": "CC-BY-SA",
    "This article is open access (CC BY-NC-ND 4.0).": "CC-BY-NC",
    "Figures carry a Creative Commons Attribution 3.0 Unported licence.": "CC-BY",
    "The accompanying materials come with the Eclipse Public License v1.0.": "EPL",
    "The data set has been dedicated to the public domain by its makers.": "public-domain",
    "© 2020 EXAMPLE INC. ALL RIGHTS RESERVED.": "proprietary",
}
NON_LICENCE_TEXTS = [
    "He lost his licence after speeding on a public road.",
    "The Apache were a people of the southwest.",
    "Ich gehe mit dir, mit Freude und mit Musik.",
    "All the tables were reserved, so we stood on our rights.",
    "A general rule: the public likes free software.",
    "Released under the Example Shareware License, version 2.0.",
    "Version 3 of this work was released under pressure.",
]


@pytest.fixture(scope="module")
def model(spark):
    """Train on an empty corpus, so that the model sees only the standard licence notices."""
    return train_licence_model(create_documents_df(spark, []))


def test_classifies_unseen_notices_and_ignores_non_licence_text(spark, model):
    rows = with_licences(
        create_documents_df(spark, [*NOTICES, *NON_LICENCE_TEXTS]), model
    ).collect()
    assert [row.licences for row in rows] == [
        [family] for family in NOTICES.values()
    ] + [[]] * len(NON_LICENCE_TEXTS)
    assert all(0 < notice.probability <= 1 for row in rows for notice in row.notices)
    assert (
        sum(bool(row.notices) for row in rows[len(NOTICES) :])
        <= len(NON_LICENCE_TEXTS) // 2
    )


def test_detects_multiple_licences_in_one_paragraph(spark, model):
    # Synthetic notices.
    expected = {
        "Dual licensed under the MIT License or the Apache License, Version 2.0, at your option.": [
            "Apache",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "Code: GNU General Public License v3, text: Creative Commons Attribution-NonCommercial": [
            "CC-BY-NC",
            "GPL",
        ],
        "All rights reserved. Use the ISC License, the BSD License or the MIT License": [
            "BSD",
            "ISC",
            "MIT",
        ],
    }
    rows = with_licences(create_documents_df(spark, expected), model).collect()
    assert [row.licences for row in rows] == list(expected.values())
    assert all(len(row.notices) == len(row.licences) for row in rows)


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (row,) = with_licences(
        create_documents_df(spark, ["Licensed under the GNU Affero terms."]), model
    ).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("AGPL", False)
    ] and row.licences == []


def test_scans_every_paragraph_of_long_text(spark, model):
    filler = generate_prose(random.Random(15), 20_000)
    text = f"MIT License\r\n\r\n{filler}\nLicensed under CC BY-NC 4.0.\n{filler.replace('\n', ' ')} MIT License"
    (row,) = with_licences(create_documents_df(spark, [text]), model).collect()
    last_index = filler.count("\n") + 3
    assert [(n.paragraph, n.family) for n in row.notices] == [
        (0, "MIT"),
        (last_index - 1, "CC-BY-NC"),
        (last_index, "MIT"),
    ]
    assert row.licences == ["CC-BY-NC", "MIT"]


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ISC License"), (None, "ISC License")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        "notices",
        "licences",
        "family",
    )
    actual = with_licences(docs_df, model).collect()
    assert [row.licences for row in actual] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["ISC"]
    ] * 2
    assert {row.family for row in actual} == {"my family"}
    assert not with_licences(create_documents_df(spark, []), model).collect()


def test_job_detects_licences_without_python_udf_or_shuffle(spark, extract):
    phrases = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "gnu general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    result_df = document_licences(spark, extract)
    assert not uses_python_udf(result_df) and "Exchange" not in get_executed_plan(
        result_df
    )
    expected = {
        row.doc_id: [
            family for family, phrase in phrases.items() if phrase in row.text.lower()
        ]
        for row in read_table(spark, extract, "documents").collect()
    }
    assert {
        doc_id: row.licences for doc_id, row in collect_by_id(result_df).items()
    } == expected and any(expected.values())
