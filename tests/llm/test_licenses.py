"""Test positional-index license matching against a brute-force search at every position."""

import random

import pytest

from fieldcost.llm import jobs
from fieldcost.llm.license_notices import NOTICES, Notice
from fieldcost.llm.licenses import scan_licenses
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    split_on_non_alphanumeric,
    random_text,
)

LICENSE_FAMILIES = {
    "mit": b"mit license",
    "apache": b"apache license",
    "gpl": b"general public license",
}


def test_counts_every_license_family_mention(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = "MIT mit Apache general Public LICENSE license licenseé mit, (apache the GNU 2.0".split()
    texts = [" ".join(rng.choices(vocabulary, k=n)) for n in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit license " * 5000,
        random_text(1, 50_000) + " General\n\tPublic-License",
    ]
    rows = [*assign_ids(texts), (None, "MIT License"), (None, "MIT License")]
    data_dir = corpora.write_tables(
        tmp_path, documents=corpora.make_documents_table(rows)
    )
    actual = jobs.license_labels(spark, data_dir).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = split_on_non_alphanumeric(dict(rows)[row.doc_id])
        label_by_position = {
            position: label
            for label, phrase in LICENSE_FAMILIES.items()
            for position in range(len(words))
            if words[position : position + len(phrase.split())] == phrase.split()
        }
        position_range = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            *position_range,
            ",".join(sorted({*label_by_position.values()})),
        )
        assert set(label_by_position.values()) <= set(row.labels.split(","))
        assert row.score == 1 if label_by_position else 0 <= row.score <= 1


def test_each_notice_matches_its_own_text(spark):
    rows = [(n, f"see: {notice.text}.") for n, notice in enumerate(NOTICES)]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert (1, row.doc_id, NOTICES[row.doc_id].label, 1.0) in row.matches


def test_distinguishes_licenses_by_spdx_tag_short_name_and_clause(spark):
    second_clause = "other materials provided with the distribution.\n\n"
    third_clause = (
        "3. Neither the name of its owner nor the names of its contributors may be used to endorse"
        " or promote products derived from this software without specific prior written permission."
    )
    expected = {
        "// SPDX-License-Identifier: MIT": {"mit"},
        "# SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1"},
        "BSD 3-Clause License": {"bsd-3-clause"},
        "released under GPLv3": {"gpl-3.0"},
        f"{second_clause}THIS SOFTWARE IS PROVIDED AS IS": {"bsd-2-clause"},
        f"{second_clause}{third_clause} THIS SOFTWARE IS PROVIDED AS IS": {
            "bsd-3-clause"
        },
        "mit dem Zug um 2.03, clause 3": set(),
    }
    actual = sorted(scan_licenses(documents(spark, enumerate(expected))).collect())
    assert (
        dict(zip(expected, ({match.label for match in row.matches} for row in actual)))
        == expected
    )


def test_fuzzy_match_requires_exact_key_phrases(spark):
    notice = Notice(
        "made-up",
        "you may copy this fine work for any purpose",
        ("may copy", "purpose"),
    )
    texts = [
        "You may copy this fine work for any purpose",
        "you may copy all of this fine work for any purpose",
        "may copy this work for some purpose",
        "you may not copy this fine work for any purpose",
        "you may copy this fine work for any reason",
        "you may copy this fine work, and four more words, for any purpose",
        "we may copy a b c d e purpose",
    ]
    actual = sorted(
        scan_licenses(documents(spark, enumerate(texts)), [notice]).collect()
    )
    scores = [[round(match.score, 2) for match in row.matches] for row in actual]
    assert scores == [[1.0], [1.0], [0.67], [], [], [], []]


def test_accepts_empty_table_and_rejects_key_phrase_missing_from_notice(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="not part of its notice"):
        scan_licenses(documents(spark, []), [Notice("x", "some words", ("others",))])
