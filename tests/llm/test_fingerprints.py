"""Test Merkle tree hashes and diffs against pure-Python hashing and sentence counts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from fieldcost.llm.fingerprints import (
    compare_snapshots,
    compare_texts,
    fingerprint_documents,
)
from fieldcost.scale.staging import stage
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_ids, random_text

TEXT_FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    "# ",
    ". ",
    "!",
    "。",
    "😀",
    " ",
    "several words in a row",
    "x",
]
LINES = [f"{random_text(n, 9)}. {random_text(n + 100, 9)}.\n" for n in range(60)]
SAMPLE_TEXT = "".join(LINES)


def random_fragment_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=num_fragments))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def split_paragraphs(text: str | None) -> list[list[str]]:
    lines = re.findall(r"[^\n]+[\r\n]*|[\r\n]+", text or "")
    return [re.findall(r"(?s).{1,16}[^.!?。]*[.!?。 \t\r\n]*", line) for line in lines]


def compute_root_hash(text: str | None) -> str:
    sections = [""]
    for sentences in split_paragraphs(text):
        line = "".join(sentences)
        line_hash = digest("".join(map(digest, sentences)))
        if line.startswith("#"):
            sections.append("")
        sections[-1] += line_hash
        if line_hash[0] in "01" or line.endswith(("\n\n", "\n\r\n")):
            sections.append("")
    return digest("".join(digest(section) for section in sections if section))


def compare_text_pairs(spark, pairs) -> list:
    docs = documents(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    return [
        row.versions.source for row in sorted(compare_texts(docs, ["source"]).collect())
    ]


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        SAMPLE_TEXT,
        SAMPLE_TEXT * 300,
        *[random_fragment_text(n, n % 70) for n in range(300)],
    ]
    rows = [*assign_ids(texts), (None, "no id"), (5, "twice"), (5, "twice")]
    actual = fingerprint_documents(documents(spark, rows)).drop("tree").collect()
    assert Counter(actual) == Counter(
        (n, len(text or ""), compute_root_hash(text)) for n, text in rows
    )
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )


def test_insertion_leaves_other_section_hashes_unchanged(spark):
    edited = "".join([*LINES[:30], "A new line.\n", *LINES[30:]])
    trees_df = fingerprint_documents(documents(spark, enumerate([SAMPLE_TEXT, edited])))
    old_hashes, new_hashes = (
        set(row[0]) for row in trees_df.select("tree.parts.digest").collect()
    )
    assert len(old_hashes) > 4
    assert len(old_hashes - new_hashes) <= 1


def test_tree_diff_locates_edited_spans(spark):
    offset = len("".join(LINES[:40]))
    line_length = len(LINES[40])
    sentence_length = LINES[40].index(". ") + 2
    expected = {
        SAMPLE_TEXT: ([], []),
        "".join(LINES[::-1]): ([], []),
        SAMPLE_TEXT[:offset]
        + "Inserted 😀\n"
        + SAMPLE_TEXT[offset:]: ([], [(offset, offset + 11)]),
        SAMPLE_TEXT[:offset]
        + SAMPLE_TEXT[offset + line_length :]: ([(offset, offset + line_length)], []),
        SAMPLE_TEXT[:offset]
        + "W"
        + SAMPLE_TEXT[offset + 1 :]: ([(offset, offset + sentence_length)],) * 2,
        None: ([(0, len(SAMPLE_TEXT))], []),
    }
    actual = compare_text_pairs(spark, [(SAMPLE_TEXT, text) for text in expected])
    assert [(row.removed, row.added) for row in actual] == list(expected.values())
    assert [row.fingerprint == compute_root_hash(SAMPLE_TEXT) for row in actual] == [
        True,
        *[False] * 5,
    ]


def test_similarity_is_length_weighted_fraction_of_shared_sentences(spark):
    pairs = [
        (
            random_fragment_text(n, 60) + random_fragment_text(1, n),
            random_fragment_text(n + 2, 9) + random_fragment_text(n, 40),
        )
        for n in range(90)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        (SAMPLE_TEXT * 200, SAMPLE_TEXT * 90 + "The end."),
    ]
    for (old, new), row in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        before, after = (
            Counter(s for p in split_paragraphs(text) for s in p) for text in (old, new)
        )
        removed, added = (
            "".join(x.elements()) for x in (before - after, after - before)
        )
        assert sorted("".join(old[start:end] for start, end in row.removed)) == sorted(
            removed
        )
        assert sorted("".join(new[start:end] for start, end in row.added)) == sorted(
            added
        )
        total_length = len(old or "") + len(new or "")
        assert row.likeness == pytest.approx(
            1 - len(removed + added) / (total_length or 1)
        )


def test_compares_stored_snapshots_without_source_text(spark):
    old = [
        (1, "kept"),
        (2, "one\ntwo\n"),
        (3, "gone"),
        (5, None),
        (None, "a"),
        (2, "one\ntwo\n"),
    ]
    new = [
        (1, "kept"),
        (1, "kept"),
        (2, "one\n222\n"),
        (4, "come"),
        (5, ""),
        (None, "b"),
    ]
    snapshots = (
        stage(fingerprint_documents(documents(spark, rows))) for rows in (old, new)
    )
    assert sorted(compare_snapshots(*snapshots).collect()) == [
        (1, "unchanged", None, None, None),
        (2, "edited", 0.5, [(4, 8)], [(4, 8)]),
        (3, "removed", None, None, None),
        (4, "added", None, None, None),
        (5, "unchanged", None, None, None),
    ]


def test_plan_builds_trees_once_without_python_udfs_or_shuffle(spark, samples):
    docs = spark.read.parquet(str(samples / "sf0.001/documents.parquet"))
    plan = fingerprint_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 2
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_empty_table(spark):
    assert (
        fingerprint_documents(documents(spark, [])).collect()
        == compare_text_pairs(spark, [])
        == []
    )
