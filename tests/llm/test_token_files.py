"""Test that token files match the tokenizer's IDs and can be memory-mapped without this library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldcost.llm import jobs, tokenizing
from fieldcost.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_ids, random_text

VOCABULARY = resolve_tokenizer_path(jobs.VOCABULARY_FILE)
TOKENIZER = Tokenizer.from_file(VOCABULARY)
ENCODER = tokenizing.Encoder(Path(VOCABULARY).read_text(encoding="utf-8"))
FRAGMENTS = [*"a1é!\n\t\x1c\x85\xa0 　あ😀", " ", "  ", "the", "'s", "<|endoftext|>"]
ROWS = [
    *assign_ids([*EDGE_CASE_TEXTS, *[random_text(n, 20 * n) for n in range(40)]]),
    *[(None, "no id"), (5, "twice"), (5, "twice"), (5, "same id")],
]


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: tokenizing.Encoder, texts: list) -> list[list[int]]:
    ids, lengths = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == [reference_token_ids(text) for text in texts]


@pytest.mark.parametrize("name", [jobs.VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_with_zero_cache_size(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = tokenizing.Encoder(tokenizer.to_str())
    for texts in (EDGE_CASE_TEXTS[:-1], EDGE_CASE_TEXTS[4:-1]):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(text, tokenizer) for text in texts
        ]


def test_files_contain_every_row_in_id_order(spark, tmp_path):
    index = (
        jobs.export_tokens(documents(spark, ROWS), str(tmp_path))
        .orderBy("start")
        .collect()
    )
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [np.array([*reference_token_ids(text), 0], "<u4") for _, text in sorted_rows]
    starts = np.cumsum([0, *map(len, ids)])
    assert index == [
        (row[0], start, len(x), zlib.crc32(x))
        for row, start, x in zip(sorted_rows, starts, ids)
    ]

    mapped_ids = []
    for part_path in sorted(tmp_path.glob("*.tokens")):
        offsets = np.memmap(part_path.with_suffix(".offsets"), "<u8", "r").astype(int)
        mapped_ids += np.split(np.memmap(part_path, "<u2", "r"), offsets[1:-1])
    texts = [
        TOKENIZER.decode(x[:-1].tolist(), skip_special_tokens=False) for x in mapped_ids
    ]
    assert texts == [text or "" for _, text in sorted_rows]
    assert len(list(tmp_path.glob("*.tokens"))) > 1


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_same_id_span_part_files_in_text_order(spark, tmp_path, doc_id):
    texts = [random_text(n, 30) for n in range(200)]
    docs = documents(spark, [(doc_id, text) for text in texts])
    write_token_files(docs, str(tmp_path), VOCABULARY, part_bytes=4000)
    written = read_token_files(spark, str(tmp_path)).collect()
    ids = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in sorted(written, key=lambda x: x.start)
    ]
    assert ids == [[*reference_token_ids(text), 0] for text in sorted(texts)]
    assert {row.doc_id for row in written} == {doc_id}
    assert len(list(tmp_path.glob("*.tokens"))) > 4


def test_identical_rows_are_spread_across_part_files(spark, tmp_path):
    docs = documents(spark, [(7, random_text(1, 30))] * 400)
    write_token_files(docs, str(tmp_path), VOCABULARY, part_bytes=4000)
    counts = [
        part.n_documents
        for part in spark.read.parquet(f"{tmp_path}/manifest").collect()
    ]
    assert sum(counts) == 400
    assert max(counts) < 80


def test_widens_dtype_for_large_ids_and_rejects_completed_output_dir(spark, tmp_path):
    docs = documents(spark, [(1, "a")])
    write_token_files(docs, str(tmp_path), VOCABULARY, end_id=70_000)
    [row] = read_token_files(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [*reference_token_ids("a"), 70_000]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), VOCABULARY)
