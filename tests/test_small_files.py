"""Test that small files add little per-file overhead. All files, valid or malformed, are synthetic."""

import pyarrow as pa
import pytest
from fieldcost.sources.file_tasks import batches_to_rows, read_records


def read_record_batches(
    directory, file_contents: list[str], **options
) -> list[pa.RecordBatch]:
    blocks = []
    for n, text in enumerate(file_contents):
        (directory / f"{n}.csv").write_text(text)
        blocks.append(
            {"file_name": f"{n}.csv", "block": 0, "start": 0, "end": len(text)}
        )
    return list(
        read_records([pa.RecordBatch.from_pylist(blocks)], str(directory), **options)
    )


@pytest.mark.parametrize("summary_only", [False, True])
def test_small_files_are_coalesced_into_one_batch_with_per_file_summaries(
    tmp_path, summary_only
):
    batches = read_record_batches(
        tmp_path, ["a,b\n1\n", "\n", '"open', "c\n2\n"], summary_only=summary_only
    )
    expected = [
        ("0.csv", 0, 0, ["a", "b"], 2, 2, None),
        ("0.csv", 0, 1, ["1"], 2, 2, None),
        ("2.csv", 0, 0, [], 1, 0, "unclosed quote"),
        ("3.csv", 0, 0, ["c"], 2, 1, None),
        ("3.csv", 0, 1, ["2"], 2, 1, None),
    ]
    assert len(batches) == 1
    assert [tuple(row.values()) for row in batches_to_rows(batches)] == [
        row for row in expected if row[2] == 0 or not summary_only
    ]


def test_coalesced_batch_size_is_bounded(tmp_path):
    batches = read_record_batches(tmp_path, [f"h\n{'x' * 100_000}\n"] * 50)
    assert sum(map(len, batches)) == 100
    assert max(batch.nbytes for batch in batches) < 2 << 20
