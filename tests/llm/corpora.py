"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    size score shard slot chunk words spans copies row key count text_hash set_key component
    _range _lookup_doc_id target document
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "...",
    "one",
    "ONE",
    "École ÉCOLE école İ ß \U0001f600 no break   wide",
    "nul\x00byte and unit\x1fseparator",
    "la " * 300,
    "x" * 200_000,
]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def assign_ids(texts) -> list[tuple]:
    """Return (id, text) rows with sparse, unsorted IDs of alternating sign."""
    return [((-1) ** n * n * 10**12, text) for n, text in enumerate(texts)]


def make_documents_table(rows, add_conflicting_columns: bool = True) -> pa.Table:
    """Build an Arrow table from (id, text[, source]) rows, with conflicting columns by default."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS if add_conflicting_columns else []:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, with conflicting columns added."""
    return spark.createDataFrame(make_documents_table(rows)).coalesce(num_partitions)


def collect_filtered_rows(df: DataFrame, num_columns: int = 2) -> Counter:
    """Count rows by their first `num_columns` values, asserting pass-through columns are intact."""
    assert df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(row[:num_columns] for row in rows)


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    """Write the tables to `data_dir` as Parquet."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_reference_sql(sql: str, data_dir: Path) -> Counter:
    """Run the SQL in DuckDB against the tables in `data_dir` and return a multiset of rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.register(name, pq.read_table(data_dir / f"{name}.parquet"))
        return Counter(connection.sql(sql).fetchall())


def split_on_whitespace(text: str | None) -> list[bytes]:
    """Lowercase and tokenize on whitespace. Using bytes limits both operations to ASCII."""
    return (text or "").encode().lower().split()


def split_on_non_alphanumeric(text: str | None) -> list[bytes]:
    """Lowercase and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
