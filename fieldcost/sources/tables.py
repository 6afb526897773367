"""Batch and streaming readers for the Parquet input tables, with schema validation."""

from pyspark.sql import DataFrame, SparkSession

from fieldcost.scale.skew import source_bytes
from fieldcost.session import tune_shuffle_partitions
from fieldcost.sources.folders import HadoopFolder, read_row_group_sizes
from fieldcost.sources.schemas import TABLE_COLUMNS

_MIN_LINES_PER_TASK = 10_000
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, table: str) -> str:
    """Return the table's path, which may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and ensure there are enough shuffle partitions for its size."""
    source_df = spark.read.parquet(table_path(data_dir, table))
    tune_shuffle_partitions(spark, source_bytes(source_df))
    return conform_to_schema(source_df, table)


def read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of export lines, repartitioning if needed so that parsing uses all cores."""
    lines = read_table(spark, data_dir, table)
    return _repartition_if_needed(lines, stored_as=lines)


def stream_lines(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a table of export lines, with at most `files_per_batch` new files per micro-batch."""
    path = table_path(data_dir, table)
    source_df = spark.read.parquet(path)
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(source_df.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if HadoopFolder(spark, path).exists():
        return conform_to_schema(reader.parquet(path), table)
    # The file source requires a folder or a glob, so match a single file with a glob.
    return _repartition_if_needed(
        conform_to_schema(reader.parquet(f"{path[:-1]}[{path[-1]}]"), table), source_df
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's columns, raising ValueError if any are missing."""
    columns = TABLE_COLUMNS[table]
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
    )


def _repartition_if_needed(lines: DataFrame, stored_as: DataFrame) -> DataFrame:
    """Repartition the lines only if their source files have too few row groups to use all cores.

    A Parquet row group is read by one task, and parsing costs several times more than reading.
    """
    spark = lines.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if source_bytes(stored_as) > num_cores * _ROW_GROUP_BYTES:
        return lines
    files = stored_as.inputFiles()
    if 2 * len(files) >= num_cores:
        return lines
    row_group_sizes = [
        num_rows for file in files for num_rows in read_row_group_sizes(spark, file)
    ]
    num_tasks = min(num_cores, sum(row_group_sizes) // _MIN_LINES_PER_TASK)
    return (
        lines.repartition(num_tasks, "row_id")
        if num_tasks > 2 * len(row_group_sizes)
        else lines
    )
