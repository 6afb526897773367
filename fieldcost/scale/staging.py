"""Shared scratch storage for intermediate results that several branches of a job read."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fieldcost.scale.skew import is_small_input
from fieldcost.sources.folders import HadoopFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Scratch tables are short-lived, so write speed matters more than file size.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def stage(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch storage and read it back.

    The staged copy survives executor loss. Unlike a checkpoint, it supports column pruning and
    gives the optimizer an accurate size for choosing join strategies. Input splits are based on
    bytes, so set `rows_per_file` for highly compressible data.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.options(maxRecordsPerFile=rows_per_file, **_SCRATCH_WRITE_OPTIONS).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage an expensive DataFrame before skew detection. Small inputs skip both steps."""
    return df if is_small_input(df) else stage(df)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that all executors can access, and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    folder = HadoopFolder(
        spark, f"{_get_scratch_root(spark)}/fieldcost-{purpose}-{uuid.uuid4().hex}"
    )
    cleanup = folder.create_temporary()
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete the block's scratch folders on exit, so that long-running jobs do not accumulate them.

    Call `pop_all` on the yielded stack to defer cleanup until the stack it returns is closed.
    """
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield scope
        finally:
            _scope.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
