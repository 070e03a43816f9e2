"""Scratch storage for intermediate results that survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``. Most of it is
read lazily after a job returns, so the job can't delete it; set a retention policy on that directory.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.folders import Folder, ManagedFolders


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/shoptrail/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for reuse by multiple downstream queries.

    This enables column pruning and lets Spark plan joins using the actual data size.
    """
    return _materialize(
        rows, new_scratch_path(rows.sparkSession, "table"), rows.sparkSession
    )


class IterationCheckpointer:
    """Checkpoints iteration state. Each checkpoint replaces the previous one, so at most two coexist."""

    def __init__(self):
        self._own, self._latest = ManagedFolders(), None

    def store(self, rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
        """Materialize the next iteration. The previous checkpoint is deleted and must not be read again."""
        spark = reader or rows.sparkSession
        folder = self._own.new(
            Folder(spark, get_checkpoint_dir(spark)) / "shoptrail", "spool-"
        )
        materialized_df = _materialize(rows, folder.path, spark)
        self.discard()
        self._latest = folder
        return materialized_df

    def discard(self) -> None:
        """Delete the latest checkpoint."""
        if self._latest is not None:
            self._own.remove(self._latest)


@contextmanager
def spooled(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block and delete its files on exit.

    The data is read back with the ``reader`` session, which defaults to the DataFrame's own.
    """
    checkpointer = IterationCheckpointer()
    try:
        yield checkpointer.store(rows, reader)
    finally:
        checkpointer.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and ordering."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _materialize(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
