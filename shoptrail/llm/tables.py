"""Readers for the corpus tables in a data directory, and the default tokenizer path."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PIECE_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Corpus:
    """Readers for ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang`` where known, and any additional columns."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the ``quality`` and ``toxic`` labels (0, 1 or null), available for a subset of ``doc_id`` values."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the ``item_id`` and ``text`` of the benchmark items that must not appear in training data."""
        return self._read("benchmark")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to ``PIECE_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
