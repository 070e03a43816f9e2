"""Sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.text import sanitize_text
from shoptrail.sources.scratch import spooled


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, using CRC-32 of its string form. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class SampleSize:
    """Limits on the rows and text bytes collected to the driver to fit a classifier."""

    rows: int = 20_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """Untruncated labelled texts in a deterministic pseudo-random order.

    ``labels`` holds indices into the sorted ``classes``, and ``class_sizes`` holds the number of
    labelled documents in each class before sampling.
    """

    texts: pa.Array
    labels: np.ndarray
    classes: list
    class_sizes: np.ndarray


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, size: SampleSize
) -> Sample:
    """Collect a sample stratified by ``label_col`` in ``labels``, splitting ``size`` evenly across classes.

    Rows are sampled by id hash, so the result is independent of partitioning. Rows with a null id,
    label or text are dropped, as is any text larger than its class's byte budget. Duplicate ids are
    reduced to one row with the maximum label and the maximum text.
    """
    doc_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    valid_docs = documents.select("doc_id", "text").dropna()
    lengths = valid_docs.groupBy("doc_id").agg(
        F.max(F.octet_length("text")).alias("bytes")
    )
    with spooled(doc_labels.join(lengths, "doc_id")) as candidates:
        class_sizes = (
            candidates.groupBy("label")
            .count()
            .limit(size.rows + 1)
            .toArrow()
            .sort_by("label")
        )
        if len(class_sizes) > size.rows:
            raise ValueError(f"{label_col} has more values than the sample has rows")
        sampled_ids = _sample_ids_by_class(
            candidates,
            class_sizes,
            *(
                limit // max(len(class_sizes), 1)
                for limit in (size.rows, size.text_bytes)
            ),
        )
    rows = (
        valid_docs.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label")
        .agg(
            F.max(sanitize_text()).alias("text"),
            F.xxhash64("doc_id", F.lit("order")).alias("order"),
        )
        .toArrow()
        .sort_by("order")
    )
    labels = (
        pc.index_in(rows["label"], class_sizes["label"]).to_numpy().astype(np.int64)
    )
    return Sample(
        rows["text"].combine_chunks(),
        labels,
        class_sizes["label"].to_pylist(),
        class_sizes["count"].to_numpy(),
    )


def _sample_ids_by_class(
    candidates: DataFrame, class_sizes: pa.Table, max_rows: int, max_bytes: int
) -> DataFrame:
    """Select the ids with the lowest hashes in each class, up to the per-class row and byte limits.

    Executors pre-filter on a hash threshold to avoid collecting and sorting an entire class.
    """
    spark = candidates.sparkSession
    fraction = (max_rows + 5 * max_rows**0.5) / F.col("count")
    prefiltered = (
        candidates.join(F.broadcast(spark.createDataFrame(class_sizes)), "label")
        .withColumn("lot", F.xxhash64("doc_id") / 2.0**64 + 0.5)
        .filter((F.col("lot") <= fraction) & (F.col("bytes") <= max_bytes))
        .toArrow()
        .sort_by(
            [("label", "ascending"), ("lot", "ascending"), ("doc_id", "ascending")]
        )
    )
    class_bounds = arrays.run_bounds(prefiltered["label"].to_numpy())
    starts = np.repeat(class_bounds[:-1], np.diff(class_bounds))
    byte_offsets = arrays.bounds_of(prefiltered["bytes"].to_numpy())
    within_limits = (np.arange(len(starts)) - starts < max_rows) & (
        byte_offsets[1:] - byte_offsets[starts] <= max_bytes
    )
    return spark.createDataFrame(
        prefiltered.select(["doc_id", "label"]).filter(within_limits)
    )
