"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Each term adds its weight at the bit positions set in its hash and subtracts it at the others. The
fingerprint sets the bits with a positive total, so similar texts have a small Hamming distance.
The search splits the bits into blocks: two fingerprints within the radius differ in at most that
many blocks, so they match on the leading blocks of at least one permutation table.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.text import Words, make_text_udf
from shoptrail.llm.workers import ship_library
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

BITS = 64

# Words are weighted by length, capped at this many bytes. Long words are rare, so length approximates
# inverse document frequency while keeping fingerprints independent of the corpus.
_HEAVIEST_WORD = 8

# Lookup table from a byte value to the sign of each bit: +1 if set, -1 otherwise.
_VOTES = (
    2.0
    * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    - 1
)

# The cost model assumes that shuffling one fingerprint costs as much as this many comparisons.
_COMPARISONS_PER_ROW = 200


def simhash(text: Column | str) -> Column:
    """Return the 64-bit fingerprint of a text as a long, or 0 if the text is null or has no words.

    Terms are whitespace-delimited, with A-Z lowercased. A term's weight is its capped length squared,
    times the bit length of its term frequency. Ties produce a 0 bit.
    """
    return make_text_udf(fingerprint_block, "long")(text)


def hamming_distance(fingerprint: Column, other: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(fingerprint.bitwiseXOR(other))


def likeness(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical fingerprints, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(fingerprint, other) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``simhash`` of its text as ``fingerprint``."""
    return documents.select("doc_id", simhash("text").alias("fingerprint"))


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = 4096
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within Hamming distance ``radius``.

    Returns each pair once, as ``fingerprint``, the greater ``other`` and their ``distance``. Duplicates
    and nulls are dropped. Buckets larger than ``tile_rows`` are split into tiles and compared pairwise,
    which spreads a skewed bucket across tasks without missing any pairs.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be from 0 to {BITS - 1}")
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    masks = table_masks(radius, distinct.count())
    keys = F.array(*(F.col("fingerprint").bitwiseAND(int(mask)) for mask in masks))
    entries = distinct.select("fingerprint", F.posexplode(keys).alias("table", "key"))
    buckets = materialize(
        entries.groupBy("table", "key")
        .count()
        .filter("count > 1")
        .select("table", "key", F.ceil(F.col("count") / tile_rows).alias("tiles"))
    )
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles")
    tile_pairs = (
        lookup_join(entries, buckets, ["table", "key"])
        .withColumns(
            {
                "tile": tile,
                "partner": F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
            }
        )
        .groupBy(
            "table", "key", F.least("tile", "partner"), F.greatest("tile", "partner")
        )
        .agg(
            F.expr("collect_list(fingerprint) FILTER (WHERE tile <= partner)").alias(
                "ones"
            ),
            F.expr("collect_list(fingerprint) FILTER (WHERE tile >= partner)").alias(
                "others"
            ),
            F.expr("bool_and(tile = partner)").alias("within"),
        )
        .select("table", "within", "ones", "others")
    )
    ship_library()

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_near_pairs_in_tiles(batch, masks, radius)

    return tile_pairs.mapInArrow(
        compare_tiles, "fingerprint long, other long, distance int"
    )


def with_neighbour_counts(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``fingerprint`` is within Hamming distance ``radius``.

    Exact duplicates count as neighbours, and a null fingerprint has none. The input is read twice, so it
    should be materialized. An existing ``n_near`` column is replaced.
    """
    fingerprint_counts = materialize(
        fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n_near"))
    )
    symmetric_pairs = find_near_fingerprints(fingerprint_counts, radius).selectExpr(
        "stack(2, fingerprint, other, other, fingerprint) AS (fingerprint, neighbour)"
    )
    neighbours = lookup_join(
        materialize(symmetric_pairs),
        fingerprint_counts.filter("n_near > 1"),
        ["fingerprint"],
        "left",
    )
    totals = (
        neighbours.selectExpr("neighbour AS fingerprint", "nvl(n_near, 1) AS n_near")
        .union(
            fingerprint_counts.filter("n_near > 1").selectExpr(
                "fingerprint", "n_near - 1"
            )
        )
        .groupBy("fingerprint")
        .agg(F.sum("n_near").alias("n_near"))
    )
    with_counts = lookup_join(
        fingerprints.drop("n_near"), materialize(totals), ["fingerprint"], "left"
    )
    return with_counts.withColumn("n_near", F.coalesce("n_near", F.lit(0)))


def table_masks(radius: int, rows: int) -> np.ndarray:
    """Return the bitmask of each table's leading blocks. Grouping by it replaces sorting by that permutation.

    More blocks mean more tables but smaller buckets; the block count minimizes the estimated cost for ``rows``.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = rows / 2 ** (BITS * (n_blocks - radius) / n_blocks)
        return comb(n_blocks, radius) * (
            1 + min(bucket_size, 1) * 3 + bucket_size / _COMPARISONS_PER_ROW
        )

    best_n_blocks = min(range(radius + 1, BITS + 1), key=estimate_cost)
    block_masks = [
        sum(1 << bit for bit in range(BITS) if bit * best_n_blocks // BITS == block)
        for block in range(best_n_blocks)
    ]
    return np.array(
        [sum(leading) for leading in combinations(block_masks, best_n_blocks - radius)],
        np.uint64,
    ).view(np.int64)


def fingerprint_block(texts: pa.Array) -> pa.Array:
    """Compute ``simhash`` for a block of texts. Weights are integers, so the per-bit sums are exact."""
    words = Words.split(texts)
    hashes = words.hashes()
    text_idx, positions, counts = words.frequencies(hashes)
    weights = (
        np.square(np.minimum(words.lengths[positions], _HEAVIEST_WORD), dtype=float)
        * np.frexp(counts)[1]
    )
    bit_sums = [
        np.bincount(text_idx * 256 + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ _VOTES
        for byte in hashes[positions].astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(np.hstack(bit_sums) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _find_near_pairs_in_tiles(
    batch: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two lists. To avoid duplicates, emit a pair only from the first table where its keys match."""
    left_values, right_values = (
        batch[side].flatten().to_numpy() for side in ("ones", "others")
    )
    row_idx = arrays.owners(batch["ones"].value_lengths().to_numpy())
    right_sizes = batch["others"].value_lengths().to_numpy()
    table_idx = batch["table"].to_numpy()
    is_same_tile = batch["within"].to_numpy(zero_copy_only=False)
    starts = arrays.bounds_of(right_sizes)[row_idx]
    candidate_counts = right_sizes[row_idx]
    for chunk in arrays.batches(candidate_counts, 1 << 20):
        left_idx = chunk.start + arrays.owners(candidate_counts[chunk])
        right = right_values[
            arrays.concat_ranges(starts[chunk], candidate_counts[chunk])
        ]
        distance = np.bitwise_count(
            (left_values[left_idx] ^ right).view(np.uint64)
        ).astype(np.int32)
        matches = np.flatnonzero(distance <= radius)
        left = left_values[left_idx[matches]]
        right = right[matches]
        source_rows = row_idx[left_idx[matches]]
        is_first = (left < right) | ~is_same_tile[source_rows]
        for mask_idx, mask in enumerate(masks):
            is_first &= ((left ^ right) & mask != 0) | (
                mask_idx >= table_idx[source_rows]
            )
        pairs = {
            "fingerprint": np.minimum(left, right),
            "other": np.maximum(left, right),
            "distance": distance[matches],
        }
        yield pa.record_batch(pairs).filter(is_first)
