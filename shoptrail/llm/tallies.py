"""Aggregate counts by integer keys, shuffling only a few bytes per key.

A tally is a matrix with one column per entry: key rows first, followed by count rows.
Stored as Spark rows, a corpus's n-grams would be several times larger than the corpus. Instead, each
task pre-aggregates its tally, hash-partitions it by key, and emits one compressed payload per shard
(the ``parcel`` column). A hot key therefore takes only one entry per payload.

With very many shards, payloads would shrink to single entries, so the shuffle runs in multiple stages:
payloads from many tasks are first merged by coarse hash range, then repartitioned into finer ranges.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.hash_arrays import shard_of

# Each row holds a payload or a task's report on a finalized shard. Reports pass through later stages unchanged.
SCHEMA = "shard long, parcel binary, report string"
_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "parcel": pa.binary(), "report": pa.string()}
)

# A task re-aggregates its buffer once it has received more than this many new entries.
_PENDING_ENTRIES = 1 << 20

# Approximate maximum number of payloads per tally. Above this, an extra shuffle stage moves fewer bytes.
FAN_OUT = 4096

Route = list[int]
ShardFinalizer = Callable[[int, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]]


def sum_by_key(tally: np.ndarray, n_key_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key, returning the sorted key hashes and a tally with one entry per distinct key."""
    hashes = arrays.hash_columns(tally[:n_key_rows])
    order = np.argsort(hashes)
    run_offsets = arrays.run_bounds(hashes[order])
    first_indices = order[run_offsets[:-1]]
    aggregated = np.zeros((len(tally), len(first_indices)), np.int64)
    for row_idx, row in enumerate(tally):
        if row_idx < n_key_rows:
            aggregated[row_idx] = row[first_indices]
        elif row.any():
            aggregated[row_idx] = np.diff(arrays.bounds_of(row[order])[run_offsets])
    return hashes[first_indices], aggregated


def route(n_shards: int, fan_out: int = FAN_OUT) -> Route:
    """Return the hash range count per shuffle stage, growing geometrically to ``n_shards`` in the fewest stages."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    n_stages = next(n_stages for n_stages in count(1) if fan_out**n_stages >= n_shards)
    return [
        *(ceil(n_shards ** (stage / n_stages)) for stage in range(1, n_stages)),
        n_shards,
    ]


def partition_tally(
    tally: np.ndarray, n_key_rows: int, stages: Route
) -> pa.RecordBatch:
    """Pre-aggregate a tally and partition it for the first shuffle stage."""
    return _serialize_by_shard(*sum_by_key(tally, n_key_rows), stages[0])


def report(shard: int, content: str) -> pa.RecordBatch:
    """Build the report row for a finalized shard."""
    return pa.record_batch([[shard], [None], [content]], schema=_ARROW_SCHEMA)


def merge_shards(
    df: DataFrame, n_key_rows: int, stages: Route, finalize: ShardFinalizer
) -> DataFrame:
    """Aggregate each shard's payloads and return the rows produced by ``finalize(shard, hashes, tally)``."""
    for n_coarse, n_fine in pairwise(stages):
        # Salt each hash range into shard-sized groups. The salt (``lane``) is deterministic across task retries.
        salted_groups = df.groupBy(
            "shard",
            F.pmod(F.xxhash64("parcel"), F.lit(ceil(stages[-1] / n_coarse))).alias(
                "lane"
            ),
        )
        df = _merge(
            salted_groups,
            n_key_rows,
            lambda _, hashes, tally, n_fine=n_fine: [
                _serialize_by_shard(hashes, tally, n_fine)
            ],
        )
    return _merge(df.groupBy("shard"), n_key_rows, finalize)


def _serialize_by_shard(
    hashes: np.ndarray, aggregated: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Serialize a tally into one payload per non-empty shard. Overwrites ``aggregated`` in place."""
    shard_ids = shard_of(hashes, n_shards).astype(np.min_scalar_type(n_shards))
    # Sort each payload by its first row, then delta-encode that row.
    order = np.argsort(aggregated[0].view(np.uint64))
    order = order[np.argsort(shard_ids[order], kind="stable")]
    run_offsets = arrays.run_bounds(shard_ids)
    for row in aggregated:
        row[:] = row[order]
    base_values = aggregated[0, run_offsets[:-1]]
    aggregated[0, 1:] = np.diff(aggregated[0])
    aggregated[0, run_offsets[:-1]] = base_values
    # Split each row into byte planes (bytes of equal significance), which compress far better separately.
    widths = [
        (int(row.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        for row in aggregated
    ]
    widths[0] = max(widths[0], 1)
    planes = [
        (row >> 8 * byte).astype(np.uint8)
        for row, width in zip(aggregated, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, stop in zip(run_offsets, run_offsets[1:]):
        stream = compressor.compressobj()
        chunks = [bytes([len(widths), *widths])]
        for plane in planes:
            chunks += [
                stream.compress(plane[start:stop]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        payloads.append(b"".join([*chunks, stream.flush()]))
    return pa.record_batch(
        [shard_ids[run_offsets[:-1]].tolist(), payloads, [None] * len(payloads)],
        schema=_ARROW_SCHEMA,
    )


def _merge(groups: GroupedData, n_key_rows: int, finalize: ShardFinalizer) -> DataFrame:
    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_pending = [], 0
        for batch in batches:
            yield batch.filter(batch["report"].is_valid())
            for payload in batch["parcel"].drop_null().to_pylist():
                buffer.append(_deserialize_tally(payload))
                n_pending += buffer[-1].shape[1]
                if n_pending > _PENDING_ENTRIES:
                    buffer = [sum_by_key(_concat_and_clear(buffer), n_key_rows)[1]]
                    n_pending = 0
        if buffer:
            yield from finalize(
                key[0].as_py(), *sum_by_key(_concat_and_clear(buffer), n_key_rows)
            )

    return groups.applyInArrow(merge_shard, SCHEMA)


def _concat_and_clear(tallies: list[np.ndarray]) -> np.ndarray:
    """Concatenate the tallies column-wise and clear the list to free their memory."""
    combined = np.hstack(tallies)
    tallies.clear()
    return combined


def _deserialize_tally(payload: bytes) -> np.ndarray:
    widths = payload[1 : 1 + payload[0]]
    decompressed = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(payload[1 + payload[0] :])
    )
    planes = np.frombuffer(decompressed, np.uint8).reshape(sum(widths), -1)
    tally = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    tally.transpose(0, 2, 1)[np.arange(8) < np.array(list(widths))[:, None]] = planes
    tally = tally.view("<i8")[..., 0]
    np.cumsum(tally[0], out=tally[0])
    return tally
