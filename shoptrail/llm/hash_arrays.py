"""Sorted hash arrays: lookup tables from 64-bit hashes to rows of counts, memory-mapped by workers.

A table is split into shards, each an Arrow file written by one task. The upper 32 bits of a hash
select the shard and bucket, so a compact shard stores only the lower 32 bits. With eight entries
per bucket, this gives a false positive rate of about one in 500 million lookups.

Batched lookups have a fixed overhead per file, so adjacent shards of a large table are merged
into one file after writing and searched together.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from shoptrail.llm import arrays
from shoptrail.llm.workers import ship_library
from shoptrail.sources.folders import Folder, ManagedFolders

_BUCKET_ENTRIES = 8

# Target file count when merging shards, subject to the file size limit.
_FEW_FILES = 128
_FILE_BYTES = 128 << 20

# Maximum memory-mapped files cached per worker, well below the OS per-process limit.
_MOST_MAPS = 30_000


class _ShardFile(NamedTuple):
    """Contents of a shard file. ``bounds`` holds bucket offsets into ``keys``; ``codes`` indexes rows of ``values``.

    ``shard_buckets`` and ``shard_rows`` hold the bucket and row offsets of each shard.
    """

    shard_buckets: np.ndarray
    shard_rows: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    values: np.ndarray


_EMPTY_SHARD = _ShardFile(
    *map(arrays.bounds_of, ([1], [0], [0])), *np.empty((3, 0), np.uint8)
)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard index of each hash. The mapping is monotonically non-decreasing."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).view(np.int64)


def write_shard(
    folder: str, shards: int, hashes: np.ndarray, values: np.ndarray, compact: bool
) -> str:
    """Write one shard's distinct hashes, with one column of ``values`` per hash, and return the file name.

    Each call uses a unique file name, so task retries don't affect readers. Columns are
    dictionary-encoded, so duplicates are stored once.
    """
    bucket_count = len(hashes) // _BUCKET_ENTRIES + 1
    buckets = _bucket_of(hashes, shards, bucket_count)
    keys = hashes.astype(np.uint32) if compact else hashes
    order = np.argsort(buckets << 32 | keys if compact else keys)
    codes = pa.array(arrays.hash_columns(values)).dictionary_encode()
    unique_values = np.empty((len(codes.dictionary), len(values)), np.int64)
    unique_values[codes.indices.to_numpy()] = values.T
    shard = _ShardFile(
        shard_buckets=arrays.bounds_of([bucket_count]),
        shard_rows=arrays.bounds_of([len(unique_values)]),
        bounds=arrays.bounds_of(np.bincount(buckets, minlength=bucket_count)).astype(
            np.int32
        ),
        keys=keys[order],
        codes=codes.indices.to_numpy().astype(
            np.min_scalar_type(len(unique_values) - 1)
        )[order],
        values=unique_values.ravel().astype(np.min_scalar_type(unique_values.max())),
    )
    return _write_file(folder, shard)


@dataclass(frozen=True)
class HashTable:
    """A file-backed hash table with ``width`` counts per hash.

    ``files`` has one file name per ``shards_per_file`` consecutive shards, or None if they are all empty.
    """

    folder: str
    files: Sequence[str | None]
    width: int
    shards: int
    shards_per_file: int = 1

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a column of counts per hash (zeros if missing). Each file is searched once, in ascending order."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(unique_hashes), self.width), np.int64)
        file_indices, local_shards = np.divmod(
            shard_of(unique_hashes, self.shards), self.shards_per_file
        )
        bounds = arrays.run_bounds(file_indices)
        for run in map(slice, bounds, bounds[1:]):
            if (name := self.files[file_indices[run.start]]) is not None:
                self._search(
                    _memory_map_file(self.folder, name),
                    local_shards[run],
                    unique_hashes[run],
                    counts[run],
                )
        return counts.take(inverse, axis=0).T

    def _search(
        self,
        file: _ShardFile,
        local_shards: np.ndarray,
        hashes: np.ndarray,
        out: np.ndarray,
    ) -> None:
        shard_buckets, shard_rows, bounds, keys, codes, values = file
        first_bucket = shard_buckets[local_shards]
        query_keys = hashes.astype(keys.dtype)
        buckets = first_bucket + _bucket_of(
            hashes, self.shards, shard_buckets[1:][local_shards] - first_bucket
        )
        pos = bounds[buckets].astype(np.int64)
        ends = bounds[buckets + 1]
        # Vectorized binary search for the last key <= the query key in each bucket.
        for power in reversed(range(int((ends - pos).max()).bit_length())):
            probe = pos + (1 << power)
            pos = np.where(
                (probe < ends) & (keys.take(probe, mode="clip") <= query_keys),
                probe,
                pos,
            )
        hits = np.flatnonzero(
            (pos < ends) & (keys.take(pos, mode="clip") == query_keys)
        )
        out[hits] = values.reshape(-1, self.width).take(
            shard_rows[local_shards[hits]] + codes[pos[hits]], axis=0
        )


class HashTableBuilder:
    """Builds a ``HashTable`` from the shards that tasks write to ``folder`` with ``write_shard``."""

    def __init__(self, parent_dir: Folder, name: str):
        self._own = ManagedFolders()
        self._loose, self._bound = (
            self._own.new(parent_dir, f"{name}-") for _ in range(2)
        )
        self.folder = self._loose.uri

    def finish(self, files: Sequence[str | None], width: int) -> HashTable:
        """Build the table. If there are many shard files, merge them into larger ones and delete the originals."""
        shards_per_file = len(files) // _FEW_FILES if any(files) else 1
        if shards_per_file > 1:
            shards_per_file = min(
                shards_per_file, _FILE_BYTES * len(files) // self._loose.size()
            )
        if shards_per_file <= 1:
            return HashTable(self.folder, files, width, len(files))
        merged_files = self._bind(
            [
                files[i : i + shards_per_file]
                for i in range(0, len(files), shards_per_file)
            ]
        )
        self._own.remove(self._loose)
        return HashTable(
            self._bound.uri, merged_files, width, len(files), shards_per_file
        )

    def _bind(self, file_groups: list[Sequence[str | None]]) -> list[str | None]:
        source, target = self.folder, self._bound.uri
        ship_library()

        def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                files = [
                    _merge_files(source, names, target)
                    for names in batch["names"].to_pylist()
                ]
                yield pa.record_batch(
                    {"number": batch["number"], "file": pa.array(files, pa.string())}
                )

        tasks = pa.table(
            {
                "number": np.arange(len(file_groups)),
                "names": pa.array(file_groups, pa.list_(pa.string())),
            }
        )
        tasks_df = self._bound.spark.createDataFrame(tasks).repartition(
            len(file_groups)
        )
        return [
            file
            for _, file in sorted(
                tasks_df.mapInArrow(merge_shards, "number long, file string").collect()
            )
        ]


def _merge_files(source: str, names: list[str | None], target: str) -> str | None:
    """Concatenate shard files into a new file and return its name, or None if all shards are empty."""
    if not any(names):
        return None
    filesystem, path = _store(source)

    def read_shard(name: str) -> _ShardFile:
        with filesystem.open_input_file(f"{path}/{name}") as file:
            return _read_shard_file(file)

    fields = list(zip(*(read_shard(name) if name else _EMPTY_SHARD for name in names)))
    offsets = (
        arrays.bounds_of(np.concatenate(list(map(np.diff, bounds)))).astype(np.int32)
        for bounds in fields[:3]
    )
    return _write_file(target, _ShardFile(*offsets, *map(np.concatenate, fields[3:])))


def _write_file(folder: str, content: _ShardFile) -> str:
    batch = pa.record_batch(
        [pa.ListArray.from_arrays([0, len(arr)], arr) for arr in content],
        list(content._fields),
    )
    (filesystem, path), name = _store(folder), f"{uuid4().hex}.arrow"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}") as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)
    return name


def _read_shard_file(file: pa.NativeFile) -> _ShardFile:
    return _ShardFile(
        *(
            column.values.to_numpy()
            for column in pa.ipc.open_file(file.read_buffer()).get_batch(0).columns
        )
    )


def _bucket_of(
    hashes: np.ndarray, shards: int, bucket_count: np.ndarray | int
) -> np.ndarray:
    within_shard = (hashes >> 32) * np.uint64(shards) & np.uint64(0xFFFFFFFF)
    return (within_shard * np.uint64(bucket_count) >> 32).view(np.int64)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style directory URI to an Arrow filesystem and path."""
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))


@lru_cache(maxsize=_MOST_MAPS)
def _memory_map_file(folder: str, name: str) -> _ShardFile:
    """Memory-map a shard file. Remote files are first downloaded to the executor's SparkFiles directory."""
    filesystem, path = _store(folder)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    file = Path(path if is_local else SparkFiles.getRootDirectory(), name)
    if not is_local and not file.exists():
        temp_path = file.with_suffix(f".{uuid4().hex}").absolute()
        fs.copy_files(f"{path}/{name}", str(temp_path), source_filesystem=filesystem)
        temp_path.replace(file)
    with pa.memory_map(str(file)) as mapped:
        return _read_shard_file(mapped)
