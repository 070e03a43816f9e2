"""Mitigate data skew by spreading hot keys across tasks while other keys use the cheapest plan.

Adaptive query execution (AQE) splits a skewed join only if no upstream or downstream operator relies
on its partitioning, and never splits a window. These helpers don't depend on AQE.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.scratch import materialize

# Spark config key and default for the row count above which a key is considered hot.
HOT_KEY_SETTING = "spark.shoptrail.hotKeyRows"
HOT_KEY_ROWS = 50_000

# Spark config key and default for the maximum row count at which a narrow table is broadcast.
BROADCAST_SETTING = "spark.shoptrail.broadcastRows"
BROADCAST_ROWS = 300_000

# Maximum combined size, in bytes, of a broadcast table's string and binary columns.
_BROADCAST_BYTES = 32 << 20

# Target sample size per hot key. Hot key detection affects only the query plan, not the result.
_SAMPLED_ROWS_PER_HOT_KEY = 200

# Caps the number of hot keys: each must account for at least 1 / _MOST_HOT_KEYS of all hot rows.
_MOST_HOT_KEYS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def transform_with_hot_keys(
    rows: DataFrame, keys: Sequence[str], whole: Transform, split: Transform
) -> DataFrame:
    """Apply ``split`` to rows with hot keys and ``whole`` to all other rows.

    Both transforms must be equivalent, but only ``whole`` may process all of a key's rows in one task.
    """
    hot_keys = _HotKeys.find(rows, keys)
    if hot_keys is None:
        return whole(rows)
    return whole(hot_keys.exclude(rows)).unionByName(split(hot_keys.keep(rows)))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a narrow lookup table with one row per join key.

    Supports inner, left, semi and anti joins. Broadcasts ``lookup`` if its measured size allows, and
    otherwise falls back to ``skewed_join``. ``lookup`` is read twice, so it should be materialized.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return skewed_join(rows, lookup, keys, how)


def skewed_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, using a broadcast join for hot keys and a shuffle join for the rest."""
    keys = list(keys)
    hot_keys = _HotKeys.find(rows, keys)
    if hot_keys is None:
        return rows.join(lookup, keys, how)
    shuffle_joined = hot_keys.exclude(rows).join(lookup, keys, how)
    return shuffle_joined.unionByName(
        hot_keys.keep(rows).join(F.broadcast(hot_keys.keep(lookup)), keys, how)
    )


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` lookup join on wide rows, shuffling only likely matches.

    If ``lookup`` is too large to broadcast, a Bloom filter of its keys is broadcast instead. As the
    filter saturates, more false positives reach the exact join, but the result is unchanged.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError("how must be left_semi or left_anti")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    key_hash = _key_hash(rows, keys)
    word_index = F.pmod(
        key_hash,
        F.lit(max(_get_int_conf(lookup, BROADCAST_SETTING, BROADCAST_ROWS), 1)),
    )
    # Each key sets three bits in one 64-bit word; each position comes from six high bits of its hash.
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("sieve_word")).agg(
            F.bit_or(mask).alias("sieve_bits")
        )
    )
    may_match = (word_index == bloom_filter["sieve_word"]) & (
        bloom_filter["sieve_bits"].bitwiseAND(mask) == mask
    )
    joined = skewed_join(
        rows.join(F.broadcast(bloom_filter), may_match, "left_semi"), lookup, keys, how
    )
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(rows.join(F.broadcast(bloom_filter), may_match, how))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is within the broadcast row and byte limits."""
    size_exprs = [
        f"nvl(sum(octet_length(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, size_bytes = df.selectExpr(
        "count(*)", " + ".join(["0", *size_exprs])
    ).first()
    return (
        row_count <= _get_int_conf(df, BROADCAST_SETTING, BROADCAST_ROWS)
        and size_bytes <= _BROADCAST_BYTES
    )


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the row count above which a key is hot, as configured in the SparkSession of ``rows``."""
    return _get_int_conf(rows, HOT_KEY_SETTING, HOT_KEY_ROWS)


@dataclass(frozen=True)
class _HotKeys:
    """Hashes of the detected hot keys. A hash collision only causes an extra key to be treated as hot."""

    key_hash: Column
    hashes: DataFrame

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "_HotKeys | None":
        key_hash = _key_hash(rows, keys)
        fraction = _SAMPLED_ROWS_PER_HOT_KEY / max(
            get_hot_key_threshold(rows), _SAMPLED_ROWS_PER_HOT_KEY
        )
        key_counts = (
            rows.select(key_hash.alias("hot_hash"))
            .sample(fraction, seed=0)
            .groupBy("hot_hash")
            .count()
        )
        candidates = materialize(
            key_counts.filter(F.col("count") > get_hot_key_threshold(rows) * fraction)
        )
        (hot_row_count,) = candidates.agg(F.sum("count")).first()
        if hot_row_count is None:
            return None
        return cls(
            key_hash,
            candidates.filter(F.col("count") * _MOST_HOT_KEYS >= hot_row_count).select(
                "hot_hash"
            ),
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(self.hashes),
            self.key_hash == self.hashes["hot_hash"],
            "left_semi",
        )

    def exclude(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(self.hashes),
            self.key_hash == self.hashes["hot_hash"],
            "left_anti",
        )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, casting to their types in ``rows`` so hashes match across tables with different types."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _get_int_conf(rows: DataFrame, name: str, default: int) -> int:
    return int(rows.sparkSession.conf.get(name, str(default)))
