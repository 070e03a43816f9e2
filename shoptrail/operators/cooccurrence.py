"""Exact co-occurrence counts for product pairs with a support of at least two.

An *entity* (a user or a basket) links two products if both occur in one of its sessions within a
maximum time gap. A pair's support is the number of entities that link it. Sessions are split into
time buckets (the ``cell`` column) as long as that gap. In a non-skewed bucket each row has a small,
bounded number of neighbours, so enumerating its links takes linear time.

A *skewed* bucket, such as a crawler's, has a quadratic number of links, mostly unique to that entity.
There, a product's largest entity may be marked as its *owner*, whose links for that product are not
enumerated. This skips at most one entity per pair, so a pair with a support of two is still generated
as a candidate by the other entity, and the skipped link is then looked up. A product is owned if its
buckets hold more rows than it has elsewhere, which is when lookup is cheaper than enumeration; the
rule follows Chiba and Nishizeki (1985). No counts are capped.

Two skewed buckets with the same products do share a quadratic number of pairs. However, products with
the same occurrences in all skewed buckets form an *equivalence class*: their links there are identical.
When only each product's top-k pairs are needed, the lowest ids in a class are its *representatives*
(the ``leads`` column), and a pair of non-representatives matters only if it has a non-skewed link.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import SESSION_KEYS
from shoptrail.functions.times import (
    MICROSECOND,
    microseconds_since_origin,
    time_bucket,
)
from shoptrail.operators.ordering import top_per_group
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

# A time bucket with more rows than this is treated as skewed.
SKEW_THRESHOLD = 64

# Pair generation for one skewed time bucket is salted across this many tasks.
_SALT_BUCKETS = 32

# Non-skewed sessions are sorted in blocks of this many time buckets.
_CELLS_PER_BLOCK = 24

_CELL_KEYS = [*SESSION_KEYS, "cell"]
_PAIR_KEYS = ["product_a", "product_b"]


def find_cooccurring_pairs(
    df: DataFrame,
    entity_keys: Sequence[str],
    max_gap: timedelta | None = None,
    skew_threshold: int = SKEW_THRESHOLD,
    partners: int | None = None,
) -> DataFrame:
    """Return pairs ``product_a`` < ``product_b`` with their support (``witnesses``), where it is at least two.

    ``df`` must have session and product columns, and ``entity_keys`` is a subset of the session keys.
    If ``max_gap`` is set, two rows are linked only if their ``event_time`` differs by at most that much.
    If ``partners`` is set, a pair may be omitted when it is outside the top ``partners`` of both its
    products, ranked by descending support and then ascending id.
    """
    finder = _LinkFinder(list(entity_keys), max_gap)
    bucketed = finder.in_cells(df)
    skewed_buckets = materialize(
        bucketed.groupBy(_CELL_KEYS).count().filter(F.col("count") > skew_threshold)
    )
    if skewed_buckets.isEmpty():
        return _filter_by_min_support(finder.neighbours(bucketed))

    non_skewed = lookup_join(bucketed, skewed_buckets, _CELL_KEYS, "left_anti")
    # Buckets adjacent to a skewed one go through both paths, so no link across the boundary is lost.
    padded_buckets = materialize(
        finder.toward(skewed_buckets, -1, 0, 1)
        .groupBy(_CELL_KEYS)
        .agg(F.max("count").alias("crowd"))
    )
    occurrences = materialize(
        lookup_join(bucketed, padded_buckets, _CELL_KEYS)
        .groupBy(*_CELL_KEYS, "crowd", "product_id")
        .agg(F.min("clock").alias("first"), F.max("clock").alias("last"))
    )
    entity_products = _summarize_skewed_products(
        occurrences, non_skewed, finder.witness
    )
    if partners is None:
        entity_products = materialize(entity_products.withColumn("leads", F.lit(True)))
    else:
        representatives = finder.leaders(occurrences, partners + 1)
        entity_products = materialize(
            entity_products.join(representatives, "product_id", "left").fillna(False)
        )

    def filter_unowned(condition: str) -> DataFrame:
        return occurrences.join(
            entity_products.filter(f"NOT owns AND {condition}"),
            [*entity_keys, "product_id"],
            "left_semi",
        )

    skewed_links = finder.in_lanes(filter_unowned("leads"), filter_unowned("true"))
    if not entity_products.filter("NOT leads AND NOT owns").isEmpty():
        skewed_links = skewed_links.union(
            finder.in_lanes(filter_unowned("NOT leads"), filter_unowned("leads"))
        )
    candidate_links = materialize(
        finder.neighbours(non_skewed).union(skewed_links).distinct()
    )
    recovered_links = finder.looked_up(
        candidate_links.select(_PAIR_KEYS), occurrences, entity_products
    )
    return _filter_by_min_support(candidate_links.union(recovered_links))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``product_a`` and ``product_b`` swapped."""
    both_directions = F.expr("stack(2, product_a, product_b, product_b, product_a)")
    return pairs.select(
        both_directions.alias(*_PAIR_KEYS),
        *(name for name in pairs.columns if name not in _PAIR_KEYS),
    )


@dataclass(frozen=True)
class _LinkFinder:
    """Strategies for finding links: (entity, product pair) rows, which may include duplicates."""

    witness: list[str]
    reach: timedelta | None

    @property
    def ticks(self) -> int:
        return self.reach // MICROSECOND if self.reach else 0

    def in_cells(self, df: DataFrame) -> DataFrame:
        """Add the time bucket (``cell``) and time in microseconds (``clock``). Both are 0 if ``reach`` is None."""
        if self.reach is None:
            return df.withColumns({"cell": F.lit(0), "clock": F.lit(0)})
        time_column = "event_time"
        return df.withColumns(
            {
                "cell": time_bucket(time_column, self.reach),
                "clock": microseconds_since_origin(time_column),
            }
        )

    def neighbours(self, non_skewed: DataFrame) -> DataFrame:
        """Link each row to the rows up to ``reach`` after it. The window frame spans at most two buckets."""
        # Blocks overlap: the first bucket of a block is also the last bucket of the previous one.
        block_ids = (
            F.floor((F.col("cell") - offset) / _CELLS_PER_BLOCK)
            for offset in self._steps(0, 1)
        )
        lookahead_window = (
            Window.partitionBy(*SESSION_KEYS, "stretch")
            .orderBy("clock")
            .rangeBetween(0, self.ticks)
        )
        return self._links(
            non_skewed.withColumn(
                "stretch", F.explode(F.array_distinct(F.array(*block_ids)))
            )
            .withColumn("near", F.collect_list("product_id").over(lookahead_window))
            .withColumn("product_b", F.explode("near"))
            .withColumnRenamed("product_id", "product_a")
        )

    def leaders(self, occurrences: DataFrame, limit: int) -> DataFrame:
        """Return the ``limit`` lowest product ids in each equivalence class, flagged with ``leads``.

        Equivalent products have the same buckets and timestamps. Timestamps are ignored where a bucket's
        rows and those of its adjacent buckets together span no more than ``reach``.
        """
        spans = occurrences.groupBy(_CELL_KEYS).agg(
            F.min("first").alias("start"), F.max("last").alias("end")
        )
        adjacent_spans = self.toward(spans, -1, 0, 1).groupBy(_CELL_KEYS)
        spread_flags = materialize(
            adjacent_spans.agg(
                (F.max("end") - F.min("start") > self.ticks).alias("spread")
            )
        )
        hash_inputs = [*_CELL_KEYS, F.when(F.col("spread"), F.struct("first", "last"))]
        # Fingerprint each product's set of occurrences with the sums of two independent 64-bit hashes.
        hash_sums = (
            F.sum(F.xxhash64(F.lit(name), *hash_inputs).cast("decimal(20,0)")).alias(
                name
            )
            for name in ("low", "high")
        )
        fingerprints = (
            lookup_join(occurrences, spread_flags, _CELL_KEYS)
            .groupBy("product_id")
            .agg(*hash_sums)
        )
        return top_per_group(
            fingerprints, ["low", "high"], ["product_id"], limit
        ).selectExpr("product_id", "true AS leads")

    def in_lanes(
        self, left_occurrences: DataFrame, right_occurrences: DataFrame
    ) -> DataFrame:
        """Link skewed occurrences with a salted join, matching only from the earlier bucket or lower product id."""
        join_keys = [*_CELL_KEYS, "lane"]
        # The inputs are small relative to the output, so Spark must not coalesce these partitions.
        num_partitions = int(
            left_occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        left = (
            self.toward(_rename_for_pair_side(left_occurrences, "a"), 0, 1)
            .withColumn("lane", F.pmod(F.hash("product_a"), F.lit(_SALT_BUCKETS)))
            .repartition(num_partitions, *join_keys)
        )
        right = _rename_for_pair_side(right_occurrences, "b").withColumn(
            "lane", F.explode(F.lit(list(range(_SALT_BUCKETS))))
        )
        is_forward = (F.col("step") > 0) | (F.col("product_a") < F.col("product_b"))
        return self._links(
            self._in_reach(left.join(right.hint("merge"), join_keys).filter(is_forward))
        )

    def looked_up(
        self, pairs: DataFrame, occurrences: DataFrame, entity_products: DataFrame
    ) -> DataFrame:
        """Look up the skipped owner and non-representative links of ``pairs``, probing from the rarer product."""
        lookup_keys = (
            symmetrize_pairs(pairs)
            .join(
                _rename_for_pair_side(entity_products.filter("owns OR NOT leads"), "a"),
                "product_a",
            )
            .join(
                _rename_for_pair_side(entity_products, "b"),
                [*self.witness, "product_b"],
            )
            .filter("owns_a OR NOT leads_b")
            .selectExpr(
                *self.witness,
                "if(cells_a <= cells_b, product_a, product_b) AS product_a",
                "if(cells_a <= cells_b, product_b, product_a) AS product_b",
            )
            .distinct()
        )
        probes = lookup_keys.join(
            _rename_for_pair_side(occurrences, "a"), [*self.witness, "product_a"]
        )
        matches = self.toward(probes, -1, 0, 1).join(
            _rename_for_pair_side(occurrences, "b"), [*_CELL_KEYS, "product_b"]
        )
        return self._links(self._in_reach(matches))

    def toward(self, df: DataFrame, *offsets: int) -> DataFrame:
        """Replicate each row once per offset, shifting its time bucket by that offset."""
        replicated = df.withColumn("step", F.explode(F.lit(self._steps(*offsets))))
        return replicated.withColumn("cell", F.col("cell") + F.col("step"))

    def _steps(self, *offsets: int) -> list[int]:
        return list(offsets) if self.reach else [0]

    def _in_reach(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(
            F.greatest("first_a", "first_b") - F.least("last_a", "last_b") <= self.ticks
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(F.col("product_a") != F.col("product_b")).select(
            *self.witness,
            F.least(*_PAIR_KEYS).alias("product_a"),
            F.greatest(*_PAIR_KEYS).alias("product_b"),
        )


def _filter_by_min_support(links: DataFrame) -> DataFrame:
    counts = links.distinct().groupBy(_PAIR_KEYS).agg(F.count("*").alias("witnesses"))
    return counts.filter(F.col("witnesses") >= 2)


def _summarize_skewed_products(
    occurrences: DataFrame, non_skewed: DataFrame, entity_keys: list[str]
) -> DataFrame:
    """Return the bucket count (``cells``) and owner flag (``owns``) per entity and product in skewed buckets."""
    entity_sizes = occurrences.groupBy(entity_keys).agg(
        F.struct(F.sum("crowd"), *entity_keys).alias("standing")
    )
    entity_products = (
        occurrences.groupBy(*entity_keys, "product_id")
        .agg(F.count("*").alias("cells"), F.avg("crowd").alias("crowd"))
        .join(entity_sizes, entity_keys)
    )
    product_stats = (
        entity_products.unionByName(
            non_skewed.select("product_id"), allowMissingColumns=True
        )
        .groupBy("product_id", "standing")
        .count()
        .groupBy("product_id")
        .agg(
            F.max("standing").alias("highest"), (F.sum("count") - 1).alias("elsewhere")
        )
    )
    is_owner = (F.col("standing") == F.col("highest")) & (
        F.col("crowd") > F.col("elsewhere")
    )
    return entity_products.join(product_stats, "product_id").select(
        *entity_keys, "product_id", "cells", is_owner.alias("owns")
    )


def _rename_for_pair_side(df: DataFrame, side: str) -> DataFrame:
    """Rename the per-product columns with the suffix for one side of a pair."""
    renames = {
        name: f"{name}_{side}" for name in ("first", "last", "cells", "owns", "leads")
    }
    return df.withColumnsRenamed({"product_id": f"product_{side}", **renames})
