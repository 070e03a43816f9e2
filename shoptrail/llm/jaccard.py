"""Exact Jaccard similarity self-join over document word shingles, using signature trees.

A single tree over the whole corpus would not fit in one task, and the bitmaps near its root would
be saturated. Spark therefore partitions the shingle sets into cells (candidate buckets) such that
any two similar sets share a cell, then joins each cell using ``signature_tree``:

1. Documents with identical sets are deduplicated to one representative.
2. Prefix filtering: similar sets must share one of their rarest shingles. Sets that share such a
   shingle are assigned to the cell of their lowest id. Most sets share none and are pruned here.
3. Large cells are split into tiles, and each tile pair is a task of bounded size. A pair of sets
   that shares several cells is counted only in the first.
4. Counting links among n near-duplicates takes O(n^2) comparisons, but grouping them doesn't. When
   only grouping, a large cell's tiles are compared with its first tile, and then the sets outside
   its largest connected component are compared with all others.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. The tuning limits in this
module affect only the execution plan, never the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.signature_tree import Sets, find_similar_sets
from shoptrail.llm.text import (
    Words,
    iter_block_slices,
    flat_map_texts,
    make_struct_array,
    make_text_udf,
    sanitize_text,
)
from shoptrail.llm.workers import share
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import lookup_join, prefiltered_join
from shoptrail.sources.scratch import materialize

# A shingle is common if at least this many texts in one block contain it. The most frequent are broadcast.
_COMMON_IN_BLOCK = 3
_COUNTING_BLOCK_BYTES = 4 << 20
_MOST_COMMON_SHINGLES = 1_000_000

# Required overlap per spare probe. Each spare lets a set skip one of its most frequent probes,
# so a quoted passage alone doesn't assign a document to a cell.
_SHARED_PER_SPARE = 12

# Per-set overhead added to the text size, which caps the number of short texts in a tile.
_SET_BYTES = 2048

# Cells with at most this many tiles always get a full all-pairs join.
_FEW_TILES = 4

Links = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Similarity:
    """Join settings. Two documents are linked if their Jaccard similarity is at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive whitespace-delimited words, with A-Z lowercased. A
    shorter text is a single shingle; a text with no words has no shingles and is never linked. Each
    task joins two tiles of about ``tile_bytes`` of text each.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_bytes: int = 2 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, sets = Words.split(texts), []
        hashes_by_width = list(arrays.ngram_hashes(words.hashes(), self.shingle_words))
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            width = min(max(count, 1), self.shingle_words)
            shingles = np.sort(
                hashes_by_width[width - 1][start : start + count - width + 1].view(
                    np.int64
                )
            )
            sets.append(shingles[arrays.run_bounds(shingles)[:-1]])
        return sets


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links`` per document.

    ``component_id`` is the lowest id in the connected component, and ``n_links`` counts directly linked
    documents, including exact duplicates. The list of pairs is never materialized. Rows are deduplicated
    by id; if their texts differ, one with the most shingles is used. Rows with a null id have no links
    and a null component.
    """
    corpus = _Corpus.profile(documents, similarity)
    assignments = corpus.places()
    forest = (
        corpus.forest(_assign_all_pairs_tiles(assignments))
        if count_links
        else _build_forest_from_first_tiles(corpus, assignments)
    )
    linked_sets = materialize(
        corpus.sets.join(
            forest.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .filter("copies > 1 OR links > 0")
        .join(_find_components(forest), "set_id", "left")
        .selectExpr(
            "digest",
            "coalesce(component, set_id) AS component",
            "copies - 1 + nvl(links, 0) AS links",
        )
    )
    grouped = lookup_join(corpus.members, linked_sets, ["digest"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "nvl(links, 0) AS n_links",
    )
    grouped = grouped.union(
        corpus.profiles.filter("doc_id IS NULL").selectExpr(
            "doc_id", "size", "doc_id", "0L"
        )
    )
    return grouped if count_links else grouped.drop("n_links")


def similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, the lower ``other_id``, and their ``jaccard`` similarity.

    Among documents with identical sets, only the lowest id is paired with other sets; each remaining
    duplicate is paired only with that id. Ids are handled as in ``near_duplicate_groups``.
    """
    corpus = _Corpus.profile(documents, similarity)
    duplicated_sets = corpus.sets.filter("copies > 1").select("digest", "set_id")
    duplicates = lookup_join(corpus.members, duplicated_sets, ["digest"]).filter(
        "doc_id > set_id"
    )
    pairs = corpus.join_tiles(
        _assign_all_pairs_tiles(corpus.places()),
        _build_pairs_table,
        "doc_id long, other_id long, jaccard double",
    )
    return pairs.union(duplicates.selectExpr("doc_id", "set_id", "1D"))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the lowest id. All rows with a null id are kept."""
    groups = near_duplicate_groups(documents, similarity, count_links=False)
    row_counts = documents.groupBy("doc_id").agg(F.count("*").alias("rows"))
    duplicates = materialize(
        groups.join(row_counts, "doc_id")
        .selectExpr("doc_id", "doc_id = component_id AS stays", "rows")
        .filter("NOT stays OR rows > 1")
    )
    deduplicated = prefiltered_join(
        documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = prefiltered_join(
            documents, repeated_ids, ["doc_id"], "left_semi"
        )
        representatives = repeated_rows.groupBy("doc_id").agg(
            F.max_by(F.struct("*"), sanitize_text()).alias("row")
        )
        deduplicated = deduplicated.unionByName(representatives.select("row.*"))
    return deduplicated.to(documents.schema.toNullable())


@dataclass(frozen=True)
class _Corpus:
    """Corpus summaries: ``profiles`` per row, ``members`` per id, and ``sets`` per distinct non-empty set."""

    texts: DataFrame
    similarity: Similarity
    profiles: DataFrame
    members: DataFrame
    sets: DataFrame

    @classmethod
    def profile(cls, documents: DataFrame, similarity: Similarity) -> "_Corpus":
        texts = documents.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version")
        )
        common_shingles = share(_find_common_shingles(texts, similarity))

        def profile(block: pa.Array) -> pa.Array:
            return _build_shingle_profiles(block, similarity, common_shingles.value)

        fields = (
            "size long, digest binary, spare int, rare array<long>, cells array<long>"
        )
        summary = make_text_udf(profile, fields)("text").alias("summary")
        profiles = materialize(
            texts.select(
                "doc_id", "version", F.octet_length("text").alias("bytes"), summary
            ).select("doc_id", "version", "bytes", "summary.*")
        )
        members = (
            profiles.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max(F.struct("size", "digest", "version", "bytes")).alias("chosen"))
            .select("doc_id", "chosen.*")
        )
        representative = F.min(
            F.struct(F.col("doc_id").alias("set_id"), "version", "bytes")
        ).alias("lowest")
        sets = (
            members.filter("size > 0")
            .groupBy("digest")
            .agg(representative, F.count("*").alias("copies"))
        )
        return cls(
            texts,
            similarity,
            profiles,
            members,
            materialize(sets.select("digest", "lowest.*", "copies")),
        )

    def forest(self, assignments: DataFrame) -> DataFrame:
        """Run ``_build_spanning_forest`` on each tile pair and materialize the result."""
        return materialize(
            self.join_tiles(
                assignments,
                _build_spanning_forest,
                "set_id long, root long, links long",
            )
        )

    def join_tiles(
        self,
        assignments: DataFrame,
        report: Callable[[pa.Table, Links], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join each tile pair and apply ``report`` to its members and links.

        Each assignment maps a set to a ``tile`` of its cell, which is joined with all tiles numbered below ``reach``.
        """
        by_set = assignments.groupBy("set_id", "version", "copies")
        similarity = self.similarity
        set_assignments = materialize(
            by_set.agg(
                F.collect_list(F.struct("cell", "tile", "reach")).alias("places")
            )
        )
        texts = self.texts.withColumnRenamed("doc_id", "set_id")
        join_keys = ["set_id", "version"]
        members = (
            prefiltered_join(
                texts, set_assignments.select(join_keys), join_keys, "left_semi"
            )
            .dropDuplicates(join_keys)
            .join(set_assignments, join_keys)
            .select(
                "set_id",
                "copies",
                "text",
                F.col("places.cell").alias("cells"),
                F.inline("places"),
            )
            .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
            .select(
                *("cell", "set_id", "copies", "tile"),
                F.least("tile", "partner").alias("left"),
                F.greatest("tile", "partner").alias("right"),
                F.filter("cells", lambda other_cell: other_cell < F.col("cell")).alias(
                    "earlier"
                ),
                sanitize_text().alias("text"),
            )
        )

        def join_tile_pair(rows: pa.Table) -> pa.Table:
            return report(rows, _links(rows, similarity))

        # Set the partition count explicitly, since the cost of a tile pair is not proportional to its size.
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tile_pairs = members.repartition(
            num_partitions, "cell", "left", "right"
        ).groupBy("cell", "left", "right")
        return tile_pairs.applyInArrow(join_tile_pair, schema)

    def places(self) -> DataFrame:
        """Return one row per candidate set and assigned ``cell``, with the cell's tile count in ``tiles``."""
        memberships = self._cells().select("*", F.explode("cells").alias("cell"))
        first_cell = F.array_min("cells")
        # If all sets in a cell have the same earlier first cell, they are already compared there.
        already_compared = (F.min(first_cell) == F.max(first_cell)) & (
            F.min(first_cell) < F.col("cell")
        )
        cells = materialize(
            memberships.groupBy("cell")
            .agg(
                self.tile_count().alias("tiles"),
                ((F.count("*") > 1) & ~already_compared).alias("needed"),
            )
            .filter("needed")
            .drop("needed")
        )
        return lookup_join(memberships.drop("cells"), cells, ["cell"])

    def tile_count(self) -> Column:
        """Return an aggregate expression for the number of tiles a group of sets needs."""
        return F.ceil(F.sum(F.col("bytes") + _SET_BYTES) / self.similarity.tile_bytes)

    def _cells(self) -> DataFrame:
        """Return the sets with more shared probes than spares, with the ``cells`` of the probes not skipped."""
        probes = (
            self.profiles.select("digest", "spare", "rare", "cells")
            .dropDuplicates(["digest"])
            .join(self.sets.select("digest", "set_id"), "digest")
            .select(
                "set_id",
                "spare",
                F.size("rare").alias("rare"),
                F.posexplode(F.concat("rare", "cells")),
            )
            .selectExpr(
                "set_id", "spare", "col AS key", "if(pos >= rare, set_id, NULL) AS salt"
            )
        )
        # Common shingles are already keyed by their cell, so they can be salted to avoid skew.
        probe_window = Window.partitionBy("key", "salt")
        shared_probes = (
            probes.withColumns(
                {
                    "holders": F.count("*").over(probe_window),
                    "lowest": F.min("set_id").over(probe_window),
                }
            )
            .filter("holders > 1 OR salt IS NOT NULL")
            .withColumn("cell", F.expr("if(salt IS NULL, lowest, key)"))
        )
        return materialize(
            shared_probes.groupBy("set_id")
            .agg(
                F.max("spare").alias("spare"),
                F.collect_list(F.struct("holders", "key", "cell")).alias("probes"),
            )
            .filter("size(probes) > spare")
            .selectExpr(
                "set_id",
                "array_distinct(slice(sort_array(probes).cell, 1, size(probes) - spare)) AS cells",
            )
            .join(self.sets.drop("digest"), "set_id")
        )


def _tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), tile_count_col)


def _assign_all_pairs_tiles(assignments: DataFrame) -> DataFrame:
    return assignments.withColumns({"tile": _tile_id("tiles"), "reach": F.col("tiles")})


def _find_components(forest: DataFrame) -> DataFrame:
    return connected_components(forest.select("set_id", "root")).toDF(
        "set_id", "component"
    )


def _build_forest_from_first_tiles(
    corpus: _Corpus, assignments: DataFrame
) -> DataFrame:
    """Build a forest with the same components as the full join, skipping only pairs known to be connected."""
    reach = F.expr(f"if(tile = 0 OR tiles <= {_FEW_TILES}, tiles, 1)")
    forest = corpus.forest(
        _assign_all_pairs_tiles(assignments).withColumn("reach", reach)
    )
    large_cells = assignments.filter(F.col("tiles") > _FEW_TILES)
    if large_cells.isEmpty():
        return forest
    component = F.coalesce("component", "set_id")
    large_cells = materialize(
        large_cells.join(_find_components(forest), "set_id", "left").withColumn(
            "component", component
        )
    )
    component_sizes = large_cells.groupBy("cell", "component").count()
    largest_components = materialize(
        component_sizes.groupBy("cell").agg(
            F.max_by("component", "count").alias("largest")
        )
    )
    flagged = lookup_join(large_cells, largest_components, ["cell"]).withColumn(
        "strays", F.col("component") != F.col("largest")
    )
    residual_tile_counts = materialize(
        flagged.filter("strays")
        .groupBy("cell")
        .agg(corpus.tile_count().alias("stray_tiles"))
    )
    tile = F.when(F.col("strays"), _tile_id("stray_tiles")).otherwise(
        F.col("stray_tiles") + _tile_id("tiles")
    )
    reach = F.expr("stray_tiles + if(strays, tiles, 0)")
    second_pass = lookup_join(flagged, residual_tile_counts, ["cell"]).withColumns(
        {"tile": tile, "reach": reach}
    )
    return forest.union(corpus.forest(second_pass))


@dataclass(frozen=True)
class _CommonShingles:
    """Sorted common shingles, each with its log2 frequency (level) and assigned cell."""

    shingles: np.ndarray
    levels: np.ndarray
    cells: np.ndarray


def _find_common_shingles(texts: DataFrame, similarity: Similarity) -> _CommonShingles:
    def count_common_shingles(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.shingle_sets(block["text"])
        shingles = np.concatenate(sets)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), list(map(len, sets)))
        order = np.argsort(shingles)
        runs = arrays.run_bounds(shingles[order])
        counts = np.diff(runs)
        min_doc_ids = arrays.reduce_lists(np.minimum, doc_ids[order], runs)
        block_counts = pa.record_batch(
            {
                "shingle": shingles[order[runs[:-1]]],
                "holders": counts,
                "cell": min_doc_ids,
            }
        )
        return block_counts.filter(counts >= _COMMON_IN_BLOCK)

    schema = "shingle long, holders long, cell long"
    shingle_levels = materialize(
        flat_map_texts(
            texts.filter("doc_id IS NOT NULL"),
            count_common_shingles,
            schema,
            _COUNTING_BLOCK_BYTES,
        )
        .groupBy("shingle")
        .agg(
            F.log2(F.sum("holders")).cast("tinyint").alias("level"),
            F.min("cell").alias("cell"),
        )
    )
    levels = []
    remaining_capacity = _MOST_COMMON_SHINGLES
    for level, count in sorted(
        shingle_levels.groupBy("level").count().collect(), reverse=True
    ):
        if (remaining_capacity := remaining_capacity - count) >= 0:
            levels.append(level)
    table = (
        shingle_levels.filter(F.col("level").isin(levels)).toArrow().sort_by("shingle")
    )
    # Append a level-0 sentinel so that searchsorted always returns a valid index.
    sentinels = (np.iinfo(np.int64).max, np.int8(0), 0)
    return _CommonShingles(
        *(
            np.append(column.to_numpy(), sentinel)
            for column, sentinel in zip(table.columns, sentinels)
        )
    )


def _build_shingle_profiles(
    texts: pa.Array, similarity: Similarity, common: _CommonShingles
) -> pa.StructArray:
    """Return each text's shingle set size, digest and probes (its first shingles ordered by level and hash).

    A set shares at least ``min_overlap`` shingles with any similar set, so the first shared shingle is
    within the first ``size - min_overlap + 1`` of both. With k spare probes, both prefixes contain the
    first k + 1 shared shingles, so they still overlap after each skips k in any globally consistent order.
    """
    sets = similarity.shingle_sets(texts)
    spare_counts = []
    rare_probes = []
    cells = []
    for shingles in sets:
        min_overlap = -(-similarity.percent * len(shingles) // 100)
        prefix_length = len(shingles) - min_overlap + 1
        indices = np.searchsorted(common.shingles, shingles)
        is_common = common.shingles[indices] == shingles
        rare_probes.append(
            shingles[~is_common][
                : prefix_length + (min_overlap - 1) // _SHARED_PER_SPARE
            ]
        )
        spare_counts.append(max(len(rare_probes[-1]) - prefix_length, 0))
        indices = indices[is_common]
        least_common = indices[
            np.argsort(common.levels[indices], kind="stable")[
                : max(prefix_length - len(rare_probes[-1]), 0)
            ]
        ]
        cells.append(list(set(common.cells[least_common].tolist())))
    return make_struct_array(
        size=pa.array(map(len, sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        spare=pa.array(spare_counts, pa.int32()),
        rare=pa.ListArray.from_arrays(
            arrays.bounds_of(list(map(len, rare_probes))), np.concatenate(rare_probes)
        ),
        cells=pa.array(cells, pa.list_(pa.int64())),
    )


def _links(members: pa.Table, similarity: Similarity) -> Links:
    """Yield (row, row, Jaccard similarity) batches for a tile pair, excluding pairs that share an earlier cell."""
    texts = members["text"].combine_chunks()
    earlier_cells = members["earlier"].combine_chunks()
    shingles = [
        shingle_set
        for block in iter_block_slices(texts)
        for shingle_set in similarity.shingle_sets(texts[block])
    ]
    sets = Sets.of(np.concatenate(shingles), arrays.bounds_of(list(map(len, shingles))))
    cells = Sets.of(
        earlier_cells.flatten().to_numpy(),
        arrays.bounds_of(earlier_cells.value_lengths().to_numpy()),
    )
    left, right = (
        np.flatnonzero(members["tile"].to_numpy() == members[side][0].as_py())
        for side in ("left", "right")
    )
    is_self_join = members["left"][0] == members["right"][0]
    for src, dst, overlap in find_similar_sets(
        sets, left, None if is_self_join else right, similarity.percent
    ):
        jaccard = overlap / (sets.sizes[src] + sets.sizes[dst] - overlap)
        is_new = cells.overlaps(src, dst) == 0 if cells.universe else slice(None)
        yield src[is_new], dst[is_new], jaccard[is_new]


def _build_spanning_forest(members: pa.Table, links: Links) -> pa.Table:
    """Return each linked set's root (lowest connected set id) and linked document count within a tile pair."""
    ids = members["set_id"].to_numpy()
    copies = members["copies"].to_numpy()
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for src, dst, _ in links:
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        while (needs_union := roots[src] != roots[dst]).any():
            src = roots[src[needs_union]]
            dst = roots[dst[needs_union]]
            is_lower = ids[src] < ids[dst]
            roots[np.where(is_lower, dst, src)] = np.where(is_lower, src, dst)
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return pa.table({"set_id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _build_pairs_table(members: pa.Table, links: Links) -> pa.Table:
    empty_indices = np.empty(0, np.int64)
    src, dst, jaccard = map(
        np.concatenate, zip((empty_indices, empty_indices, np.empty(0)), *links)
    )
    pair_ids = members["set_id"].to_numpy()[[src, dst]]
    return pa.table(
        {
            "doc_id": pair_ids.max(axis=0),
            "other_id": pair_ids.min(axis=0),
            "jaccard": jaccard,
        }
    )
