"""Benchmark contamination detection using Wu-Manber multi-pattern search.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each n-gram of
``window_words`` words in a benchmark item is a pattern; a shorter item is a single pattern.
Patterns are broadcast so that documents can be scanned without a shuffle. A benchmark that
is too large for one broadcast is split into parts, which are searched separately.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.text import (
    ALPHANUMERIC,
    Words,
    select_result_fields,
    make_struct_array,
    make_text_udf,
    sanitize_text,
)
from shoptrail.llm.workers import share
from shoptrail.llm.wu_manber import Patterns
from shoptrail.operators.ordering import with_running_total
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark text compiled and broadcast at once. An item spanning a part boundary may exceed it.
PART_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Match each document against a benchmark with ``item_id`` and ``text`` columns.

    Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``. ``n_hit`` counts the words covered
    by any pattern match. ``spans`` lists the runs of matched words, with a 0-based ``start`` and an
    exclusive ``end``. ``item_ids`` lists the ids of the matching items as sorted strings.

    Null text has no words. Items with no words never match, and items sharing an id are reported once.
    Items with a null id still match but are omitted from ``item_ids``.
    """
    first_search, *other_searches = _build_search_columns(
        benchmark, window_words, part_bytes
    )
    if other_searches:
        other_matches_df = _merge_search_results(documents, other_searches)
        first_matches_df = documents.select(
            "doc_id", _content_hash().alias("content"), first_search.alias("own")
        )
        matches_df = lookup_join(
            materialize(first_matches_df), other_matches_df, ["content"], "left"
        ).selectExpr(
            "doc_id",
            "own.n_words",
            "sort_array(array_union(own.hits, nvl(hits, array()))) AS hits",
            "array_union(own.items, nvl(items, array())) AS items",
        )
    else:
        matches_df = select_result_fields(documents, first_search)
    starts = F.expr(
        "filter(hits, (word, i) -> get(hits, i - 1) IS DISTINCT FROM word - 1)"
    )
    ends = F.expr(
        "filter(hits, (word, i) -> get(hits, i + 1) IS DISTINCT FROM word + 1)"
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.sort_array("items").alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop documents with any benchmark match, as defined by ``find_contamination``."""
    first_search, *other_searches = _build_search_columns(
        benchmark, window_words, part_bytes
    )
    clean_df = documents.filter(F.size(first_search["hits"]) == 0)
    if not other_searches:
        return clean_df
    keyed_df = clean_df.select(
        _content_hash().alias("content"), F.struct("*").alias("row")
    )
    contaminated_df = _merge_search_results(documents, other_searches).select("content")
    return lookup_join(keyed_df, contaminated_df, ["content"], "left_anti").select(
        "row.*"
    )


@dataclass(frozen=True)
class _WindowTable:
    """Inverted index from the distinct n-grams of one length to the ``items`` that contain them."""

    patterns: Patterns
    items: np.ndarray
    bounds: np.ndarray


class BenchmarkIndex:
    """Search index over benchmark items.

    Each pattern length has its own tables, so short items don't limit the shift distance of longer patterns.
    """

    def __init__(self, ids: pa.Array, texts: pa.Array, window_words: int):
        words = Words.split(texts, ALPHANUMERIC)
        ids = ids.dictionary_encode(null_encoding="encode")
        word_ids = (
            words.spelled(np.arange(len(words.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        lengths = np.minimum(words.counts, window_words)
        self._ids, self._windows = ids.dictionary, []
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            counts = words.counts[rows] - length + 1
            starts = arrays.concat_ranges(words.bounds[rows], counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            _, first_indices, ngram_ids = np.unique(
                ngrams, axis=0, return_index=True, return_inverse=True
            )
            postings = np.unique(
                ngram_ids * len(self._ids)
                + np.repeat(ids.indices.to_numpy()[rows], counts)
            )
            ngram_ids, items = np.divmod(postings, len(self._ids))
            patterns = Patterns.compile(words, starts[first_indices], length)
            self._windows.append(
                _WindowTable(patterns, items, arrays.run_bounds(ngram_ids))
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, sorted positions of matched words and matching item ids for each text."""
        words = Words.split(texts, ALPHANUMERIC)
        hashes = words.hashes()
        id_count = max(len(self._ids), 1)
        is_hit = np.zeros(len(hashes), bool)
        matches = [np.empty(0, np.int64)]
        for table in self._windows:
            for positions, patterns in table.patterns.search(words, hashes):
                is_hit[positions[:, None] + np.arange(table.patterns.length)] = True
                rows = np.searchsorted(words.bounds, positions, "right") - 1
                rows, patterns = np.divmod(
                    np.unique(rows * len(table.bounds) + patterns), len(table.bounds)
                )
                item_counts = table.bounds[patterns + 1] - table.bounds[patterns]
                items = table.items[
                    arrays.concat_ranges(table.bounds[patterns], item_counts)
                ]
                matches.append(
                    np.unique(np.repeat(rows, item_counts) * id_count + items)
                )
        rows, items = np.divmod(np.unique(np.concatenate(matches)), id_count)
        item_ids = self._ids.take(items)
        rows = rows[item_ids.is_valid().to_numpy(zero_copy_only=False)]
        hits = np.flatnonzero(is_hit)
        hit_bounds = np.searchsorted(hits, words.bounds)
        hits -= np.repeat(words.bounds[:-1], np.diff(hit_bounds))
        return make_struct_array(
            n_words=words.counts,
            hits=pa.ListArray.from_arrays(hit_bounds, hits.astype(np.int32)),
            items=pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(texts) + 1)), item_ids.drop_null()
            ),
        )


def _build_search_columns(
    benchmark: DataFrame, window_words: int, part_bytes: int
) -> list[Column]:
    """Build one search expression over the ``text`` column for each part of the benchmark."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    (total_bytes,) = items_df.agg(F.sum(item_bytes)).first()
    if (total_bytes or 0) <= part_bytes:
        return [_search(items_df, window_words)]
    parts_df = with_running_total(
        items_df.distinct(), ["item_id", "text"], item_bytes, "bytes"
    )
    parts_df = materialize(
        parts_df.withColumn("part", F.expr(f"(bytes - 1) div {part_bytes}"))
    )
    parts = sorted(row.part for row in parts_df.select("part").distinct().collect())
    return [
        _search(parts_df.filter(F.col("part") == part), window_words) for part in parts
    ]


def _search(items_df: DataFrame, window_words: int) -> Column:
    table = items_df.select("item_id", "text").toArrow()
    index = share(
        BenchmarkIndex(
            table["item_id"].combine_chunks(),
            table["text"].combine_chunks(),
            window_words,
        )
    )

    def search_benchmark(texts: pa.Array) -> pa.Array:
        return index.value.search(texts)

    return make_text_udf(
        search_benchmark, "n_words long, hits array<int>, items array<string>"
    )("text")


def _content_hash() -> Column:
    return F.sha2(sanitize_text(), 256)


def _merge_search_results(documents: DataFrame, searches: list[Column]) -> DataFrame:
    """Merge ``hits`` and ``items`` across searches, returning one row per ``content`` hash with a match."""

    def find_matches(search: Column) -> DataFrame:
        matches_df = documents.select(
            _content_hash().alias("content"), F.inline(F.array(search))
        )
        return materialize(
            matches_df.filter("size(hits) > 0").dropDuplicates(["content"])
        )

    aggs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in ("hits", "items")
    )
    return materialize(
        reduce(DataFrame.union, map(find_matches, searches))
        .groupBy("content")
        .agg(*aggs)
    )
