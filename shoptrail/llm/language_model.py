"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Texts are tokenized on whitespace, with A-Z lowercased and an end token appended. Spark counts every
n-gram in the training texts without pruning: one shuffle assigns token ids, one aggregates the
highest-order n-grams, and one per lower order derives its counts from the order above. Every step is
partitioned by the hash of the whole n-gram, so frequent words or contexts don't cause skew.

Counts are stored as sorted hash arrays that workers memory-map, so scoring needs no shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import arrays, tallies
from shoptrail.llm.hash_arrays import HashTable, HashTableBuilder, write_shard
from shoptrail.llm.text import (
    Words,
    flat_map_texts,
    select_result_fields,
    make_struct_array,
    make_text_udf,
)
from shoptrail.llm.workers import share
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import new_scratch_path

# Reserved token ids, the first id available to words, and the sentinel hash of the end token.
_UNKNOWN, _BEGIN, _FIRST_WORD = 0, 1, 2
_END_HASH = 0

# Each n-gram has five counts. The first is its adjusted count: the raw count for the highest order,
# otherwise the number of distinct preceding tokens. The rest describe it as a context: the sum of its
# continuations' adjusted counts, and how many of them have a count of 1, 2, and 3 or more.
_NUM_COUNT_FIELDS = 5

# Fallback discounts for when the corpus is too small or too repetitive to estimate them.
_DEFAULT_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]

_COUNTING_BLOCK_BYTES = 4 << 20
_SCORING_BLOCK_BYTES = 2 << 20

# Estimated bytes of text per distinct word, used to size the vocabulary shards.
_BYTES_PER_NEW_WORD = 64

_MANIFEST = "model.json"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LanguageModel:
    """References to the stored count tables, plus the summary statistics needed for scoring.

    ``vocabulary`` maps a token to its count and id. ``ngrams`` and ``discounts`` have one entry per
    order starting at 1, and ``root`` holds the context counts of the empty n-gram.
    """

    vocabulary: HashTable
    ngrams: list[HashTable]
    discounts: list[list[float]]
    root: list[int]
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model that ``train_language_model`` saved to ``folder``."""
        fields = json.loads(Folder(spark, folder).read_text(_MANIFEST))
        vocabulary, *ngrams = (
            HashTable(**table)
            for table in [fields.pop("vocabulary"), *fields.pop("ngrams")]
        )
        return cls(vocabulary, ngrams, **fields)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's total and in-vocabulary token counts and its unigram and n-gram log10 probabilities."""
        token_counts, ids, bounds = _lookup_tokens(texts, self.vocabulary)
        padded_ids, positions = _pad_token_ids(ids, bounds, len(self.ngrams) - 1)
        probability = np.full(len(ids), 1 / (self.distinct_tokens + 1))
        context = np.array(self.root)[:, None]
        orders = zip(
            arrays.ngram_hashes(padded_ids, len(self.ngrams)),
            self.ngrams,
            map(np.array, self.discounts),
        )
        for context_length, (hashes, table, discounts) in enumerate(orders):
            counts = table.lookup(hashes)
            adjusted_counts = counts[0][positions - context_length]
            mass = (
                adjusted_counts
                - discounts[np.minimum(adjusted_counts, 3)]
                + (discounts[1:] @ context[1:]) * probability
            )
            probability = np.where(
                context[0] > 0,
                mass / np.maximum(context[0], adjusted_counts.clip(1)),
                probability,
            )
            context = counts[1:].T.take(positions - context_length - 1, axis=0).T
        unigram_probability = (token_counts + 1) / (
            self.train_tokens + self.distinct_tokens + 1
        )
        return make_struct_array(
            n_tokens=np.diff(bounds),
            n_known=arrays.reduce_lists(np.add, ids != _UNKNOWN, bounds),
            base_score=arrays.reduce_lists(
                np.add, np.log10(unigram_probability), bounds
            ),
            score=arrays.reduce_lists(np.add, np.log10(probability), bounds),
        )


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_entries: int = 750_000,
    fan_out: int = tallies.FAN_OUT,
) -> LanguageModel:
    """Count the n-grams of up to ``order`` tokens in all rows, and store them in a new ``folder``.

    The folder defaults to a path in the shared scratch space and must be accessible to the workers.
    Each task holds about ``shard_entries`` n-grams at a time and shuffles them to at most about ``fan_out``
    tasks; neither setting affects the counts. Input rows are not deduplicated.
    """
    spark = documents.sparkSession
    model_folder = Folder(spark, folder or new_scratch_path(spark, "language-model"))
    if model_folder.names(_MANIFEST):
        raise FileExistsError(f"{model_folder.path} already holds a model")
    builders = [
        HashTableBuilder(model_folder, f"{length}-grams" if length else "words")
        for length in range(order + 1)
    ]
    vocabulary, train_tokens, distinct_tokens = _count_tokens(
        documents, builders[0], shard_entries, fan_out
    )
    # Shard count per order. Unigrams are far fewer than higher-order n-grams, which are bounded by the token count.
    shard_counts = [
        0,
        len(vocabulary.files),
        *[max(train_tokens // shard_entries + 1, len(vocabulary.files))] * (order - 1),
    ]
    routes = [tallies.route(count, fan_out) for count in shard_counts]
    shared_vocabulary = share(vocabulary)

    def count_ngrams(block: pa.RecordBatch) -> pa.RecordBatch:
        _, ids, bounds = _lookup_tokens(block["text"], shared_vocabulary.value)
        padded_ids, positions = _pad_token_ids(ids, bounds, order - 1)
        keys = [padded_ids[positions - offset] for offset in reversed(range(order))]
        return tallies.partition_tally(
            np.stack([*keys, np.ones_like(ids)]), order, routes[order]
        )

    rows = flat_map_texts(
        documents, count_ngrams, tallies.SCHEMA, _COUNTING_BLOCK_BYTES
    )
    for length in range(order, 0, -1):
        store_shard = partial(_store_ngrams, builders[length].folder, routes, length)
        rows = tallies.merge_shards(rows, length, routes[length], store_shard)
    reports = _collect_reports(rows)
    ngrams = []
    discounts = []
    for length in range(1, order + 1):
        order_reports = [report for report in reports if report["length"] == length]
        ngrams.append(
            _finalize_table(
                builders[length],
                shard_counts[length],
                1 if length == order else _NUM_COUNT_FIELDS,
                order_reports,
            )
        )
        discounts.append(_estimate_discounts(_sum_report_field(order_reports, "rare")))
    root = _sum_report_field(
        [report for report in reports if report["length"] == 1], "context"
    )
    model = LanguageModel(
        vocabulary, ngrams, discounts, root, train_tokens, distinct_tokens
    )
    model_folder.create_text(_MANIFEST, json.dumps(asdict(model)))
    return model


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per document.

    ``score`` is the text's log10 probability, and ``base_score`` is the same under an add-one smoothed
    unigram model. Both models map all out-of-vocabulary words to a single unknown token. A null or empty
    text consists of just the end token. A model trained on no texts assigns probability 1 to everything.
    """
    shared_model = share(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return shared_model.value.score(texts)

    fields = "n_tokens long, n_known long, base_score double, score double"
    scored = select_result_fields(
        documents, make_text_udf(score_texts, fields, _SCORING_BLOCK_BYTES)("text")
    )
    return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts)
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH)
    return hashes.view(np.int64), arrays.bounds_of(words.counts + 1)


def _lookup_tokens(
    texts: pa.Array, vocabulary: HashTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's training count and id, plus the boundary offsets of the texts."""
    tokens, bounds = _hash_tokens(texts)
    return *vocabulary.lookup(arrays.hash_columns([tokens])), bounds


def _pad_token_ids(
    ids: np.ndarray, bounds: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with begin tokens; return the padded ids and the original tokens' positions in them."""
    positions = np.arange(len(ids)) + padding * (arrays.owners(np.diff(bounds)) + 1)
    padded_ids = np.full(len(ids) + padding * (len(bounds) - 1), _BEGIN)
    padded_ids[positions] = ids
    return padded_ids, positions


def _count_tokens(
    documents: DataFrame, builder: HashTableBuilder, shard_entries: int, fan_out: int
) -> tuple[HashTable, int, int]:
    (text_bytes,) = documents.agg(F.sum(F.octet_length("text"))).first()
    estimated_vocab_size = (text_bytes or 0) // _BYTES_PER_NEW_WORD
    num_shards = max(
        estimated_vocab_size // shard_entries + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    folder = builder.folder
    route = tallies.route(num_shards, fan_out)

    def count_tokens(block: pa.RecordBatch) -> pa.RecordBatch:
        tokens, _ = _hash_tokens(block["text"])
        return tallies.partition_tally(
            np.stack(np.unique(tokens, return_counts=True)), 1, route
        )

    def store_tokens(
        shard: int, hashes: np.ndarray, tally: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        # Frequent tokens get low ids, which makes n-grams compress well.
        ranks = np.argsort(np.argsort(-tally[1], kind="stable"))
        values = np.stack([tally[1], _FIRST_WORD + ranks * num_shards + shard])
        file = write_shard(folder, num_shards, hashes, values, compact=False)
        yield _build_shard_report(
            shard, file=file, tokens=int(tally[1].sum()), distinct=len(hashes)
        )

    rows = flat_map_texts(
        documents, count_tokens, tallies.SCHEMA, 2 * _COUNTING_BLOCK_BYTES
    )
    reports = _collect_reports(tallies.merge_shards(rows, 1, route, store_tokens))
    total_tokens, distinct_tokens = (
        sum(report[name] for report in reports) for name in ("tokens", "distinct")
    )
    return (
        _finalize_table(builder, num_shards, 2, reports),
        total_tokens,
        distinct_tokens,
    )


def _store_ngrams(
    folder: str,
    routes: list[tallies.Route],
    length: int,
    shard: int,
    hashes: np.ndarray,
    tally: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Write one shard, then yield its report and each n-gram's contributions to its suffix and context counts."""
    file = write_shard(folder, routes[length][-1], hashes, tally[length:], compact=True)
    *tokens, adjusted_counts = tally[: length + 1, tally[length] > 0]
    context_counts = [
        adjusted_counts,
        adjusted_counts == 1,
        adjusted_counts == 2,
        adjusted_counts > 2,
    ]
    zeros = np.zeros(len(adjusted_counts), bool)
    counts_of_counts = [int((adjusted_counts == count).sum()) for count in (1, 2, 3, 4)]
    yield _build_shard_report(
        shard,
        file=file,
        length=length,
        rare=counts_of_counts,
        context=[int(row.sum()) for row in context_counts],
    )
    if length > 1:
        for rows in (
            [*tokens[1:], ~zeros, *[zeros] * len(context_counts)],
            [*tokens[:-1], zeros, *context_counts],
        ):
            yield tallies.partition_tally(
                np.stack(rows), length - 1, routes[length - 1]
            )


def _build_shard_report(shard: int, **fields: object) -> pa.RecordBatch:
    return tallies.report(shard, json.dumps({"shard": shard, **fields}))


def _collect_reports(rows: DataFrame) -> list[dict]:
    """Run the counting job with shuffle file cleanup enabled, and collect one small report per written file."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return [json.loads(row.report) for row in rows.select("report").collect()]
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _sum_report_field(reports: list[dict], name: str) -> list[int]:
    return [sum(report[name][position] for report in reports) for position in range(4)]


def _finalize_table(
    builder: HashTableBuilder, num_shards: int, width: int, reports: list[dict]
) -> HashTable:
    files = {report["shard"]: report["file"] for report in reports}
    return builder.finish([files.get(shard) for shard in range(num_shards)], width)


def _estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = [
        count
        - (count + 1) * scale * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return [0.0, *estimates] if min(estimates) > 0 else _DEFAULT_DISCOUNTS
