"""Jobs that run each corpus operator over a whole data directory, with production settings.

Jobs that train a model hold out one fold of the documents, and flag it in ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import pieces
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.jaccard import Similarity, near_duplicate_groups
from shoptrail.llm.language_id import identify_languages, train_language_id
from shoptrail.llm.language_model import score_documents, train_language_model
from shoptrail.llm.licences import scan_licences
from shoptrail.llm.quality import score_quality, train_quality
from shoptrail.llm.tables import Corpus, default_tokenizer
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.toxicity import score_toxicity, train_toxicity
from shoptrail.llm.training import in_fold


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by at least 85% Jaccard similarity of their four-word shingles."""
    return near_duplicate_groups(
        Corpus(spark, data_dir).documents(), Similarity(shingle_words=4, percent=85)
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence family, and report all confirmed families and finding counts."""
    return scan_licences(Corpus(spark, data_dir).documents()).selectExpr(
        *("doc_id", "licence", "probability"),
        "array_join(licences, ',') AS licences",
        "size(findings) AS n_findings",
        "size(filter(findings, it -> it.confirmed)) AS n_confirmed",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Kneser-Ney trigram model trained on 6/7 of the corpus."""
    documents = Corpus(spark, data_dir).documents()
    held_out = in_fold(7, 2)
    model = train_language_model(documents.filter(~held_out))
    scored = score_documents(documents, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    columns = [
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return _with_held_out_flag(scored.select(columns), held_out)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the ``lang`` labels of 80% of the documents."""
    documents = Corpus(spark, data_dir).documents()
    held_out = in_fold(5, 0)
    return _with_held_out_flag(
        identify_languages(documents, train_language_id(documents.filter(~held_out))),
        held_out,
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    cache_dir: str | None = None,
    context_tokens: int = 4096,
) -> DataFrame:
    """Count every document's tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        Corpus(spark, data_dir).documents(),
        tokenizer_path or default_tokenizer(),
        cache_dir,
    )
    over_limit = (F.col("n_tokens") > context_tokens).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained on 75% of the labels."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    model = train_quality(corpus.documents(), corpus.labels().filter(~held_out))
    return _with_held_out_flag(score_quality(corpus.documents(), model), held_out)


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of both results for comparison across runs."""
    return pieces.round_trip(
        Corpus(spark, data_dir).documents(), model_path or default_tokenizer()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "lossless",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 80% of the labels."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(corpus.documents(), corpus.labels().filter(~held_out))
    return _with_held_out_flag(score_toxicity(corpus.documents(), model), held_out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a ten-word window that also appears in a benchmark item."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents(), corpus.benchmark()).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, row_no, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT found.row_no, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.width)) AS word
    FROM windows found JOIN windows item USING (run) WHERE item.is_item AND NOT found.is_item),
totals AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY row_no)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no) WHERE NOT is_item
"""


def _with_held_out_flag(result: DataFrame, held_out: Column) -> DataFrame:
    return result.select("doc_id", held_out.alias("held_out"), *result.columns[1:])
