"""Corpus preprocessing pipeline: filter toxic and low-quality documents, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The classifiers are trained on that directory's
labelled documents. Every stage except the last filters rows and leaves the columns unchanged.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import decontamination, jaccard, pieces, quality, toxicity
from shoptrail.llm.tables import Corpus, default_tokenizer
from shoptrail.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing insults. Null and empty texts are kept; duplicate rows get the same result."""
    corpus = Corpus(spark, sf_dir)
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(corpus.documents(), corpus.labels())
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as an empty string."""
    corpus = Corpus(spark, sf_dir)
    return quality.drop_low_quality(
        docs, quality.train_quality(corpus.documents(), corpus.labels())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Rows with the same id are deduplicated. Texts with no words and rows with a null id never match.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.Similarity(shingle_words=5, percent=80)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item. Texts with no words are kept."""
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and a ``lossless`` round-trip flag.

    Null or empty text encodes to just the BOS and EOS ids.
    """
    return pieces.round_trip(docs, default_tokenizer()).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
