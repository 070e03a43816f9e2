"""Token counting with a content-addressed cache, so that each distinct text is tokenized only once.

The cache is a Parquet table of content digests and counts, partitioned by a digest of the tokenizer.
Each run joins the document digests to it, tokenizes the deduplicated cache misses, and appends their
counts. Entries are immutable, so an interrupted or retried run leaves at worst harmless duplicates.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.pieces import SPACE_MARK
from shoptrail.llm.text import make_text_udf, sanitize_text
from shoptrail.llm.workers import share
from shoptrail.operators.skew import skewed_join
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import materialize, new_scratch_path

# Bump this whenever a change here could alter a count or a digest. Doing so invalidates all cached entries.
_CACHE_FORMAT = 1

# Broadcast the missing digests up to this many, so that only their texts are shuffled.
_BROADCAST_MISSES = 100_000


@dataclass(frozen=True)
class Tokenizer:
    """The content of a sentencepiece ``.model`` or a tokenizers ``.json`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "Tokenizer":
        file = Path(path)
        if file.suffix not in (".model", ".json"):
            raise ValueError(f"{path} is neither a .model nor a .json file")
        return cls(file.suffix, file.read_bytes())

    @cached_property
    def version(self) -> str:
        """A digest of everything but the text that affects a count: the file, library version and cache format."""
        library = sentencepiece if self.suffix == ".model" else tokenizers
        version_prefix = f"{_CACHE_FORMAT} {library.__name__} {library.__version__} "
        return hashlib.sha256(version_prefix.encode() + self.content).hexdigest()

    def normalized(self, text: Column) -> Column:
        """Canonicalize texts that this tokenizer treats as identical; any further normalization would be unsafe."""
        if self.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            probe_text = "  a  b  "
            if model.normalize(probe_text) == model.normalize(
                probe_text.replace(" ", SPACE_MARK)
            ):
                return F.replace(sanitize_text(text), F.lit(SPACE_MARK), F.lit(" "))
        return sanitize_text(text)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``cached`` (whether an earlier run cached the count).

    Counts match the tokenizer library's, without added special tokens, truncation or padding; a null or
    empty text has 0 bytes and 0 tokens. ``cache_dir`` defaults to a new directory in the shared scratch
    space. The cache supports only one writer per tokenizer at a time.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.read(tokenizer_path)
    cache = (
        Folder(spark, cache_dir or new_scratch_path(spark, "token-counts"))
        / f"tokenizer={tokenizer.version}"
    )
    contents = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokenizer.normalized(F.col("text")).alias("content"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    digests = materialize(contents.drop("content"))
    cached_counts = _entries(cache)
    misses = materialize(
        digests.select("digest").distinct().join(cached_counts, "digest", "left_anti")
    )
    if n_misses := misses.count():
        if n_misses <= _BROADCAST_MISSES:
            texts = _deduplicate_contents(
                contents.join(F.broadcast(misses), "digest", "left_semi")
            )
        else:
            texts = _deduplicate_contents(contents).join(misses, "digest")
        new_counts = texts.select(
            "digest", _make_token_count_udf(tokenizer)("content").alias("n_tokens")
        )
        new_counts.write.mode("append").parquet(cache.path)
    counts = materialize(
        _entries(cache)
        .join(digests.select("digest").distinct(), "digest")
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
        .join(misses.withColumn("cached", F.lit(False)), "digest", "left")
        .fillna(True)
    )
    return skewed_join(digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _entries(cache: Folder) -> DataFrame:
    if not cache.last_name("*.parquet"):
        return cache.spark.sql(
            "SELECT binary(NULL) AS digest, 0L AS n_tokens WHERE false"
        )
    return cache.spark.read.schema("digest binary, n_tokens long").parquet(cache.path)


def _deduplicate_contents(contents: DataFrame) -> DataFrame:
    """Deduplicate by digest. Map-side aggregation keeps heavily duplicated texts from becoming hot keys."""
    return contents.groupBy("digest").agg(F.first("content").alias("content"))


def _make_token_count_udf(tokenizer: Tokenizer) -> Callable[[str], Column]:
    broadcast_tokenizer = share(tokenizer)

    def token_count(texts: pa.Array) -> pa.Array:
        encode = _get_encoder(broadcast_tokenizer.value)
        return pa.array(
            np.fromiter((len(encode(text)) for text in texts.to_pylist()), np.int64)
        )

    return make_text_udf(token_count, "long")


@lru_cache(maxsize=2)
def _get_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    if tokenizer.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.content
        ).encode
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()
    return lambda text: model.encode(text, add_special_tokens=False).ids
