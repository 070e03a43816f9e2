"""Small test corpora. All texts, including the toxic and corrupted ones, are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ki ku ta ti tu na ni nu ha hi".split(),
    "south": "bo bé lo lé mo mé ro ré vo za".split(),
    "east": "да ди ле ло ма ми ру со".split(),
}

INSULTS = ["idiot", "moron", "worthless", "pathetic"]

# Null, empty and blank texts, unusual whitespace, scripts and marks, and very long words and texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!!",
    "  Two  Spaces and others ",
    "İstanbul ÉCOLE école ǅ ß é \x00 �",
    "中文没有空格，但是有标点。🙂🧿",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁marked▁",
    "ab" * 30_000,
    " ".join(f"w{i % 9973}" for i in range(220_000)),
]

# Column names that collide with those the operators add.
CONFLICTING_COLUMNS = (
    "score predicted result digest content size summary version row rows n_tokens n_bytes fingerprint hits own "
    "ids text_bytes label bytes toxic quality findings words paragraph component_id stays copies cached"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(
    chance: random.Random, num_words: int, language: str = "north"
) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(chance.choices(SYLLABLES[language], k=chance.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def insulting(chance: random.Random, text: str) -> str:
    """Insert two insults at random positions in the text."""
    words = text.split(" ")
    for insult in chance.sample(INSULTS, 2):
        words.insert(chance.randrange(len(words)), insult)
    return " ".join(words)


def damaged(chance: random.Random, text: str) -> str:
    """Apply one random corruption: all caps, menu separators, symbol noise or a single repeated word."""
    words = text.split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return chance.choice(variants)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create ``EDGE_CASE_TEXTS`` documents numbered from 0, plus a duplicate of row 3, a null ID and conflicting columns."""
    df = make_documents(
        spark, [*EDGE_CASE_TEXTS, "x", "no id"], [*range(len(EDGE_CASE_TEXTS)), 3, None]
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def validate_edge_case_results(result_df: DataFrame) -> dict[int | None, Row]:
    """Validate a result computed from ``make_edge_case_documents`` and return its rows keyed by ``doc_id``.

    Asserts one row per input document, unique column names and identical results for duplicates.
    """
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and len(set(result_df.columns)) == len(
        result_df.columns
    )
    first, second = (row for row in rows if row.doc_id == 3)
    assert first == second
    return {row.doc_id: row for row in rows}


def collect_by_doc_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def write_corpus(
    data_dir: Path, documents: list[tuple], labels: list[tuple], benchmark: list[tuple]
) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet and return its path.

    Documents are (doc_id, text, lang), labels are (doc_id, quality, toxic) and benchmark rows are (item_id, text).
    """
    tables = {
        "documents": (
            documents,
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
