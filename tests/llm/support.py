"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "it's  we'll\n\n  they've 12ab34 ...!? \n",
    "naïve Ünï code   spaces　\u0085x   漢字 🙂🙂 \x00\x1c\x1f",
    "<|endoftext|> is spelled out",
    "again " * 300,
    "x" * 30_000,
]

_SYLLABLES = "ba be ko ku la li mo mu na ne ri ro sa se ti tu".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences and lines of pseudo-words, with short words being the most frequent."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (20, 1, 1, 0.5))[0]
        for word in words
    ).strip()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def create_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return create_df(spark, enumerate(labels), "doc_id long, label int")


def collect_ordered_by_id(df: DataFrame, column: str, id_col: str = "doc_id") -> list:
    """Collect one column as a list, ordered by ``id_col``."""
    return df.select(id_col, column).toArrow().sort_by(id_col)[column].to_pylist()


def load_dataset_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def generate_corrupted_prose(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted test prose: all caps, symbol noise or repeated words."""
    words = generate_prose(seed, n_words).split()
    variants = (
        [f"{w.upper()}!!" for w in words],
        [f"{w}$$#" for w in words],
        [w for w in words[::20] for _ in range(20)],
    )
    return " ".join(variants[seed % 3])
