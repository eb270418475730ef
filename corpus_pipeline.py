"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the classifiers' training
labels. All stages but the last return the columns of ``docs``. Null texts are treated as empty, duplicate rows are
processed identically until deduplication, other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.jaccard_join import JaccardJoin
from loadloom.llm.quality_classifier import keep_high_quality
from loadloom.llm.secret_scan import redact_secrets
from loadloom.llm.toxicity import drop_toxic
from loadloom.runtime import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_high_quality(
        queries.ensure_parallelism(docs),
        queries.fit_quality_model(spark, sf_dir),
        queries.QUALITY_THRESHOLD,
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model flags."""
    return drop_toxic(
        queries.ensure_parallelism(docs),
        queries.fit_toxicity_model(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity (five-word shingles, threshold 0.8) and keep each cluster's smallest id.

    Texts without words are not clustered.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, which is null for a null text. No documents are dropped."""
    return redact_secrets(queries.ensure_parallelism(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk the documents and pack them into 1024-token sequences, one row per chunk with its token ``ids``."""
    return queries.build_packing_plan_with_tokens(queries.ensure_parallelism(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs, _ = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
