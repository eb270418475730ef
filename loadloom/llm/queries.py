"""Predefined ``(spark, folder)`` queries on a corpus folder with ``documents``, ``labels``, ``pages``, ``embeddings``.

Large outputs such as token ids and payloads are reported as digests, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm import bpe, packing, top_k
from loadloom.llm.html_extraction import extract_main_text
from loadloom.llm.jaccard_join import JaccardJoin
from loadloom.llm.quality_classifier import (
    QualityClassifier,
    score_quality,
    train_quality_classifier,
)
from loadloom.llm.quality_rules import apply_rules, learn_rules
from loadloom.llm.secret_scan import BASE_RULES, find_secrets
from loadloom.llm.token_ids import TOKEN_ID_DTYPE, resolve_vocabulary_path
from loadloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from loadloom.llm.warc import WarcArchive
from loadloom.runtime import shared_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# Holdout sets: these documents are excluded from training so that each classifier can be evaluated on them.
_QUALITY_HOLDOUT_PREDICATE = "coalesce(crc32(cast(doc_id AS string)) % 5 = 0, false)"
_TOXICITY_HOLDOUT_PREDICATE = "coalesce(crc32(cast(doc_id AS string)) % 3 = 1, false)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use the cores; text processing costs far more than a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _read_training_data(
    spark: SparkSession, folder: str, label_col: str, holdout_predicate: str = "false"
) -> tuple[DataFrame, DataFrame]:
    labels = (
        read_table(spark, folder, "labels")
        .filter(f"NOT {holdout_predicate}")
        .select("doc_id", F.col(label_col).alias("label"))
    )
    return read_table(spark, folder, "documents"), labels


def fit_quality_model(spark: SparkSession, folder: str) -> QualityClassifier:
    """Fit the quality classifier on the corpus labels, holding out one fifth."""
    return train_quality_classifier(
        *_read_training_data(spark, folder, "quality", _QUALITY_HOLDOUT_PREDICATE)
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the corpus labels, holding out one third."""
    return train_toxicity_model(
        *_read_training_data(spark, folder, "toxic", _TOXICITY_HOLDOUT_PREDICATE)
    )


def _pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.split_documents(
        docs,
        resolve_vocabulary_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each document piece in 1024-token sequences, with a checksum of its token ids."""
    return packing.pack_pieces(_pieces(docs).drop("ids"), SEQUENCE_TOKENS).pieces


def build_packing_plan_with_tokens(docs: DataFrame) -> DataFrame:
    """Like :func:`build_packing_plan`, but include each piece's ``ids`` so sequences can be read without the texts."""
    return packing.pack_pieces(_pieces(docs), SEQUENCE_TOKENS).pieces


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text with boilerplate removed, and its length in code points."""
    pages = ensure_parallelism(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS))
    return bpe.round_trip(_read_texts(spark, folder), ranks).select(
        "doc_id",
        F.expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _to_predictions(
    scored_df: DataFrame, holdout_predicate: str, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        F.expr(holdout_predicate).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    scored_df = score_quality(
        _read_texts(spark, folder), fit_quality_model(spark, folder)
    )
    return _to_predictions(scored_df, _QUALITY_HOLDOUT_PREDICATE, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored_df = score_toxicity(
        _read_texts(spark, folder), fit_toxicity_model(spark, folder)
    )
    return _to_predictions(scored_df, _TOXICITY_HOLDOUT_PREDICATE, TOXICITY_THRESHOLD)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_table(spark, folder, "documents")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Bin-pack all documents into training sequences, returning one row per piece."""
    return build_packing_plan(_read_texts(spark, folder))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic statistics and the results of the fixed and learned quality rules."""
    scored_df = apply_rules(
        _read_texts(spark, folder),
        learn_rules(*_read_training_data(spark, folder, "quality")),
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *stat_cols, "base_failed", "kept", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, with vectors quantised in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k.search(
        top_k.build_index(vectors, scale=64),
        vectors.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


NEAREST_EMBEDDINGS_SQL = """
    WITH quantised AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
          FROM quantised q JOIN quantised c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id)
    QUALIFY rank <= 20"""


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, storing duplicate payloads as revisit records, then read the records back."""
    archive = WarcArchive(spark, shared_path(spark, "archive"))
    archive.write(read_table(spark, folder, "pages"))
    is_revisit = F.col("record_type") == "revisit"
    return archive.read(archive.index()).select(
        "page_id",
        F.when(is_revisit, F.col("content_length"))
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, F.col("digest"))
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', original, NULL) AS refers_to
    FROM (SELECT *, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads)"""


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
