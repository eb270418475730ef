"""Size-limited sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.tasks import sanitise_text
from loadloom.runtime import cached


def sample_balanced_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` ``(turn, label, text)`` rows from ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    Classes 0 and 1 are ordered by id hash and interleaved (``turn`` is the position), so a minority class fills up
    to half of the sample and the result is independent of partitioning. Null or other labels, ids with conflicting
    labels and ids without a document are ignored. Ids are deduplicated, keeping the lexicographically smallest text.
    Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label")
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    class_samples = []
    with cached(valid_labels):
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        for label in (0, 1):
            # Pre-filter by hash; otherwise every task would send its own top ``max_examples`` ids.
            candidates = valid_labels.filter(
                (F.col("label") == label)
                & (sample_key * class_counts.get(label, 0) <= 2 * max_examples + 100)
            )
            class_samples.append(
                candidates.orderBy(sample_key, "doc_id").limit(max_examples).toArrow()
            )
    indexed_samples = [
        ids.append_column("turn", pa.array(2 * np.arange(len(ids)) + label))
        for label, ids in enumerate(class_samples)
    ]
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.concat_tables(indexed_samples).sort_by("turn")[:max_examples]
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return sampled_docs.groupBy("turn", "label").agg(
        F.min(sanitise_text("text")).alias("text")
    )


def collect_examples(
    sample: DataFrame, dtype: np.dtype, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect unpacked ``features`` and labels in ``turn`` order, skipping rows over the remaining byte budget."""
    with cached(sample.select("turn", "label", "features")) as examples:
        selected_positions = []
        for position, size in sorted(
            examples.select("turn", F.length("features")).collect()
        ):
            if size <= max_bytes:
                selected_positions.append(position)
                max_bytes -= size
        positions_df = sample.sparkSession.createDataFrame(
            pa.table({"turn": pa.array(selected_positions, pa.int64())})
        )
        table = examples.join(F.broadcast(positions_df), "turn").toArrow()
    order = np.argsort(table["turn"].to_numpy())
    features = [
        np.frombuffer(packed.as_buffer(), dtype) for packed in table["features"]
    ]
    return [features[index] for index in order], table["label"].to_numpy()[order]


def shuffled_example_indices(n_examples: int, steps: int, seed: int) -> list[int]:
    """Return ``steps`` example indices, reshuffled every epoch, or an empty list if there are no examples."""
    if not n_examples:
        return []
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [rng.permutation(n_examples) for _ in range(steps // n_examples + 1)]
    )[:steps].tolist()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
