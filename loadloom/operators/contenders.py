"""Streaming sliding windows that avoid replicating each reading into every overlapping window.

Spark uses a sort-based aggregate to select a whole reading. Most replicas would be sorted needlessly, because the same
window contains a later reading from the same VM. Each task prunes those first, in chunks of bounded size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType

from loadloom.functions.clock import MICROS_PER_SECOND, floor_div, format_interval
from loadloom.schemas import SMALL_INTEGER, TEXT, TIME

ROWS_PER_RUN = 500_000
_OUTPUT_BATCH_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]


def select_window_candidates(
    readings: DataFrame,
    size: int,
    slide: int,
    tiebreak: str,
    shift_micros: int = 0,
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Assign each reading to every ``window`` where it may be its VM's latest, or its latest with a non-null CPU.

    Readings must have a time and VM ID, and are ordered by event time, ``tiebreak`` and CPU. For each VM and window,
    ``weight`` sums to the original reading count. A watermark on ``event_time`` propagates to the window.
    """
    projected = readings.select(
        *dict.fromkeys(["vm_id", "event_time", tiebreak, "avg_cpu"])
    )
    window = F.window(
        "event_time",
        format_interval(size),
        format_interval(slide),
        f"{shift_micros} microseconds",
    )
    tiebreak_type = readings.select(tiebreak).schema[0].dataType
    arrow_order_matches = tiebreak in readings.columns and (
        isinstance(tiebreak_type, NumericType) or tiebreak_type in (TEXT, TIME)
    )
    if size % slide or not arrow_order_matches:
        return readings.withColumns({"window": window, "weight": F.lit(1)})
    schema = StructType(
        [*projected.schema, StructField("weights", ArrayType(SMALL_INTEGER))]
    )
    candidates = projected.mapInArrow(
        _make_candidate_filter(
            size // slide,
            slide * MICROS_PER_SECOND,
            shift_micros,
            tiebreak,
            rows_per_run,
        ),
        schema,
    )
    window_index = floor_div(
        F.unix_micros("window.end") - F.unix_micros("event_time") - 1,
        slide * MICROS_PER_SECOND,
    ).cast("int")
    windows = candidates.withColumn("window", window).filter(
        window_index < F.size("weights")
    )
    return windows.withColumn("weight", F.get("weights", window_index)).drop("weights")


def _make_candidate_filter(
    panes_per_window: int,
    pane_micros: int,
    shift_micros: int,
    tiebreak: str,
    rows_per_run: int,
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that keeps candidates and adds ``weights``, one per candidate window, earliest first.

    The functions are nested so that they are serialized with the task and executors do not need this package installed.
    """

    def select_candidates(chunk: pa.RecordBatch) -> Batches:
        sort_keys = {
            "machine": pc.dictionary_encode(chunk["vm_id"]).indices,
            "time": chunk["event_time"].cast(pa.int64()),
            "has_tiebreak": chunk[tiebreak].is_valid(),
            "tiebreak": chunk[tiebreak],
            "has_cpu": chunk["avg_cpu"].is_valid(),
            "cpu": chunk["avg_cpu"],
        }
        sort_indices = pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        ).to_numpy()
        vm_index, event_micros, has_cpu = (
            np.asarray(sort_keys[name])[sort_indices]
            for name in ("machine", "time", "has_cpu")
        )
        # Map all VMs onto one pane axis, a full window apart, so that no window spans two VMs.
        gaps = np.where(
            np.diff(vm_index),
            panes_per_window,
            np.minimum(
                np.diff((event_micros - shift_micros) // pane_micros), panes_per_window
            ),
        )
        pane = np.cumsum(np.concatenate(([0], gaps, [panes_per_window])))
        successor = np.arange(1, len(chunk) + 1)
        cpu_indices = np.flatnonzero(has_cpu)
        successor[cpu_indices] = np.append(cpu_indices, len(chunk))[1:]
        window_counts = np.minimum(pane[successor] - pane[:-1], panes_per_window)
        candidate_indices = np.flatnonzero(window_counts)
        for start in range(0, len(candidate_indices), _OUTPUT_BATCH_ROWS):
            row_indices = candidate_indices[start : start + _OUTPUT_BATCH_ROWS]
            spans = window_counts[row_indices]
            offsets = np.concatenate(([0], np.cumsum(spans)))
            last_pane = np.repeat(pane[row_indices] - offsets[:-1], spans) + np.arange(
                offsets[-1]
            )
            first_row, end_row = (
                np.searchsorted(pane, bound, "right")
                for bound in (last_pane - panes_per_window, last_pane)
            )
            weights = np.where(
                np.repeat(row_indices, spans) == end_row - 1, end_row - first_row, 0
            ).astype(np.int32)
            columns = [
                *chunk.take(sort_indices[row_indices]).columns,
                pa.ListArray.from_arrays(offsets, weights),
            ]
            yield pa.record_batch(columns, [*chunk.schema.names, "weights"])

    def filter_partition(batches: Batches) -> Batches:
        for batch in batches:
            buffer, row_count = [batch], len(batch)
            while (
                row_count < rows_per_run and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                row_count += len(batch)
            for chunk in pa.Table.from_batches(buffer).combine_chunks().to_batches():
                yield from select_candidates(chunk)

    return filter_partition
