"""Tests for task input batching, serialisation of task code to executors, and the resulting physical plans."""

import pickle
import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from loadloom.llm import queries
from loadloom.llm.secret_scan import BASE_RULES, SecretScanner
from loadloom.llm.tasks import pack_binary, slice_by_bytes, unpack_binary
from loadloom.llm.text_statistics import text_statistics
from loadloom.runtime import overridden
from tests.support import data_dir, get_physical_plan


def test_slices_by_byte_limit_without_splitting_values():
    values = pa.array(["a" * 400, None, "b" * 400, "c" * 5_000, "d"])
    assert list(slice_by_bytes(values, limit=900)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(slice_by_bytes(values[:0])) == [slice(0, 0)]


def test_unpack_binary_respects_slice_bounds():
    values, offsets = unpack_binary(
        pack_binary(np.arange(6, dtype=np.uint32), np.array([0, 1, 1, 4, 6]))[1:3],
        np.uint32,
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_pickled_task_code_runs_without_package_installed():
    script = """
import pickle, sys
sys.modules["loadloom"] = None
scan, measure, texts = pickle.load(sys.stdin.buffer)
pickle.dump((len(scan(texts)[0]), measure(texts)["n_words"].tolist()), sys.stdout.buffer)"""
    payload = cloudpickle.dumps(
        (SecretScanner(BASE_RULES).spans, text_statistics, pa.array([f"id {'0' * 16}"]))
    )
    result = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, check=True
    )
    assert pickle.loads(result.stdout) == (1, [2])


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.quality_rule_verdicts,
        queries.secret_spans,
    ],
)
def test_per_document_query_scans_two_columns_once_without_shuffle(spark, query):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        plan = get_physical_plan(query(spark, data_dir("sf0.001")))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert re.findall(
        r"^\(\d+\) (\w*(?:Python|Exchange|Join))", plan, re.MULTILINE
    ) == ["ArrowEvalPython"]
