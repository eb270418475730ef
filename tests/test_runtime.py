from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from loadloom import runtime


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_context_manager_deletes_only_its_own_intermediates(spark):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.discarding_intermediates(spark):
        inner_files = get_input_files(runtime.materialize(spark.range(3)))
    shared_dir = spark.conf.get(runtime.SHARED_FOLDER_SETTING)
    assert inner_files and all(
        path.is_relative_to(shared_dir) and not path.exists() for path in inner_files
    )
    assert outer_df.count() == runtime.materialize(spark.range(3)).count() == 3


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = runtime.IterationCheckpointer()
    first_df, _ = checkpointer.store(spark.range(3))
    first_files = get_input_files(first_df)
    second_df, _ = checkpointer.store(first_df.union(first_df))
    assert second_df.count() == 6 and not any(path.exists() for path in first_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_path_raises_on_cluster_without_shared_folder(master):
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.shared_path(session, "step")


def test_overridden_settings_are_restored_after_an_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with pytest.raises(ZeroDivisionError), runtime.overridden(spark, overrides):
        assert runtime.task_count(spark) == 77
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
