"""Tests for cleanup of the scratch and shuffle files written by large searches."""

import time
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from tieflow.plans import limits
from tieflow.plans.checkpoints import (
    SHUFFLE_CLEANUP_SETTING,
    checkpoint,
    get_shared_dir,
)
from tieflow.plans.scratch import scratch


def list_scratch_files(spark):
    return list(
        Path(urlsplit(get_shared_dir(spark)).path).glob("scratch-*/*/*.parquet")
    )


@pytest.mark.parametrize("scratch_bytes", [1, 1 << 20])
def test_shuffle_files_are_removed_after_save(spark, set_limits, scratch_bytes):
    set_limits({limits.SCRATCH_BYTES: scratch_bytes})
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with scratch(checkpoint(spark.range(3))) as save:
        saved = save(spark.range(100).repartition(2))
        deadline = time.monotonic() + 5
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert (
            list_shuffle_files() <= files_before
            and len(saved.df.collect()) == saved.rows == 100
        )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_scratch_files_are_removed_after_error(spark, set_limits):
    set_limits({limits.SCRATCH_BYTES: 1})
    with pytest.raises(OverflowError), scratch(checkpoint(spark.range(3))) as save:
        assert save(spark.range(5), top="max(id)").totals[
            "top"
        ] == 4 and list_scratch_files(spark)
        raise OverflowError
    assert not list_scratch_files(spark)
