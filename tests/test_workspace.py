"""Tests for intermediate result storage and default session settings."""

from types import SimpleNamespace

import pytest

from laneledger.errors import WorkspaceError
from laneledger.session import default_settings
from laneledger.workspace import materialize, new_scratch_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WorkspaceError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.variant.allowDuplicateKeys"
    with default_settings(spark, {configured_key: "3", unset_key: "true"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "true",
        )
    assert spark.conf.get(unset_key) == "false"
