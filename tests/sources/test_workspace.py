from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from minutegauge.sources.workspace import materialize, get_shared_root, tidy_workspace


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(3)))
    assert files
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)


def test_tidy_workspace_removes_only_tables_created_in_its_scope(spark):
    before_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), tidy_workspace(spark):
        scoped_files = get_input_files(materialize(spark.range(3)))
        raise ZeroDivisionError
    after_df = materialize(spark.range(4))

    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert (before_df.count(), after_df.count()) == (3, 4)
