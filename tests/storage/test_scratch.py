from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from millrace.storage.scratch import (
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)


def mock_cluster_session(spark, checkpoint_dir: str | None) -> Mock:
    """Return a mock session that uses the same file systems as ``spark`` but reports a YARN master."""
    context = Mock(
        master="yarn", _jsc=spark.sparkContext._jsc, getCheckpointDir=lambda: None
    )
    return Mock(
        _jvm=spark._jvm,
        sparkContext=context,
        conf={"spark.checkpoint.dir": checkpoint_dir},
    )


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    cluster_session = mock_cluster_session(spark, str(tmp_path))
    unscoped_folder = create_scratch_folder(cluster_session)
    with scratch_scope():
        assert (tmp_path / create_scratch_folder(cluster_session).name).is_dir()
    assert [path.name for path in tmp_path.iterdir()] == [unscoped_folder.name]


def test_scratch_folder_on_cluster_requires_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_cluster_session(spark, None))


def test_materialize_returns_file_backed_dataframe_and_metrics(spark):
    df, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert df.count() == 5 and df.inputFiles()
