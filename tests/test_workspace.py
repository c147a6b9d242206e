from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from nextpick.sources.workspace import new_scratch_dir, short_lived_scratch, materialize


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    retained_df = materialize(spark.range(3), "lasting")
    with short_lived_scratch(spark):
        temp_file = Path(
            urlparse(materialize(spark.range(3), "passing").inputFiles()[0]).path
        )
        assert temp_file.exists()
    assert not temp_file.exists() and retained_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", applicationId="application-1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "anything")
