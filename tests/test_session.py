from types import SimpleNamespace

import pytest

from dashledger.session import default_shuffle_partitions
from dashledger.sources.scratch import scratch_path, get_checkpoint_dir


def test_shuffle_partitions_scale_with_cluster_unless_configured(spark):
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert default_shuffle_partitions("local[8]", 8) == 32
    assert [default_shuffle_partitions("yarn", cores) for cores in (2, 8000)] == [
        4096,
        32000,
    ]


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert scratch_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    # Stub a cluster session with no checkpoint directory configured.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
