"""Shared-folder rules of the session helpers."""

import types

import pytest

from reviewlake.session import broadcast_if_small, checkpoint_root, scratch_path


def _fake_session(master, setting):
    """A stand-in with just the attributes checkpoint_root reads."""
    conf = types.SimpleNamespace(get=lambda key, default=None: setting, set=lambda k, v: None)
    context = types.SimpleNamespace(master=master, getCheckpointDir=lambda: setting,
                                    setCheckpointDir=lambda path: None)
    return types.SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_sessions_need_a_shared_checkpoint_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_fake_session("spark://cluster:7077", None))
    assert checkpoint_root(_fake_session("yarn", "hdfs:///shared/ck/")) == "hdfs:///shared/ck"


def test_scratch_paths_are_fresh_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_broadcast_only_below_the_bound(spark):
    other = spark.range(100)
    hinted = broadcast_if_small(spark.range(5), 10).join(other, "id")
    assert "strategy=broadcast" in str(hinted._jdf.queryExecution().optimizedPlan())
    plain = broadcast_if_small(spark.range(50), 10).join(other, "id")
    assert "strategy=broadcast" not in str(plain._jdf.queryExecution().optimizedPlan())
