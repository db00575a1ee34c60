"""The shared folder and checked broadcasts."""

from types import SimpleNamespace

import pytest

from wattcast.session import broadcast_if_small, shared_dir


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_only_small_tables_are_broadcast(spark):
    plan = lambda n: spark.range(5).join(broadcast_if_small(spark.range(n), 10), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan(10) and "broadcast" not in plan(11)
