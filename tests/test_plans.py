"""Physical plans: no Python in feature, prediction and scenario plans; no single-partition steps."""

from conftest import sf_dir
from wattcast.plans import calendar_jobs, model_jobs
from wattcast.sources.tables import read_table

PYTHON_NODES = ("FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_native(df):
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_feature_frames_are_native(spark):
    root = sf_dir("sf0.01")
    _assert_native(model_jobs.daily_training_frame(spark, root))
    _assert_native(calendar_jobs.future_frame_daily(spark, root))
    _assert_native(model_jobs.monthly_training_frame(spark, root))
