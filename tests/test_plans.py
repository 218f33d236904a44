"""Physical plan checks: scans, pushdown, Python stages and partitioned windows."""

import os

import pytest
from forumlens.operators import scoring
from forumlens.plans import collection_jobs as cj
from forumlens.plans import report_jobs as rj
from forumlens.plans.common import items
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_scoring_runs_the_scorer_in_arrow_batches(spark, root):
    pending = cj.run_pending_scoring(spark, root)
    assert "MapInPandas" in plan_of(scoring.score_pending(pending, scoring.marker_word_scorer))


def test_keyword_table_scans_each_table_once(spark, root):
    plan = plan_of(rj.run_keyword_stats(spark, root))
    assert plan.count("FileScan") == 3
    assert "ReadSchema: struct<data:string>" in plan
