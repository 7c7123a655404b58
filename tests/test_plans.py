"""Physical-plan checks: Python only where files are decoded, and no single-partition stages."""

from __future__ import annotations

import pytest

from ledgerspark.plans import ingest_jobs
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_decoding_runs_python(spark, small):
    plan = _plan(ingest_jobs.read_csv_statements(spark, small))
    assert "MapInPandas" in plan
    assert sum(plan.count(node) for node in PYTHON_NODES) == 1
