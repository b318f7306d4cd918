"""Report plans stay on the JVM: no Python UDF in any report."""

import inspect

import pytest

from caseflow.plans import event_reports, ticket_reports

REPORTS = [fn for module in (event_reports, ticket_reports)
           for name, fn in inspect.getmembers(module, inspect.isfunction) if name.startswith("run_")]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_udf(spark, sf0001, report):
    plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
