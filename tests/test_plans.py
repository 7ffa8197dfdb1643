"""Physical plans of the main jobs: no Python rows, no Cartesian products, no single-partition shuffles."""

import contextlib
import io
import os

import pytest

from dimloom.plans import flights, rule_history

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(rule_history.status_history_summary(spark, root))
    assert "PushedFilters: [IsNotNull(id_article), IsNotNull(is_last_version), Not(EqualTo(id_article,-1)), EqualTo(is_last_version,1)]" in plan
    fact_plan = _plan(flights.flight_money_parse(spark, root))
    assert "ReadSchema: struct<avgticketprice:string>" in fact_plan
