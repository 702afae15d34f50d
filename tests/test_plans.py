"""Physical plans: no Python per row, filters reach the scan, top-k and broadcasts where due."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark.plans import catalog, logs, orders, scores, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

BATCH_REPORTS = [
    (m, name) for m in (orders, logs, catalog, text, scores)
    for name in sorted(dir(m))
    if name.isidentifier() and hasattr(m, name.upper() + "_SQL") and callable(getattr(m, name))
    and name not in {"score_csv_ingest", "labeled_preview"}
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", BATCH_REPORTS, ids=[n for _, n in BATCH_REPORTS])
def test_no_python_in_plan(spark, sf_dir, module, name):
    plan = plan_of(getattr(module, name)(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("report,column", [(orders.orders_on_day, "order_time"),
                                           (logs.logs_between, "log_time")])
def test_time_range_reaches_the_scan(spark, sf_dir, report, column):
    plan = plan_of(report(spark, sf_dir))
    assert f"GreaterThanOrEqual({column}" in plan and f"LessThan({column}" in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_of(logs.top_client_ips(spark, sf_dir))
    assert "ReadSchema: struct<client_ip:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_catalog_join_is_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin" in plan_of(orders.order_product_join(spark, sf_dir))


def test_hop_report_aggregates_before_expanding(spark, sf_dir):
    plan = plan_of(orders.product_day_hop(spark, sf_dir)).split("\n\n(1)")[0]
    # Partial and final aggregation of panes, then the window expansion, then windows.
    assert plan.count("Exchange") == 2 and "Generate" in plan and "Expand" not in plan
