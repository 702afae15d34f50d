"""Every report that has a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same

MODULES = ["orders", "logs", "catalog", "text", "scores", "generated", "streams", "loads", "hourly", "matches", "visitors",
           "customers", "careers", "lapses"]
ORDERED = {"latest_orders", "orders_page", "top_products", "top_client_ips", "top_scorers",
           "orders_sorted", "labeled_preview"}


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{m}")
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                if hasattr(mod, name):
                    yield pytest.param(m, name, id=name)


@pytest.mark.parametrize("module,name", list(_cases()))
def test_report_matches_sql(spark, sf_dir, module, name):
    mod = importlib.import_module(f"tidemark.plans.{module}")
    df = getattr(mod, name)(spark, sf_dir)
    assert_same(df, getattr(mod, name.upper() + "_SQL"), sf_dir, ordered=name in ORDERED)


@pytest.mark.parametrize("module,name", list(_cases()))
def test_report_matches_sql_on_odd_rows(spark, data_root, module, name):
    """The same on the small copy with NULLs, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    mod = importlib.import_module(f"tidemark.plans.{module}")
    df = getattr(mod, name)(spark, odd)
    assert_same(df, getattr(mod, name.upper() + "_SQL"), odd, ordered=name in ORDERED)
