"""Physical plans: pruned scans, pushed filters, no Cartesian products, no Python in batch jobs."""

from __future__ import annotations

import pytest

from marketstar.plans import analytics, quality, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_share_reads_two_columns_and_aggregates_before_totalling(spark, sf_dir):
    df = reports.run_customer_share_by_city(spark, sf_dir)
    text = plan_text(df)
    assert "ReadSchema: struct<customer_id:string,customer_city:string>" in text, text
    assert "Join" not in text, text
    df.collect()
    # The total is summed from the grouped counts through the same shuffle.
    assert "ReusedExchange" in plan_text(df)


def test_running_total_window_sees_days_not_items(spark, sf_dir):
    text = plan_text(analytics.run_daily_revenue_running_total(spark, sf_dir))
    window_at = text.index("Window [")
    # The window's input is the per-day aggregate, not the item rows.
    assert "HashAggregate" in text[window_at:]
