"""Approximate reports against exact answers, and ingest batch figures against the input."""

from __future__ import annotations

import pytest

from marketstar.plans.reports import run_approx_distinct_buyers_by_state, run_approx_payment_value_percentiles
from tests.support import duck_connection


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, data_root, dataset):
    con = duck_connection(f"{data_root}/{dataset}")
    exact = dict(
        con.execute(
            "SELECT customer_state, count(DISTINCT customer_unique_id) FROM market_customers GROUP BY 1"
        ).fetchall()
    )
    got = {r.customer_state: r.buyers for r in run_approx_distinct_buyers_by_state(spark, f"{data_root}/{dataset}").collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n == 0:
            assert got[state] == 0
        else:
            assert abs(got[state] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_payment_percentiles_within_rank_error(spark, data_root, dataset):
    con = duck_connection(f"{data_root}/{dataset}")
    values: dict = {}
    for t, v in con.execute("SELECT payment_type, CAST(payment_value AS DOUBLE) FROM market_payments").fetchall():
        values.setdefault(t, []).append(v)
    got = run_approx_payment_value_percentiles(spark, f"{data_root}/{dataset}").collect()
    assert {r.payment_type for r in got} == set(values)
    for r in got:
        vs = sorted(x for x in values[r.payment_type] if x is not None)
        n = len(values[r.payment_type])
        assert r.payments == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(vs) if x == est]
            assert positions, f"{est} is not a value of {r.payment_type}"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
