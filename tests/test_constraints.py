"""Loading under constraints: the order of outcomes, one row for each key, and what is stored."""

from __future__ import annotations

import pytest

from marketlens.sources.constraints import enforce_constraints, read_accepted, read_quarantine, run_enforce_constraints, split_by_key, with_row_outcome
from marketlens.sources.tables import load_tables, table_row_counts
from marketlens.sources.schemas import TEXT_WIDTHS
from tests.conftest import data_dir
from tests.fixtures import frame


@pytest.mark.parametrize("broadcast_ids", [100, 0])
def test_first_outcome_that_applies(spark, scratch, broadcast_ids):
    long = "x" * 51
    customers = frame(spark, "customers", [("c1", "u1", "1", None, "SP"), ("c1", "u2", "1", None, "SP"), ("c1", "u2", "1", None, "SP"),
                                           ("c2", "u", "1", "a" * 101, "SP"), (None, long, "1", None, None), (None, "u", None, None, None)])
    order = lambda o, c: (o, c, "delivered", *[None] * 5)
    orders = frame(spark, "shop_orders", [order("o1", "c1"), order("o1", "c2"), order("o1", None), order("o2", "C1"), order("o3", "c2"),
                                          order(None, "c9"), order(long, "c9"), order("o4", None), order("o5", "é" * 50)])
    payments = frame(spark, "order_payments", [(None, 1, "p" * 30, 1, None)] * 3 + [("o", 1, "p" * 31, 1, None)])
    tables = {"shop_orders": orders, "order_payments": payments, "customers": customers}
    got = {(r.table_name, r.outcome): r.row_count for r in enforce_constraints(tables, scratch, broadcast_ids).collect()}
    assert got == {
        ("customers", "accepted"): 1, ("customers", "duplicate_key"): 2, ("customers", "too_long"): 2, ("customers", "null_key"): 1,
        ("shop_orders", "accepted"): 2, ("shop_orders", "duplicate_key"): 1, ("shop_orders", "unknown_customer"): 4,
        ("shop_orders", "null_key"): 1, ("shop_orders", "too_long"): 1,
        ("order_payments", "accepted"): 3, ("order_payments", "too_long"): 1,
    }
    kept = read_accepted(spark, scratch, "shop_orders").collect()
    assert sorted(r.order_id for r in kept) == ["o1", "o4"] and {r.customer_id for r in kept} <= {"c1", None}
    refused = read_quarantine(spark, scratch, "customers").collect()
    both = sorted(str(tuple(r)[:5]) for r in [*refused, *read_accepted(spark, scratch, "customers").collect()])
    assert both == sorted(str(tuple(r)) for r in customers.collect())


def test_rows_with_a_key_of_their_own_stay_in_place(spark, scratch):
    """A row whose key is its own goes from the input to the accepted rows without a shuffle."""
    frame(spark, "customers", [(f"c{i}", "u", "1", None, "SP") for i in range(50)] + [("c50", "x" * 51, "1", None, "SP")]).write.parquet(f"{scratch}/in")
    accepted, refused = split_by_key(with_row_outcome(spark.read.parquet(f"{scratch}/in"), "customers"), ["customer_id"])
    assert len(accepted.collect()) == 50 and [r.outcome for r in refused.collect()] == ["too_long"]
    steps = accepted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert steps.count("FileScan") == 1 and "hashpartitioning" not in steps


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outcomes_sum_to_all_rows(spark, scale):
    root = data_dir(scale)
    sums = run_enforce_constraints(spark, root).groupBy("table_name").sum("row_count").collect()
    assert dict(map(tuple, sums)) == dict(map(tuple, table_row_counts(load_tables(spark, root, TEXT_WIDTHS)).collect()))


def test_empty_tables(spark, scratch):
    got = enforce_constraints({t: frame(spark, t, []) for t in ("customers", "geolocation")}, scratch).collect()
    assert sorted(map(tuple, got)) == [("customers", "accepted", 0), ("geolocation", "accepted", 0)]
