"""The analyses on the hand-worked marketplace of ``tests.fixtures``: rows, order and types."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from marketlens.operators import customers as cu
from marketlens.operators import delivery as de
from marketlens.operators import retention as re_
from marketlens.operators import revenue as rv
from marketlens.operators import sellers as se
from tests.fixtures import frame, marketplace, ts


@pytest.fixture(scope="module")
def m(spark):
    return marketplace(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_by_status_counts_payment_rows(m):
    got = rows(rv.revenue_by_status(m["shop_orders"], m["order_payments"], rows_above=1))
    assert got == [("delivered", 5, D("2050.00")), ("canceled", 2, D("600.00"))]
    assert rows(rv.revenue_by_status(m["shop_orders"], m["order_payments"])) == []


def test_monthly_revenue_trend(m):
    assert rows(rv.monthly_revenue_trend(m["shop_orders"], m["order_items"])) == [
        ("2018-01", D("2300.00"), D("2300.00")),
        ("2018-03", D("3300.01"), D("5600.01")),
    ]


SHARES = [
    ("delivered", 4, D("2050.00"), D("62.31")),
    ("canceled", 1, D("600.00"), D("18.24")),
    ("unavailable", 1, D("600.00"), D("18.24")),
    ("shipped", 1, D("50.00"), D("1.52")),
    (None, 1, D("-10.00"), D("-0.30")),
]


def test_seller_ranking_ties(m):
    assert rows(se.seller_ranking(m["order_items"])) == [
        ("s1", D("1200.00"), "21.43%", 1, 1, 1),
        ("s2", D("1200.00"), "21.43%", 2, 1, 1),
        ("s3", D("1100.00"), "19.64%", 3, 3, 2),
        ("s4", D("1100.00"), "19.64%", 4, 3, 2),
        ("s6", D("1000.01"), "17.86%", 5, 5, 3),
    ]


def test_top_sellers_by_state_keeps_ties(m):
    assert rows(se.top_sellers_by_state(m["order_items"], m["sellers"])) == [
        (1, "RJ", "s6", D("1000.01")),
        (1, "SP", "s1", D("1200.00")),
        (1, "SP", "s2", D("1200.00")),
        (3, "SP", "s3", D("1100.00")),
        (3, "SP", "s4", D("1100.00")),
    ]


def test_top_seller_by_category_and_top_categories(m):
    assert rows(se.top_seller_by_category(m["order_items"], m["products"])) == [
        ("books", "s1", D("1200.00"), 1),
        ("books", "s2", D("1200.00"), 1),
        ("toys", "s3", D("1100.00"), 1),
    ]
    assert rows(se.top_categories(m["order_items"], m["products"])) == [
        ("toys", 3, D("3100.01"), D("1033.34")),
        ("books", 2, D("2400.00"), D("800.00")),
    ]


def test_customer_segments(m):
    args = (m["customers"], m["shop_orders"], m["order_payments"])
    assert rows(cu.repeat_customers(*args)) == [("u1", 2, D("1500.00")), ("u2", 2, D("500.00"))]
    assert rows(cu.customer_value_tiers(*args)) == [
        ("High Value", 3, D("50.00")),
        ("Early Delivery", 1, D("16.67")),
        ("Low Value", 1, D("16.67")),
        ("Mid Value", 1, D("16.67")),
    ]
    assert rows(cu.repeat_customer_rate(*args)) == [(6, 2, D("33.33"))]


CLV = [
    ("u1", 2, D("1500.00"), D("500.00"), D("1.0"), D("1033.30")),
    ("u2", 1, D("450.00"), D("450.00"), D("0.0"), D("450.00")),
    ("u3", 1, D("100.00"), D("100.00"), D("0.0"), D("100.00")),
]


def test_lifetime_value_uses_four_place_lifespan(m):
    args = (m["customers"], m["shop_orders"], m["order_payments"])
    assert rows(cu.customer_lifetime_value(*args)) == CLV
    assert rows(cu.clv_tiers(*args)) == [r + (t,) for r, t in zip(CLV, ["Silver", "Bronze", "Bronze"])]


def test_delivery_tiers_and_late_summary(m):
    got = rows(de.delivery_delay_tiers(m["shop_orders"], m["order_payments"]))
    assert sorted(got) == sorted([
        ("Early Delivery", 2, D("100.00"), D("40.00")),
        ("Large Delay", 1, D("450.00"), D("20.00")),
        ("On Time", 1, D("1400.00"), D("20.00")),
        ("Small Delay", 1, D("100.00"), D("20.00")),
    ])
    assert rows(de.late_order_summary(m["shop_orders"], m["order_payments"])) == [(2, D("1500.00"), D("40.00"))]


def test_cohorts(m):
    args = (m["customers"], m["shop_orders"])
    assert rows(re_.cohort_retention(*args)) == [("2018-01", 0, 2), ("2018-01", 2, 1), ("2018-03", 0, 2)]
    assert rows(re_.cohort_sizes(*args)) == [("2018-01", 2), ("2018-03", 2)]
    assert rows(re_.cohort_retention_rate(*args)) == [
        ("2018-01", 0, 2, 2, D("100.00")),
        ("2018-01", 2, 1, 2, D("50.00")),
        ("2018-03", 0, 2, 2, D("100.00")),
    ]


def _orders(spark, specs):
    return frame(spark, "shop_orders", [(o, f"c{o}", s, ts(p), None, None, ts(d), ts(e)) for o, s, p, d, e in specs])


def test_delay_bounds_and_pct_above_100(spark):
    orders = _orders(spark, [("a", "delivered", "01-01", "01-14", "01-10"),
                             ("b", "delivered", "01-01", "01-17", "01-10"),
                             ("c", "delivered", "01-01", "01-18", "01-10")])
    pay = frame(spark, "order_payments", [(o, 1, None, None, D("1")) for o in "abc"] + [("a", 2, None, None, D("1"))])
    tiers = dict((r[0], r[1]) for r in rows(de.delivery_delay_tiers(orders, pay)))
    assert tiers == {"Medium Delay": 3, "Large Delay": 1}
    assert rows(de.late_order_summary(orders, pay))[0][2] == D("133.33")
    one = _orders(spark, [("a", "delivered", "01-01", "01-14", "01-10")])
    two_payments = frame(spark, "order_payments", [("a", 1, None, None, D("1")), ("a", 2, None, None, D("2"))])
    assert rows(de.late_order_summary(one, two_payments)) == [(2, D("3.00"), D("200.00"))]


def test_clv_tier_bounds_and_nulls(spark):
    values = ["999.99", "1000", "5000", "10000"]
    orders = _orders(spark, [(f"o{i}", "delivered", "01-01", None, None) for i in range(4)]
                     + [("n", "delivered", None, None, None)])
    people = frame(spark, "customers", [(f"co{i}", f"u{i}", None, None, None) for i in range(4)]
                   + [("cn", "un", None, None, None)])
    pay = frame(spark, "order_payments", [(f"o{i}", 1, None, None, D(v)) for i, v in enumerate(values)]
                + [("n", 1, None, None, D("5"))])
    tiers = {r.customer_unique_id: (r.estimated_clv, r.clv_tier) for r in cu.clv_tiers(people, orders, pay).collect()}
    assert [tiers[f"u{i}"][1] for i in range(4)] == ["Bronze", "Silver", "Gold", "Platinum"]
    assert tiers["un"] == (None, "Bronze")


def test_null_only_spend_is_high_value(spark):
    orders = _orders(spark, [("a", "shipped", "01-01", None, None)])
    people = frame(spark, "customers", [("ca", "ua", None, None, None)])
    pay = frame(spark, "order_payments", [("a", 1, None, None, None)])
    assert rows(cu.customer_value_tiers(people, orders, pay)) == [("High Value", 1, D("100.00"))]


def test_calendar_month_offsets_and_null_people(spark):
    orders = frame(spark, "shop_orders", [
        ("a", "ca", "delivered", ts("12-31 23:00").replace(year=2017), None, None, None, None),
        ("b", "cb", "delivered", ts("01-01"), None, None, None, None),
        ("c", "cc", "delivered", ts("01-05"), None, None, None, None),
    ])
    people = frame(spark, "customers", [("ca", "u", None, None, None), ("cb", "u", None, None, None),
                                        ("cc", None, None, None, None)])
    assert rows(re_.cohort_retention(people, orders)) == [("2017-12", 0, 1), ("2017-12", 1, 1)]
    assert sorted(rows(re_.cohort_sizes(people, orders)), key=str) == [("2017-12", 1), ("2018-01", 0)]
