"""Seller churn and dispatch delays, category monthly shares, instalment surcharge,
approval times by payment type, per-seller answer rates and review scores, freight
by weight band, monthly delivery performance and delivery routes.

Every input row is made up for the test; expected rows were worked out by hand.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from marketlens.operators import delivery as de
from marketlens.operators import products as pr
from marketlens.operators import reviews as rv
from marketlens.operators import sellers as se
from tests.fixtures import frame


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def when(text: str | None) -> datetime | None:
    return None if text is None else datetime.strptime(text, "%Y-%m-%d %H:%M")


def orders(spark, spec):
    return frame(
        spark,
        "shop_orders",
        [(o, "c", status, when(p), None, None, None, None) for o, status, p in spec],
    )


def items(spark, spec):
    return frame(
        spark,
        "order_items",
        [(o, n, p, s, None, None if v is None else D(v), None if f is None else D(f))
         for n, (o, p, s, v, f) in enumerate(spec, 1)],
    )


def test_seller_churn_skips_the_newest_quarter_and_reports_the_return(spark):
    o = orders(spark, [
        ("a", "canceled", "2018-01-05 10:00"),   # Q1; status does not matter
        ("b", "delivered", "2018-03-31 23:59"),  # Q1
        ("c", "delivered", "2018-07-01 00:00"),  # Q3
        ("d", "delivered", "2018-10-02 00:00"),  # Q4, newest quarter
        ("e", "delivered", None),                # no purchase time: left out
        ("f", "delivered", "2018-04-02 00:00"),  # Q2, no items
    ])
    i = items(spark, [
        ("a", "p", "s1", "10.00", "1.00"),
        ("b", "p", "s1", "5.50", None),
        ("b", "p", "s2", "7.00", None),
        ("c", "p", "s1", "3.00", None),
        ("c", "p", "s2", "4.00", None),
        ("d", "p", "s2", "1.00", None),
        ("e", "p", "s3", "9.00", None),
        ("a", "p", None, "2.00", None),
    ])
    assert rows(se.seller_churn(i, o)) == [
        ("s1", "2018-Q1", 2, D("15.50"), "2018-Q3"),
        ("s1", "2018-Q3", 1, D("3.00"), None),
        ("s2", "2018-Q1", 1, D("7.00"), "2018-Q3"),
    ]


def test_category_monthly_share_tells_an_empty_month_from_a_missing_category(spark):
    o = orders(spark, [
        ("a", "delivered", "2018-01-10 00:00"),
        ("b", "delivered", "2018-02-10 00:00"),
        ("c", "delivered", "2018-04-10 00:00"),
        ("x", "canceled", "2018-03-10 00:00"),
    ])
    i = items(spark, [
        ("a", "p1", "s", "30.00", None),
        ("a", "p2", "s", "10.00", None),
        ("b", "p1", "s", "20.00", None),
        ("b", "p9", "s", "20.00", None),  # unknown product: NULL category
        ("c", "p2", "s", "5.00", None),
        ("x", "p1", "s", "99.00", None),
    ])
    p = frame(spark, "products", [("p1", "livros", *[None] * 7), ("p2", "brinquedos", *[None] * 7)])
    t = frame(spark, "category_translation", [("livros", "books")])
    got = rows(se.category_monthly_share(i, o, p, t))
    assert got == sorted([
        ("2018-01", "brinquedos", None, D("10.00"), D("40.00"), D("25.00"), None, None),
        ("2018-01", "livros", "books", D("30.00"), D("40.00"), D("75.00"), None, None),
        ("2018-02", "livros", "books", D("20.00"), D("40.00"), D("50.00"), D("75.00"), D("-25.00")),
        ("2018-02", None, None, D("20.00"), D("40.00"), D("50.00"), D("0.00"), D("50.00")),
        ("2018-04", "brinquedos", None, D("5.00"), D("5.00"), D("100.00"), None, None),
    ], key=repr)
    # Monthly shares add up to 100 here (no rounding remainder).
    assert {m: sum(r[5] for r in got if r[0] == m) for m in ("2018-01", "2018-02", "2018-04")} == {
        "2018-01": D("100.00"), "2018-02": D("100.00"), "2018-04": D("100.00")}


def test_payment_installment_interest_counts_repeated_rows_once(spark):
    pay = frame(spark, "order_payments", [
        ("a", 1, "credit_card", 3, D("105.00")),
        ("a", 1, "credit_card", 3, D("105.00")),  # exact repeat
        ("b", 1, "credit_card", 1, D("50.00")),
        ("b", 2, "voucher", 1, D("10.00")),
        ("c", 1, "credit_card", 3, D("33.00")),
        ("d", 1, "boleto", 1, D("20.00")),        # no items: left out
        ("e", 1, "credit_card", None, D("12.00")),
    ])
    it = items(spark, [
        ("a", "p", "s", "90.00", "10.00"),
        ("b", "p", "s", "55.00", "5.00"),
        ("c", "p", "s", "30.00", None),
        ("e", "p", "s", "12.00", "0.00"),
    ])
    # Item rows get their own sequence numbers, so repeated item rows are not built here.
    got = rows(pr.payment_installment_interest(pay, it))
    assert got == sorted([
        (None, 1, D("12.00"), D("12.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00")),
        (1, 1, D("60.00"), D("60.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00")),
        (3, 2, D("138.00"), D("130.00"), D("8.00"), D("4.00"), D("6.15"), D("100.00")),
    ], key=repr)


def test_review_answer_sla_by_seller(spark):
    reviews = frame(spark, "order_reviews", [
        ("r1", "a", 5, None, None, when("2018-01-01 00:00"), when("2018-01-04 00:00")),  # exactly 72 h
        ("r1", "a", 5, None, None, when("2018-01-01 00:00"), when("2018-01-04 00:00")),  # exact repeat
        ("r2", "b", 1, None, None, when("2018-01-01 00:00"), when("2018-01-04 00:01")),  # late
        ("r3", "b", 2, None, None, when("2018-01-01 00:00"), None),                     # unanswered
        ("r4", "z", 3, None, None, when("2018-01-01 00:00"), when("2018-01-01 06:00")),  # no items
    ])
    it = items(spark, [
        ("a", "p", "s1", "1.00", None),
        ("a", "q", "s1", "1.00", None),  # same seller twice in one order
        ("b", "p", "s1", "1.00", None),
        ("b", "p", "s2", "1.00", None),
    ])
    got = rows(rv.review_answer_sla_by_seller(reviews, it))
    assert [r[:5] for r in got] == [
        ("s1", 3, 2, 1, D("33.33")),
        ("s2", 2, 1, 0, D("0.00")),
    ]
    assert abs(got[0][5] - (72 + 72 + 1 / 60) / 2) < 1e-9
    assert abs(got[1][5] - (72 + 1 / 60)) < 1e-9


def test_seller_dispatch_delays(spark):
    o = frame(spark, "shop_orders", [
        ("a", "c", "delivered", when("2018-01-01 00:00"), None, when("2018-01-03 12:00"), None, None),
        ("b", "c", "shipped", when("2018-01-01 00:00"), None, when("2018-01-05 00:00"), None, None),
        ("c", "c", "processing", when("2018-01-01 00:00"), None, None, None, None),  # not handed over
    ])
    limit = when("2018-01-04 00:00")
    it = frame(spark, "order_items", [
        ("a", 1, "p", "s1", limit, D("1.00"), None),  # 12 h early
        ("a", 2, "p", "s1", limit, D("1.00"), None),  # 12 h early
        ("b", 1, "p", "s1", limit, D("1.00"), None),  # 24 h late
        ("b", 2, "p", "s2", None, D("1.00"), None),   # no limit
        ("c", 1, "p", "s2", limit, D("1.00"), None),
    ])
    got = rows(se.seller_dispatch_delays(it, o))
    assert got == [("s1", 3, 1, D("33.33"), 0.0)]


def test_approval_time_by_payment_type_counts_each_type_of_an_order(spark):
    o = frame(spark, "shop_orders", [
        ("a", "c", "delivered", when("2018-01-01 00:00"), when("2018-01-01 00:30"), None, None, None),
        ("b", "c", "delivered", when("2018-01-01 00:00"), when("2018-01-02 02:00"), None, None, None),
        ("c", "c", "canceled", when("2018-01-01 00:00"), None, None, None, None),
        ("d", "c", "delivered", None, when("2018-01-01 00:00"), None, None, None),  # no purchase time
    ])
    pay = frame(spark, "order_payments", [
        ("a", 1, "credit_card", 1, D("10.00")),
        ("a", 2, "credit_card", 1, D("10.00")),
        ("b", 1, "credit_card", 2, D("10.00")),
        ("b", 2, "voucher", 1, D("5.00")),
        ("c", 1, "boleto", 1, D("7.00")),
        ("d", 1, "boleto", 1, D("7.00")),
    ])
    got = [tuple(r) for r in pr.approval_time_by_payment_type(o, pay).collect()]
    assert [r[:3] + r[4:] for r in got] == [
        ("credit_card", 2, 2, D("50.00"), D("50.00")),
        ("boleto", 1, 0, None, None),
        ("voucher", 1, 1, D("0.00"), D("100.00")),
    ]
    assert abs(got[0][3] - (0.5 + 26) / 2) < 1e-9 and got[1][3] is None and got[2][3] == 26.0


def test_freight_by_weight_band_puts_unknown_products_in_their_own_band(spark):
    p = frame(spark, "products", [
        ("light", None, None, None, None, 499, None, None, None),
        ("edge", None, None, None, None, 500, None, None, None),
        ("heavy", None, None, None, None, 12000, None, None, None),
        ("blank", None, None, None, None, None, None, None, None),
    ])
    it = items(spark, [
        ("a", "light", "s", "100.00", "10.00"),
        ("a", "light", "s", "100.00", "20.00"),
        ("b", "edge", "s", "50.00", None),       # no freight: not in the mean
        ("c", "heavy", "s", "30.00", "30.00"),
        ("d", "blank", "s", "10.00", "1.00"),
        ("d", "missing", "s", "10.00", "2.00"),  # not in the catalogue
    ])
    assert [tuple(r) for r in pr.freight_by_weight_band(it, p).collect()] == [
        ("0-0.5 kg", 2, D("200.00"), D("30.00"), D("15.00"), D("15.00")),
        ("0.5-2 kg", 1, D("50.00"), None, None, None),
        ("10+ kg", 1, D("30.00"), D("30.00"), D("30.00"), D("100.00")),
        ("unknown", 2, D("20.00"), D("3.00"), D("1.50"), D("15.00")),
    ]


def test_monthly_delivery_performance(spark):
    o = frame(spark, "shop_orders", [
        # order, customer, status, purchased, approved, carrier, delivered, estimated
        ("a", "c", "delivered", when("2018-01-31 23:00"), None, None, when("2018-02-05 01:00"), when("2018-02-10 00:00")),
        ("b", "c", "delivered", when("2018-01-02 10:00"), None, None, when("2018-01-20 23:00"), when("2018-01-20 00:00")),
        ("c", "c", "delivered", when("2018-01-03 00:00"), None, None, when("2018-01-25 00:00"), when("2018-01-21 00:00")),
        ("d", "c", "shipped", when("2018-01-04 00:00"), None, None, when("2018-01-09 00:00"), when("2018-01-30 00:00")),
        ("e", "c", "delivered", when("2018-02-01 00:00"), None, None, None, when("2018-02-20 00:00")),
    ])
    assert [tuple(r) for r in de.monthly_delivery_performance(o).collect()] == [
        # promised 10 + 18 + 18, actual 5 + 18 + 22; only c arrives on a later date
        ("2018-01", 3, D("15.33"), D("15.00"), 22, 1, D("33.33")),
    ]


def test_delivery_routes_normalise_states_and_count_each_seller_once_per_order(spark):
    o = frame(spark, "shop_orders", [
        ("a", "c1", "delivered", when("2018-01-01 00:00"), None, None, when("2018-01-05 00:00"), when("2018-01-10 00:00")),
        ("b", "c2", "delivered", when("2018-01-01 00:00"), None, None, when("2018-01-12 00:00"), when("2018-01-10 00:00")),
        ("c", "c1", "shipped", when("2018-01-01 00:00"), None, None, None, when("2018-01-10 00:00")),
    ])
    c = frame(spark, "customers", [("c1", "u1", None, None, "sp"), ("c2", "u2", None, None, None)])
    s = frame(spark, "sellers", [("s1", None, None, " SP "), ("s2", None, None, "RJ")])
    it = items(spark, [
        ("a", "p", "s1", "1.00", None),
        ("a", "q", "s1", "1.00", None),  # same seller again: one unit
        ("a", "p", "s2", "1.00", None),
        ("b", "p", "s1", "1.00", None),  # customer state unknown
        ("c", "p", "s1", "1.00", None),  # not delivered
    ])
    assert [tuple(r) for r in de.delivery_routes(it, s, o, c).collect()] == [
        ("RJ", "SP", 1, D("4.00"), 0, D("0.00")),
        ("SP", "SP", 1, D("4.00"), 0, D("0.00")),
    ]


def test_seller_review_scores(spark):
    reviews = frame(spark, "order_reviews", [
        ("r1", "a", 5, None, None, None, None),
        ("r1", "a", 5, None, None, None, None),     # exact repeat
        ("r2", "b", 1, None, None, None, None),
        ("r3", "b", None, None, None, None, None),  # no score
        ("r4", "z", 2, None, None, None, None),     # order without items
    ])
    it = items(spark, [
        ("a", "p", "s1", "1.00", None),
        ("a", "q", "s1", "1.00", None),
        ("b", "p", "s1", "1.00", None),
        ("b", "p", "s2", "1.00", None),
    ])
    assert rows(rv.seller_review_scores(reviews, it)) == [
        ("s1", 3, 2, D("3.00"), 1, D("50.00")),
        ("s2", 2, 1, D("1.00"), 1, D("100.00")),
    ]
