"""Hand-worked cases: returning buyers, clean places, review words, feed changes, payment splits, backlog and forecasts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import backlog, demand, models, promises, retention, reviews, settlement
from marketlens.plans import reports
from marketlens.sources import payment_feed
from marketlens.sources.schemas import PAYMENT_FEED_HEADER
from marketlens.sources.tables import load_tables, read_table
from tests.conftest import data_dir
from tests.fixtures import frame, marketplace, ts


def order(order_id, customer, bought, status="shipped", approved=None, sent=None, arrived=None, due=None):
    return (order_id, customer, status, *map(ts, (bought, approved, sent, arrived, due)))


def test_time_to_second_order_counts_recent_buyers_while_watched(spark):
    people = {"a": "A", "a2": "A", "b": "B", "b2": "B", "c": "C", "d": "D", "e": "E", "x": None}
    customers = frame(spark, "customers", [(c, u, None, None, None) for c, u in people.items()])
    bought = {"a": "01-01", "a2": "01-03 01:00", "b": "01-05", "b2": "01-07", "c": "01-01", "d": "01-10", "e": "01-11", "x": "03-01"}
    orders = frame(spark, "shop_orders", [order(f"o{c}", c, day) for c, day in bought.items()])
    # Watched until 11 January: C 10 days, D 1, E 0. After 2 days, A, B and C are at risk and two return.
    (row,) = retention.time_to_second_order(customers, orders).collect()
    assert tuple(row)[:3] == (2, 3, 2) and row.returned_pct == pytest.approx(100 * 2 / 3)


def test_words_keep_accents_and_count_once_a_message(spark):
    texts = [(1, "Não, NÃO chegou!"), (5, "nao chegou2dias"), (2, "na\u0303o"), (None, "chegou"), (3, None), (3, "")]
    rows = [(str(i), "o", s, None, t, None, None) for i, (s, t) in enumerate(texts)]
    got = {r.word: tuple(r)[1:] for r in reviews.low_score_review_words(frame(spark, "order_reviews", rows + rows[:1])).collect()}
    assert got == {"não": (1, 1, 100), "chegou": (2, 1, 50), "nao": (1, 0, 0), "dias": (1, 0, 0), "na\u0303o": (1, 1, 100)}


def test_feed_changes(spark):
    pay = lambda o, s, v: (o, s, "voucher", 1, None if v is None else Decimal(v))
    payments = frame(spark, "order_payments", [pay("same", 1, "5"), pay("twice", 1, "5"), pay("twice", 1, "5"), pay("null", None, "2"), pay("other", 1, "9"), pay(None, 1, "1")])
    # Made-up feed lines.
    feed = [PAYMENT_FEED_HEADER, "same,1,voucher,1,5.00", "twice,1,voucher,1,5", "null,,voucher,1,3.5", "new,1,voucher,1,4", "new,1,voucher,1,"]
    lines = frame(spark, "payment_feed_lines", [("f", i, t) for i, t in enumerate(feed)])
    orders = frame(spark, "shop_orders", [order("same", "c", None)])
    got = {r.order_id: tuple(r)[2:] for r in payment_feed.payment_feed_reconciliation(payments, lines, orders).collect()}
    assert got == {"same": ("unchanged", True, 5, 5, 0), "twice": ("corrected", False, 10, 5, -5),
                   "null": ("corrected", False, 2, Decimal("3.5"), Decimal("1.5")), "new": ("new", False, 0, 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_changes_sum_to_the_difference_after_the_merge(spark, scale):
    payments, lines, orders = load_tables(spark, data_dir(scale), ("order_payments", "payment_feed_lines", "shop_orders")).values()
    total = lambda df, c="payment_value": df.agg(F.sum(c)).first()[0]
    changes = payment_feed.payment_feed_reconciliation(payments, lines, orders)
    assert total(changes, "value_change") == total(payment_feed.merge_payment_feed(payments, lines)) - total(payments)


def test_split_to_the_cent(spark):
    item = lambda o, s, p, f="0": (o, 1, "p", s, None, p and Decimal(p), Decimal(f))
    items = frame(spark, "order_items", [item("o1", s, "1") for s in ("b", "a", None)] + [item("o2", "a", "-5"), item("o2", "b", None), item("o3", "a", "1", "1"), item("o3", "b", "1")])
    payments = frame(spark, "order_payments", [(o, 1, None, 1, Decimal(v)) for o, v in (("o1", "1"), ("o2", "7"), ("o3", "-0.01"), ("o4", "2"), ("o5", "2"))])
    orders = frame(spark, "shop_orders", [order(f"o{i}", "c", None) for i in range(1, 5)])
    got = {(r.order_id, r.seller_id): r.amount for r in settlement.seller_payment_split(orders, items, payments).collect()}
    cents = lambda v: Decimal(v) / 100
    assert got == {("o1", "a"): cents(34), ("o1", "b"): cents(33), ("o1", None): cents(33), ("o2", None): 7,
                   ("o3", "a"): cents(-1), ("o3", "b"): 0, ("o4", None): 2}


def test_open_orders_by_day(spark):
    rows = [order("1", "c", "01-01 23:00", approved="01-02", sent="01-03", arrived="01-05", due="01-03"), order("2", "c", "01-02", sent="01-01"),
            order("3", "c", "01-04", status=None), order("4", "c", "01-01", status="canceled"), order("5", "c", "01-01", status="delivered"),
            order("6", "c", "01-06", status="delivered", arrived="01-06"), order("7", "c", None)]
    got = [tuple(r) for r in backlog.daily_open_orders(frame(spark, "shop_orders", rows)).collect()]
    assert got == [(date(2018, 1, d), *n) for d, n in enumerate([(1, 0, 0, 0), (0, 1, 1, 0), (0, 0, 2, 0), (1, 0, 2, 1), (1, 0, 1, 0), (1, 0, 1, 0)], 1)]
    assert backlog.daily_open_orders(frame(spark, "shop_orders", [])).count() == 0


def test_forecast_beats_repeating_the_last_month_and_never_reads_ahead(spark, scratch):
    items, orders, products = load_tables(spark, data_dir("sf0.01"), ("order_items", "shop_orders", "products")).values()
    rows = demand.category_demand_forecast(items, orders, products, f"{scratch}/a")
    error = spark.read.parquet(f"{scratch}/a/errors").first()
    assert 0 < error.forecast_error <= 0.9 * error.repeat_error
    assert spark.read.parquet(f"{scratch}/a/next_months").select("order_month").distinct().count() == 3
    before = orders.where("order_purchase_timestamp < '2023-10-01'")
    blind = demand.category_demand_forecast(items, before, products, f"{scratch}/b")
    key = ["product_category_name", "order_month", F.round("forecast_items", 9)]
    assert rows.select(*key).exceptAll(blind.select(*key)).count() == 0 and rows.count() == blind.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_windows_hold_most_parcels_and_stay_short(spark, scratch, scale):
    orders = read_table(spark, data_dir(scale), "shop_orders")
    rows = promises.delivery_window_forecast(orders, f"{scratch}/a")
    quality = spark.read.parquet(f"{scratch}/a/quality").first()
    assert quality.hit_rate >= 0.75 and quality.window_days <= 0.75 * quality.general_days
    wanted = "order_status = 'delivered' AND order_purchase_timestamp >= '2023-07-01' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL"
    assert rows.count() == orders.where(wanted).count()
    assert rows.where("first_day < 0 OR last_day < first_day OR first_day IS NULL OR last_day IS NULL").count() == 0
    assert spark.read.parquet(f"{scratch}/a/under_way").count() > 0
    # later deliveries change nothing
    early = promises.delivery_window_forecast(orders.where(f"NOT coalesce({wanted}, false) OR order_purchase_timestamp < '2023-08-01'"), f"{scratch}/b")
    assert early.exceptAll(rows).count() == 0


def test_lifetime_forecast_is_checked_on_a_later_year(spark):
    tables = load_tables(spark, data_dir("sf0.001"), ("customers", "shop_orders", "order_payments")).values()
    fitted = models.fit_clv_forecast(*tables)
    assert 0 < fitted.metric < 1000
    assert fitted.scores.where("forecast_12m < 0 OR forecast_12m IS NULL").count() == 0
    # With a single year there is nothing earlier to learn from.
    customers, orders, payments = tables
    last = orders.where("order_purchase_timestamp >= '2022-06-01'")
    assert models.fit_clv_forecast(customers, last, payments).metric is None


def test_dashboard_profile_ignores_a_stopped_export(spark, scratch):
    tables = marketplace(spark)
    reports.export_reports(tables, scratch, run_id="1")
    before = sorted(map(tuple, reports.dashboard_profile(spark, scratch).collect()))
    assert len({r[1] for r in before}) == len(reports.DASHBOARD)
    assert ("executive", "revenue_by_status", "order_status", 0, 0) in before  # no status has 1000 payment rows
    # An export that stopped after its first table.
    spark.range(3).write.parquet(f"{scratch}/run=2/executive/revenue_by_status")
    assert sorted(map(tuple, reports.dashboard_profile(spark, scratch).collect())) == before


def test_a_changed_column_type_stops_the_load(spark, scratch):
    from marketlens.sources.tables import SchemaMismatch

    frame(spark, "sellers", [("s", "1", "x", "SP")]).withColumn("seller_zip_code_prefix", F.lit(1)).write.parquet(f"{scratch}/sellers.parquet")
    with pytest.raises(SchemaMismatch, match="seller_zip_code_prefix is int"):
        read_table(spark, scratch, "sellers")
