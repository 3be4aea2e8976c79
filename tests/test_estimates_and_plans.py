"""Approximate queries within their error bounds, the models' held-out quality, and the report plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import approx, customers, delivery, models, retention, revenue, sellers
from marketlens.plans import reports
from marketlens.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.01"))


def test_monthly_active_within_five_percent(t):
    est = {r[0]: r[1] for r in approx.approx_monthly_active_customers(t["shop_orders"], t["customers"]).collect()}
    exact = (
        t["shop_orders"].where(F.col("order_purchase_timestamp").isNotNull())
        .join(t["customers"], "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("customer_unique_id").alias("n"))
    )
    exact = {r.m: r.n for r in exact.collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_delivery_day_quantiles_within_rank_tolerance(t):
    got = {r[0]: r for r in approx.approx_delivery_day_quantiles(t["shop_orders"], t["customers"]).collect()}
    days = (
        delivery.delivered(t["shop_orders"])
        .where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .join(t["customers"], "customer_id")
        .select("customer_state", F.datediff(F.to_date("order_delivered_customer_date"),
                                             F.to_date("order_purchase_timestamp")).alias("d"))
        .collect()
    )
    by_state: dict = {}
    for state, d in days:
        by_state.setdefault(state, []).append(d)
    assert got.keys() == by_state.keys()
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        tol = max(1, 0.01 * n)
        row = got[state]
        assert row.orders == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_top_products_exact_and_complete(t):
    items = t["order_items"]
    got = {r.product_id: r.est_items for r in approx.approx_top_products(items).collect()}
    counts = {r.product_id: r.n for r in items.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    assert len(got) <= 20
    assert all(p in got for p, c in counts.items() if c > n / 20)
    assert all(abs(got[p] - counts[p]) <= n / 1000 for p in got)
    omitted = [c for p, c in counts.items() if p not in got]
    assert not omitted or min(counts[p] for p in got) >= max(omitted) - n / 1000


def test_distinct_buyers_exact_when_small(t):
    got = {r.seller_id: r.buyers_est for r in approx.approx_distinct_buyers_by_seller(
        t["order_items"], t["shop_orders"], t["customers"]).collect()}
    exact = (
        t["order_items"].where(F.col("seller_id").isNotNull())
        .join(t["shop_orders"], "order_id").join(t["customers"], "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("seller_id").agg(F.count_distinct("customer_unique_id").alias("n"))
    )
    exact = {r.seller_id: r.n for r in exact.collect()}
    assert got.keys() == exact.keys()
    for s, n in exact.items():
        assert got[s] == n if n < 100 else abs(got[s] - n) <= 0.05 * n


def test_low_review_score_model_beats_chance_on_later_reviews(t):
    fitted = models.fit_low_review_score_model(
        t["order_reviews"], t["shop_orders"], t["order_items"], t["order_payments"], t["sellers"],
        t["customers"],
    )
    assert fitted.metric is not None and fitted.metric >= 0.55
    scores = fitted.scores
    assert scores.count() == scores.select("review_id", "order_id").distinct().count()
    assert scores.where((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0


def test_repeat_purchase_model_scores_only_buyers_outside_its_training(t):
    fitted = models.fit_repeat_purchase_propensity(
        t["customers"], t["shop_orders"], t["order_items"], t["order_payments"], t["order_reviews"]
    )
    ts = F.col("order_purchase_timestamp")
    firsts = t["shop_orders"].join(t["customers"], "customer_id").groupBy("customer_unique_id").agg(
        F.min(ts).alias("first"), F.count(ts).alias("n")
    )
    end = t["shop_orders"].agg(F.max(ts)).first()[0]
    still_open = firsts.where((F.col("n") == 1) & (F.add_months("first", 6) > F.lit(end)))
    expected = {r.customer_unique_id for r in still_open.collect() if r.customer_unique_id is not None}
    assert expected and {r.customer_unique_id for r in fitted.scores.collect()} == expected


def test_headline_findings_repeat_their_sources(t):
    args = (t["customers"], t["shop_orders"], t["order_payments"])
    row = reports.headline_findings(*args).first()
    tiers = {r.delay_status: r.percentage for r in delivery.delivery_delay_tiers(t["shop_orders"], t["order_payments"]).collect()}
    value = {r.value_tier: r.percentage for r in customers.customer_value_tiers(*args).collect()}
    late = delivery.late_order_summary(t["shop_orders"], t["order_payments"]).first()
    assert row.early_delivery_pct == tiers.get("Early Delivery")
    assert row.high_value_pct == value.get("High Value")
    assert (row.late_delivery_pct, row.late_delivery_revenue) == (late.pct_of_delivered, late.late_order_revenue)
    assert row.repeat_rate_pct == customers.repeat_customer_rate(*args).first().repeat_rate_pct


def test_export_reports_writes_every_report(t, scratch):
    frames = {k: t[k] for k in reports.DASHBOARD_TABLES}
    manifest = {(r.section, r.report): r.row_count for r in reports.export_reports(frames, scratch, "r1").collect()}
    assert len(manifest) == 23
    assert manifest[("executive", "revenue_by_status")] == revenue.revenue_by_status(
        t["shop_orders"], t["order_payments"]).count()
    assert manifest[("sellers", "top_categories")] == sellers.top_categories(t["order_items"], t["products"]).count()
    assert manifest[("customers", "cohort_sizes")] == retention.cohort_sizes(t["customers"], t["shop_orders"]).count()
    with pytest.raises(Exception):
        reports.export_reports(frames, scratch, "r1")


def test_review_comment_profile_matches_python_strip(t):
    from marketlens.operators.reviews import review_comment_profile

    got = {r.review_score: r for r in review_comment_profile(t["order_reviews"]).collect()}
    groups: dict = {}
    for r in t["order_reviews"].distinct().collect():
        msg = (r.review_comment_message or "").strip()
        groups.setdefault(r.review_score, []).append(len(msg) if msg else None)
    assert got.keys() == groups.keys()
    for score, lengths in groups.items():
        comments = [n for n in lengths if n]
        row = got[score]
        assert (row.reviews, row.with_comment) == (len(lengths), len(comments))
        assert row.max_comment_chars == (max(comments) if comments else None)


def test_readers_follow_the_newest_complete_export(spark, tmp_path):
    out = str(tmp_path)
    assert reports.current_run(spark, out) is None
    for run in ("a", "b"):
        spark.range(2 if run == "a" else 3).write.parquet(f"{out}/run={run}/revenue/totals")
        spark.range(1).write.parquet(f"{out}/run={run}/_manifest")
    spark.range(9).write.parquet(f"{out}/run=c/revenue/totals")  # stopped before its manifest
    assert reports.read_report(spark, out, "revenue", "totals").count() == 3
