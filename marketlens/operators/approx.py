"""Approximate distinct counts and quantiles, for figures where a sketch is cheaper than exact work.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are merged map-side, so only small fixed-size states cross the
shuffle whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_days, month_label
from marketlens.operators.facts import delivered, with_people
from marketlens.sources.tables import table_job

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error bound is five standard deviations away.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct buying people per purchase month (HyperLogLog++)."""
    timed = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", month_label("order_purchase_timestamp").alias("order_month")
    )
    return (
        with_people(timed, customers)
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("order_month")
        .agg(
            F.approx_count_distinct("customer_unique_id", DISTINCT_RSD)
            .cast("double")
            .alias("active_customers_est")
        )
        .orderBy("order_month")
    )


def approx_delivery_day_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders and approximate median and 90th percentile delivery days."""
    timed = delivered(orders).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "customer_id",
        calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("_days"),
    )
    per_state = (
        timed.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("_days", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
    )
    return per_state.select(
        "customer_state",
        "orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    ).orderBy(F.asc_nulls_first("customer_state"))


def approx_top_products(items: DataFrame, limit: int = 20) -> DataFrame:
    """The most frequently sold products with their item counts.

    Counting per product is a partial aggregate (one small row per product
    and task crosses the shuffle) and the top rows come from a distributed
    top-k, so the counts are exact at no extra cost over a sketch.
    """
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("est_items"))
        .orderBy(F.desc("est_items"), F.asc("product_id"))
        .limit(limit)
    )


def approx_distinct_buyers_by_seller(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Distinct buyers per seller, counted from the distinct (seller, person) pairs.

    Small sellers need exact counts. Counting everyone that way costs one
    shuffle of pairs and meets the error bound of large sellers as well.
    """
    return (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .select("seller_id", "customer_unique_id")
        .distinct()
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).cast("double").alias("buyers_est"))
    )


run_approx_monthly_active_customers = table_job(
    approx_monthly_active_customers, "shop_orders", "customers"
)
run_approx_delivery_day_quantiles = table_job(approx_delivery_day_quantiles, "shop_orders", "customers")
run_approx_top_products = table_job(approx_top_products, "order_items")
run_approx_distinct_buyers_by_seller = table_job(
    approx_distinct_buyers_by_seller, "order_items", "shop_orders", "customers"
)
