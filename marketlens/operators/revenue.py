"""Revenue overview: revenue by order status, monthly item revenue and the payment gap.

Two meanings of revenue are kept apart: payment revenue sums
``payment_value`` and item revenue sums item ``price`` (freight excluded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_label
from marketlens.functions.numeric import MONEY_TOTAL, percent
from marketlens.operators.facts import (
    delivered,
    paid_orders,
    sold_orders,
    with_grand_total,
    with_payments,
)
from marketlens.sources.tables import table_job


def revenue_by_status(orders: DataFrame, payments: DataFrame, rows_above: int = 1000) -> DataFrame:
    """Payment rows and payment revenue per order status, for statuses with many rows.

    ``total_orders`` counts joined payment *rows*, not distinct orders. Groups
    with ``total_orders <= rows_above`` are dropped. Sorted by rows, descending.
    """
    grouped = (
        paid_orders(orders, payments, "order_status")
        .groupBy("order_status")
        .agg(
            F.sum("payment_rows").alias("total_orders"),
            F.sum("payment_total").cast(MONEY_TOTAL).alias("total_revenue"),
        )
    )
    return grouped.where(F.col("total_orders") > rows_above).orderBy(F.desc("total_orders"))


def status_revenue_shares(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order status: distinct paid orders, payment revenue and its share of all revenue."""
    grouped = (
        paid_orders(orders, payments, "order_status")
        .groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("payment_total").cast(MONEY_TOTAL).alias("total_revenue"),
        )
    )
    return with_grand_total(grouped, "total_revenue", "_platform").select(
        "order_status",
        "total_orders",
        "total_revenue",
        percent(F.col("total_revenue"), F.col("_platform"), part_scale=2, whole_scale=2).alias(
            "revenue_share_pct"
        ),
    )


def revenue_share_by_status(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct paid orders, payment revenue and revenue share per status (every status).

    Sorted by revenue, descending.
    """
    return status_revenue_shares(orders, payments).orderBy(F.desc_nulls_last("total_revenue"))


def monthly_revenue_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item revenue of delivered orders by purchase month, with a running total.

    Items are summed per order before the join. A NULL purchase time forms a
    NULL month that sorts, and accumulates, first. Months are few (one per
    calendar month), so the running total is a small ordered window.
    """
    monthly = (
        sold_orders(delivered(orders), items, "order_purchase_timestamp")
        .groupBy(month_label("order_purchase_timestamp").alias("order_month"))
        .agg(F.sum("item_total").cast(MONEY_TOTAL).alias("monthly_revenue"))
    )
    upto = Window.orderBy(F.asc_nulls_first("order_month")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn(
        "cumulative_revenue", F.sum("monthly_revenue").over(upto).cast(MONEY_TOTAL)
    ).orderBy(F.asc_nulls_first("order_month"))


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose ``order_id`` has no payment row at all (a NULL value still counts)."""
    paid_ids = payments.select("order_id").distinct()
    return orders.join(paid_ids, "order_id", "left_anti")


def payment_gap(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: orders without any payment row and their percent of all orders."""
    counts = with_payments(orders, payments).agg(
        F.count_if(F.col("payment_rows").isNull()).alias("orders_without_payment"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return counts.select(
        "orders_without_payment",
        percent(F.col("orders_without_payment"), F.col("_orders")).alias("pct_of_total"),
    )


run_revenue_by_status = table_job(revenue_by_status, "shop_orders", "order_payments")
run_monthly_revenue_trend = table_job(monthly_revenue_trend, "shop_orders", "order_items")
run_revenue_share_by_status = table_job(revenue_share_by_status, "shop_orders", "order_payments")
run_payment_gap = table_job(payment_gap, "shop_orders", "order_payments")


# DuckDB statements over the tables registered as views under their own names.
# They state the same results independently and are used by the tests.
# Rounding half away from zero is done on whole numbers (cents, counts).

REVENUE_BY_STATUS_SQL = """
SELECT o.order_status, count(*) AS total_orders, sum(p.payment_value) AS total_revenue
FROM order_payments p JOIN shop_orders o ON o.order_id = p.order_id
GROUP BY o.order_status
HAVING count(*) > 1000
"""

MONTHLY_REVENUE_TREND_SQL = """
WITH m AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
         sum(i.price) AS monthly_revenue
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1
)
SELECT order_month, monthly_revenue,
       sum(monthly_revenue) OVER (ORDER BY order_month NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM m
"""

REVENUE_SHARE_BY_STATUS_SQL = """
WITH s AS (
  SELECT o.order_status, count(DISTINCT o.order_id) AS total_orders,
         sum(p.payment_value) AS total_revenue
  FROM order_payments p JOIN shop_orders o ON o.order_id = p.order_id
  GROUP BY o.order_status
), t AS (SELECT sum(total_revenue) AS platform FROM s),
r AS (
  SELECT s.*, CAST(total_revenue * 100 AS HUGEINT) * 10000 AS n, CAST(platform * 100 AS HUGEINT) AS d
  FROM s CROSS JOIN t
)
SELECT order_status, total_orders, total_revenue,
       CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END
         AS revenue_share_pct
FROM r
"""

PAYMENT_GAP_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM shop_orders o
          WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)) AS n,
         (SELECT count(*) FROM shop_orders) AS d
)
SELECT n AS orders_without_payment,
       CASE WHEN d = 0 THEN NULL ELSE (2 * n * 10000 + d) // (2 * d) / 100.0 END AS pct_of_total
FROM c
"""
