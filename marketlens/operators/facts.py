"""Shared per-order facts.

Payments and items are summed per order *before* any join. That has three
effects at scale: the join sees one row per order (less shuffle volume), an
order id repeated in a third of the payment rows collapses into one row in the
map-side partial aggregate (no skewed join partition), and distinct-order
counts become plain counts. Payments and items are never joined to each other:
their rows would multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_days, month_index, month_label
from marketlens.functions.numeric import MONEY_TOTAL, count_mean, money_sum
from marketlens.session import new_run_id, shared_folder
from marketlens.sources.tables import load_tables


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per ``order_id`` in the payments: rows, non-NULL values and their sum.

    Columns: ``order_id``, ``payment_rows`` (every row, repeats included),
    ``payment_values`` (non-NULL values), ``payment_total`` (sum of non-NULL
    values, NULL if none). Totals made by this function pass through as they are,
    so reports that share a stored copy need not sum the payments again.
    """
    if "payment_total" in payments.columns:
        return payments
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count("payment_value").alias("payment_values"),
        F.sum("payment_value").alias("payment_total"),
    )


FACT_TABLES = ("shop_orders", "customers", "order_items", "order_payments", "order_reviews")


def order_facts(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per order with its buyer, goods, payments, delivery times and mean review score.

    Items, payments and reviews are summed per order before they are joined, so rows never
    multiply. Repeated item and payment rows count each time, repeated review rows once.
    """
    goods = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        money_sum("price").alias("goods_value"),
        money_sum("freight_value").alias("freight_value"),
    )
    scores = reviews.distinct().groupBy("order_id").agg(
        count_mean(F.sum("review_score"), F.count("review_score")).alias("avg_review_score")
    )
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    rows = (
        orders.join(people, "customer_id", "left")
        .join(goods, "order_id", "left")
        .join(order_payment_totals(payments), "order_id", "left")
        .join(scores, "order_id", "left")
    )
    days = lambda end, start: calendar_days(end, start).cast("int")
    return rows.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        month_label("order_purchase_timestamp").alias("order_month"),
        F.coalesce("item_rows", F.lit(0)).alias("item_rows"),
        "goods_value",
        "freight_value",
        F.coalesce("payment_rows", F.lit(0)).alias("payment_rows"),
        F.col("payment_total").cast(MONEY_TOTAL).alias("payment_value"),
        days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_days"),
        "avg_review_score",
    )


def store_order_facts(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the order facts of ``tables`` as a table at ``path`` and return it."""
    facts = order_facts(*(tables[t] for t in FACT_TABLES))
    facts.write.parquet(path)
    return facts.sparkSession.read.schema(facts.schema).parquet(path)


def run_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the order facts of the tables under ``root`` in a new shared folder."""
    path = f"{shared_folder(spark, 'order_facts')}/run={new_run_id()}"
    return store_order_facts(load_tables(spark, root, FACT_TABLES), path)


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per ``order_id`` in the items: rows, non-NULL prices and their sum."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count("price").alias("priced_items"),
        F.sum("price").alias("item_total"),
    )


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """All orders with their payment totals, NULL where an order has no payment row.

    Orders that already carry their totals pass through, so reports that share a stored
    copy need not join the payments again. ``paid_orders`` takes such orders too.
    """
    if "payment_total" in orders.columns:
        return orders
    return orders.join(order_payment_totals(payments), "order_id", "left")


def paid_orders(orders: DataFrame, payments: DataFrame, *order_columns: str) -> DataFrame:
    """Orders with at least one payment row, with their payment totals.

    Unknown orders of the payments and orders without payments drop out.
    """
    if "payment_total" in orders.columns:
        return orders.where(F.col("payment_rows").isNotNull())
    cols = ["order_id", *order_columns]
    return order_payment_totals(payments).join(orders.select(*cols), "order_id")


def with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """All orders with their item rows and item revenue, NULL where an order has no item row."""
    return orders.join(order_item_totals(items).select("order_id", "item_rows", "item_total"), "order_id", "left")


def sold_orders(orders: DataFrame, items: DataFrame, *order_columns: str) -> DataFrame:
    """Orders with at least one item row, with their item totals.

    Orders that already carry them (``with_items``) are not joined again.
    """
    if "item_total" in orders.columns:
        return orders.where(F.col("item_rows").isNotNull())
    return order_item_totals(items).join(orders.select("order_id", *order_columns), "order_id")


def delivered(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``delivered``."""
    return orders.where(F.col("order_status") == "delivered")


def with_people(frame: DataFrame, customers: DataFrame, *customer_columns: str) -> DataFrame:
    """Attach ``customer_unique_id`` (and more customer columns) on ``customer_id``.

    A frame that already carries them passes through, as stored orders with their buyers do.
    """
    if {"customer_unique_id", *customer_columns} <= set(frame.columns):
        return frame
    cols = ["customer_id", "customer_unique_id", *customer_columns]
    return frame.join(customers.select(*dict.fromkeys(cols)), "customer_id")


def person_totals(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per person (NULL one group) with all that reports on buyers need of their orders.

    ``paid_*`` covers orders with a payment row, ``done_*`` those of them that were delivered,
    and ``delivered_*`` every delivered order. Reports on buyers take these rows in place of
    orders, so that the orders of a person are brought together once for all of them.
    """
    bought_at, total = F.col("order_purchase_timestamp"), F.col("payment_total")
    paid = F.col("payment_rows").isNotNull()
    arrived = F.col("order_status") == "delivered"
    return with_people(with_payments(orders, payments), customers).groupBy("customer_unique_id").agg(
        F.count_if(paid).alias("paid_orders"),
        F.sum(total).cast(MONEY_TOTAL).alias("paid_total"),
        F.count_if(paid & arrived).alias("done_orders"),
        F.sum(F.when(arrived, total)).cast(MONEY_TOTAL).alias("done_total"),
        F.sum(F.when(arrived, F.col("payment_values"))).alias("done_values"),
        F.min(F.when(paid & arrived, bought_at)).alias("done_first"),
        F.max(F.when(paid & arrived, bought_at)).alias("done_last"),
        F.count_if(arrived).alias("delivered_orders"),
        F.min(F.when(arrived, bought_at)).alias("delivered_first"),
        F.collect_set(F.when(arrived, month_index(bought_at))).alias("delivered_months"),
    )


def with_grand_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """Attach the sum of ``column`` over all rows as ``name``, in the same pass.

    Only for small, bounded results (one row per status, tier, month, state or
    band): the whole-frame window gathers those few rows in one task. Joining a
    separately aggregated total instead would make Spark compute the upstream
    plan twice. Growing results take their totals from
    ``marketlens.functions.ranking.ordered_index``.
    """
    return df.withColumn(name, F.sum(column).over(Window.partitionBy()))


# DuckDB statement stating the same result, used by the tests.

ORDER_FACTS_SQL = """
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status,
  strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
  (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS item_rows,
  (SELECT sum(price) FROM order_items i WHERE i.order_id = o.order_id) AS goods_value,
  (SELECT sum(freight_value) FROM order_items i WHERE i.order_id = o.order_id) AS freight_value,
  (SELECT count(*) FROM order_payments p WHERE p.order_id = o.order_id) AS payment_rows,
  (SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = o.order_id) AS payment_value,
  o.order_delivered_customer_date::date - o.order_purchase_timestamp::date AS delivery_days,
  o.order_delivered_customer_date::date - o.order_estimated_delivery_date::date AS delay_days,
  (SELECT round(sum(review_score)::decimal(20,6) / count(review_score), 2)
   FROM (SELECT DISTINCT * FROM order_reviews) r WHERE r.order_id = o.order_id) AS avg_review_score
FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
"""
