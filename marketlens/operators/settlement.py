"""Settlement: the money paid for an order, split among its sellers to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import MONEY_TOTAL, whole
from marketlens.operators.facts import order_payment_totals
from marketlens.sources.tables import table_job


def seller_payment_split(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per paid order and seller with the seller's part of the order's payments.

    Parts follow the sellers' goods and freight (NULL or negative amounts as 0), cut to
    whole cents; the cents left over go one each to the largest cut-off parts. An order
    without such amounts gives its whole sum to a NULL seller. Everything is counted in
    whole cents, so the parts always add up.
    """
    paid = order_payment_totals(payments).where("payment_total IS NOT NULL").join(orders.select("order_id", "order_status"), "order_id")
    amount = lambda c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0))
    weights = items.groupBy("order_id", "seller_id").agg(F.sum(amount("price") + amount("freight_value")).alias("_w"))
    of_order = Window.partitionBy("order_id")
    parts = paid.join(weights, "order_id", "left").select(
        "order_id", "order_status", "seller_id", whole(F.col("payment_total"), 2).alias("_sum"), whole(F.coalesce("_w", F.lit(0)), 2).alias("_w")
    )
    parts = parts.withColumn("_all", F.sum("_w").over(of_order)).withColumn("_n", F.row_number().over(of_order.orderBy(F.asc_nulls_last("seller_id"))))
    weighed = F.col("_all") > 0
    product = (F.col("_sum") * F.col("_w")).cast("decimal(38,0)")
    cut = F.when(weighed, F.call_function("div", product, F.col("_all").cast("decimal(38,0)"))).otherwise(F.col("_sum").cast("long"))
    parts = parts.where(weighed | (F.col("_n") == 1)).withColumn("_cut", cut)
    rest = F.when(weighed, F.abs(product - F.col("_cut") * F.col("_all"))).otherwise(F.lit(0))
    parts = parts.withColumn("_rest", rest.cast("decimal(38,0)")).withColumn("_left", F.col("_sum") - F.sum("_cut").over(of_order))
    place = F.row_number().over(of_order.orderBy(F.desc("_rest"), F.asc_nulls_last("seller_id")))
    cents = F.col("_cut") + F.when(place <= F.abs("_left"), F.signum("_left").cast("int")).otherwise(F.lit(0))
    return parts.select(
        "order_id",
        F.when(weighed, F.col("seller_id")).alias("seller_id"),
        "order_status",
        (cents.cast("decimal(18,0)") / 100).cast(MONEY_TOTAL).alias("amount"),
    )


run_seller_payment_split = table_job(seller_payment_split, "shop_orders", "order_items", "order_payments")


# DuckDB statement stating the same result, used by the tests.

SELLER_PAYMENT_SPLIT_SQL = """
WITH paid AS (
  SELECT order_id, order_status, (sum(payment_value) * 100)::hugeint AS total
  FROM shop_orders JOIN order_payments USING (order_id) WHERE payment_value IS NOT NULL GROUP BY ALL
), weights AS (
  SELECT order_id, seller_id, (sum(greatest(coalesce(price, 0), 0) + greatest(coalesce(freight_value, 0), 0)) * 100)::hugeint AS w
  FROM order_items GROUP BY ALL
), shares AS (
  SELECT order_id, order_status, seller_id, total, w, sum(w) OVER (PARTITION BY order_id)::hugeint AS all_w
  FROM paid JOIN weights USING (order_id)
), cut AS (
  SELECT *, sign(total) * ((abs(total) * w) // all_w) AS cents, (abs(total) * w) % all_w AS rest FROM shares WHERE all_w > 0
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, seller_id ASC NULLS LAST) AS place,
    abs(total - sum(cents) OVER (PARTITION BY order_id)) AS missing FROM cut
)
SELECT order_id, seller_id, order_status, (cents + CASE WHEN place <= missing THEN sign(total) ELSE 0 END) / 100 AS amount FROM placed
UNION ALL
SELECT order_id, NULL, order_status, total / 100 FROM paid WHERE order_id NOT IN (SELECT order_id FROM cut)
"""
