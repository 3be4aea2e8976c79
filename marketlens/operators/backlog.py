"""Orders that wait: how many are open at the end of each day, and at which stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import table_job

STAGES = ("awaiting_approval", "awaiting_dispatch", "in_transit", "overdue")


def daily_open_orders(orders: DataFrame) -> DataFrame:
    """Per calendar day, open orders by stage and those past their estimated date.

    An order is open from its purchase to the day before its delivery. It enters and leaves
    each stage on a day, so a scan yields changes per day and a running sum over the
    calendar gives the counts: no order is repeated for the days that it is open.
    """
    status = F.coalesce("order_status", F.lit(""))
    day = lambda c: F.to_date(c)
    counted = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & ~status.isin("canceled", "unavailable")
        & ~((status == "delivered") & F.col("order_delivered_customer_date").isNull())
    ).select(
        day("order_purchase_timestamp").alias("start"),
        day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("sent"),
        day("order_delivered_customer_date").alias("end"),
        F.date_add(day("order_estimated_delivery_date"), 1).alias("late"),
    )
    # A NULL end means still open; least and greatest pass over NULL.
    spans = {
        "awaiting_approval": (F.col("start"), F.least("end", "sent", "approved")),
        "awaiting_dispatch": (F.greatest("start", F.col("approved")), F.least("end", "sent")),
        "in_transit": (F.greatest("start", "sent"), F.col("end")),
        "overdue": (F.greatest("start", "late"), F.col("end")),
    }
    begun = {"awaiting_dispatch": "approved", "in_transit": "sent", "overdue": "late"}
    steps = []
    for stage, (enter, leave) in spans.items():
        real = F.coalesce(enter < leave, F.lit(True))
        if stage in begun:
            real &= F.col(begun[stage]).isNotNull()
        steps += [F.when(real, F.struct(on.alias("day"), F.lit(stage).alias("stage"), F.lit(n).alias("n"))) for on, n in ((enter, 1), (leave, -1))]
    changes = counted.select("start", F.explode(F.array(*steps)).alias("c")).where("c.day IS NOT NULL")
    per_day = changes.groupBy(F.col("c.day").alias("day")).agg(*[F.sum(F.when(F.col("c.stage") == s, F.col("c.n")).otherwise(0)).alias(s) for s in STAGES])
    range_ = counted.agg(F.min("start").alias("first"), F.max("start").alias("last")).where("first IS NOT NULL")
    calendar = range_.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")
    return calendar.join(per_day, "day", "left").select("day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in STAGES]).orderBy("day")


run_daily_open_orders = table_job(daily_open_orders, "shop_orders")


# DuckDB statement stating the same result, used by the tests.

DAILY_OPEN_ORDERS_SQL = """
WITH counted AS (
  SELECT order_purchase_timestamp::date AS p, order_approved_at::date AS a, order_delivered_carrier_date::date AS c,
    order_delivered_customer_date::date AS d, order_estimated_delivery_date::date AS e
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
), days AS (
  SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 DAY))::date AS day FROM counted
)
SELECT day,
  count(*) FILTER (WHERE p IS NOT NULL AND NOT coalesce(c <= day, false) AND NOT coalesce(a <= day, false)) AS awaiting_approval,
  count(*) FILTER (WHERE NOT coalesce(c <= day, false) AND a <= day) AS awaiting_dispatch,
  count(*) FILTER (WHERE c <= day) AS in_transit, count(*) FILTER (WHERE e < day) AS overdue
FROM days LEFT JOIN counted ON p <= day AND (d IS NULL OR d > day) GROUP BY day
"""
