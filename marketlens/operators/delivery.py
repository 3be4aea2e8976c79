"""Delivery performance: delays against the estimate, lateness by region, route and distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_days, month_label
from marketlens.functions.numeric import MONEY_TOTAL, count_mean, percent
from marketlens.functions.text import strip_space
from marketlens.functions.tiers import ladder
from marketlens.operators.facts import (
    delivered,
    paid_orders,
    with_grand_total,
    with_payments,
)
from marketlens.sources.tables import table_job

# Delay tiers by calendar days from the estimate to the delivery.
EARLY, ON_TIME, SMALL_DELAY, MEDIUM_DELAY, LARGE_DELAY = (
    "Early Delivery",
    "On Time",
    "Small Delay",
    "Medium Delay",
    "Large Delay",
)

DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"
PURCHASED_AT = "order_purchase_timestamp"


def delay_tier(bounds: Sequence[int] = (3, 7)) -> Column:
    """Delay tier of an order; no delivery date (NULL delay) falls to the largest tier."""
    small, medium = bounds
    d = calendar_days(DELIVERED_AT, ESTIMATED_AT)
    return ladder(
        [(d < 0, EARLY), (d == 0, ON_TIME), (d <= small, SMALL_DELAY), (d <= medium, MEDIUM_DELAY)],
        LARGE_DELAY,
    )


def arrived_late_by_date() -> Column:
    """Delivered on a later calendar date than estimated."""
    return calendar_days(DELIVERED_AT, ESTIMATED_AT) > 0


def fully_timed_deliveries(orders: DataFrame, *extra: str) -> DataFrame:
    """Delivered orders with purchase, delivery and estimate times all present."""
    return delivered(orders).where(
        F.col(PURCHASED_AT).isNotNull() & F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATED_AT).isNotNull()
    )


def delivery_delay_tiers(
    orders: DataFrame, payments: DataFrame, bounds: Sequence[int] = (3, 7)
) -> DataFrame:
    """Payment rows, revenue and share of rows of delivered orders per delay tier."""
    tiered = paid_orders(
        delivered(orders).withColumn("delay_status", delay_tier(bounds)), payments, "delay_status"
    )
    per_tier = tiered.groupBy("delay_status").agg(
        F.sum("payment_rows").alias("total_orders"),
        F.sum("payment_total").cast(MONEY_TOTAL).alias("total_revenue"),
    )
    return (
        with_grand_total(per_tier, "total_orders", "_rows")
        .select(
            "delay_status",
            "total_orders",
            "total_revenue",
            percent(F.col("total_orders"), F.col("_rows")).alias("percentage"),
        )
        .orderBy(F.desc("total_orders"), "delay_status")
    )


def late_order_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: payment rows and revenue of late delivered orders, against all delivered orders.

    Late compares timestamps (time of day counts). The percent divides payment
    rows by delivered *orders*, so it can exceed 100.
    """
    late = F.coalesce(F.col(DELIVERED_AT) > F.col(ESTIMATED_AT), F.lit(False))
    sums = with_payments(delivered(orders), payments).agg(
        F.coalesce(F.sum(F.when(late, F.col("payment_rows"))), F.lit(0)).alias("late_orders"),
        F.sum(F.when(late, F.col("payment_total"))).cast(MONEY_TOTAL).alias("late_order_revenue"),
        F.count(F.lit(1)).alias("_delivered"),
    )
    return sums.select(
        "late_orders",
        "late_order_revenue",
        percent(F.col("late_orders"), F.col("_delivered")).alias("pct_of_delivered"),
    )


def estimate_padding_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer state: promised and actual delivery days, padding and the late share."""
    timed = fully_timed_deliveries(orders).select(
        "customer_id",
        calendar_days(ESTIMATED_AT, PURCHASED_AT).alias("_promised"),
        calendar_days(DELIVERED_AT, PURCHASED_AT).alias("_actual"),
        calendar_days(ESTIMATED_AT, DELIVERED_AT).alias("_padding"),
    )
    per_state = (
        timed.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum("_promised").alias("_p"),
            F.sum("_actual").alias("_a"),
            F.sum("_padding").alias("_d"),
            F.count_if(F.col("_padding") < 0).alias("_late"),
        )
    )
    n = F.col("delivered_orders")
    return per_state.select(
        "customer_state",
        "delivered_orders",
        count_mean(F.col("_p"), n).alias("avg_promised_days"),
        count_mean(F.col("_a"), n).alias("avg_actual_days"),
        count_mean(F.col("_d"), n).alias("avg_padding_days"),
        percent(F.col("_late"), n).alias("late_pct"),
    ).orderBy(F.asc_nulls_first("customer_state"))


def monthly_delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders: promised and actual days and the late share.

    Orders need purchase, delivery and estimate times; days are calendar days
    and late means delivered on a later date than estimated. One aggregation
    over the orders, keyed by month.
    """
    per_month = (
        fully_timed_deliveries(orders)
        .select(
            month_label(PURCHASED_AT).alias("order_month"),
            calendar_days(ESTIMATED_AT, PURCHASED_AT).alias("_promised"),
            calendar_days(DELIVERED_AT, PURCHASED_AT).alias("_actual"),
            arrived_late_by_date().alias("_is_late"),
        )
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum("_promised").alias("_p"),
            F.sum("_actual").alias("_a"),
            F.max("_actual").alias("max_actual_days"),
            F.count_if("_is_late").alias("late_orders"),
        )
    )
    n = F.col("delivered_orders")
    return per_month.select(
        "order_month",
        "delivered_orders",
        count_mean(F.col("_p"), n).alias("avg_promised_days"),
        count_mean(F.col("_a"), n).alias("avg_actual_days"),
        "max_actual_days",
        "late_orders",
        percent(F.col("late_orders"), n).alias("late_pct"),
    ).orderBy("order_month")

def order_lifecycle_audit(orders: DataFrame) -> DataFrame:
    """Six status/timestamp contradictions, one row each with a count and the smallest order id.

    One pass over the orders computes every check; the six rows are then
    unpivoted from that single aggregate row.
    """
    purchase, approved = F.col(PURCHASED_AT), F.col("order_approved_at")
    carrier, delivered_at = F.col("order_delivered_carrier_date"), F.col(DELIVERED_AT)
    status = F.col("order_status")
    checks = {
        "missing_purchase_time": purchase.isNull(),
        "approved_before_purchase": approved < purchase,
        "carrier_after_delivery": carrier > delivered_at,
        "delivered_before_purchase": delivered_at < purchase,
        "delivered_without_date": (status == "delivered") & delivered_at.isNull(),
        "canceled_with_delivery": (status == "canceled") & delivered_at.isNotNull(),
    }
    aggs = []
    for name, cond in checks.items():
        hit = F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(hit).alias(f"{name}__n"))
        aggs.append(F.min(F.when(hit, F.col("order_id"))).alias(f"{name}__id"))
    one_row = orders.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}__n`, `{name}__id`" for name in checks)
    return one_row.selectExpr(
        f"stack({len(checks)}, {stack}) as (check_name, violations, example_order_id)"
    )


def _normalized_state(c: str) -> Column:
    return F.upper(strip_space(c))


def _seller_customer_units(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, *cust: str
) -> DataFrame:
    """Distinct (order, seller) pairs of fully timed delivered orders, with both parties' columns."""
    timed = fully_timed_deliveries(orders).select(
        "order_id",
        "customer_id",
        calendar_days(DELIVERED_AT, PURCHASED_AT).alias("_days"),
        arrived_late_by_date().alias("_late"),
    )
    pairs = items.select("order_id", "seller_id").distinct()
    return (
        pairs.join(timed, "order_id")
        .join(customers.select("customer_id", *cust), "customer_id")
    )


def _band_summary(units: DataFrame, key: str) -> DataFrame:
    grouped = units.groupBy(key).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("_days").alias("_days"),
        F.count_if("_late").alias("_late"),
    )
    return grouped.select(
        key,
        "units",
        count_mean(F.col("_days"), F.col("units")).alias("avg_delivery_days"),
        percent(F.col("_late"), F.col("units")).alias("late_pct"),
    )


def intra_state_delivery(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Delivery days and lateness when seller and customer share a state against when not.

    States compare after trimming and upper-casing.
    """
    units = _seller_customer_units(orders, items, customers, sellers, "customer_state").join(
        sellers.select("seller_id", "seller_state"), "seller_id"
    )
    units = units.where(F.col("customer_state").isNotNull() & F.col("seller_state").isNotNull())
    route = F.when(
        _normalized_state("customer_state") == _normalized_state("seller_state"), "same_state"
    ).otherwise("cross_state")
    return _band_summary(units.withColumn("route", route), "route").orderBy("route")


def delivery_routes(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Delivery days and lateness per route from seller state to customer state.

    A unit is one seller's part of a fully timed delivered order; states are
    trimmed and upper-cased, and units with either state unknown are left
    out. Routes are bounded by the number of state pairs, so the grouped
    result stays small at any data size.
    """
    units = _seller_customer_units(orders, items, customers, sellers, "customer_state").join(
        sellers.select("seller_id", "seller_state"), "seller_id"
    )
    routed = units.select(
        _normalized_state("seller_state").alias("seller_state"),
        _normalized_state("customer_state").alias("customer_state"),
        "_days",
        "_late",
    ).where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
    per_route = routed.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("_days").alias("_days"),
        F.count_if("_late").alias("late_units"),
    )
    n = F.col("units")
    return per_route.select(
        "seller_state",
        "customer_state",
        "units",
        count_mean(F.col("_days"), n).alias("avg_delivery_days"),
        "late_units",
        percent(F.col("late_units"), n).alias("late_pct"),
    ).orderBy("seller_state", "customer_state")

def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the mean of its distinct plausible observations.

    Points outside the box latitude -34..6, longitude -75..-34 are dropped.
    ``zip_state`` is the most frequent state among the prefix's rows (ties to
    the smallest); it is found with two aggregations (per prefix and state,
    then a struct maximum per prefix) rather than a window.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = geolocation.distinct().where(
        F.col("geolocation_zip_code_prefix").isNotNull()
        & lat.between(-34, 6)
        & lng.between(-75, -34)
    )
    centre = points.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(lat.cast("double")).alias("lat"),
        F.avg(lng.cast("double")).alias("lng"),
    )
    states = (
        points.where(F.col("geolocation_state").isNotNull())
        .groupBy("geolocation_zip_code_prefix", "geolocation_state")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("geolocation_zip_code_prefix")
        .agg(F.min(F.struct(-F.col("_n"), F.col("geolocation_state"))).alias("_best"))
        .select("geolocation_zip_code_prefix", F.col("_best.geolocation_state").alias("zip_state"))
    )
    return centre.join(states, "geolocation_zip_code_prefix", "left")


EARTH_RADIUS_KM = 6371.0

# Distance bands in km: upper bounds (exclusive) and their labels.
DISTANCE_BANDS = ((100, "0-100"), (500, "100-500"), (1000, "500-1000"), (2000, "1000-2000"))
LONGEST_BAND = "2000+"


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def delivery_time_by_distance(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Delivery days and lateness by distance band between seller and customer zip centroids."""
    zips = zip_centroids(geolocation).select("geolocation_zip_code_prefix", "lat", "lng")
    cz = zips.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("_clat"),
        F.col("lng").alias("_clng"),
    )
    sz = zips.select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("lat").alias("_slat"),
        F.col("lng").alias("_slng"),
    )
    units = (
        _seller_customer_units(orders, items, customers, sellers, "customer_zip_code_prefix")
        .join(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id")
        .join(cz, "customer_zip_code_prefix")
        .join(sz, "seller_zip_code_prefix")
    )
    km = great_circle_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng"))
    band = ladder([(km < bound, label) for bound, label in DISTANCE_BANDS], LONGEST_BAND)
    return _band_summary(units.withColumn("distance_band", band), "distance_band")


run_delivery_delay_tiers = table_job(delivery_delay_tiers, "shop_orders", "order_payments")
run_late_order_summary = table_job(late_order_summary, "shop_orders", "order_payments")
run_estimate_padding_by_state = table_job(estimate_padding_by_state, "customers", "shop_orders")
run_order_lifecycle_audit = table_job(order_lifecycle_audit, "shop_orders")
run_monthly_delivery_performance = table_job(monthly_delivery_performance, "shop_orders")
run_delivery_routes = table_job(delivery_routes, "order_items", "sellers", "shop_orders", "customers")
run_intra_state_delivery = table_job(
    intra_state_delivery, "order_items", "sellers", "shop_orders", "customers"
)
run_zip_centroids = table_job(zip_centroids, "geolocation")
run_delivery_time_by_distance = table_job(
    delivery_time_by_distance, "shop_orders", "order_items", "customers", "sellers", "geolocation"
)


# DuckDB statements stating the same results, used by the tests.

DELIVERY_DELAY_TIERS_SQL = """
WITH j AS (
  SELECT date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                   CAST(o.order_delivered_customer_date AS DATE)) AS d, p.payment_value
  FROM shop_orders o JOIN order_payments p ON p.order_id = o.order_id
  WHERE o.order_status = 'delivered'
), t AS (
  SELECT CASE WHEN d < 0 THEN 'Early Delivery' WHEN d = 0 THEN 'On Time' WHEN d <= 3 THEN 'Small Delay'
              WHEN d <= 7 THEN 'Medium Delay' ELSE 'Large Delay' END AS delay_status,
         count(*) AS total_orders, sum(payment_value) AS total_revenue
  FROM j GROUP BY 1
), a AS (SELECT sum(total_orders) AS n FROM t)
SELECT delay_status, total_orders, total_revenue,
       (2 * total_orders * 10000 + n) // (2 * n) / 100.0 AS percentage
FROM t CROSS JOIN a
"""

LATE_ORDER_SUMMARY_SQL = """
WITH l AS (
  SELECT count(*) AS late_orders, sum(p.payment_value) AS late_order_revenue
  FROM shop_orders o JOIN order_payments p ON p.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date > o.order_estimated_delivery_date
), d AS (SELECT count(*) AS n FROM shop_orders WHERE order_status = 'delivered')
SELECT late_orders, late_order_revenue,
       CASE WHEN n = 0 THEN NULL ELSE (2 * late_orders * 10000 + n) // (2 * n) / 100.0 END AS pct_of_delivered
FROM l CROSS JOIN d
"""

ESTIMATE_PADDING_BY_STATE_SQL = """
WITH j AS (
  SELECT c.customer_state,
    date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS pr,
    date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS ac,
    date_diff('day', CAST(o.order_delivered_customer_date AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS pa
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT customer_state, count(*) AS n, CAST(sum(pr) AS HUGEINT) AS p, CAST(sum(ac) AS HUGEINT) AS a,
         CAST(sum(pa) AS HUGEINT) AS d, count(*) FILTER (WHERE pa < 0) AS l
  FROM j GROUP BY 1
)
SELECT customer_state, n AS delivered_orders,
       sign(p) * ((2 * abs(p) * 100 + n) // (2 * n)) / 100.0 AS avg_promised_days,
       sign(a) * ((2 * abs(a) * 100 + n) // (2 * n)) / 100.0 AS avg_actual_days,
       sign(d) * ((2 * abs(d) * 100 + n) // (2 * n)) / 100.0 AS avg_padding_days,
       (2 * l * 10000 + n) // (2 * n) / 100.0 AS late_pct
FROM g
"""

ORDER_LIFECYCLE_AUDIT_SQL = """
SELECT 'missing_purchase_time' AS check_name, count(*) AS violations, min(order_id) AS example_order_id
FROM shop_orders WHERE order_purchase_timestamp IS NULL
UNION ALL SELECT 'approved_before_purchase', count(*), min(order_id) FROM shop_orders
WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT 'carrier_after_delivery', count(*), min(order_id) FROM shop_orders
WHERE order_delivered_carrier_date > order_delivered_customer_date
UNION ALL SELECT 'delivered_before_purchase', count(*), min(order_id) FROM shop_orders
WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT 'delivered_without_date', count(*), min(order_id) FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT 'canceled_with_delivery', count(*), min(order_id) FROM shop_orders
WHERE order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL
"""

ZIP_CENTROIDS_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL
    AND geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -75 AND -34
), s AS (
  SELECT geolocation_zip_code_prefix, geolocation_state, count(*) AS n FROM p
  WHERE geolocation_state IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT geolocation_zip_code_prefix, arg_min(geolocation_state, (-n, geolocation_state)) AS zip_state
  FROM s GROUP BY 1
)
SELECT geolocation_zip_code_prefix, count(*) AS points, avg(CAST(geolocation_lat AS DOUBLE)) AS lat,
       avg(CAST(geolocation_lng AS DOUBLE)) AS lng, any_value(b.zip_state) AS zip_state
FROM p LEFT JOIN b USING (geolocation_zip_code_prefix)
GROUP BY 1
"""

INTRA_STATE_DELIVERY_SQL = """
WITH u AS (SELECT DISTINCT order_id, seller_id FROM order_items),
j AS (
  SELECT CASE WHEN upper(trim(c.customer_state)) = upper(trim(s.seller_state)) THEN 'same_state'
              ELSE 'cross_state' END AS route,
         date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM u JOIN shop_orders o ON o.order_id = u.order_id
  JOIN customers c ON c.customer_id = o.customer_id JOIN sellers s ON s.seller_id = u.seller_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
    AND c.customer_state IS NOT NULL AND s.seller_state IS NOT NULL
), g AS (SELECT route, count(*) AS n, CAST(sum(days) AS HUGEINT) AS d, count(*) FILTER (WHERE late) AS l FROM j GROUP BY 1)
SELECT route, n AS units, sign(d) * ((2 * abs(d) * 100 + n) // (2 * n)) / 100.0 AS avg_delivery_days,
       (2 * l * 10000 + n) // (2 * n) / 100.0 AS late_pct
FROM g
"""

MONTHLY_DELIVERY_PERFORMANCE_SQL = """
WITH d AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS promised,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS actual,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS is_late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT order_month, count(*) AS n, sum(promised) AS p, sum(actual) AS a, max(actual) AS max_actual_days,
         count(*) FILTER (WHERE is_late) AS late_orders
  FROM d GROUP BY 1
)
SELECT order_month, n AS delivered_orders,
       sign(p) * ((2 * abs(p) * 100 + n) // (2 * n)) / 100.0 AS avg_promised_days,
       sign(a) * ((2 * abs(a) * 100 + n) // (2 * n)) / 100.0 AS avg_actual_days,
       max_actual_days, late_orders, (2 * late_orders * 10000 + n) // (2 * n) / 100.0 AS late_pct
FROM g
"""

DELIVERY_ROUTES_SQL = """
WITH u AS (SELECT DISTINCT order_id, seller_id FROM order_items),
j AS (
  SELECT upper(trim(s.seller_state)) AS seller_state, upper(trim(c.customer_state)) AS customer_state,
         date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM u JOIN shop_orders o ON o.order_id = u.order_id
  JOIN customers c ON c.customer_id = o.customer_id JOIN sellers s ON s.seller_id = u.seller_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
    AND c.customer_state IS NOT NULL AND s.seller_state IS NOT NULL
), g AS (
  SELECT seller_state, customer_state, count(*) AS n, CAST(sum(days) AS HUGEINT) AS d, count(*) FILTER (WHERE late) AS l
  FROM j GROUP BY 1, 2
)
SELECT seller_state, customer_state, n AS units, sign(d) * ((2 * abs(d) * 100 + n) // (2 * n)) / 100.0 AS avg_delivery_days,
       l AS late_units, (2 * l * 10000 + n) // (2 * n) / 100.0 AS late_pct
FROM g
"""
