"""Cohort retention of delivered purchases.

A person's cohort is the calendar month of their first delivered purchase.
Person-months are made distinct first (a map-side partial aggregate), so the
per-person window that finds the cohort sees at most one row per month of a
person, however many orders that person placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_days, month_index, month_label
from marketlens.functions.numeric import percent
from marketlens.operators.facts import delivered, with_people
from marketlens.sources.tables import table_job


def _delivered_people(customers: DataFrame, orders: DataFrame) -> DataFrame:
    people = with_people(delivered(orders), customers)
    return people.select("customer_unique_id", "order_purchase_timestamp")


def _active_months(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each month ``_m`` in which a person bought something delivered, with the person's first such month ``_c``."""
    if "delivered_months" in orders.columns:  # already one row per person
        months = F.col("delivered_months")
        known = orders.where(F.col("customer_unique_id").isNotNull())
        return known.select(F.array_min(months).alias("_c"), F.explode(months).alias("_m"))
    person_months = (
        _delivered_people(customers, orders)
        .where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_unique_id", month_index("order_purchase_timestamp").alias("_m"))
        .distinct()
    )
    return person_months.withColumn("_c", F.min("_m").over(Window.partitionBy("customer_unique_id")))


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct active people per (cohort month, month offset), from delivered orders."""
    cells = (
        _active_months(customers, orders)
        .groupBy("_c", (F.col("_m") - F.col("_c")).alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # yyyy-MM of a month index: index = 12 * year + month, month in 1..12
    year = F.floor((F.col("_c") - 1) / 12).cast("int")
    month = (F.col("_c") - year * 12).cast("int")
    label = F.format_string("%04d-%02d", year, month)
    return cells.select(
        label.alias("cohort_month"),
        F.col("month_number").cast("int").alias("month_number"),
        "active_customers",
    ).orderBy("cohort_month", "month_number")


def cohort_sizes(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """People per first-delivered-purchase month; the NULL-person group counts 0."""
    if "delivered_first" in orders.columns:  # already one row per person
        firsts = orders.where(F.col("delivered_orders") > 0).withColumnRenamed("delivered_first", "_first")
    else:
        people = _delivered_people(customers, orders).groupBy("customer_unique_id")
        firsts = people.agg(F.min("order_purchase_timestamp").alias("_first"))
    return (
        firsts.groupBy(month_label("_first").alias("cohort_month"))
        .agg(F.count("customer_unique_id").alias("cohort_size"))
        .orderBy(F.asc_nulls_first("cohort_month"))
    )


def cohort_retention_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cohort retention with each cohort's size and the percent of it still active.

    Cohort cells are few (months x offsets), so the per-cohort window is small.
    """
    cells = cohort_retention(customers, orders)
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cells.withColumn("cohort_size", size)
        .withColumn("retention_pct", percent(F.col("active_customers"), F.col("cohort_size")))
        .orderBy("cohort_month", "month_number")
    )


def time_to_second_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of buyers who have returned within each number of days, as a survival estimate.

    A buyer without a second order was watched until the newest purchase, and counts
    among those at risk only up to then, so recent buyers do not lower the share. After
    the first aggregation there is one row per number of days, whatever the input.
    """
    timed = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "customer_id", "order_purchase_timestamp")
    person_orders = with_people(timed, customers).where(F.col("customer_unique_id").isNotNull())
    by_person = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    firsts = person_orders.withColumn("_n", F.row_number().over(by_person)).where(F.col("_n") <= 2)
    people = firsts.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first"),
        F.min(F.when(F.col("_n") == 2, F.col("order_purchase_timestamp"))).alias("second"),
    )
    newest = person_orders.agg(F.max("order_purchase_timestamp").alias("newest"))
    people = people.crossJoin(F.broadcast(newest))  # one row
    days = calendar_days(F.coalesce("second", "newest"), "first").cast("int")
    per_day = people.groupBy(days.alias("day")).agg(F.count(F.lit(1)).alias("people"), F.count("second").alias("returned"))
    later = Window.orderBy(F.desc("day"))
    at_risk = per_day.withColumn("at_risk", F.sum("people").over(later)).where("returned > 0")
    waiting = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day"))
    return at_risk.select("day", "at_risk", "returned", (100 * (1 - waiting)).alias("returned_pct")).orderBy("day")


run_time_to_second_order = table_job(time_to_second_order, "customers", "shop_orders")
run_cohort_retention = table_job(cohort_retention, "customers", "shop_orders")
run_cohort_sizes = table_job(cohort_sizes, "customers", "shop_orders")
run_cohort_retention_rate = table_job(cohort_retention_rate, "customers", "shop_orders")


# DuckDB statements stating the same results, used by the tests.

COHORT_RETENTION_SQL = """
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id AS p,
         year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) AS m,
         strftime(o.order_purchase_timestamp, '%Y-%m') AS label
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
    AND o.order_purchase_timestamp IS NOT NULL
), f AS (SELECT p, arg_min(label, m) AS cohort_month, min(m) AS cm FROM pm GROUP BY 1)
SELECT f.cohort_month, CAST(pm.m - f.cm AS INTEGER) AS month_number, count(*) AS active_customers
FROM pm JOIN f USING (p)
GROUP BY 1, 2
"""

COHORT_SIZES_SQL = """
WITH f AS (
  SELECT c.customer_unique_id AS p, strftime(min(o.order_purchase_timestamp), '%Y-%m') AS cohort_month
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1
)
SELECT cohort_month, count(p) AS cohort_size FROM f GROUP BY 1
"""

COHORT_RETENTION_RATE_SQL = """
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id AS p,
         year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) AS m,
         strftime(o.order_purchase_timestamp, '%Y-%m') AS label
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
    AND o.order_purchase_timestamp IS NOT NULL
), f AS (SELECT p, arg_min(label, m) AS cohort_month, min(m) AS cm FROM pm GROUP BY 1),
cells AS (
  SELECT f.cohort_month, CAST(pm.m - f.cm AS INTEGER) AS month_number, count(*) AS active_customers
  FROM pm JOIN f USING (p) GROUP BY 1, 2
), z AS (SELECT cohort_month, active_customers AS cohort_size FROM cells WHERE month_number = 0)
SELECT cells.*, z.cohort_size,
       (2 * active_customers * 10000 + cohort_size) // (2 * cohort_size) / 100.0 AS retention_pct
FROM cells JOIN z USING (cohort_month)
"""

TIME_TO_SECOND_ORDER_SQL = """
WITH buys AS (
  SELECT c.customer_unique_id AS person, o.order_purchase_timestamp::date AS day,
    row_number() OVER (PARTITION BY person ORDER BY o.order_purchase_timestamp, o.order_id) AS n
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), people AS (
  SELECT a.person, b.day IS NOT NULL AS back, coalesce(b.day, (SELECT max(day) FROM buys)) - a.day AS days
  FROM buys a LEFT JOIN buys b ON b.person = a.person AND b.n = 2 WHERE a.n = 1
), steps AS (
  SELECT days AS day, (SELECT count(*) FROM people q WHERE q.days >= p.days) AS at_risk, count(*) AS returned
  FROM people p WHERE back GROUP BY days
)
SELECT day, at_risk, returned,
  100 * (1 - (SELECT product(1 - t.returned / t.at_risk) FROM steps t WHERE t.day <= s.day)) AS returned_pct
FROM steps s
"""
