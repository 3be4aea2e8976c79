"""Customer segmentation and lifetime value.

A person is ``customer_unique_id``: a person has one customer record per
order, so ``customer_id`` only joins. Payments are summed per order first
(``marketlens.operators.facts``); a person then has one row per paid order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_days, month_label
from marketlens.functions.numeric import MONEY_TOTAL, money_mean, percent, ratio
from marketlens.functions.ranking import ordered_index
from marketlens.functions.tiers import ladder
from marketlens.operators.facts import (
    delivered,
    order_payment_totals,
    paid_orders,
    with_grand_total,
    with_people,
)
from marketlens.sources.tables import table_job
from marketlens.session import saved

# Spend tiers; a negative lifetime spend carries the delivery label "Early
# Delivery", as the original dashboard labels it.
NEGATIVE_SPEND, LOW_VALUE, MID_VALUE, HIGH_VALUE = (
    "Early Delivery",
    "Low Value",
    "Mid Value",
    "High Value",
)

# Lifetime-value tiers, from the highest bound down.
PLATINUM, GOLD, SILVER, BRONZE = "Platinum", "Gold", "Silver", "Bronze"


def person_paid_orders(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per paid order with its person: ``customer_unique_id``, payment totals."""
    return with_people(paid_orders(orders, payments, "customer_id"), customers)


def person_order_stats(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person (NULL one group): paid orders of any status and their payment sum."""
    if "paid_orders" in orders.columns:  # already one row per person
        return orders.where(F.col("paid_orders") > 0).select(
            "customer_unique_id", F.col("paid_orders").alias("total_orders"), F.col("paid_total").alias("total_spent")
        )
    return person_paid_orders(customers, orders, payments).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("payment_total").cast(MONEY_TOTAL).alias("total_spent"),
    )


def repeat_customers(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, orders_above: int = 1
) -> DataFrame:
    """People with more than ``orders_above`` paid orders, any status. Sorted by spend."""
    return (
        person_order_stats(customers, orders, payments)
        .where(F.col("total_orders") > orders_above)
        .orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_first("customer_unique_id"))
    )


def repeat_customer_rate(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: paying people, those with more than one paid order, and their percent."""
    counts = person_order_stats(customers, orders, payments).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("total_orders") > 1).alias("repeat_customers"),
    )
    return counts.withColumn(
        "repeat_rate_pct", percent(F.col("repeat_customers"), F.col("total_customers"))
    )


def customer_value_tiers(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    bounds: Sequence[float] = (100, 500),
) -> DataFrame:
    """Count and percent of people per lifetime-spend tier, all statuses.

    Below 0 is the negative-spend tier, up to ``bounds[0]`` low, up to
    ``bounds[1]`` mid, anything else (NULL spend included) high.
    """
    low, mid = bounds
    spend = F.col("total_spent")
    tier = ladder(
        [(spend < 0, NEGATIVE_SPEND), (spend <= low, LOW_VALUE), (spend <= mid, MID_VALUE)],
        HIGH_VALUE,
    )
    counts = (
        person_order_stats(customers, orders, payments)
        .groupBy(tier.alias("value_tier"))
        .agg(F.count(F.lit(1)).alias("total_customers"))
    )
    return (
        with_grand_total(counts, "total_customers", "_people")
        .select(
            "value_tier",
            "total_customers",
            percent(F.col("total_customers"), F.col("_people")).alias("percentage"),
        )
        .orderBy(F.desc("total_customers"), "value_tier")
    )


def _delivered_paid_stats(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person with delivered paid orders: their number, payments, and first and last purchase."""
    if "done_orders" in orders.columns:  # already one row per person
        return orders.where(F.col("done_orders") > 0).select(
            "customer_unique_id",
            F.col("done_orders").alias("total_orders"),
            F.col("done_total").alias("total_spent"),
            F.col("done_values").alias("_values"),
            F.col("done_first").alias("_first"),
            F.col("done_last").alias("_last"),
        )
    paid = paid_orders(delivered(orders), payments, "customer_id", "order_purchase_timestamp")
    return with_people(paid, customers).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("payment_total").cast(MONEY_TOTAL).alias("total_spent"),
        F.sum("payment_values").alias("_values"),
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
    )


def lifetime_value(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person, from delivered paid orders: orders, spend, mean payment, lifespan and CLV.

    ``avg_order_value`` is the mean per payment row, rounded to the cent. The
    lifespan is calendar days between first and last purchase over 30, kept
    at 4 places (``_life``) for the CLV and shown at 1 place. The CLV is the
    rounded mean times orders times the larger of lifespan and 1; any NULL
    factor makes it NULL.
    """
    per_person = _delivered_paid_stats(customers, orders, payments)
    avg = money_mean(F.col("total_spent"), F.col("_values"))
    life = ratio(calendar_days("_last", "_first"), F.lit(30), places=4, precision=12)
    stats = per_person.withColumn("avg_order_value", avg).withColumn("_life", life)
    factor = F.when(F.col("_life").isNotNull(), F.greatest(F.col("_life"), F.lit(1)))
    clv = F.round(
        F.col("avg_order_value").cast("decimal(18,2)")
        * F.col("total_orders").cast("decimal(18,0)")
        * factor.cast("decimal(12,4)"),
        2,
    ).cast(MONEY_TOTAL)
    return stats.select(
        "customer_unique_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        F.round("_life", 1).cast("decimal(10,1)").alias("lifespan_months"),
        clv.alias("estimated_clv"),
    )


def _top_by_clv(frame: DataFrame, limit: int) -> DataFrame:
    return frame.orderBy(
        F.desc_nulls_last("estimated_clv"), F.asc_nulls_first("customer_unique_id")
    ).limit(limit)


def customer_lifetime_value(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, limit: int = 20
) -> DataFrame:
    """The ``limit`` people with the highest estimated lifetime value (delivered, paid orders)."""
    return _top_by_clv(lifetime_value(customers, orders, payments), limit)


def clv_tiers(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    bounds: Sequence[float] = (1000, 5000, 10000),
    limit: int = 50,
) -> DataFrame:
    """The top ``limit`` people by lifetime value, each with a value tier."""
    silver, gold, platinum = bounds
    clv = F.col("estimated_clv")
    tier = ladder([(clv >= platinum, PLATINUM), (clv >= gold, GOLD), (clv >= silver, SILVER)], BRONZE)
    return _top_by_clv(lifetime_value(customers, orders, payments), limit).withColumn("clv_tier", tier)


def rfm_segments(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) of every buying person.

    A score is ``1 + floor(5 * w / n)`` where ``w`` counts the people strictly
    worse on that measure and ``n`` all people. ``w`` comes from ordering the
    distinct values of the measures (``_rfm_scores``), so people sharing a
    value share a score and no window holds all people in one task.
    """
    done = delivered(orders).where(F.col("order_purchase_timestamp").isNotNull())
    person_orders = with_people(done.select("order_id", "customer_id", "order_purchase_timestamp"), customers)
    person_orders = person_orders.where(F.col("customer_unique_id").isNotNull())
    totals = order_payment_totals(payments).select("order_id", "payment_total")
    per_person = (
        person_orders.join(totals, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max(F.to_date("order_purchase_timestamp")).alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("payment_total"), F.lit(0)).cast(MONEY_TOTAL).alias("monetary"),
        )
    )
    as_of = person_orders.agg(
        F.date_add(F.max(F.to_date("order_purchase_timestamp")), 1).alias("_as_of")
    )
    # One row (the as-of date), broadcast beside every person.
    people = per_person.crossJoin(F.broadcast(as_of)).select(
        "customer_unique_id",
        F.datediff("_as_of", "_last").alias("recency_days"),
        "frequency",
        "monetary",
    )
    scored = _rfm_scores(people)
    return scored.select(
        "customer_unique_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_code"),
    )


# RFM measures: (column, larger is worse, score column).
RFM_MEASURES = (("recency_days", True, "r_score"), ("frequency", False, "f_score"), ("monetary", False, "m_score"))


def _rfm_scores(people: DataFrame) -> DataFrame:
    """Add the three 1-5 scores to one row per person.

    The distinct values of all three measures go through one distributed
    ordering: rows are (measure, value, people holding it), ordered with the
    worse values first inside each measure. Every measure covers all ``n``
    people, so the running count of earlier measures is ``k * n`` for the
    k-th measure; what remains is the count ``w`` of strictly worse people.
    The per-person table is checkpointed because it is read four times.
    """
    people = saved(people)
    values = None
    for k, (column, larger_is_worse, _) in enumerate(RFM_MEASURES):
        key = F.col(column).cast("decimal(20,2)")
        part = people.groupBy(F.lit(k).alias("_m"), (-key if larger_is_worse else key).alias("_key")).agg(
            F.count(F.lit(1)).alias("_count")
        )
        values = part if values is None else values.unionByName(part)
    ranked = ordered_index(values, [F.asc("_m"), F.asc("_key")], sums=["_count"]).withColumn(
        "_n", F.call_function("div", F.col("grand__count"), F.lit(len(RFM_MEASURES)))
    )
    ranked = ranked.select(
        "_m",
        "_key",
        (F.call_function("div", (F.col("running__count") - F.col("_count") - F.col("_m") * F.col("_n")) * 5, F.col("_n"))
         + 1).cast("int").alias("_score"),
    )
    scored = people
    for k, (column, larger_is_worse, score) in enumerate(RFM_MEASURES):
        key = F.col(column).cast("decimal(20,2)")
        lookup = ranked.where(F.col("_m") == k).select(F.col("_key").alias(f"_k{k}"), F.col("_score").alias(score))
        scored = scored.withColumn(f"_k{k}", -key if larger_is_worse else key).join(lookup, f"_k{k}").drop(f"_k{k}")
    return scored


def customer_state_revenue(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid orders, buying people and payment revenue per customer state, with revenue share."""
    per_state = (
        with_people(paid_orders(orders, payments, "customer_id"), customers, "customer_state")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("customer_unique_id").alias("total_customers"),
            F.sum("payment_total").cast(MONEY_TOTAL).alias("total_revenue"),
        )
    )
    return (
        with_grand_total(per_state, "total_revenue", "_all")
        .select(
            "customer_state",
            "total_orders",
            "total_customers",
            "total_revenue",
            percent(F.col("total_revenue"), F.col("_all"), part_scale=2, whole_scale=2).alias(
                "revenue_share_pct"
            ),
        )
        .orderBy(F.desc_nulls_last("total_revenue"))
    )


def second_order_gap(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """For each returning person: first and second purchase times and the days between.

    Orders are ranked per person by (purchase time, order id) and only the first
    two are kept; Spark applies that limit before the shuffle as well
    (``WindowGroupLimit``), so a person with very many orders costs no more.
    """
    timed = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    person_orders = with_people(timed, customers).where(F.col("customer_unique_id").isNotNull())
    by_person = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    firsts = person_orders.withColumn("_n", F.row_number().over(by_person)).where(F.col("_n") <= 2)
    pairs = firsts.groupBy("customer_unique_id").agg(
        F.min(F.when(F.col("_n") == 1, F.col("order_purchase_timestamp"))).alias("first_purchase"),
        F.min(F.when(F.col("_n") == 2, F.col("order_purchase_timestamp"))).alias("second_purchase"),
    )
    return pairs.where(F.col("second_purchase").isNotNull()).withColumn(
        "gap_days", calendar_days("second_purchase", "first_purchase").cast("int")
    )


def monthly_new_returning_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders: active people, first-time and returning buyers."""
    done = delivered(orders).where(F.col("order_purchase_timestamp").isNotNull())
    person_months = (
        with_people(done.select("customer_id", "order_purchase_timestamp"), customers)
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", month_label("order_purchase_timestamp").alias("order_month"))
        .distinct()
    )
    first = F.min("order_month").over(Window.partitionBy("customer_unique_id"))
    return (
        person_months.withColumn("_first", first)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("order_month") == F.col("_first")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
        .orderBy("order_month")
    )


def late_delivery_churn_risk(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return rate of people whose first delivered order came late against those served on time.

    One aggregation per person finds the first delivered order (earliest
    purchase, then order id; a struct minimum, so no window holds a person's
    orders) and the latest purchase of any status: the person returned when
    that latest purchase is strictly later than the first order's.
    """
    ts = F.col("order_purchase_timestamp")
    first_key = F.struct(
        ts.isNull().alias("no_time"),
        ts.alias("ts"),
        F.col("order_id").alias("order_id"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_at"),
    )
    person_orders = with_people(orders, customers).where(F.col("customer_unique_id").isNotNull())
    per_person = person_orders.groupBy("customer_unique_id").agg(
        F.min(F.when(F.col("order_status") == "delivered", first_key)).alias("first"),
        F.max(ts).alias("_latest"),
    )
    usable = per_person.where(
        F.col("first.delivered_at").isNotNull() & F.col("first.estimated_at").isNotNull()
    )
    flagged = usable.select(
        (calendar_days("first.delivered_at", "first.estimated_at") > 0).alias("first_order_late"),
        F.coalesce(F.col("_latest") > F.col("first.ts"), F.lit(False)).alias("_returned"),
    )
    return (
        flagged.groupBy("first_order_late")
        .agg(F.count(F.lit(1)).alias("people"), F.count_if("_returned").alias("returned"))
        .withColumn("return_rate_pct", percent(F.col("returned"), F.col("people")))
        .orderBy("first_order_late")
    )


run_repeat_customers = table_job(repeat_customers, "customers", "shop_orders", "order_payments")
run_repeat_customer_rate = table_job(repeat_customer_rate, "customers", "shop_orders", "order_payments")
run_customer_value_tiers = table_job(customer_value_tiers, "customers", "shop_orders", "order_payments")
run_customer_lifetime_value = table_job(
    customer_lifetime_value, "customers", "shop_orders", "order_payments"
)
run_clv_tiers = table_job(clv_tiers, "customers", "shop_orders", "order_payments")
run_rfm_segments = table_job(rfm_segments, "customers", "shop_orders", "order_payments")
run_customer_state_revenue = table_job(
    customer_state_revenue, "customers", "shop_orders", "order_payments"
)
run_second_order_gap = table_job(second_order_gap, "customers", "shop_orders")
run_monthly_new_returning_customers = table_job(
    monthly_new_returning_customers, "customers", "shop_orders"
)
run_late_delivery_churn_risk = table_job(late_delivery_churn_risk, "customers", "shop_orders")


# DuckDB statements stating the same results, used by the tests.

REPEAT_CUSTOMERS_SQL = """
WITH t AS (SELECT order_id, sum(payment_value) AS order_total FROM order_payments GROUP BY 1)
SELECT c.customer_unique_id, count(*) AS total_orders, sum(t.order_total) AS total_spent
FROM t JOIN shop_orders o ON o.order_id = t.order_id JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1 HAVING count(*) > 1
"""

REPEAT_CUSTOMER_RATE_SQL = """
WITH t AS (SELECT order_id FROM order_payments GROUP BY 1),
p AS (
  SELECT c.customer_unique_id, count(*) AS k
  FROM t JOIN shop_orders o ON o.order_id = t.order_id JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1
), s AS (SELECT count(*) AS total_customers, count(*) FILTER (WHERE k > 1) AS repeat_customers FROM p)
SELECT total_customers, repeat_customers,
       CASE WHEN total_customers = 0 THEN NULL
            ELSE (2 * repeat_customers * 10000 + total_customers) // (2 * total_customers) / 100.0 END
         AS repeat_rate_pct
FROM s
"""

CUSTOMER_VALUE_TIERS_SQL = """
WITH p AS (
  SELECT c.customer_unique_id, sum(op.payment_value) AS spend
  FROM order_payments op JOIN shop_orders o ON o.order_id = op.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1
), t AS (
  SELECT CASE WHEN spend < 0 THEN 'Early Delivery' WHEN spend <= 100 THEN 'Low Value'
              WHEN spend <= 500 THEN 'Mid Value' ELSE 'High Value' END AS value_tier,
         count(*) AS total_customers
  FROM p GROUP BY 1
), a AS (SELECT sum(total_customers) AS n FROM t)
SELECT value_tier, total_customers, (2 * total_customers * 10000 + n) // (2 * n) / 100.0 AS percentage
FROM t CROSS JOIN a
"""

_CLV_SQL = """
WITH s AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS total_orders,
         sum(op.payment_value) AS total_spent,
         CAST(sum(op.payment_value) * 100 AS HUGEINT) AS cents, count(op.payment_value) AS k,
         date_diff('day', CAST(min(o.order_purchase_timestamp) AS DATE),
                          CAST(max(o.order_purchase_timestamp) AS DATE)) AS days
  FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id
  JOIN order_payments op ON op.order_id = o.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1
), r AS (
  SELECT *,
         CASE WHEN k = 0 THEN NULL ELSE sign(cents) * ((2 * abs(cents) + k) // (2 * k)) END AS avg_cents,
         (2 * days * 10000 + 30) // 60 AS life4
  FROM s
), v AS (
  SELECT *,
         CAST(avg_cents AS HUGEINT) * total_orders * greatest(life4, 10000) AS clv_units
  FROM r
)
SELECT customer_unique_id, total_orders, total_spent, avg_cents / 100.0 AS avg_order_value,
       ((2 * life4 + 1000) // 2000) / 10.0 AS lifespan_months,
       sign(clv_units) * ((2 * abs(clv_units) + 10000) // 20000) / 100.0 AS estimated_clv
FROM v
ORDER BY estimated_clv DESC NULLS LAST, customer_unique_id NULLS FIRST
"""

CUSTOMER_LIFETIME_VALUE_SQL = _CLV_SQL + "LIMIT 20\n"

CLV_TIERS_SQL = (
    "SELECT *, CASE WHEN estimated_clv >= 10000 THEN 'Platinum' WHEN estimated_clv >= 5000 THEN 'Gold' "
    "WHEN estimated_clv >= 1000 THEN 'Silver' ELSE 'Bronze' END AS clv_tier FROM ("
    + _CLV_SQL
    + "LIMIT 50)"
)

CUSTOMER_STATE_REVENUE_SQL = """
WITH s AS (
  SELECT c.customer_state, count(DISTINCT o.order_id) AS total_orders,
         count(DISTINCT c.customer_unique_id) AS total_customers, sum(op.payment_value) AS total_revenue
  FROM order_payments op JOIN shop_orders o ON o.order_id = op.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1
), r AS (
  SELECT s.*, CAST(total_revenue * 100 AS HUGEINT) * 10000 AS n,
         CAST(sum(total_revenue) OVER () * 100 AS HUGEINT) AS d
  FROM s
)
SELECT customer_state, total_orders, total_customers, total_revenue,
       CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END AS revenue_share_pct
FROM r
"""

SECOND_ORDER_GAP_SQL = """
WITH p AS (
  SELECT c.customer_unique_id, o.order_purchase_timestamp AS ts,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS n
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
)
SELECT a.customer_unique_id, a.ts AS first_purchase, b.ts AS second_purchase,
       date_diff('day', CAST(a.ts AS DATE), CAST(b.ts AS DATE)) AS gap_days
FROM p a JOIN p b ON a.customer_unique_id = b.customer_unique_id AND a.n = 1 AND b.n = 2
"""

MONTHLY_NEW_RETURNING_CUSTOMERS_SQL = """
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS m
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND c.customer_unique_id IS NOT NULL
), f AS (SELECT customer_unique_id, min(m) AS fm FROM pm GROUP BY 1)
SELECT pm.m AS order_month, count(*) AS active_customers,
       count(*) FILTER (WHERE pm.m = f.fm) AS new_customers,
       count(*) FILTER (WHERE pm.m <> f.fm) AS returning_customers
FROM pm JOIN f USING (customer_unique_id)
GROUP BY 1
"""

LATE_DELIVERY_CHURN_RISK_SQL = """
WITH p AS (
  SELECT c.customer_unique_id AS person, o.*
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE c.customer_unique_id IS NOT NULL
), f AS (
  SELECT person, order_purchase_timestamp AS ts, order_delivered_customer_date AS d, order_estimated_delivery_date AS e,
         row_number() OVER (PARTITION BY person ORDER BY order_purchase_timestamp NULLS LAST, order_id) AS n
  FROM p WHERE order_status = 'delivered'
), r AS (
  SELECT f.person, CAST(f.d AS DATE) > CAST(f.e AS DATE) AS first_order_late,
         EXISTS (SELECT 1 FROM p q WHERE q.person = f.person AND q.order_purchase_timestamp > f.ts) AS returned
  FROM f WHERE n = 1 AND d IS NOT NULL AND e IS NOT NULL
)
SELECT first_order_late, count(*) AS people, count(*) FILTER (WHERE returned) AS returned,
       (2 * count(*) FILTER (WHERE returned) * 10000 + count(*)) // (2 * count(*)) / 100.0 AS return_rate_pct
FROM r GROUP BY 1
"""
