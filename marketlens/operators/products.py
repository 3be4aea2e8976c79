"""Products, baskets, payments mix and monthly key figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import month_label
from marketlens.functions.numeric import MONEY_TOTAL, count_mean, money_mean, percent
from marketlens.functions.ranking import ordered_index
from marketlens.functions.tiers import ladder
from marketlens.operators.facts import order_item_totals, order_payment_totals, with_grand_total
from marketlens.sources.tables import table_job


def product_pairs_bought_together(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products found together in at least ``min_orders`` orders, with lift.

    Baskets are the distinct (order, product) rows. A pair can only reach
    ``min_orders`` if both products do, so baskets are first cut to products
    found in at least that many orders; only then are pairs formed inside each
    order (a self-join on ``order_id``) and counted with a partial aggregate.
    An order with very many products is split across tasks by adaptive
    execution's skew-join handling rather than expanded in one task.
    """
    basket = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    product_orders = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = product_orders.where(F.col("_orders") >= min_orders)
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    orders_with_items = items.agg(F.count_distinct("order_id").alias("_baskets"))
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b"))
    return (
        pairs.join(fa, "product_a")
        .join(fb, "product_b")
        # A one-row global count, broadcast beside every pair.
        .crossJoin(F.broadcast(orders_with_items))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (
                F.col("orders_together").cast("double")
                * F.col("_baskets")
                / (F.col("orders_a").cast("double") * F.col("orders_b"))
            ).alias("lift"),
        )
    )


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders by number of item lines, with their mean value and share of all orders."""
    per_order = (
        items.distinct()
        .groupBy("order_id")
        .agg(F.count_distinct("order_item_id").alias("lines"), F.sum("price").alias("_value"))
    )
    per_size = per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_value").alias("_total"),
        F.count("_value").alias("_valued"),
    )
    return (
        with_grand_total(per_size, "orders", "_all")
        .select(
            F.col("lines").cast("int").alias("lines"),
            "orders",
            money_mean(F.col("_total"), F.col("_valued"), precision=10).alias("avg_order_value"),
            percent(F.col("orders"), F.col("_all")).alias("order_share_pct"),
        )
        .orderBy("lines")
    )


def freight_ratio_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight against goods value per customer state, from priced item rows."""
    priced = items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    per_order = priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("price").alias("_goods"),
        F.sum("freight_value").alias("_freight"),
        F.count_if(F.col("freight_value") == 0).alias("_zero"),
    )
    per_state = (
        per_order.join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("_rows").alias("item_rows"),
            F.sum("_goods").cast(MONEY_TOTAL).alias("goods_value"),
            F.sum("_freight").cast(MONEY_TOTAL).alias("freight_value"),
            F.sum("_zero").alias("zero_freight_rows"),
        )
    )
    return per_state.select(
        "customer_state",
        "item_rows",
        "goods_value",
        "freight_value",
        percent(F.col("freight_value"), F.col("goods_value"), part_scale=2, whole_scale=2).alias(
            "freight_pct"
        ),
        "zero_freight_rows",
    ).orderBy(F.asc_nulls_first("customer_state"))


def product_sales_profile(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: items, orders, revenue, sellers, first and last sale, catalogue data, rank."""
    sold = (
        items.distinct()
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("items_sold"),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.sum("price").cast(MONEY_TOTAL).alias("revenue"),
            F.count_distinct("seller_id").alias("sellers"),
            F.min("shipping_limit_date").alias("first_sold"),
            F.max("shipping_limit_date").alias("last_sold"),
        )
    )
    catalogue = products.select(
        "product_id", "product_category_name", "product_photos_qty", "product_weight_g"
    )
    order = [F.desc_nulls_last("revenue"), F.asc("product_id")]
    ranked = ordered_index(sold.join(catalogue, "product_id", "left"), order, ties="revenue")
    return ranked.select(
        "product_id",
        "product_category_name",
        "product_photos_qty",
        "product_weight_g",
        "items_sold",
        "distinct_orders",
        "revenue",
        "sellers",
        "first_sold",
        "last_sold",
        (F.col("rows_before") + 1).cast("long").alias("revenue_rank"),
    )


def photos_vs_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Sales per product by number of listing photos."""
    sold = items.distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("_items"))
    photos = F.col("product_photos_qty")
    group = (
        F.when(photos.isNull(), "unknown")
        .when(photos == 1, "1")
        .when(photos == 2, "2")
        .when(photos == 3, "3")
        .when(photos >= 4, "4+")
        .otherwise("other")
    )
    per_product = products.select("product_id", group.alias("photo_group")).join(
        sold, "product_id", "left"
    ).withColumn("_items", F.coalesce("_items", F.lit(0)))
    per_group = per_product.groupBy("photo_group").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_items") > 0).alias("selling_products"),
        F.sum("_items").alias("total_items"),
    )
    return per_group.select(
        "photo_group",
        "products",
        "selling_products",
        count_mean(F.col("total_items"), F.col("products")).alias("avg_items_per_product"),
        F.col("total_items").cast("long").alias("total_items"),
    ).orderBy("photo_group")


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: rows, distinct orders, value and mean instalments."""
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("payment_value").cast(MONEY_TOTAL).alias("total_value"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_n"),
    )
    return per_type.select(
        "payment_type",
        "payment_rows",
        "distinct_orders",
        "total_value",
        count_mean(F.col("_inst"), F.col("_n")).alias("avg_installments"),
    ).orderBy(F.desc("payment_rows"))


# Card payment value bands: upper bounds (exclusive) and labels.
VALUE_BANDS = ((50, "0-50"), (100, "50-100"), (200, "100-200"), (500, "200-500"))
TOP_VALUE_BAND = "500+"


def installments_by_value_band(payments: DataFrame) -> DataFrame:
    """For distinct card payments: instalments and single-payment share per value band."""
    value, inst = F.col("payment_value"), F.col("payment_installments")
    cards = payments.distinct().where(
        (F.col("payment_type") == "credit_card") & (value > 0) & inst.isNotNull()
    )
    band = ladder([(value < bound, label) for bound, label in VALUE_BANDS], TOP_VALUE_BAND)
    per_band = cards.groupBy(band.alias("value_band")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(inst).alias("_inst"),
        F.count_if(inst <= 1).alias("_single"),
        F.sum(value).alias("_value"),
    )
    n = F.col("payments")
    return per_band.select(
        "value_band",
        "payments",
        count_mean(F.col("_inst"), n).alias("avg_installments"),
        percent(F.col("_single"), n).alias("single_payment_pct"),
        money_mean(F.col("_value"), n, precision=10).alias("avg_value"),
    )


def payment_installment_interest(payments: DataFrame, items: DataFrame) -> DataFrame:
    """What buyers pay beyond goods and freight, by the order's instalment count.

    Per order, distinct payment rows are summed and the largest
    ``payment_installments`` is the order's instalment count; distinct item
    rows give goods (``price``) plus ``freight_value``. Orders with both a
    payment and an item with a price are compared; the surplus of payments
    over goods and freight shows the interest charged on instalment plans.
    Both sides are summed per order before the one-to-one join on
    ``order_id``, so payments and items never multiply.
    """
    paid = payments.distinct().groupBy("order_id").agg(
        F.sum("payment_value").alias("_paid"),
        F.max("payment_installments").alias("payment_installments"),
    )
    goods = items.distinct().groupBy("order_id").agg(
        F.sum("price").alias("_goods"),
        F.sum(F.coalesce(F.col("freight_value"), F.lit(0))).alias("_freight"),
    )
    per_order = (
        paid.join(goods, "order_id")
        .where(F.col("_paid").isNotNull() & F.col("_goods").isNotNull())
        .withColumn("_billed", F.col("_goods") + F.col("_freight"))
    )
    per_count = per_order.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_paid").cast(MONEY_TOTAL).alias("payment_total"),
        F.sum("_billed").cast(MONEY_TOTAL).alias("goods_and_freight"),
        F.count_if(F.col("_paid") > F.col("_billed")).alias("_over"),
    )
    surplus = (F.col("payment_total") - F.col("goods_and_freight")).cast(MONEY_TOTAL)
    return per_count.select(
        F.col("payment_installments").cast("int").alias("payment_installments"),
        "orders",
        "payment_total",
        "goods_and_freight",
        surplus.alias("surplus"),
        money_mean(surplus, F.col("orders"), precision=12).alias("avg_surplus_per_order"),
        percent(surplus, F.col("goods_and_freight"), part_scale=2, whole_scale=2).alias("surplus_pct"),
        percent(F.col("_over"), F.col("orders")).alias("orders_overpaid_pct"),
    ).orderBy(F.asc_nulls_first("payment_installments"))

_MICROS_PER_HOUR = 3_600_000_000


def approval_time_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How long payment approval takes, per payment type used on the order.

    An order paid with two types counts under each. ``orders`` counts orders
    with a purchase time, ``approved_orders`` those also approved; hours are
    from purchase to approval, and the two shares are of approved orders.
    Distinct (order, type) pairs are formed first, so an order's repeated
    payment rows add nothing; the per-type counts are partial aggregates over
    the handful of payment types.
    """
    order_types = (
        payments.where(F.col("payment_type").isNotNull()).select("order_id", "payment_type").distinct()
    )
    hours = (
        F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_approved_at"))
        / F.lit(float(_MICROS_PER_HOUR))
    )
    timed = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", hours.alias("_hours")
    )
    per_type = (
        order_types.join(timed, "order_id")
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("_hours").alias("approved_orders"),
            F.avg("_hours").alias("avg_approval_hours"),
            F.count_if(F.col("_hours") <= 1).alias("_fast"),
            F.count_if(F.col("_hours") > 24).alias("_slow"),
        )
    )
    approved = F.col("approved_orders")
    return per_type.select(
        "payment_type",
        "orders",
        "approved_orders",
        "avg_approval_hours",
        percent(F.col("_fast"), approved).alias("within_1h_pct"),
        percent(F.col("_slow"), approved).alias("over_24h_pct"),
    ).orderBy(F.desc("orders"), "payment_type")

# Product weight bands in grams: (upper bound, label); heavier goes to the last label.
WEIGHT_BANDS = ((500, "0-0.5 kg"), (2000, "0.5-2 kg"), (5000, "2-5 kg"), (10000, "5-10 kg"))
HEAVIEST_BAND = "10+ kg"
UNKNOWN_WEIGHT = "unknown"
_WEIGHT_BAND_ORDER = (*(label for _, label in WEIGHT_BANDS), HEAVIEST_BAND, UNKNOWN_WEIGHT)


def freight_by_weight_band(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight against goods value per product weight band.

    Items whose product is unknown or has no weight form the ``unknown`` band.
    Items are summed per product first, so the product join sees one row per
    product however many items a best seller has.
    """
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("price").alias("_goods"),
        F.sum("freight_value").alias("_freight"),
        F.count("freight_value").alias("_freights"),
    )
    weight = F.col("product_weight_g")
    band = ladder(
        [(weight.isNull(), UNKNOWN_WEIGHT)] + [(weight < bound, label) for bound, label in WEIGHT_BANDS],
        HEAVIEST_BAND,
    )
    per_band = (
        per_product.join(products.select("product_id", "product_weight_g"), "product_id", "left")
        .groupBy(band.alias("weight_band"))
        .agg(
            F.sum("_rows").alias("item_rows"),
            F.sum("_goods").cast(MONEY_TOTAL).alias("goods_value"),
            F.sum("_freight").cast(MONEY_TOTAL).alias("freight_value"),
            F.sum("_freights").alias("_n"),
        )
    )
    return per_band.select(
        "weight_band",
        "item_rows",
        "goods_value",
        "freight_value",
        money_mean(F.col("freight_value"), F.col("_n"), precision=12).alias("avg_freight"),
        percent(F.col("freight_value"), F.col("goods_value"), part_scale=2, whole_scale=2).alias(
            "freight_pct_of_goods"
        ),
    ).orderBy(F.array_position(F.array(*[F.lit(x) for x in _WEIGHT_BAND_ORDER]), F.col("weight_band")))

def monthly_kpis(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Monthly orders, outcomes, item and payment revenue, buying people and basket size.

    Items and payments are summed per order, then joined to the orders of the
    month, so neither multiplies the other.
    """
    timed = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        month_label("order_purchase_timestamp").alias("order_month"),
    )
    status = F.col("order_status")
    facts = (
        timed.join(order_item_totals(items), "order_id", "left")
        .join(order_payment_totals(payments).select("order_id", "payment_total"), "order_id", "left")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    )
    per_month = facts.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == "delivered").alias("delivered_orders"),
        F.count_if(status == "canceled").alias("canceled_orders"),
        F.sum("item_total").cast(MONEY_TOTAL).alias("item_revenue"),
        F.sum("payment_total").cast(MONEY_TOTAL).alias("payment_revenue"),
        F.count_distinct("customer_unique_id").alias("active_customers"),
        F.coalesce(F.sum("item_rows"), F.lit(0)).alias("_item_rows"),
    )
    return per_month.select(
        "order_month",
        "orders",
        "delivered_orders",
        "canceled_orders",
        "item_revenue",
        "payment_revenue",
        "active_customers",
        count_mean(F.col("_item_rows"), F.col("orders")).alias("items_per_order"),
    ).orderBy("order_month")


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Orders by weekday (1 = Monday) and hour of purchase, with their share."""
    ts = F.col("order_purchase_timestamp")
    cells = (
        orders.where(ts.isNotNull())
        .groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        with_grand_total(cells, "orders", "_all")
        .select(
            F.col("weekday").cast("int").alias("weekday"),
            F.col("hour").cast("int").alias("hour"),
            "orders",
            percent(F.col("orders"), F.col("_all")).alias("pct_of_orders"),
        )
        .orderBy("weekday", "hour")
    )


run_product_pairs_bought_together = table_job(product_pairs_bought_together, "order_items")
run_basket_size_distribution = table_job(basket_size_distribution, "order_items")
run_freight_ratio_by_state = table_job(freight_ratio_by_state, "order_items", "shop_orders", "customers")
run_product_sales_profile = table_job(product_sales_profile, "order_items", "products")
run_photos_vs_sales = table_job(photos_vs_sales, "products", "order_items")
run_payment_type_mix = table_job(payment_type_mix, "order_payments")
run_installments_by_value_band = table_job(installments_by_value_band, "order_payments")
run_payment_installment_interest = table_job(payment_installment_interest, "order_payments", "order_items")
run_approval_time_by_payment_type = table_job(approval_time_by_payment_type, "shop_orders", "order_payments")
run_freight_by_weight_band = table_job(freight_by_weight_band, "order_items", "products")
run_monthly_kpis = table_job(monthly_kpis, "shop_orders", "order_items", "order_payments", "customers")
run_weekday_hour_orders = table_job(weekday_hour_orders, "shop_orders")


# DuckDB statements stating the same results, used by the tests.

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS baskets FROM order_items),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_together, ca.n AS orders_a, cb.n AS orders_b,
       orders_together * baskets / (ca.n * cb.n)::DOUBLE AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b CROSS JOIN t
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (
  SELECT order_id, count(DISTINCT order_item_id) AS lines, sum(price) AS v
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
), s AS (
  SELECT lines, count(*) AS orders, CAST(sum(v) * 100 AS HUGEINT) AS cents, count(v) AS k FROM o GROUP BY 1
), a AS (SELECT sum(orders) AS n FROM s)
SELECT CAST(lines AS INTEGER) AS lines, orders,
       CASE WHEN k = 0 THEN NULL ELSE sign(cents) * ((2 * abs(cents) + k) // (2 * k)) / 100.0 END AS avg_order_value,
       (2 * orders * 10000 + n) // (2 * n) / 100.0 AS order_share_pct
FROM s CROSS JOIN a
"""

FREIGHT_RATIO_BY_STATE_SQL = """
WITH s AS (
  SELECT c.customer_state, count(*) AS item_rows, sum(i.price) AS goods_value,
         sum(i.freight_value) AS freight_value, count(*) FILTER (WHERE i.freight_value = 0) AS zero_freight_rows
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
  GROUP BY 1
), r AS (SELECT *, CAST(freight_value * 100 AS HUGEINT) * 10000 AS n, CAST(goods_value * 100 AS HUGEINT) AS d FROM s)
SELECT customer_state, item_rows, goods_value, freight_value,
       CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END AS freight_pct,
       zero_freight_rows
FROM r
"""

PRODUCT_SALES_PROFILE_SQL = """
WITH s AS (
  SELECT product_id, count(*) AS items_sold, count(DISTINCT order_id) AS distinct_orders,
         sum(price) AS revenue, count(DISTINCT seller_id) AS sellers,
         min(shipping_limit_date) AS first_sold, max(shipping_limit_date) AS last_sold
  FROM (SELECT DISTINCT * FROM order_items) WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT s.product_id, p.product_category_name, p.product_photos_qty, p.product_weight_g,
       items_sold, distinct_orders, revenue, sellers, first_sold, last_sold,
       rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM s LEFT JOIN products p ON p.product_id = s.product_id
"""

PHOTOS_VS_SALES_SQL = """
WITH s AS (SELECT product_id, count(*) AS k FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (
  SELECT CASE WHEN product_photos_qty IS NULL THEN 'unknown' WHEN product_photos_qty = 1 THEN '1'
              WHEN product_photos_qty = 2 THEN '2' WHEN product_photos_qty = 3 THEN '3'
              WHEN product_photos_qty >= 4 THEN '4+' ELSE 'other' END AS photo_group,
         coalesce(s.k, 0) AS k
  FROM products LEFT JOIN s USING (product_id)
), g AS (SELECT photo_group, count(*) AS products, count(*) FILTER (WHERE k > 0) AS selling_products,
                sum(k) AS total_items FROM p GROUP BY 1)
SELECT photo_group, products, selling_products,
       (2 * total_items * 100 + products) // (2 * products) / 100.0 AS avg_items_per_product, total_items
FROM g
"""

PAYMENT_TYPE_MIX_SQL = """
SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS distinct_orders,
       sum(payment_value) AS total_value,
       CASE WHEN count(payment_installments) = 0 THEN NULL
            ELSE sign(sum(payment_installments)) * ((2 * abs(sum(payment_installments)) * 100 + count(payment_installments))
                 // (2 * count(payment_installments))) / 100.0 END AS avg_installments
FROM order_payments GROUP BY 1
"""

INSTALLMENTS_BY_VALUE_BAND_SQL = """
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_payments)
  WHERE payment_type = 'credit_card' AND payment_value > 0 AND payment_installments IS NOT NULL
), g AS (
  SELECT CASE WHEN payment_value < 50 THEN '0-50' WHEN payment_value < 100 THEN '50-100'
              WHEN payment_value < 200 THEN '100-200' WHEN payment_value < 500 THEN '200-500' ELSE '500+' END AS value_band,
         count(*) AS n, sum(payment_installments) AS inst, count(*) FILTER (WHERE payment_installments <= 1) AS single,
         CAST(sum(payment_value) * 100 AS HUGEINT) AS cents
  FROM c GROUP BY 1
)
SELECT value_band, n AS payments,
       sign(inst) * ((2 * abs(inst) * 100 + n) // (2 * n)) / 100.0 AS avg_installments,
       (2 * single * 10000 + n) // (2 * n) / 100.0 AS single_payment_pct,
       (2 * cents + n) // (2 * n) / 100.0 AS avg_value
FROM g
"""

MONTHLY_KPIS_SQL = """
WITH o AS (
  SELECT order_id, customer_id, order_status, strftime(order_purchase_timestamp, '%Y-%m') AS m
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
), it AS (SELECT order_id, count(*) AS k, sum(price) AS v FROM order_items GROUP BY 1),
pt AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
g AS (
  SELECT o.m AS order_month, count(*) AS orders,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
         sum(it.v) AS item_revenue, sum(pt.v) AS payment_revenue,
         count(DISTINCT c.customer_unique_id) AS active_customers,
         coalesce(sum(it.k), 0) AS item_rows
  FROM o LEFT JOIN it USING (order_id) LEFT JOIN pt USING (order_id)
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1
)
SELECT order_month, orders, delivered_orders, canceled_orders, item_revenue, payment_revenue,
       active_customers, (2 * item_rows * 100 + orders) // (2 * orders) / 100.0 AS items_per_order
FROM g
"""

WEEKDAY_HOUR_ORDERS_SQL = """
WITH g AS (
  SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
         CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS orders
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
), a AS (SELECT sum(orders) AS n FROM g)
SELECT weekday, hour, orders, (2 * orders * 10000 + n) // (2 * n) / 100.0 AS pct_of_orders
FROM g CROSS JOIN a
"""

PAYMENT_INSTALLMENT_INTEREST_SQL = """
WITH p AS (
  SELECT order_id, sum(payment_value) AS paid, max(payment_installments) AS payment_installments
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1
), g AS (
  SELECT order_id, sum(price) AS goods, sum(coalesce(freight_value, 0)) AS freight
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
), o AS (
  SELECT p.payment_installments, p.paid, g.goods + g.freight AS billed
  FROM p JOIN g ON g.order_id = p.order_id WHERE p.paid IS NOT NULL AND g.goods IS NOT NULL
), c AS (
  SELECT payment_installments, count(*) AS orders, sum(paid) AS payment_total, sum(billed) AS goods_and_freight,
         count(*) FILTER (WHERE paid > billed) AS over
  FROM o GROUP BY 1
), r AS (
  SELECT *, payment_total - goods_and_freight AS surplus,
         CAST((payment_total - goods_and_freight) * 100 AS HUGEINT) AS sn, CAST(goods_and_freight * 100 AS HUGEINT) AS gd
  FROM c
)
SELECT payment_installments, orders, payment_total, goods_and_freight, surplus,
       sign(sn) * ((2 * abs(sn) + orders) // (2 * orders)) / 100.0 AS avg_surplus_per_order,
       CASE WHEN gd = 0 THEN NULL ELSE sign(sn) * sign(gd) * ((2 * abs(sn) * 10000 + abs(gd)) // (2 * abs(gd))) / 100.0 END
         AS surplus_pct,
       (2 * over * 10000 + orders) // (2 * orders) / 100.0 AS orders_overpaid_pct
FROM r
"""

APPROVAL_TIME_BY_PAYMENT_TYPE_SQL = """
WITH t AS (
  SELECT DISTINCT order_id, payment_type FROM order_payments WHERE payment_type IS NOT NULL
), h AS (
  SELECT t.payment_type, date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) / 3600000000.0 AS hours
  FROM t JOIN shop_orders o ON o.order_id = t.order_id WHERE o.order_purchase_timestamp IS NOT NULL
), g AS (
  SELECT payment_type, count(*) AS orders, count(hours) AS approved_orders, avg(hours) AS avg_approval_hours,
         count(*) FILTER (WHERE hours <= 1) AS fast, count(*) FILTER (WHERE hours > 24) AS slow
  FROM h GROUP BY 1
)
SELECT payment_type, orders, approved_orders, avg_approval_hours,
       CASE WHEN approved_orders = 0 THEN NULL ELSE (2 * fast * 10000 + approved_orders) // (2 * approved_orders) / 100.0 END
         AS within_1h_pct,
       CASE WHEN approved_orders = 0 THEN NULL ELSE (2 * slow * 10000 + approved_orders) // (2 * approved_orders) / 100.0 END
         AS over_24h_pct
FROM g
"""

FREIGHT_BY_WEIGHT_BAND_SQL = """
WITH b AS (
  SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown' WHEN p.product_weight_g < 500 THEN '0-0.5 kg'
              WHEN p.product_weight_g < 2000 THEN '0.5-2 kg' WHEN p.product_weight_g < 5000 THEN '2-5 kg'
              WHEN p.product_weight_g < 10000 THEN '5-10 kg' ELSE '10+ kg' END AS weight_band,
         i.price, i.freight_value
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
), g AS (
  SELECT weight_band, count(*) AS item_rows, sum(price) AS goods_value, sum(freight_value) AS freight_value,
         count(freight_value) AS n
  FROM b GROUP BY 1
), h AS (
  SELECT *, CAST(freight_value * 100 AS HUGEINT) AS fn, CAST(goods_value * 100 AS HUGEINT) AS gd FROM g
)
SELECT weight_band, item_rows, goods_value, freight_value,
       CASE WHEN n = 0 THEN NULL ELSE sign(fn) * ((2 * abs(fn) + n) // (2 * n)) / 100.0 END AS avg_freight,
       CASE WHEN gd IS NULL OR gd = 0 THEN NULL
            ELSE sign(fn) * sign(gd) * ((2 * abs(fn) * 10000 + abs(gd)) // (2 * abs(gd))) / 100.0 END AS freight_pct_of_goods
FROM h
"""
