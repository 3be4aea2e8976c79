"""Seller and category performance from item revenue (item ``price``, freight excluded).

None of these reads the order status: items of canceled orders count too.
Items are summed per seller (or per product and seller) before any join, so
the one seller that holds a tenth of all item rows is folded by the map-side
partial aggregate instead of crowding one join or window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import (
    calendar_days,
    label_month_index,
    month_index,
    month_label,
    quarter_index,
    quarter_label,
)
from marketlens.functions.numeric import MONEY_TOTAL, PERCENT, money_mean, percent, ratio
from marketlens.functions.ranking import ordered_index
from marketlens.operators.facts import delivered, with_grand_total
from marketlens.sources.tables import table_job


def seller_revenue(items: DataFrame) -> DataFrame:
    """Per ``seller_id`` (NULL one group): item rows, distinct orders, revenue and freight."""
    return items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").cast(MONEY_TOTAL).alias("total_revenue"),
        F.sum("freight_value").cast(MONEY_TOTAL).alias("freight"),
        F.count("price").alias("priced_rows"),
    )


def seller_ranking(items: DataFrame, revenue_above: int = 1000) -> DataFrame:
    """Sellers with revenue above the threshold, ranked three ways, with their revenue share.

    The share is of the kept sellers' total and is written as text such as
    ``0.50%``. ``row_num`` breaks ties by ``seller_id``; ``rank_num`` and
    ``dense_rank_num`` keep ties. Positions and ranks are computed without a
    single-task window (see ``marketlens.functions.ranking``).
    """
    kept = (
        seller_revenue(items)
        .select("seller_id", "total_revenue")
        .where(F.col("total_revenue") > revenue_above)
    )
    numbered = ordered_index(
        kept,
        [F.desc("total_revenue"), F.asc_nulls_first("seller_id")],
        position="row_num",
        sums=["total_revenue"],
        ties="total_revenue",
    )
    share = percent(F.col("total_revenue"), F.col("grand_total_revenue"), part_scale=2, whole_scale=2)
    return numbered.select(
        "seller_id",
        "total_revenue",
        F.concat(share.cast("string"), F.lit("%")).alias("platform_share"),
        F.col("row_num").cast("int").alias("row_num"),
        (F.col("rows_before") + 1).cast("int").alias("rank_num"),
        (F.col("values_before") + 1).cast("int").alias("dense_rank_num"),
    ).orderBy("row_num")


def top_sellers_by_state(items: DataFrame, sellers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers with most item revenue in each seller state, ties kept.

    Revenue is summed per seller before the join to sellers. Filtering on the
    rank lets Spark cut each state to its top rows on both sides of the
    shuffle (``WindowGroupLimit``), so a large state stays cheap.
    """
    revenue = seller_revenue(items).select("seller_id", "total_revenue")
    joined = revenue.join(sellers.select("seller_id", "seller_state"), "seller_id")
    by_state = Window.partitionBy("seller_state").orderBy(F.desc_nulls_last("total_revenue"))
    return (
        joined.withColumn("state_rank", F.rank().over(by_state))
        .where(F.col("state_rank") <= k)
        .select(
            F.col("state_rank").cast("int").alias("state_rank"),
            "seller_state",
            "seller_id",
            "total_revenue",
        )
        .orderBy(F.asc_nulls_first("seller_state"), "state_rank", "seller_id")
    )


def category_seller_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue per (non-NULL category, seller); unknown products drop out."""
    per_product = items.groupBy("product_id", "seller_id").agg(F.sum("price").alias("_rev"))
    categorized = products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    return (
        per_product.join(categorized, "product_id")
        .groupBy("product_category_name", "seller_id")
        .agg(F.sum("_rev").cast(MONEY_TOTAL).alias("category_revenue"))
    )


def top_seller_by_category(items: DataFrame, products: DataFrame, limit: int = 15) -> DataFrame:
    """The leading sellers (ties kept) of each category, for the ``limit`` strongest rows."""
    by_category = Window.partitionBy("product_category_name").orderBy(
        F.desc_nulls_last("category_revenue")
    )
    leaders = (
        category_seller_revenue(items, products)
        .withColumn("category_rank", F.rank().over(by_category))
        .where(F.col("category_rank") == 1)
    )
    return leaders.select(
        "product_category_name",
        "seller_id",
        "category_revenue",
        F.col("category_rank").cast("int").alias("category_rank"),
    ).orderBy(
        F.desc_nulls_last("category_revenue"),
        F.asc("product_category_name"),
        F.asc_nulls_first("seller_id"),
    ).limit(limit)


def top_categories(items: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` categories with most item revenue, with distinct orders and mean item price."""
    categorized = products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    per_category = (
        items.select("order_id", "product_id", "price")
        .join(categorized, "product_id")
        .groupBy("product_category_name")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").cast(MONEY_TOTAL).alias("total_revenue"),
            F.count("price").alias("_priced"),
        )
    )
    return (
        per_category.select(
            "product_category_name",
            "total_orders",
            "total_revenue",
            money_mean(F.col("total_revenue"), F.col("_priced"), precision=10).alias("avg_order_value"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("product_category_name"))
        .limit(limit)
    )


def category_revenue_english(
    items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Item rows and revenue of every category, with its English name where one exists."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("price").alias("_rev")
    )
    categorized = products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    per_category = (
        per_product.join(categorized, "product_id")
        .groupBy("product_category_name")
        .agg(
            F.sum("_rows").alias("item_rows"),
            F.sum("_rev").cast(MONEY_TOTAL).alias("total_revenue"),
        )
    )
    return (
        per_category.join(translation, "product_category_name", "left")
        .select("product_category_name", "product_category_name_english", "item_rows", "total_revenue")
        .orderBy(F.desc_nulls_last("total_revenue"), "product_category_name")
    )


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: item volume, revenue, freight and the late rate of its delivered orders.

    Every sellers row appears, sellers without items included (counts 0).
    """
    done = delivered(orders).where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    late = calendar_days("order_delivered_customer_date", "order_estimated_delivery_date") > 0
    per_pair = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
    )
    per_seller = (
        per_pair.join(done.select("order_id", F.lit(True).alias("_done"), late.alias("_late")), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("_rows").alias("item_rows"),
            F.count("order_id").alias("distinct_orders"),
            F.sum("_revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("_freight").cast(MONEY_TOTAL).alias("freight"),
            F.count_if(F.col("_done")).alias("delivered_orders"),
            F.count_if(F.col("_late")).alias("late_orders"),
        )
    )
    card = sellers.select("seller_id", "seller_state").join(per_seller, "seller_id", "left")
    delivered_orders = F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders")
    late_orders = F.coalesce("late_orders", F.lit(0)).alias("late_orders")
    return card.select(
        "seller_id",
        "seller_state",
        F.coalesce("item_rows", F.lit(0)).alias("item_rows"),
        F.coalesce("distinct_orders", F.lit(0)).alias("distinct_orders"),
        "revenue",
        "freight",
        delivered_orders,
        late_orders,
        percent(F.col("late_orders"), F.col("delivered_orders")).alias("late_pct"),
    )


def seller_state_summary(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state: sellers with items, item rows and item revenue."""
    per_seller = seller_revenue(items).select("seller_id", "item_rows", "total_revenue")
    return (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state")
        .agg(
            F.count_distinct("seller_id").alias("active_sellers"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"))
    )


def seller_revenue_concentration(items: DataFrame) -> DataFrame:
    """Each seller's position by item revenue and the cumulative revenue share down to it."""
    revenue = (
        seller_revenue(items)
        .where(F.col("seller_id").isNotNull() & (F.col("priced_rows") > 0))
        .select("seller_id", "total_revenue")
    )
    indexed = ordered_index(
        revenue,
        [F.desc("total_revenue"), F.asc("seller_id")],
        position="revenue_position",
        sums=["total_revenue"],
    )
    return indexed.select(
        "seller_id",
        F.col("revenue_position").cast("long").alias("revenue_position"),
        "total_revenue",
        percent(F.col("running_total_revenue"), F.col("grand_total_revenue"), part_scale=2, whole_scale=2).alias(
            "cumulative_share_pct"
        ),
    ).orderBy("revenue_position")


def revenue_rollup_state_category(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Item revenue by customer state and category, with state subtotals and a grand total.

    A ``ROLLUP`` over (state, category); ``grouping_id`` names the level so a
    NULL state or category stays distinguishable from a subtotal.
    """
    per_order_product = items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("price").alias("_rev")
    )
    joined = (
        per_order_product.join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
    )
    rolled = joined.rollup("customer_state", "product_category_name").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_rows").alias("item_rows"),
        F.sum("_rev").cast(MONEY_TOTAL).alias("revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "state").otherwise("total")
    )
    return rolled.select(
        level.alias("grouping_level"),
        "customer_state",
        "product_category_name",
        "item_rows",
        "revenue",
    )


def seller_monthly_growth(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each seller's monthly item revenue from delivered orders against the month before.

    Revenue is summed per (seller, month) first; the window then sees at most
    one row per month of a seller, however many items that seller sells.
    """
    done = delivered(orders).where(F.col("order_purchase_timestamp").isNotNull())
    monthly = (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id", "price")
        .join(done.select("order_id", month_label("order_purchase_timestamp").alias("order_month")), "order_id")
        .groupBy("seller_id", "order_month")
        .agg(F.sum("price").cast(MONEY_TOTAL).alias("revenue"))
    )
    by_seller = Window.partitionBy("seller_id").orderBy("order_month")
    idx = label_month_index("order_month")
    prev_idx = F.lag(idx).over(by_seller)
    prev = F.when(prev_idx == idx - 1, F.lag("revenue").over(by_seller))
    grown = monthly.withColumn("prev_month_revenue", prev.cast(MONEY_TOTAL))
    change = ratio(
        F.col("revenue") - F.col("prev_month_revenue"),
        F.col("prev_month_revenue"),
        times=100,
        num_scale=2,
        den_scale=2,
        precision=12,
    )
    return grown.withColumn("change_pct", change)



def seller_churn(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sellers with item sales in a calendar quarter and none in the quarter after.

    Items of every order status count, placed in the quarter of the order's
    purchase time. The newest quarter with any purchase cannot show churn yet
    and is left out. ``next_sale_quarter`` is the next quarter in which the
    seller sold again (NULL if never). Sales are summed per (seller, quarter)
    first, so the window over a seller holds at most one row per quarter, and
    the newest quarter is a one-row aggregate.
    """
    placed = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", quarter_index("order_purchase_timestamp").alias("_q")
    )
    per_quarter = (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id", "price")
        .join(placed, "order_id")
        .groupBy("seller_id", "_q")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("price").cast(MONEY_TOTAL).alias("quarter_revenue"),
        )
    )
    newest = placed.agg(F.max("_q").alias("_newest"))
    by_seller = Window.partitionBy("seller_id").orderBy("_q")
    with_next = per_quarter.withColumn("_next", F.lead("_q").over(by_seller))
    lapsed = with_next.where(F.col("_next").isNull() | (F.col("_next") > F.col("_q") + 1))
    return lapsed.join(F.broadcast(newest), F.col("_q") < F.col("_newest")).select(
        "seller_id",
        quarter_label("_q").alias("quarter"),
        "item_rows",
        "quarter_revenue",
        F.when(F.col("_next").isNotNull(), quarter_label("_next")).alias("next_sale_quarter"),
    )


def category_monthly_share(
    items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Each category's share of a purchase month's item revenue, against the month before.

    Items of delivered orders count. Items whose product is unknown or has no
    category form the NULL category, so a month's shares add up to 100.
    ``prev_share_pct`` is the share in the previous calendar month: 0 when
    that month had item revenue but none in this category, NULL when it had
    none at all. ``share_change_pct`` is the difference in percentage points.
    Revenue is summed per (product, month) before the product join; the
    windows then see one row per (category, month).
    """
    done = delivered(orders).where(F.col("order_purchase_timestamp").isNotNull())
    per_product = (
        items.select("order_id", "product_id", "price")
        .join(done.select("order_id", month_index("order_purchase_timestamp").alias("_m")), "order_id")
        .groupBy("product_id", "_m")
        .agg(F.sum("price").alias("_rev"))
    )
    categorized = products.select("product_id", "product_category_name")
    per_category = (
        per_product.join(categorized, "product_id", "left")
        .groupBy("product_category_name", "_m")
        .agg(F.sum("_rev").cast(MONEY_TOTAL).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    month_total = F.sum("revenue").over(Window.partitionBy("_m")).cast(MONEY_TOTAL)
    shared = per_category.withColumn("month_revenue", month_total).withColumn(
        "share_pct", percent(F.col("revenue"), F.col("month_revenue"), part_scale=2, whole_scale=2)
    )
    by_category = Window.partitionBy("product_category_name").orderBy("_m")
    prev_m = F.lag("_m").over(by_category)
    # One row per (category, month) at any data size: a single ordered
    # window over them finds whether the previous month sold anything.
    previous_month = Window.orderBy("_m").rangeBetween(-1, -1)
    prev_sold = F.max("_m").over(previous_month).isNotNull()
    prev_share = (
        F.when(prev_m == F.col("_m") - 1, F.lag("share_pct").over(by_category))
        .when(prev_sold, F.lit(0))
        .cast(PERCENT)
    )
    return (
        shared.withColumn("prev_share_pct", prev_share)
        .select(
            F.format_string("%04d-%02d", F.floor((F.col("_m") - 1) / 12), (F.col("_m") - 1) % 12 + 1).alias(
                "order_month"
            ),
            "product_category_name",
            "revenue",
            "month_revenue",
            "share_pct",
            "prev_share_pct",
            (F.col("share_pct") - F.col("prev_share_pct")).cast(PERCENT).alias("share_change_pct"),
        )
        .join(translation, "product_category_name", "left")
        .select(
            "order_month",
            "product_category_name",
            "product_category_name_english",
            "revenue",
            "month_revenue",
            "share_pct",
            "prev_share_pct",
            "share_change_pct",
        )
    )


_MICROS_PER_HOUR = 3_600_000_000


def seller_dispatch_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: item rows handed to the carrier, and how many after their shipping limit.

    Only items with a shipping limit, in orders with a carrier hand-over time,
    count; each item row counts once, as in the other seller analyses.
    ``avg_margin_hours`` is the mean of (limit - hand-over) in hours, positive
    when items leave early. The per-seller sums are partial aggregates, so a
    seller holding a large share of item rows is folded on the map side.
    """
    handed = orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    margin = F.timestamp_diff("MICROSECOND", F.col("order_delivered_carrier_date"), F.col("shipping_limit_date"))
    per_seller = (
        items.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull())
        .select("order_id", "seller_id", "shipping_limit_date")
        .join(handed, "order_id")
        .withColumn("_margin", margin)
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("dispatched_items"),
            F.count_if(F.col("_margin") < 0).alias("late_dispatch_items"),
            F.avg(F.col("_margin") / F.lit(float(_MICROS_PER_HOUR))).alias("avg_margin_hours"),
        )
    )
    return per_seller.select(
        "seller_id",
        "dispatched_items",
        "late_dispatch_items",
        percent(F.col("late_dispatch_items"), F.col("dispatched_items")).alias("late_dispatch_pct"),
        "avg_margin_hours",
    )

run_seller_ranking = table_job(seller_ranking, "order_items")
run_top_sellers_by_state = table_job(top_sellers_by_state, "order_items", "sellers")
run_top_seller_by_category = table_job(top_seller_by_category, "order_items", "products")
run_top_categories = table_job(top_categories, "order_items", "products")
run_category_revenue_english = table_job(
    category_revenue_english, "order_items", "products", "category_translation"
)
run_seller_scorecard = table_job(seller_scorecard, "sellers", "order_items", "shop_orders")
run_seller_state_summary = table_job(seller_state_summary, "order_items", "sellers")
run_seller_revenue_concentration = table_job(seller_revenue_concentration, "order_items")
run_revenue_rollup_state_category = table_job(
    revenue_rollup_state_category, "order_items", "shop_orders", "customers", "products"
)
run_seller_monthly_growth = table_job(seller_monthly_growth, "order_items", "shop_orders")
run_seller_churn = table_job(seller_churn, "order_items", "shop_orders")
run_seller_dispatch_delays = table_job(seller_dispatch_delays, "order_items", "shop_orders")
run_category_monthly_share = table_job(
    category_monthly_share, "order_items", "shop_orders", "products", "category_translation"
)


# DuckDB statements stating the same results, used by the tests.

SELLER_RANKING_SQL = """
WITH s AS (
  SELECT seller_id, sum(price) AS total_revenue FROM order_items GROUP BY seller_id
  HAVING sum(price) > 1000
), t AS (SELECT sum(total_revenue) AS kept FROM s),
r AS (SELECT s.*, CAST(total_revenue * 100 AS HUGEINT) * 10000 AS n, CAST(kept * 100 AS HUGEINT) AS d
      FROM s CROSS JOIN t)
SELECT seller_id, total_revenue,
       printf('%.2f', (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d)))) / 100.0) || '%' AS platform_share,
       row_number() OVER (ORDER BY total_revenue DESC, seller_id NULLS FIRST) AS row_num,
       rank() OVER (ORDER BY total_revenue DESC) AS rank_num,
       dense_rank() OVER (ORDER BY total_revenue DESC) AS dense_rank_num
FROM r
"""

TOP_SELLERS_BY_STATE_SQL = """
WITH r AS (
  SELECT i.seller_id, s.seller_state, sum(i.price) AS total_revenue
  FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id
  GROUP BY 1, 2
), k AS (
  SELECT rank() OVER (PARTITION BY seller_state ORDER BY total_revenue DESC NULLS LAST) AS state_rank, *
  FROM r
)
SELECT state_rank, seller_state, seller_id, total_revenue FROM k WHERE state_rank <= 3
"""

TOP_SELLER_BY_CATEGORY_SQL = """
WITH r AS (
  SELECT p.product_category_name, i.seller_id, sum(i.price) AS category_revenue
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL
  GROUP BY 1, 2
), k AS (
  SELECT *, rank() OVER (PARTITION BY product_category_name ORDER BY category_revenue DESC NULLS LAST) AS category_rank
  FROM r
)
SELECT product_category_name, seller_id, category_revenue, category_rank
FROM k WHERE category_rank = 1
ORDER BY category_revenue DESC NULLS LAST, product_category_name, seller_id NULLS FIRST
LIMIT 15
"""

TOP_CATEGORIES_SQL = """
WITH c AS (
  SELECT p.product_category_name, count(DISTINCT i.order_id) AS total_orders,
         sum(i.price) AS total_revenue, count(i.price) AS k,
         CAST(sum(i.price) * 100 AS HUGEINT) AS cents
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL
  GROUP BY 1
)
SELECT product_category_name, total_orders, total_revenue,
       CASE WHEN k = 0 THEN NULL
            ELSE sign(cents) * ((2 * abs(cents) + k) // (2 * k)) / 100.0 END AS avg_order_value
FROM c
ORDER BY total_revenue DESC NULLS LAST, product_category_name
LIMIT 10
"""

CATEGORY_REVENUE_ENGLISH_SQL = """
SELECT p.product_category_name, t.product_category_name_english,
       count(*) AS item_rows, sum(i.price) AS total_revenue
FROM order_items i JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
WHERE p.product_category_name IS NOT NULL
GROUP BY 1, 2
"""

SELLER_STATE_SUMMARY_SQL = """
SELECT s.seller_state, count(DISTINCT i.seller_id) AS active_sellers, count(*) AS item_rows,
       sum(i.price) AS total_revenue
FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id
GROUP BY 1
"""

SELLER_REVENUE_CONCENTRATION_SQL = """
WITH s AS (
  SELECT seller_id, sum(price) AS total_revenue FROM order_items
  WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(price) > 0
), c AS (
  SELECT seller_id, total_revenue,
         row_number() OVER (ORDER BY total_revenue DESC, seller_id) AS revenue_position,
         CAST(sum(total_revenue) OVER (ORDER BY total_revenue DESC, seller_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) * 10000 AS n,
         CAST(sum(total_revenue) OVER () * 100 AS HUGEINT) AS d
  FROM s
)
SELECT seller_id, revenue_position, total_revenue,
       CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END AS cumulative_share_pct
FROM c
"""

REVENUE_ROLLUP_STATE_CATEGORY_SQL = """
WITH j AS (
  SELECT c.customer_state, p.product_category_name, i.price
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = i.product_id
)
SELECT 'cell' AS grouping_level, customer_state, product_category_name, count(*) AS item_rows, sum(price) AS revenue
FROM j GROUP BY 2, 3
UNION ALL
SELECT 'state', customer_state, NULL, count(*), sum(price) FROM j GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(price) FROM j
"""

SELLER_SCORECARD_SQL = """
WITH v AS (
  SELECT seller_id, count(*) AS item_rows, count(DISTINCT order_id) AS distinct_orders,
         sum(price) AS revenue, sum(freight_value) AS freight
  FROM order_items GROUP BY 1
), d AS (
  SELECT p.seller_id, count(*) AS n,
         count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                                > CAST(o.order_estimated_delivery_date AS DATE)) AS late
  FROM (SELECT DISTINCT seller_id, order_id FROM order_items) p JOIN shop_orders o ON o.order_id = p.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY 1
)
SELECT s.seller_id, s.seller_state, coalesce(v.item_rows, 0) AS item_rows,
       coalesce(v.distinct_orders, 0) AS distinct_orders, v.revenue, v.freight,
       coalesce(d.n, 0) AS delivered_orders, coalesce(d.late, 0) AS late_orders,
       CASE WHEN coalesce(d.n, 0) = 0 THEN NULL ELSE (2 * d.late * 10000 + d.n) // (2 * d.n) / 100.0 END AS late_pct
FROM sellers s LEFT JOIN v ON v.seller_id = s.seller_id LEFT JOIN d ON d.seller_id = s.seller_id
"""

SELLER_MONTHLY_GROWTH_SQL = """
WITH m AS (
  SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
         year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) AS k, sum(i.price) AS revenue
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND i.seller_id IS NOT NULL
  GROUP BY 1, 2, 3
), p AS (
  SELECT a.seller_id, a.order_month, a.revenue, b.revenue AS prev_month_revenue,
         CAST((a.revenue - b.revenue) * 100 AS HUGEINT) * 10000 AS n, CAST(b.revenue * 100 AS HUGEINT) AS d
  FROM m a LEFT JOIN m b ON a.seller_id = b.seller_id AND b.k = a.k - 1
)
SELECT seller_id, order_month, revenue, prev_month_revenue,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END AS change_pct
FROM p
"""

SELLER_CHURN_SQL = """
WITH p AS (
  SELECT order_id, year(order_purchase_timestamp) * 4 + quarter(order_purchase_timestamp) - 1 AS q
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
), s AS (
  SELECT i.seller_id, p.q, count(*) AS item_rows, sum(i.price) AS quarter_revenue
  FROM order_items i JOIN p ON p.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL GROUP BY 1, 2
), n AS (
  SELECT *, lead(q) OVER (PARTITION BY seller_id ORDER BY q) AS nq FROM s
)
SELECT seller_id, CAST(q // 4 AS VARCHAR) || '-Q' || CAST(q % 4 + 1 AS VARCHAR) AS quarter, item_rows, quarter_revenue,
       CASE WHEN nq IS NULL THEN NULL ELSE CAST(nq // 4 AS VARCHAR) || '-Q' || CAST(nq % 4 + 1 AS VARCHAR) END
         AS next_sale_quarter
FROM n WHERE (nq IS NULL OR nq > q + 1) AND q < (SELECT max(q) FROM p)
"""

CATEGORY_MONTHLY_SHARE_SQL = """
WITH c AS (
  SELECT pr.product_category_name, strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
         year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) AS k, sum(i.price) AS revenue
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  LEFT JOIN products pr ON pr.product_id = i.product_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2, 3 HAVING sum(i.price) IS NOT NULL
), t AS (
  SELECT k, sum(revenue) AS month_revenue FROM c GROUP BY 1
), s AS (
  SELECT c.*, t.month_revenue,
         CASE WHEN t.month_revenue = 0 THEN NULL ELSE
           sign(c.revenue) * sign(t.month_revenue) * ((2 * abs(CAST(c.revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(t.month_revenue * 100 AS HUGEINT)))
             // (2 * abs(CAST(t.month_revenue * 100 AS HUGEINT)))) / 100.0 END AS share_pct
  FROM c JOIN t ON t.k = c.k
)
SELECT a.order_month, a.product_category_name, tr.product_category_name_english, a.revenue, a.month_revenue, a.share_pct,
       CASE WHEN b.k IS NOT NULL THEN b.share_pct WHEN pt.k IS NOT NULL THEN 0 END AS prev_share_pct,
       a.share_pct - CASE WHEN b.k IS NOT NULL THEN b.share_pct WHEN pt.k IS NOT NULL THEN 0 END AS share_change_pct
FROM s a
LEFT JOIN s b ON b.product_category_name IS NOT DISTINCT FROM a.product_category_name AND b.k = a.k - 1
LEFT JOIN t pt ON pt.k = a.k - 1
LEFT JOIN category_translation tr ON tr.product_category_name = a.product_category_name
"""

SELLER_DISPATCH_DELAYS_SQL = """
WITH r AS (
  SELECT i.seller_id, date_diff('microsecond', o.order_delivered_carrier_date, i.shipping_limit_date) AS us
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
), g AS (
  SELECT seller_id, count(*) AS dispatched_items, count(*) FILTER (WHERE us < 0) AS late_dispatch_items,
         avg(us / 3600000000.0) AS avg_margin_hours
  FROM r GROUP BY 1
)
SELECT seller_id, dispatched_items, late_dispatch_items,
       (2 * late_dispatch_items * 10000 + dispatched_items) // (2 * dispatched_items) / 100.0 AS late_dispatch_pct,
       avg_margin_hours
FROM g
"""
