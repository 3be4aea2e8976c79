"""Review analyses: answer times, comments, scores by delivery delay and by category.

Reviews repeated exactly in the export are counted once (``distinct`` is a
partial aggregate, so it never gathers a hot key in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import count_mean, percent
from marketlens.functions.text import strip_space
from marketlens.operators.delivery import arrived_late_by_date, delay_tier
from marketlens.operators.facts import delivered
from marketlens.sources.tables import table_job

LATE_ANSWER_HOURS = 72
_MICROS_PER_HOUR = 3_600_000_000


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, answered reviews, mean answer hours and the late-answer share."""
    created, answered_at = F.col("review_creation_date"), F.col("review_answer_timestamp")
    micros = F.timestamp_diff("MICROSECOND", created, answered_at)
    per_score = (
        reviews.distinct()
        .withColumn("_micros", micros)
        .groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("_micros").alias("answered"),
            F.avg(F.col("_micros") / F.lit(float(_MICROS_PER_HOUR))).alias("avg_response_hours"),
            F.count_if(F.col("_micros") > LATE_ANSWER_HOURS * _MICROS_PER_HOUR).alias("_late"),
        )
    )
    return per_score.select(
        "review_score",
        "reviews",
        "answered",
        "avg_response_hours",
        percent(F.col("_late"), F.col("answered")).alias("late_answer_pct"),
    ).orderBy(F.asc_nulls_first("review_score"))


def review_answer_sla_by_seller(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: reviews of its orders and the share answered within 72 hours.

    A review belongs to every seller with an item in the reviewed order.
    Unanswered reviews count as not answered in time; answer hours are the
    mean over answered reviews. The (order, seller) pairs are de-duplicated
    before the join, so an order's review meets each of its sellers once, and
    the per-seller counts are partial aggregates, so a seller with a large
    share of reviews does not gather them in one task.
    """
    created, answered_at = F.col("review_creation_date"), F.col("review_answer_timestamp")
    micros = F.timestamp_diff("MICROSECOND", created, answered_at)
    order_sellers = (
        items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    )
    per_seller = (
        reviews.distinct()
        .withColumn("_micros", micros)
        .select("order_id", "_micros")
        .join(order_sellers, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("_micros").alias("answered"),
            F.count_if(F.col("_micros") <= LATE_ANSWER_HOURS * _MICROS_PER_HOUR).alias(
                "answered_within_72h"
            ),
            F.avg(F.col("_micros") / F.lit(float(_MICROS_PER_HOUR))).alias("avg_answer_hours"),
        )
    )
    return per_seller.select(
        "seller_id",
        "reviews",
        "answered",
        "answered_within_72h",
        percent(F.col("answered_within_72h"), F.col("reviews")).alias("within_72h_pct"),
        "avg_answer_hours",
    )

LOW_SCORE = 2


def seller_review_scores(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: reviews of its orders, the mean score and the share of low scores.

    A review belongs to every seller with an item in the reviewed order and
    is counted once per seller. Scores of 1 or 2 are low; the mean and the
    low share are over reviews with a score. As in the answer-rate analysis,
    (order, seller) pairs are de-duplicated before the join and the
    per-seller counts are partial aggregates.
    """
    order_sellers = (
        items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    )
    score = F.col("review_score")
    per_seller = (
        reviews.distinct()
        .select("order_id", "review_score")
        .join(order_sellers, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_score").alias("scored_reviews"),
            F.sum("review_score").alias("_sum"),
            F.count_if(score <= LOW_SCORE).alias("low_score_reviews"),
        )
    )
    scored = F.col("scored_reviews")
    return per_seller.select(
        "seller_id",
        "reviews",
        "scored_reviews",
        count_mean(F.col("_sum"), scored).alias("avg_review_score"),
        "low_score_reviews",
        percent(F.col("low_score_reviews"), scored).alias("low_score_pct"),
    )

def review_comment_profile(reviews: DataFrame) -> DataFrame:
    """Per review score: how often a comment is written and how long comments are.

    A comment is a message that is not empty once Unicode white space is
    trimmed from both ends; length counts code points.
    """
    trimmed = strip_space("review_comment_message")
    n = F.length(trimmed)
    per_score = (
        reviews.distinct()
        .withColumn("_len", F.when(n > 0, n))
        .groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("_len").alias("with_comment"),
            F.sum("_len").alias("_chars"),
            F.max("_len").alias("max_comment_chars"),
        )
    )
    return per_score.select(
        "review_score",
        "reviews",
        "with_comment",
        percent(F.col("with_comment"), F.col("reviews")).alias("comment_pct"),
        count_mean(F.col("_chars"), F.col("with_comment")).alias("avg_comment_chars"),
        F.col("max_comment_chars").cast("int").alias("max_comment_chars"),
    ).orderBy(F.asc_nulls_first("review_score"))


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review counts, mean score and low-score share of delivered orders per delay tier."""
    tiered = delivered(orders).select("order_id", delay_tier().alias("delay_status"))
    score = F.col("review_score")
    per_tier = (
        reviews.distinct()
        .select("order_id", "review_score")
        .join(tiered, "order_id")
        .groupBy("delay_status")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(score).alias("scored_reviews"),
            F.sum(score).alias("_sum"),
            F.count_if(score <= 2).alias("_low"),
        )
    )
    return per_tier.select(
        "delay_status",
        "reviews",
        "scored_reviews",
        count_mean(F.col("_sum"), F.col("scored_reviews")).alias("avg_score"),
        percent(F.col("_low"), F.col("scored_reviews")).alias("low_score_pct"),
    ).orderBy(F.desc("reviews"))


def category_delivery_performance(
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Late-delivery rate and mean review score per product category (English name if known)."""
    timed = delivered(orders).where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", arrived_late_by_date().alias("_late"))
    categorized = products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    units = (
        items.select("order_id", "product_id")
        .join(categorized, "product_id")
        .select("order_id", "product_category_name")
        .distinct()
        .join(timed, "order_id")
    )
    lateness = units.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("delivered_units"), F.count_if("_late").alias("_late")
    )
    scores = (
        reviews.select("review_id", "order_id", "review_score")
        .distinct()
        .join(units.select("order_id", "product_category_name"), "order_id")
        .groupBy("product_category_name")
        .agg(F.sum("review_score").alias("_sum"), F.count("review_score").alias("_n"))
    )
    return (
        lateness.join(scores, "product_category_name", "left")
        .join(translation, "product_category_name", "left")
        .select(
            "product_category_name",
            F.coalesce("product_category_name_english", "product_category_name").alias(
                "category_english"
            ),
            "delivered_units",
            percent(F.col("_late"), F.col("delivered_units")).alias("late_pct"),
            count_mean(F.col("_sum"), F.col("_n")).alias("avg_review_score"),
        )
        .orderBy("product_category_name")
    )


def low_score_review_words(reviews: DataFrame, low_score: int = 2) -> DataFrame:
    """Per word of the review messages: reviews that hold it and how many of them scored low.

    A word is a run of letters with their accents, in lower case. Repeated rows count once,
    and so does a word repeated within a message.
    """
    rated = reviews.where("review_score IS NOT NULL AND review_comment_message IS NOT NULL").distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    per_word = rated.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_score") <= low_score).alias("low_reviews")
    )
    return per_word.withColumn("low_score_pct", percent(F.col("low_reviews"), F.col("reviews")))


run_low_score_review_words = table_job(low_score_review_words, "order_reviews")

run_review_response_times = table_job(review_response_times, "order_reviews")
run_review_comment_profile = table_job(review_comment_profile, "order_reviews")
run_review_answer_sla_by_seller = table_job(review_answer_sla_by_seller, "order_reviews", "order_items")
run_seller_review_scores = table_job(seller_review_scores, "order_reviews", "order_items")
run_review_score_by_delay = table_job(review_score_by_delay, "order_reviews", "shop_orders")
run_category_delivery_performance = table_job(
    category_delivery_performance,
    "order_items",
    "products",
    "category_translation",
    "shop_orders",
    "order_reviews",
)


# DuckDB statements stating the same results, used by the tests.

REVIEW_RESPONSE_TIMES_SQL = """
WITH r AS (
  SELECT review_score, date_diff('microsecond', review_creation_date, review_answer_timestamp) AS us
  FROM (SELECT DISTINCT * FROM order_reviews)
), g AS (
  SELECT review_score, count(*) AS reviews, count(us) AS answered, avg(us / 3600000000.0) AS avg_response_hours,
         count(*) FILTER (WHERE us > 72 * 3600000000) AS late
  FROM r GROUP BY 1
)
SELECT review_score, reviews, answered, avg_response_hours,
       CASE WHEN answered = 0 THEN NULL ELSE (2 * late * 10000 + answered) // (2 * answered) / 100.0 END AS late_answer_pct
FROM g
"""

REVIEW_SCORE_BY_DELAY_SQL = """
WITH o AS (
  SELECT order_id,
         CASE WHEN d < 0 THEN 'Early Delivery' WHEN d = 0 THEN 'On Time' WHEN d <= 3 THEN 'Small Delay'
              WHEN d <= 7 THEN 'Medium Delay' ELSE 'Large Delay' END AS delay_status
  FROM (SELECT order_id, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                   CAST(order_delivered_customer_date AS DATE)) AS d
        FROM shop_orders WHERE order_status = 'delivered')
), g AS (
  SELECT delay_status, count(*) AS reviews, count(review_score) AS scored, sum(review_score) AS s,
         count(*) FILTER (WHERE review_score <= 2) AS low
  FROM (SELECT DISTINCT * FROM order_reviews) r JOIN o USING (order_id)
  GROUP BY 1
)
SELECT delay_status, reviews, scored AS scored_reviews,
       CASE WHEN scored = 0 THEN NULL ELSE (2 * s * 100 + scored) // (2 * scored) / 100.0 END AS avg_score,
       CASE WHEN scored = 0 THEN NULL ELSE (2 * low * 10000 + scored) // (2 * scored) / 100.0 END AS low_score_pct
FROM g
"""

CATEGORY_DELIVERY_PERFORMANCE_SQL = """
WITH u AS (
  SELECT DISTINCT i.order_id, p.product_category_name
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL
), d AS (
  SELECT u.*, CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM u JOIN shop_orders o ON o.order_id = u.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
), l AS (SELECT product_category_name, count(*) AS n, count(*) FILTER (WHERE late) AS k FROM d GROUP BY 1),
s AS (
  SELECT d.product_category_name, sum(r.review_score) AS s, count(r.review_score) AS c
  FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews) r
  JOIN d ON d.order_id = r.order_id GROUP BY 1
)
SELECT l.product_category_name, coalesce(t.product_category_name_english, l.product_category_name) AS category_english,
       n AS delivered_units, (2 * k * 10000 + n) // (2 * n) / 100.0 AS late_pct,
       CASE WHEN coalesce(c, 0) = 0 THEN NULL ELSE (2 * s * 100 + c) // (2 * c) / 100.0 END AS avg_review_score
FROM l LEFT JOIN s USING (product_category_name)
LEFT JOIN category_translation t ON t.product_category_name = l.product_category_name
"""

REVIEW_ANSWER_SLA_BY_SELLER_SQL = """
WITH r AS (
  SELECT order_id, date_diff('microsecond', review_creation_date, review_answer_timestamp) AS us
  FROM (SELECT DISTINCT * FROM order_reviews)
), s AS (
  SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
), g AS (
  SELECT s.seller_id, count(*) AS reviews, count(us) AS answered,
         count(*) FILTER (WHERE us <= 72 * 3600000000) AS answered_within_72h, avg(us / 3600000000.0) AS avg_answer_hours
  FROM r JOIN s ON s.order_id = r.order_id GROUP BY 1
)
SELECT seller_id, reviews, answered, answered_within_72h,
       (2 * answered_within_72h * 10000 + reviews) // (2 * reviews) / 100.0 AS within_72h_pct, avg_answer_hours
FROM g
"""

SELLER_REVIEW_SCORES_SQL = """
WITH r AS (SELECT order_id, review_score FROM (SELECT DISTINCT * FROM order_reviews)),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL),
g AS (
  SELECT s.seller_id, count(*) AS reviews, count(review_score) AS scored_reviews, sum(review_score) AS total,
         count(*) FILTER (WHERE review_score <= 2) AS low_score_reviews
  FROM r JOIN s ON s.order_id = r.order_id GROUP BY 1
)
SELECT seller_id, reviews, scored_reviews,
       CASE WHEN scored_reviews = 0 THEN NULL
            ELSE sign(total) * ((2 * abs(total) * 100 + scored_reviews) // (2 * scored_reviews)) / 100.0 END AS avg_review_score,
       low_score_reviews,
       CASE WHEN scored_reviews = 0 THEN NULL
            ELSE (2 * low_score_reviews * 10000 + scored_reviews) // (2 * scored_reviews) / 100.0 END AS low_score_pct
FROM g
"""

LOW_SCORE_REVIEW_WORDS_SQL = r"""
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE review_score <= 2) AS low_reviews,
  round(count(*) FILTER (WHERE review_score <= 2) * 100.0::decimal(20,6) / count(*), 2) AS low_score_pct
FROM (
  SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\p{L}\p{M}]+'))) AS word
  FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IS NOT NULL
) GROUP BY word
"""
