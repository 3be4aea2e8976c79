"""Delivery windows: between which days a parcel will arrive, told at purchase.

The shop's estimate is padded, but it knows about the route and the goods. Past deliveries
are therefore grouped by the days promised, and each group's 10th and 90th percentile of
actual days make the window. The fitted model is a small table, one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_days
from marketlens.session import new_run_id, shared_folder
from marketlens.sources.tables import read_table

BAND_DAYS, LEAST_DELIVERIES = 3, 30
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def with_promise(orders: DataFrame) -> DataFrame:
    """Orders with purchase and estimate: ``order_id``, status, times, ``delivery_days`` and the ``band`` of promised days."""
    timed = orders.where("order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
    promised = calendar_days("order_estimated_delivery_date", "order_purchase_timestamp")
    return timed.select(
        "order_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("bought"),
        F.col("order_delivered_customer_date").alias("arrived"),
        calendar_days("order_delivered_customer_date", "order_purchase_timestamp").cast("int").alias("delivery_days"),
        F.floor(promised / BAND_DAYS).cast("int").alias("band"),
    )


def fit_windows(deliveries: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """``band, deliveries, first_day, last_day``; the row with a NULL band is the window of all deliveries."""
    ends = F.percentile_approx("delivery_days", F.array(F.lit(low), F.lit(high)))
    day = lambda i: F.greatest(F.get("ends", F.lit(i)), F.lit(0)).cast("int")
    fitted = deliveries.rollup("band").agg(F.count(F.lit(1)).alias("deliveries"), ends.alias("ends"))
    usable = fitted.where((F.col("deliveries") >= LEAST_DELIVERIES) | F.col("band").isNull())
    return usable.select("band", "deliveries", day(0).alias("first_day"), day(1).alias("last_day"))


def forecast_windows(orders: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day``, counted from the purchase date; bands seen too rarely get the window of all deliveries."""
    general = windows.where("band IS NULL").select(F.col("first_day").alias("_first"), F.col("last_day").alias("_last"))  # one row
    own = windows.where("band IS NOT NULL").select("band", "first_day", "last_day")
    joined = orders.join(own, "band", "left").crossJoin(F.broadcast(general))
    return joined.select(
        "order_id", "delivery_days", F.coalesce("first_day", "_first").alias("first_day"), F.coalesce("last_day", "_last").alias("last_day")
    )


def delivery_window_forecast(orders: DataFrame, target: str, learn_before: str = "2023-07-01") -> DataFrame:
    """Windows for deliveries bought from ``learn_before`` on, learned from those that had arrived by then.

    Written under ``target``: the fitted windows (``model``), these forecasts (``held_out``), their hit rate
    and mean length beside those of one window for all (``quality``), and windows for orders
    still under way (``under_way``), learned from the same deliveries.
    """
    spark = orders.sparkSession
    promised = with_promise(orders)
    delivered = promised.where("order_status = 'delivered' AND arrived IS NOT NULL")
    cut = F.lit(learn_before).cast("timestamp_ntz")
    fit_windows(delivered.where((F.col("bought") < cut) & (F.col("arrived") < cut))).write.parquet(f"{target}/model")
    windows = spark.read.parquet(f"{target}/model")
    forecast_windows(delivered.where(F.col("bought") >= cut), windows).write.parquet(f"{target}/held_out")
    held_out = spark.read.parquet(f"{target}/held_out")
    general = windows.where("band IS NULL").select((F.col("last_day") - F.col("first_day") + 1).alias("general_days"))
    quality = held_out.agg(
        F.avg(F.col("delivery_days").between(F.col("first_day"), F.col("last_day")).cast("int")).alias("hit_rate"),
        F.avg(F.col("last_day") - F.col("first_day") + 1).alias("window_days"),
    )
    quality.crossJoin(general).write.parquet(f"{target}/quality")
    open_orders = promised.where(~F.coalesce("order_status", F.lit("")).isin(*CLOSED_STATUSES) & F.col("arrived").isNull())
    forecast_windows(open_orders, windows).drop("delivery_days").write.parquet(f"{target}/under_way")
    return held_out


def run_delivery_window_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast delivery windows for the orders under ``root`` into a new shared folder."""
    return delivery_window_forecast(read_table(spark, root, "shop_orders"), f"{shared_folder(spark, 'delivery_windows')}/run={new_run_id()}")
