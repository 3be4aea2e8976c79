"""Demand forecasts: items per product category in each of the next months.

Monthly sales of one category are few and noisy, while all categories together are steady.
A category's forecast is therefore its mean over a longer window, scaled by how the
whole marketplace has grown since. The window is the one that would have forecast the
last months known best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import label_month_index, month_index
from marketlens.session import new_run_id, saved, shared_folder
from marketlens.sources.tables import load_tables

HORIZON = 3
WINDOWS = (3, 6, 9, 12, 18, 24)
RECENT = 3  # months that set the marketplace's present level


def monthly_category_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``product_category_name, month, items``: distinct item rows by month of purchase, as a month index."""
    timed = orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", month_index("order_purchase_timestamp").alias("month"))
    per_product = items.distinct().join(timed, "order_id").groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("items"))
    named = products.where("product_category_name IS NOT NULL").select("product_id", "product_category_name")
    return per_product.join(named, "product_id").groupBy("product_category_name", "month").agg(F.sum("items").alias("items"))


def _items_in(first: int, last: int) -> Column:
    return F.sum(F.when(F.col("month").between(first, last), F.col("items")).otherwise(0))


def monthly_rates(sales: DataFrame, newest: int, window: int) -> DataFrame:
    """Per category with a sale up to month ``newest``, the items expected in a month after it.

    Only sales up to that month are read.
    """
    known = sales.where(F.col("month") <= newest)
    span = _items_in(newest - window + 1, newest)
    recent = _items_in(newest - RECENT + 1, newest)
    growth = F.coalesce(F.try_divide(recent * window, span * RECENT), F.lit(1.0)).alias("growth")  # one row
    rates = known.groupBy("product_category_name").agg((span / window).alias("rate"))
    return rates.crossJoin(F.broadcast(known.agg(growth))).select("product_category_name", (F.col("rate") * F.col("growth")).alias("forecast_items"))


def forecast_months(sales: DataFrame, newest: int, window: int, horizon: int = HORIZON) -> DataFrame:
    """``product_category_name, month, items, forecast_items`` for the months after ``newest``, with actual sales beside."""
    ahead = F.explode(F.sequence(F.lit(newest + 1), F.lit(newest + horizon))).alias("month")
    rows = monthly_rates(sales, newest, window).select("product_category_name", ahead, "forecast_items")
    actual = F.coalesce("items", F.lit(0)).alias("items")
    return rows.join(sales, ["product_category_name", "month"], "left").select("product_category_name", "month", actual, "forecast_items")


def best_window(sales: DataFrame, newest: int, horizon: int = HORIZON) -> int:
    """The window with the least error over the last ``horizon`` months up to ``newest``."""
    errors = []
    for window in WINDOWS:
        past = forecast_months(sales.where(F.col("month") <= newest), newest - horizon, window, horizon)
        errors.append(past.agg(F.sum(F.abs(F.col("items") - F.col("forecast_items")))).first()[0] or 0.0)
    return WINDOWS[errors.index(min(errors))]


def forecast_errors(held_out: DataFrame, sales: DataFrame, newest: int) -> DataFrame:
    """One row: the summed error of the forecast and that of repeating each category's month ``newest``."""
    last = sales.where(F.col("month") == newest).select("product_category_name", F.col("items").alias("last"))
    rows = held_out.join(last, "product_category_name", "left")
    error = lambda guess: F.sum(F.abs(F.col("items") - guess)).cast("double")
    return rows.agg(error(F.col("forecast_items")).alias("forecast_error"), error(F.coalesce("last", F.lit(0))).alias("repeat_error"))


def _with_month_label(rows: DataFrame) -> DataFrame:
    year = F.floor((F.col("month") - 1) / 12)
    label = F.format_string("%04d-%02d", year, F.col("month") - year * 12).alias("order_month")
    return rows.select("product_category_name", label, "items", "forecast_items")


def category_demand_forecast(items: DataFrame, orders: DataFrame, products: DataFrame, target: str, learn_until: str = "2023-09") -> DataFrame:
    """Forecast the three months after ``learn_until``, held out from learning, beside what was sold.

    Three tables are written under ``target``: these rows (``held_out``), their error beside that
    of repeating the last month (``errors``), and forecasts for the three months after the
    newest purchase, learned from all of them (``next_months``).
    """
    sales = saved(monthly_category_sales(items, orders, products))
    spark = sales.sparkSession
    newest = spark.range(1).select(label_month_index(F.lit(learn_until))).first()[0]
    held_out = forecast_months(sales, newest, best_window(sales, newest))
    _with_month_label(held_out).write.parquet(f"{target}/held_out")
    forecast_errors(held_out, sales, newest).write.parquet(f"{target}/errors")
    last = sales.agg(F.max("month")).first()[0] or newest
    _with_month_label(forecast_months(sales, last, best_window(sales, last))).drop("items").write.parquet(f"{target}/next_months")
    return spark.read.parquet(f"{target}/held_out")


def run_category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast category demand from the tables under ``root`` into a new shared folder."""
    tables = load_tables(spark, root, ("order_items", "shop_orders", "products"))
    return category_demand_forecast(*tables.values(), f"{shared_folder(spark, 'demand')}/run={new_run_id()}")
