"""The dashboard: its reports by section, their export, and the headline figures.

Each export run writes every report as its own Parquet table under
``<out_dir>/run=<run_id>/<section>/<report>`` and, last, a manifest table
``<out_dir>/run=<run_id>/_manifest`` listing (section, report, row_count).
A run without a manifest was stopped part-way and is ignored by readers; the
newest run with a manifest replaces earlier ones as a whole. Nothing is
deleted or overwritten in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import packed_id, unpacked_id
from marketlens.operators import customers, delivery, leakage, retention, revenue, sellers
from marketlens.operators.audits import null_profile
from marketlens.operators.facts import order_payment_totals, person_totals, with_items, with_payments
from marketlens.session import new_run_id, saved, shared_folder
from marketlens.sources.tables import load_tables, table_job

ORDERS, PAYMENTS, ITEMS = "shop_orders", "order_payments", "order_items"
CUSTOMERS, PRODUCTS, SELLERS = "customers", "products", "sellers"


@dataclass(frozen=True)
class Report:
    section: str
    name: str
    analysis: Callable[..., DataFrame]
    tables: tuple[str, ...]

    def build(self, frames: dict[str, DataFrame]) -> DataFrame:
        return self.analysis(*(frames[t] for t in self.tables))


DASHBOARD: tuple[Report, ...] = (
    Report("executive", "revenue_by_status", revenue.revenue_by_status, (ORDERS, PAYMENTS)),
    Report("executive", "monthly_revenue_trend", revenue.monthly_revenue_trend, (ORDERS, ITEMS)),
    Report("executive", "revenue_share_by_status", revenue.revenue_share_by_status, (ORDERS, PAYMENTS)),
    Report("executive", "payment_gap", revenue.payment_gap, (ORDERS, PAYMENTS)),
    Report("executive", "revenue_classification", leakage.revenue_classification, (ORDERS, PAYMENTS)),
    Report("executive", "leakage_payment_gap", leakage.leakage_payment_gap, (ORDERS, PAYMENTS)),
    Report("executive", "monthly_cancellations", leakage.monthly_cancellations, (ORDERS, PAYMENTS)),
    Report("executive", "top_lost_orders", leakage.top_lost_orders, (ORDERS, PAYMENTS)),
    Report("executive", "leakage_summary", leakage.leakage_summary, (ORDERS, PAYMENTS)),
    Report("customers", "repeat_customers", customers.repeat_customers, (CUSTOMERS, ORDERS, PAYMENTS)),
    Report("customers", "customer_value_tiers", customers.customer_value_tiers, (CUSTOMERS, ORDERS, PAYMENTS)),
    Report(
        "customers", "customer_lifetime_value", customers.customer_lifetime_value, (CUSTOMERS, ORDERS, PAYMENTS)
    ),
    Report("customers", "clv_tiers", customers.clv_tiers, (CUSTOMERS, ORDERS, PAYMENTS)),
    Report("customers", "cohort_retention", retention.cohort_retention, (CUSTOMERS, ORDERS)),
    Report("customers", "cohort_sizes", retention.cohort_sizes, (CUSTOMERS, ORDERS)),
    Report("customers", "cohort_retention_rate", retention.cohort_retention_rate, (CUSTOMERS, ORDERS)),
    Report("customers", "repeat_customer_rate", customers.repeat_customer_rate, (CUSTOMERS, ORDERS, PAYMENTS)),
    Report("sellers", "seller_ranking", sellers.seller_ranking, (ITEMS,)),
    Report("sellers", "top_sellers_by_state", sellers.top_sellers_by_state, (ITEMS, SELLERS)),
    Report("sellers", "top_seller_by_category", sellers.top_seller_by_category, (ITEMS, PRODUCTS)),
    Report("sellers", "top_categories", sellers.top_categories, (ITEMS, PRODUCTS)),
    Report("delivery", "delivery_delay_tiers", delivery.delivery_delay_tiers, (ORDERS, PAYMENTS)),
    Report("delivery", "late_order_summary", delivery.late_order_summary, (ORDERS, PAYMENTS)),
)

DASHBOARD_TABLES = tuple(sorted({t for r in DASHBOARD for t in r.tables}))


def _packed(frame: DataFrame, *ids: str) -> DataFrame:
    return frame.withColumns({c: packed_id(c) for c in ids})


def export_reports(
    frames: dict[str, DataFrame], out_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write every dashboard report under its section and return the run's manifest.

    ``row_count`` is read back from each written table, so it counts exactly
    what readers will see.
    """
    spark = next(iter(frames.values())).sparkSession
    # Orders are joined with their payments and items once, and brought together by person once, for
    # all reports. No report reads the two dropped times. Ids are most of what joins exchange, so they are packed.
    orders = with_payments(
        _packed(frames[ORDERS].drop("order_approved_at", "order_delivered_carrier_date"), "order_id", "customer_id"),
        _packed(frames[PAYMENTS], "order_id"),
    )
    orders = with_items(orders, _packed(frames[ITEMS], "order_id"))
    orders = saved(orders.withColumns({c: unpacked_id(c) for c in ("order_id", "customer_id")}), compression="zstd")
    buyers = _packed(frames[CUSTOMERS], "customer_id", "customer_unique_id")
    people = person_totals(buyers, _packed(orders, "customer_id"), frames[PAYMENTS])
    people = saved(people.withColumn("customer_unique_id", unpacked_id("customer_unique_id")), compression="zstd")
    # Categories return neither orders nor products, which only meet by their ids.
    by_category = {ITEMS: _packed(frames[ITEMS], "order_id", "product_id"), PRODUCTS: _packed(frames[PRODUCTS], "product_id")}
    run_dir = f"{out_dir.rstrip('/')}/run={run_id or new_run_id()}"
    manifest = []
    for report in DASHBOARD:
        path = f"{run_dir}/{report.section}/{report.name}"
        shared = {ORDERS: people if CUSTOMERS in report.tables else orders}
        if PRODUCTS in report.tables:
            shared = by_category
        report.build({**frames, **shared}).write.mode("errorifexists").parquet(path)
        manifest.append((report.section, report.name, spark.read.parquet(path).count()))
    listing = spark.createDataFrame(manifest, "section string, report string, row_count bigint")
    listing.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/_manifest")
    return spark.read.parquet(f"{run_dir}/_manifest")


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest complete export: the last run whose manifest is written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(out_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(path(f"{out_dir.rstrip('/')}/run=*/_manifest/_SUCCESS")) or []
    runs = [d.getPath().getParent().getParent() for d in done]
    return max(runs, key=lambda r: r.getName()).toString() if runs else None


def read_report(spark: SparkSession, out_dir: str, section: str, report: str) -> DataFrame:
    """One report of the current run."""
    run = current_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no complete export under {out_dir}")
    return spark.read.parquet(f"{run}/{section}/{report}")


def dashboard_tables(spark: SparkSession, out_dir: str) -> dict[tuple[str, str], DataFrame]:
    """All reports of the current run, by section and name."""
    run = current_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no complete export under {out_dir}")
    listing = spark.read.parquet(f"{run}/_manifest").select("section", "report").collect()  # one row per report
    return {(r.section, r.report): spark.read.parquet(f"{run}/{r.section}/{r.report}") for r in listing}


def dashboard_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per column of every current report: the report's rows and the NULL values of the column."""
    tables = dashboard_tables(spark, out_dir)
    sections = [F.when(F.col("table_name") == name, section) for section, name in tables]
    profile = null_profile({name: table for (_, name), table in tables.items()})
    return profile.select(F.coalesce(*sections).alias("section"), F.col("table_name").alias("report"), "column_name", "row_count", "null_rows")


def run_dashboard_profile(spark: SparkSession, root: str) -> DataFrame:
    """Export the dashboard of the tables under ``root`` to a new folder and profile what readers find there."""
    out_dir = f"{shared_folder(spark, 'dashboard')}/run={new_run_id()}"
    export_reports(load_tables(spark, root, DASHBOARD_TABLES), out_dir)
    return dashboard_profile(spark, out_dir)


def run_export_reports(spark: SparkSession, root: str) -> DataFrame:
    """Export the dashboard built from the tables under ``root`` to the shared report folder."""
    frames = load_tables(spark, root, DASHBOARD_TABLES)
    return export_reports(frames, shared_folder(spark, "reports"))


def headline_findings(customers_df: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row of headline figures: early and late delivery, high spenders, late revenue, repeat rate.

    Each figure is a one-row aggregate of another analysis; the four rows are
    cross-joined (every side has exactly one row). A missing source row gives NULL.
    """
    payments = saved(order_payment_totals(payments))
    tiers = delivery.delivery_delay_tiers(orders, payments).agg(
        F.max(F.when(F.col("delay_status") == delivery.EARLY, F.col("percentage"))).alias(
            "early_delivery_pct"
        )
    )
    value = customers.customer_value_tiers(customers_df, orders, payments).agg(
        F.max(F.when(F.col("value_tier") == customers.HIGH_VALUE, F.col("percentage"))).alias(
            "high_value_pct"
        )
    )
    late = delivery.late_order_summary(orders, payments).select(
        F.col("pct_of_delivered").alias("late_delivery_pct"),
        F.col("late_order_revenue").alias("late_delivery_revenue"),
    )
    repeat = customers.repeat_customer_rate(customers_df, orders, payments).select("repeat_rate_pct")
    # Each of the four frames is a single aggregated row.
    return tiers.crossJoin(value).crossJoin(late).crossJoin(repeat).select(
        "early_delivery_pct", "high_value_pct", "late_delivery_pct", "late_delivery_revenue", "repeat_rate_pct"
    )


run_headline_findings = table_job(headline_findings, CUSTOMERS, ORDERS, PAYMENTS)
