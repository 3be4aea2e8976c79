"""Nightly refresh: load, audit, merge new payment files, rebuild and write every report.

All outputs of one run go under ``<out_dir>/run=<run_id>``: the audits, the
accepted and quarantined feed lines, the merged payments table and the
dashboard. The merged payments are written first and read back, which cuts
the lineage: the reports are then built from a stored table, so a lost
executor recomputes from that table rather than from the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import audits
from marketlens.plans.reports import export_reports
from marketlens.session import new_run_id, shared_folder
from marketlens.sources.payment_feed import (
    merge_payment_feed,
    payment_feed_rejects,
    ingest_payment_feed,
)
from marketlens.sources.schemas import PRIMARY_KEYS, TEXT_WIDTHS
from marketlens.sources.tables import load_tables, table_row_counts


def nightly_refresh(spark: SparkSession, root: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Run the whole refresh and return (stage, name, row_count) for everything written."""
    run_dir = f"{out_dir.rstrip('/')}/run={run_id or new_run_id()}"
    frames = load_tables(spark, root)
    written: list[tuple[str, str, int]] = []

    def write(stage: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{run_dir}/{stage}/{name}"
        df.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        written.append((stage, name, stored.count()))
        return stored

    write("load", "table_row_counts", table_row_counts(frames))
    write("audit", "primary_key_audit", audits.primary_key_audit({t: frames[t] for t in PRIMARY_KEYS}))
    write("audit", "foreign_key_audit", audits.foreign_key_audit(frames["shop_orders"], frames["customers"]))
    write("audit", "string_length_audit", audits.string_length_audit({t: frames[t] for t in TEXT_WIDTHS}))
    write("audit", "null_profile", audits.null_profile(frames))
    write("audit", "duplicate_row_audit", audits.duplicate_row_audit(frames))

    lines = frames["payment_feed_lines"]
    write("feed", "accepted", ingest_payment_feed(lines))
    write("feed", "quarantine", payment_feed_rejects(lines))
    merged = write("feed", "order_payments_merged", merge_payment_feed(frames["order_payments"], lines))

    report_frames = {**frames, "order_payments": merged}
    manifest = export_reports(report_frames, f"{run_dir}/reports", run_id="dashboard")
    written += [("reports", f"{r.section}/{r.report}", r.row_count) for r in manifest.collect()]
    return spark.createDataFrame(written, "stage string, name string, row_count bigint")


def run_nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh from the tables under ``root`` into the shared refresh folder."""
    return nightly_refresh(spark, root, shared_folder(spark, "nightly"))
