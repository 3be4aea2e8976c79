"""Payment export files: parse raw CSV lines, quarantine bad ones, merge into payments.

The exports arrive as lines of text (``feed_file``, ``line_no``, ``line``).
Parsing is done with built-in string and regex expressions, line by line,
so it runs in the scan stage with no shuffle and no Python.

Rules: header lines and blank lines are skipped. A line splits on commas
outside double quotes; a field wholly in double quotes loses them and a
doubled quote inside becomes one. A line is accepted when it has exactly
five fields, a non-empty ``order_id``, integer fields that are empty or an
optionally signed 32-bit integer, and a value that is empty or an optional
minus, one to eight digits and optionally a dot with one or two digits.
Every other line is rejected with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import MONEY_TOTAL
from marketlens.functions.text import split_csv_record, unquote
from marketlens.session import new_run_id, shared_folder
from marketlens.sources.schemas import PAYMENT_FEED_HEADER, SCHEMAS
from marketlens.sources.tables import read_table, table_job
from marketlens.streaming.snapshots import SnapshotTable

PAYMENT_COLUMNS = [f.name for f in SCHEMAS["order_payments"].fields]

_INTEGER = r"\A[+-]?[0-9]+\z"
_VALUE = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
_BLANK = r"(?U)^\s*$"

ACCEPTED, REJECTED, SKIPPED = "accepted", "rejected", "skipped"


def _int_ok(field: Column) -> Column:
    """Empty, or an optionally signed integer that fits 32 bits."""
    return (field == "") | (field.rlike(_INTEGER) & field.try_cast("int").isNotNull())


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its outcome (``accepted``, ``rejected``, ``skipped``), reason and typed fields."""
    line = F.col("line")
    parts = lines.withColumn("_f", split_csv_record(line))
    f = [unquote(F.col("_f")[i]) for i in range(5)]
    order_id, seq, ptype, inst, value = f
    blank = line.rlike(_BLANK)
    reason = (
        F.when(F.size("_f") != 5, F.lit("wrong field count"))
        .when(order_id == "", F.lit("empty order_id"))
        .when(~_int_ok(seq), F.lit("payment_sequential not a 32-bit integer"))
        .when(~_int_ok(inst), F.lit("payment_installments not a 32-bit integer"))
        .when(~((value == "") | value.rlike(_VALUE)), F.lit("payment_value not a decimal with up to 8 digits and 2 places"))
    )
    outcome = (
        F.when((line == PAYMENT_FEED_HEADER) | blank, F.lit(SKIPPED))
        .when(reason.isNull(), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )

    def typed(c: Column, dtype: str) -> Column:
        return F.when(c != "", c.cast(dtype))

    return parts.select(
        "feed_file",
        "line_no",
        "line",
        outcome.alias("outcome"),
        F.when(outcome == REJECTED, reason).alias("reason"),
        F.when(outcome == ACCEPTED, order_id).alias("order_id"),
        F.when(outcome == ACCEPTED, typed(seq, "int")).alias("payment_sequential"),
        F.when(outcome == ACCEPTED, F.when(ptype != "", ptype)).alias("payment_type"),
        F.when(outcome == ACCEPTED, typed(inst, "int")).alias("payment_installments"),
        F.when(outcome == ACCEPTED, typed(value, "decimal(10,2)")).alias("payment_value"),
    )


def ingest_payment_feed(lines: DataFrame) -> DataFrame:
    """Accepted feed lines as typed payment rows, with their file and line number."""
    return classify_feed_lines(lines).where(F.col("outcome") == ACCEPTED).select(
        "feed_file", "line_no", *PAYMENT_COLUMNS
    )


def payment_feed_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: file, line number, the raw line and the failed rule."""
    return classify_feed_lines(lines).where(F.col("outcome") == REJECTED).select(
        "feed_file", "line_no", "line", "reason"
    )


def latest_feed_payments(accepted: DataFrame) -> DataFrame:
    """One accepted row per (order_id, payment_sequential): the one from the greatest file, then line.

    A struct maximum inside one aggregation (partial on the map side), so a
    key repeated in many files never gathers its rows in one task.
    """
    latest = accepted.groupBy("order_id", "payment_sequential").agg(
        F.max_by(
            F.struct(*PAYMENT_COLUMNS), F.struct("feed_file", "line_no")
        ).alias("_row")
    )
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in PAYMENT_COLUMNS])


def merge_payment_feed(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert accepted feed payments into the payments, keyed by (order_id, payment_sequential).

    Keys compare exactly with NULL equal to NULL. Every payments row whose key
    appears in the feed is replaced by the feed's latest row for that key;
    all other rows stay as they are. Merging the same feed again changes nothing.
    """
    latest = latest_feed_payments(ingest_payment_feed(lines))
    keys = latest.select(F.col("order_id").alias("_o"), F.col("payment_sequential").alias("_s"))
    kept = payments.join(
        keys,
        (payments["order_id"] == keys["_o"]) & payments["payment_sequential"].eqNullSafe(keys["_s"]),
        "left_anti",
    )
    return kept.select(*PAYMENT_COLUMNS).unionByName(latest)


def payment_feed_reconciliation(payments: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What merging the feed changes, one row per (order_id, payment_sequential) in it.

    ``outcome`` is ``new`` without a payment of that key before, ``unchanged`` if one equal
    row was there, else ``corrected``. ``value_change`` is the new value less all old ones.
    """
    new = latest_feed_payments(ingest_payment_feed(lines))
    old = payments.select(*[F.col(c).alias(f"old_{c}") for c in PAYMENT_COLUMNS])
    same_key = (new["order_id"] == old["old_order_id"]) & new["payment_sequential"].eqNullSafe(old["old_payment_sequential"])
    equal = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in PAYMENT_COLUMNS])
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_TOTAL)
    per_key = new.join(old, same_key, "left").groupBy("order_id", "payment_sequential").agg(
        F.count("old_order_id").alias("old_rows"),
        F.count_if(equal).alias("equal_rows"),
        money(F.sum("old_payment_value")).alias("old_value"),
        money(F.max("payment_value")).alias("new_value"),
    )
    known = orders.select("order_id", F.lit(True).alias("known"))
    outcome = F.when(F.col("old_rows") == 0, "new").when((F.col("old_rows") == 1) & (F.col("equal_rows") == 1), "unchanged")
    return per_key.join(known, "order_id", "left").select(
        "order_id",
        "payment_sequential",
        outcome.otherwise("corrected").alias("outcome"),
        F.coalesce("known", F.lit(False)).alias("order_known"),
        "old_value",
        "new_value",
        (F.col("new_value") - F.col("old_value")).cast(MONEY_TOTAL).alias("value_change"),
    )


def write_feed_outcome(lines: DataFrame, target: str, version: int = 0) -> tuple[DataFrame, DataFrame]:
    """Store accepted rows and quarantined lines as tables under ``target`` and read them back.

    A version is written once: after a stop, the same call finishes what is missing.
    """
    stored = []
    for name, frame in (("accepted", ingest_payment_feed(lines)), ("quarantine", payment_feed_rejects(lines))):
        table = SnapshotTable(lines.sparkSession, f"{target}/{name}")
        table.write(frame, version)
        stored.append(table.read())
    return stored[0], stored[1]


def merge_into_table(payments: DataFrame, lines: DataFrame, target: str, version: int = 0) -> DataFrame:
    """Merge the feed into the payments table stored at ``target``, which starts as ``payments``.

    Each version builds on the newest one before it, and a version that is
    complete stays as it is, so restarts and repeated feeds change nothing.
    """
    table = SnapshotTable(payments.sparkSession, target)
    before = table.read(before=version)
    table.write(merge_payment_feed(payments if before is None else before, lines), version)
    return table.read()


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark, 'payment_feed')}/run={new_run_id()}/{name}"


def run_ingest_payment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Store the outcome of all feed lines under ``root``; return the table of accepted rows."""
    return write_feed_outcome(read_table(spark, root, "payment_feed_lines"), _run_folder(spark, "outcome"))[0]


def run_payment_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Store the outcome of all feed lines under ``root``; return the quarantine table."""
    return write_feed_outcome(read_table(spark, root, "payment_feed_lines"), _run_folder(spark, "outcome"))[1]


def run_merge_payment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Store the payments under ``root`` with the feed merged in; return that table."""
    payments, lines = (read_table(spark, root, t) for t in ("order_payments", "payment_feed_lines"))
    return merge_into_table(payments, lines, _run_folder(spark, "order_payments"))


run_payment_feed_reconciliation = table_job(payment_feed_reconciliation, "order_payments", "payment_feed_lines", "shop_orders")
