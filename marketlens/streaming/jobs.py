"""Structured Streaming jobs over the order, payment and payment-feed streams.

Every job reads a folder (or file pattern) of Parquet files as a stream,
records its progress in a checkpoint folder and resumes from it after a stop.
Jobs run with ``availableNow``: they process everything present and stop,
which suits scheduled runs; the same code runs continuously with another
trigger.

Sinks:

* append-only results (parsed feed lines, de-duplicated payments) use Spark's
  file sink, which commits each micro-batch exactly once through its own log;
* results whose rows change (upserts, running counts, open windows) are
  merged per micro-batch into a ``SnapshotTable``: a replayed batch finds its
  snapshot written and skips it, so restarts neither lose nor repeat rows.

Aggregations run in update mode: the snapshot always holds the latest value
of every group, including windows still open when the input ends. No row is
dropped for being late: daily counts keep one row of state per calendar day, and
weekly seller totals are added up in the stored table itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import new_run_id, shared_folder
from marketlens.sources.payment_feed import ingest_payment_feed, payment_feed_rejects
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import read_table, table_path
from marketlens.streaming.snapshots import SnapshotTable

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]
PAYMENT_COLUMNS = [f.name for f in SCHEMAS["order_payments"].fields]

# Files that one micro-batch takes: enough to make a table rewrite worth while.
FILES_PER_BATCH = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A new buying session starts after this many hours without a purchase.
SESSION_GAP_HOURS = 24
# Days and weeks count as closed once the stream is this many days past them.
DAYS_TO_CLOSE = 30


def _stream_path(spark: SparkSession, source: str) -> str:
    """A folder streams as is; a single file is named by a one-match pattern (the file
    source needs a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{source[:-1]}[{source[-1]}]"
    return source


def read_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of ``source`` with the table's declared schema, oldest file first.

    ``_arrival`` orders rows as they arrived: file modification time, file
    name, then row position within the file.
    """
    stream = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(_stream_path(spark, source))
    )
    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("t"),
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.row_index").alias("r"),
    )
    return stream.select("*", arrival.alias("_arrival"))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _merge_snapshot(snapshots: SnapshotTable, batch_id: int, updates: DataFrame, keep_old: callable) -> None:
    prev = snapshots.read(before=batch_id)
    merged = updates if prev is None else keep_old(prev).unionByName(updates)
    snapshots.write(merged, batch_id)


def _mark_closed(rows: DataFrame, last: str, newest: DataFrame, lag: str) -> DataFrame:
    """Add ``closed``: whether column ``last`` lies ``lag`` or more behind the newest time (one row) seen so far.

    The mark tells readers what is unlikely to change. A late row still counts, and may reopen it.
    """
    closed = F.coalesce(F.col(last) + F.expr(f"INTERVAL {lag}") <= F.col("_newest"), F.lit(False)).alias("closed")
    return rows.crossJoin(F.broadcast(newest)).select(*rows.columns, closed)


def _newest(column: str, *tables: DataFrame | None) -> DataFrame:
    """One row with the greatest value of a column in all tables."""
    parts = [t.agg(F.max(column).alias("_newest")) for t in tables if t is not None]
    return reduce(DataFrame.unionByName, parts).agg(F.max("_newest").alias("_newest"))


def order_upsert(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain an orders table from the order stream: the latest arrival of every ``order_id``.

    Each micro-batch keeps its latest row per order (a struct maximum on the
    arrival key, no window) and replaces those orders in the next snapshot.
    """
    snapshots = SnapshotTable(spark, target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = (
            batch.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.max_by(F.struct(*ORDER_COLUMNS), F.col("_arrival")).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in ORDER_COLUMNS])
        )
        _merge_snapshot(
            snapshots, batch_id, latest, lambda prev: prev.join(latest.select("order_id"), "order_id", "left_anti")
        )

    _run(read_stream(spark, source, "shop_orders", files_per_trigger).writeStream.foreachBatch(merge), checkpoint)
    return snapshots.read()


def payment_feed_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Parse arriving feed lines into typed payments and quarantine bad lines, exactly once.

    Two file-sink queries share the source: accepted rows go to
    ``<target>/accepted`` and rejected lines to ``<target>/quarantine``.
    Returns the accepted table.
    """
    lines = read_stream(spark, source, "payment_feed_lines", files_per_trigger).drop("_arrival")
    for name, frame in (("accepted", ingest_payment_feed(lines)), ("quarantine", payment_feed_rejects(lines))):
        _run(
            frame.writeStream.format("parquet").outputMode("append").option("path", f"{target}/{name}"),
            f"{checkpoint}/{name}",
        )
    return spark.read.parquet(f"{target}/accepted")


def daily_order_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Per purchase day: orders by outcome, however late a row arrives.

    Rows come roughly in purchase order, but stragglers can trail the newest
    purchase seen by well over the 30 days they may arrive late, so a
    watermark would drop them. The state is one row of counters per calendar
    day, bounded by the calendar, so it is kept without a watermark and every
    row counts. Each micro-batch emits the days it changed (update mode) and
    merges them into the snapshot, where days 30 or more days behind the newest
    purchase are marked ``closed``.
    """
    ts, status = F.col("order_purchase_timestamp"), F.col("order_status")
    counts = (
        read_stream(spark, source, "shop_orders", files_per_trigger)
        .where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(status == "delivered").alias("delivered"),
            F.count_if(status == "shipped").alias("shipped"),
            F.count_if(status == "canceled").alias("canceled"),
            F.count_if(~F.coalesce(status.isin("delivered", "shipped", "canceled"), F.lit(False))).alias(
                "other_status"
            ),
        )
    )
    snapshots = SnapshotTable(spark, target)

    def merge(updates: DataFrame, batch_id: int) -> None:
        days, before = updates, snapshots.read(before=batch_id)
        if before is not None:
            kept = before.drop("closed").join(updates.select("purchase_date"), "purchase_date", "left_anti")
            days = kept.unionByName(updates)
        newest = _newest("purchase_date", before, updates)
        snapshots.write(_mark_closed(days, "purchase_date", newest, f"{DAYS_TO_CLOSE} DAYS"), batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return snapshots.read()


def status_revenue(
    spark: SparkSession, source: str, orders: DataFrame, target: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Running payment rows and revenue per order status as payments stream in (stream-static join)."""
    statuses = orders.select("order_id", "order_status")
    totals = (
        read_stream(spark, source, "order_payments", files_per_trigger)
        .join(statuses, "order_id")
        .groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("payment_rows"),
            F.sum("payment_value").cast("decimal(20,2)").alias("revenue"),
        )
    )
    snapshots = SnapshotTable(spark, target)
    _run(
        totals.writeStream.outputMode("complete").foreachBatch(lambda df, bid: snapshots.write(df, bid)),
        checkpoint,
    )
    return snapshots.read()


def weekly_seller_late_deliveries(
    spark: SparkSession, source: str, items: DataFrame, target: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Per seller and Monday-based delivery week: delivered orders and those late by date.

    Each micro-batch adds its totals to those of the last snapshot, so an order
    counts however long after its delivery it arrives. Weeks whose end lies 30 or more
    days behind the newest delivery week are marked ``closed``: they are final unless an
    order arrives later than any usual one.
    """
    delivered_at = F.col("order_delivered_customer_date")
    estimated_at = F.col("order_estimated_delivery_date")
    keys = ["seller_id", "week_start"]
    sellers_of_order = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    orders = (
        read_stream(spark, source, "shop_orders", files_per_trigger)
        .where((F.col("order_status") == "delivered") & delivered_at.isNotNull() & estimated_at.isNotNull())
        .select(
            "order_id",
            F.date_trunc("week", delivered_at).cast("timestamp_ntz").alias("week_start"),
            (F.to_date(delivered_at) > F.to_date(estimated_at)).alias("late"),
        )
    )
    snapshots = SnapshotTable(spark, target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals = batch.join(sellers_of_order, "order_id").groupBy(*keys).agg(
            F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders")
        )
        before = snapshots.read(before=batch_id)
        newest = _newest("week_start", before, totals)
        if before is not None:
            totals = before.drop("closed").unionByName(totals).groupBy(*keys).agg(
                *[F.sum(c).alias(c) for c in ("delivered_orders", "late_orders")]
            )
        snapshots.write(_mark_closed(totals, "week_start", newest, f"{7 + DAYS_TO_CLOSE} DAYS"), batch_id)

    _run(orders.writeStream.foreachBatch(merge), checkpoint)
    return snapshots.read()


def payment_dedup(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Emit each distinct payment row once (all five columns equal, NULL equal to NULL).

    The state holds every distinct row, so it is kept on disk, not on the heap.
    """
    distinct = (
        read_stream(spark, source, "order_payments", files_per_trigger)
        .select(*PAYMENT_COLUMNS)
        .dropDuplicates(PAYMENT_COLUMNS)
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        _run(distinct.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.parquet(target)


def purchase_sessions(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    target: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Each person's buying sessions: purchases less than 24 hours apart share a session.

    Spark's session windows only emit a session after the watermark passes
    it, so the sessions still open when a bounded run ends would never
    appear. Instead each micro-batch merges its purchases with the stored
    sessions of the people it touches: sessions and new purchases are
    intervals, sorted per person, and a new session starts where the gap to
    everything before it is 24 hours or more (gaps and islands). People the
    batch does not touch keep their sessions unchanged. Late purchases of any
    age are merged correctly. Sessions that ended 24 hours or more before the newest
    purchase are marked ``closed``; a late purchase may reopen or join them.
    """
    ts = F.col("order_purchase_timestamp")
    purchases = (
        read_stream(spark, source, "shop_orders", files_per_trigger)
        .where(ts.isNotNull())
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", ts)
    )
    snapshots = SnapshotTable(spark, target)
    gap_micros = SESSION_GAP_HOURS * 3_600_000_000

    def merge(batch: DataFrame, batch_id: int) -> None:
        points = batch.select(
            "customer_unique_id",
            F.col("order_purchase_timestamp").alias("session_start"),
            F.col("order_purchase_timestamp").alias("session_end"),
            F.lit(1).cast("long").alias("orders"),
        )
        touched = points.select("customer_unique_id").distinct()
        prev = snapshots.read(before=batch_id)
        newest = _newest("session_end", prev, points)
        intervals = points
        untouched = None
        if prev is not None:
            prev = prev.drop("closed")
            intervals = prev.join(touched, "customer_unique_id", "left_semi").unionByName(points)
            untouched = prev.join(touched, "customer_unique_id", "left_anti")
        per_person = Window.partitionBy("customer_unique_id").orderBy("session_start", "session_end")
        reach = F.max("session_end").over(per_person.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.when(
            reach.isNull() | (F.timestamp_diff("MICROSECOND", reach, F.col("session_start")) >= gap_micros), 1
        ).otherwise(0)
        numbered = intervals.withColumn("_new", starts).withColumn(
            "_sid", F.sum("_new").over(per_person.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        sessions = numbered.groupBy("customer_unique_id", "_sid").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("orders").alias("orders"),
        ).drop("_sid")
        rows = sessions if untouched is None else untouched.unionByName(sessions)
        snapshots.write(_mark_closed(rows, "session_end", newest, f"{SESSION_GAP_HOURS} HOURS"), batch_id)

    _run(purchases.writeStream.foreachBatch(merge), checkpoint)
    return snapshots.read()


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{shared_folder(spark, 'streams')}/{name}/run={new_run_id()}"
    return f"{base}/table", f"{base}/checkpoint"


def run_stream_order_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``shop_orders`` under ``root`` into a fresh upserted orders table."""
    target, checkpoint = _folders(spark, "order_upsert")
    return order_upsert(spark, table_path(root, "shop_orders"), target, checkpoint)


def run_stream_payment_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``payment_feed_lines`` under ``root`` into fresh accepted and quarantine tables."""
    target, checkpoint = _folders(spark, "payment_feed_ingest")
    return payment_feed_ingest(spark, table_path(root, "payment_feed_lines"), target, checkpoint)


def run_stream_daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``shop_orders`` under ``root`` into fresh daily outcome counts."""
    target, checkpoint = _folders(spark, "daily_order_counts")
    return daily_order_counts(spark, table_path(root, "shop_orders"), target, checkpoint).drop("closed")


def run_stream_status_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``order_payments`` under ``root`` against its orders into running status totals."""
    target, checkpoint = _folders(spark, "status_revenue")
    orders = read_table(spark, root, "shop_orders")
    return status_revenue(spark, table_path(root, "order_payments"), orders, target, checkpoint)


def run_stream_weekly_seller_late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``shop_orders`` under ``root`` against its items into weekly seller lateness."""
    target, checkpoint = _folders(spark, "weekly_seller_late_deliveries")
    items = read_table(spark, root, "order_items")
    return weekly_seller_late_deliveries(spark, table_path(root, "shop_orders"), items, target, checkpoint).drop("closed")


def run_stream_payment_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``order_payments`` under ``root`` into a fresh de-duplicated payments table."""
    target, checkpoint = _folders(spark, "payment_dedup")
    return payment_dedup(spark, table_path(root, "order_payments"), target, checkpoint)


def run_stream_purchase_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``shop_orders`` under ``root`` against its customers into buying sessions."""
    target, checkpoint = _folders(spark, "purchase_sessions")
    customers = read_table(spark, root, "customers")
    return purchase_sessions(spark, table_path(root, "shop_orders"), customers, target, checkpoint).drop("closed")
