"""Streaming jobs against batch answers, with the input split into files and a restart mid-way.

Some orders of sf0.01 trail the newest purchase by over 60 days, and the odd set is
shuffled. Only the order upsert depends on the order of arrival.

Each job first sees only the first files, stops, then resumes from its
checkpoint once the remaining files have arrived; the final table must equal
the batch result over the whole table.
"""

from __future__ import annotations

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.operators.revenue import revenue_by_status
from marketlens.sources.payment_feed import ingest_payment_feed, payment_feed_rejects
from marketlens.sources.tables import read_table
from marketlens.streaming import jobs
from tests.compare import spark_rows

SCALE = "sf0.001"


def split_into_files(src: str, dest: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in row order, with increasing modification times."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def staged(src: str, scratch: str, parts: int = 4):
    """A source folder holding the first half of the files, and a callable that adds the rest."""
    staging = os.path.join(scratch, "all")
    files = split_into_files(src, staging, parts)
    live = os.path.join(scratch, "live")
    os.makedirs(live)

    def arrive(upto: int) -> None:
        for path in files[:upto]:
            target = os.path.join(live, os.path.basename(path))
            if not os.path.exists(target):
                os.link(path, target)

    arrive(parts // 2)
    return live, lambda: arrive(parts)


@pytest.fixture(scope="module", params=[SCALE, "sf0.01", "odd"])
def root(request):
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, request.param)


def in_arrival_order(root: str) -> None:
    if root.endswith("odd"):
        pytest.skip("the odd set is not stored in arrival order")


def run_twice(job, live, rest, *args, target, checkpoint):
    job(*args[:1], live, *args[1:], target=target, checkpoint=checkpoint)
    rest()
    return job(*args[:1], live, *args[1:], target=target, checkpoint=checkpoint)


def test_order_upsert_equals_latest_arrival(spark, root, scratch):
    in_arrival_order(root)
    live, rest = staged(f"{root}/shop_orders.parquet", scratch)
    out = run_twice(jobs.order_upsert, live, rest, spark, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert spark_rows(out) == spark_rows(read_table(spark, root, "shop_orders"))


def test_order_upsert_keeps_the_later_arrival(spark, scratch):
    # Made-up order arriving twice: first as created, then, in a newer file, as delivered.
    schema = jobs.SCHEMAS["shop_orders"]
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i, status in enumerate(("created", "delivered")):
        folder = os.path.join(scratch, f"batch{i}")
        spark.createDataFrame([("o1", "c1", status, None, None, None, None, None)], schema).coalesce(1).write.parquet(
            folder
        )
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, part), os.path.join(flat, f"p{i}.parquet"))
        os.utime(os.path.join(flat, f"p{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    out = jobs.order_upsert(spark, flat, f"{scratch}/t", f"{scratch}/c")
    assert [r.order_status for r in out.collect()] == ["delivered"]


def test_daily_order_counts_equal_batch(spark, root, scratch):
    live, rest = staged(f"{root}/shop_orders.parquet", scratch)
    out = run_twice(jobs.daily_order_counts, live, rest, spark, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    orders = read_table(spark, root, "shop_orders").where(F.col("order_purchase_timestamp").isNotNull())
    s = F.col("order_status")
    want = orders.groupBy(F.to_date("order_purchase_timestamp").alias("d")).agg(
        F.count(F.lit(1)),
        F.count_if(s == "delivered"),
        F.count_if(s == "shipped"),
        F.count_if(s == "canceled"),
        F.count_if(~F.coalesce(s.isin("delivered", "shipped", "canceled"), F.lit(False))),
    )
    assert spark_rows(out.drop("closed")) == spark_rows(want)
    newest = out.agg(F.max("purchase_date")).first()[0]
    assert out.where(F.col("closed") != (F.datediff(F.lit(newest), "purchase_date") >= 30)).count() == 0
    assert out.select("closed").distinct().count() == 2


def test_status_revenue_equals_batch(spark, root, scratch):
    live, rest = staged(f"{root}/order_payments.parquet", scratch)
    orders = read_table(spark, root, "shop_orders")
    out = run_twice(jobs.status_revenue, live, rest, spark, orders, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    want = revenue_by_status(orders, read_table(spark, root, "order_payments"), rows_above=-1)
    assert spark_rows(out) == spark_rows(want)


def test_weekly_seller_late_deliveries_equal_batch(spark, root, scratch):
    live, rest = staged(f"{root}/shop_orders.parquet", scratch)
    items = read_table(spark, root, "order_items")
    out = run_twice(
        partial(jobs.weekly_seller_late_deliveries, files_per_trigger=1), live, rest, spark, items, target=f"{scratch}/t", checkpoint=f"{scratch}/c"
    )
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    orders = read_table(spark, root, "shop_orders").where(
        (F.col("order_status") == "delivered") & d.isNotNull() & e.isNotNull()
    )
    pairs = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    monday = F.date_trunc("week", d).cast("timestamp_ntz")
    want = orders.join(pairs, "order_id").groupBy("seller_id", monday.alias("w")).agg(
        F.count_distinct("order_id"), F.count_if(F.to_date(d) > F.to_date(e))
    )
    assert spark_rows(out.drop("closed")) == spark_rows(want)
    weeks = out.groupBy("closed").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    by_mark = {r.closed: r for r in weeks.collect()}
    assert by_mark[True].last < by_mark[False].first and (by_mark[False].last - by_mark[True].last).days >= 37


def test_payment_dedup_emits_each_distinct_row_once(spark, root, scratch):
    live, rest = staged(f"{root}/order_payments.parquet", scratch)
    out = run_twice(jobs.payment_dedup, live, rest, spark, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert spark_rows(out) == spark_rows(read_table(spark, root, "order_payments").distinct())


def test_payment_feed_ingest_equals_batch(spark, root, scratch):
    live, rest = staged(f"{root}/payment_feed_lines.parquet", scratch)
    out = run_twice(jobs.payment_feed_ingest, live, rest, spark, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    lines = read_table(spark, root, "payment_feed_lines")
    assert spark_rows(out) == spark_rows(ingest_payment_feed(lines))
    quarantine = spark.read.parquet(f"{scratch}/t/quarantine")
    assert spark_rows(quarantine) == spark_rows(payment_feed_rejects(lines))


def _sessions_by_hand(rows):
    """Brute force: sort each person's purchases and cut where the gap is 24 hours or more."""
    by_person = {}
    for person, ts in rows:
        by_person.setdefault(person, []).append(ts)
    out = []
    for person, times in by_person.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() >= 24 * 3600:
                out.append((person, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((person, start, prev, n))
    return out


def test_purchase_sessions_equal_brute_force(spark, root, scratch):
    live, rest = staged(f"{root}/shop_orders.parquet", scratch)
    customers = read_table(spark, root, "customers")
    out = run_twice(
        jobs.purchase_sessions, live, rest, spark, customers, target=f"{scratch}/t", checkpoint=f"{scratch}/c"
    )
    rows = (
        read_table(spark, root, "shop_orders")
        .where(F.col("order_purchase_timestamp").isNotNull())
        .join(customers, "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", "order_purchase_timestamp")
        .collect()
    )
    from tests.compare import normalize

    assert spark_rows(out.drop("closed")) == normalize(_sessions_by_hand([tuple(r) for r in rows]))
    newest = max(r.order_purchase_timestamp for r in rows)
    assert all(r.closed == ((newest - r.session_end).total_seconds() >= 24 * 3600) for r in out.collect())
