"""Global positions and ranks against brute force, including heavy ties and many slices."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions.ranking import ordered_index
from marketlens.operators.customers import rfm_segments
from marketlens.sources.tables import load_tables
from tests.compare import duck, normalize, spark_rows


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_positions_and_ranks_with_a_hot_value(spark, partitions):
    # Made-up values: a third of the rows share one value, plus NULLs and negatives.
    rows = [(i, 7 if i % 3 == 0 else (None if i % 17 == 0 else (i * 37) % 101 - 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, v int")
    ranked = ordered_index(df, [F.desc_nulls_last("v"), F.asc("id")], partitions=partitions, sums=["v"], ties="v")
    got = {r.id: (r.position, r.running_v, r.rows_before, r.values_before) for r in ranked.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "v"])
    key = pdf.assign(_null=pdf.v.isna()).sort_values(["_null", "v", "id"], ascending=[True, False, True])
    running, total = {}, None
    for pos, (i, v) in enumerate(zip(key.id, key.v), start=1):
        if not pd.isna(v):
            total = v if total is None else total + v
        greater = pdf.v.dropna()[pdf.v.dropna() > v] if not pd.isna(v) else pdf.v.dropna()
        running[i] = (pos, None if total is None else int(total), len(greater), greater.nunique())
    assert got == running


def test_rfm_segments_match_brute_force(spark, sf001):
    t = load_tables(spark, sf001, ("customers", "shop_orders", "order_payments"))
    got = spark_rows(rfm_segments(t["customers"], t["shop_orders"], t["order_payments"]))
    con = duck(sf001)
    people = con.execute(
        """
        WITH d AS (
          SELECT o.order_id, c.customer_unique_id AS p, CAST(o.order_purchase_timestamp AS DATE) AS day
          FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
          WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
            AND c.customer_unique_id IS NOT NULL
        ), t AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1)
        SELECT p, date_diff('day', max(day), (SELECT max(day) FROM d) + 1) AS r, count(*) AS f,
               coalesce(sum(t.v), 0) AS m
        FROM d LEFT JOIN t USING (order_id) GROUP BY p
        """
    ).df()
    n = len(people)
    expected = []
    for row in people.itertuples():
        r = 1 + 5 * int((people.r > row.r).sum()) // n
        f = 1 + 5 * int((people.f < row.f).sum()) // n
        m = 1 + 5 * int((people.m < row.m).sum()) // n
        expected.append((row.p, row.r, row.f, row.m, r, f, m, f"{r}{f}{m}"))
    assert got == normalize(expected)
