"""A small made-up marketplace whose expected results were worked out by hand.

Nine orders in 2018 cover: two payments on one order, a delivery later on the
estimated day, a delivered order without a delivery date, an unpaid order, a
canceled order with payments, a NULL status with a negative payment, a person
with orders in two months, tied seller revenues and a product without a category.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS


def ts(text: str | None) -> datetime | None:
    """'MM-DD' or 'MM-DD HH:MM' in 2018."""
    if text is None:
        return None
    day, _, clock = text.partition(" ")
    return datetime.strptime(f"2018-{day} {clock or '00:00'}", "%Y-%m-%d %H:%M")


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


ORDERS = [
    # order, customer, status, purchased, delivered, estimated
    ("o1", "c1", "delivered", "01-31 23:00", "02-08", "02-10"),
    ("o2", "c2", "delivered", "03-03 01:00", "03-15 14:00", "03-15"),
    ("o3", "c3", "delivered", "01-10", None, "01-20"),
    ("o4", "c4", "delivered", "03-05", "03-23", "03-20"),
    ("o5", "c5", "delivered", "03-06", "03-27", "03-20"),
    ("o6", "c6", "canceled", "02-01", None, None),
    ("o7", "c7", "unavailable", "02-02", None, None),
    ("o8", "c8", None, "02-03", None, None),
    ("o9", "c9", "shipped", "04-01", None, None),
]
PEOPLE = {"c1": "u1", "c2": "u1", "c3": "u2", "c4": "u3", "c5": "u4", "c6": "u5", "c7": "u6", "c8": "u7", "c9": "u2"}
PAYMENTS = {"o1": ["60", "40"], "o2": ["1400"], "o3": ["450"], "o4": ["100"], "o6": ["300", "300"],
            "o7": ["600"], "o8": ["-10"], "o9": ["50"]}
ITEMS = {"o1": [("p1", "s1", "600"), ("p1", "s1", "600")], "o2": [("p1", "s2", "1200")],
         "o3": [("p2", "s3", "1100")], "o4": [("p3", "s4", "1100")], "o5": [("p2", "s6", "1000.01")],
         "o6": [("p2", "s5", "1000")]}


def marketplace(spark: SparkSession) -> dict[str, DataFrame]:
    orders = frame(
        spark,
        "shop_orders",
        [(o, c, s, ts(p), None, None, ts(d), ts(e)) for o, c, s, p, d, e in ORDERS],
    )
    customers = frame(spark, "customers", [(c, u, None, None, None) for c, u in PEOPLE.items()])
    payments = frame(
        spark,
        "order_payments",
        [(o, i + 1, "credit_card", 1, Decimal(v)) for o, vs in PAYMENTS.items() for i, v in enumerate(vs)],
    )
    items = frame(
        spark,
        "order_items",
        [(o, i + 1, p, s, None, Decimal(v), Decimal("0")) for o, rows in ITEMS.items()
         for i, (p, s, v) in enumerate(rows)],
    )
    products = frame(spark, "products", [("p1", "books", *[None] * 7), ("p2", "toys", *[None] * 7),
                                         ("p3", None, *[None] * 7)])
    sellers = frame(spark, "sellers", [(f"s{i}", None, None, "SP" if i <= 5 else "RJ") for i in range(1, 7)])
    return {"shop_orders": orders, "customers": customers, "order_payments": payments,
            "order_items": items, "products": products, "sellers": sellers}
