"""Declared schemas, keys and text widths of the ten marketplace tables.

Every table is read with its declared schema; nothing is inferred. Widths are
the declared maximum lengths of the text columns. Spark's reader has no
bounded ``varchar``, so the widths are checked by an audit instead of at load
time (see ``marketlens.operators.audits.string_length_audit``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
COORD = DecimalType(18, 15)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, T = StringType(), IntegerType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", T),
        ("order_approved_at", T),
        ("order_delivered_carrier_date", T),
        ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T),
    ),
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", T),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", MONEY),
    ),
    "payment_feed_lines": _schema(
        ("feed_file", S),
        ("line_no", I),
        ("line", S),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", T),
        ("review_answer_timestamp", T),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", I),
        ("product_description_length", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", COORD),
        ("geolocation_lng", COORD),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Declared primary keys of the marketplace model (one composite).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}

# Declared widths of the text columns, in characters: ids 50, zip prefixes 10,
# cities and category names 100, states 5, order status 20, payment type 30,
# review title 255. Free text (review messages) has no width.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
        "customer_state": 5,
    },
    "shop_orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 30},
    "order_reviews": {"review_id": 50, "order_id": 50, "review_comment_title": 255},
    "products": {"product_id": 50, "product_category_name": 100},
    "sellers": {
        "seller_id": 50,
        "seller_zip_code_prefix": 10,
        "seller_city": 100,
        "seller_state": 5,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": 10,
        "geolocation_city": 100,
        "geolocation_state": 5,
    },
    "category_translation": {
        "product_category_name": 100,
        "product_category_name_english": 100,
    },
}

# Column layout of the CSV payment exports (the header line of every file).
PAYMENT_FEED_HEADER = "order_id,payment_sequential,payment_type,payment_installments,payment_value"
