"""Data audits: declared keys, the customer reference, text widths, NULLs and repeated rows.

The storage layer enforces none of the declared constraints, so they are
checked here as Spark jobs. Every audit is one or two aggregations per table
(map-side partial aggregation, one shuffle by key where keys are involved)
and the per-table results are combined with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import PRIMARY_KEYS, SCHEMAS, TABLE_NAMES, TEXT_WIDTHS
from marketlens.sources.tables import load_tables, table_job


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(one_row: DataFrame, items: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate into one row per item: a label and its value columns."""
    parts = ", ".join(
        ", ".join([f"'{label}'"] + [f"`{c}`" for c in cols]) for label, cols in items
    )
    return one_row.selectExpr(f"stack({len(items)}, {parts}) as ({', '.join(names)})")


def key_audit(name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row for one table: NULL-key rows, repeated key values and rows beyond the first.

    One aggregation by key (partial on the map side), then a global one.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    repeated = ~F.col("_null") & (F.col("_n") > 1)
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_key_rows"),
        F.count_if(repeated).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n") - 1)), F.lit(0)).alias("excess_rows"),
    ).select(F.lit(name).alias("table_name"), "null_key_rows", "duplicate_keys", "excess_rows")


def primary_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Check the six declared primary keys (one composite) for NULL and repeated values."""
    return _union([key_audit(name, tables[name], key) for name, key in PRIMARY_KEYS.items()])


def foreign_key_audit(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose non-NULL ``customer_id`` matches no customer record."""
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        orders.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .join(known, "customer_id", "left_anti")
        .select("order_id", "customer_id")
    )


def string_length_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared text column: the longest value and how many values exceed the width.

    Length counts Unicode code points. One aggregation per table covers all of
    its text columns.
    """
    frames = []
    for name, widths in TEXT_WIDTHS.items():
        df = tables[name]
        aggs, items = [], []
        for i, (col, width) in enumerate(widths.items()):
            n = F.length(F.col(col))
            aggs += [F.max(n).alias(f"m{i}"), F.count_if(n > width).alias(f"v{i}")]
            items.append((col, [f"m{i}", f"v{i}"]))
        stacked = _stack(df.agg(*aggs), items, ["column_name", "max_length", "violations"])
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("max_length").cast("int").alias("max_length"),
                F.col("violations").cast("long").alias("violations"),
            )
        )
    return _union(frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of every table: the table's row count and the column's NULL count."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        items = []
        for i, col in enumerate(df.columns):
            aggs.append(F.count_if(F.col(col).isNull()).alias(f"n{i}"))
            items.append((col, [f"n{i}", "_rows"]))
        stacked = _stack(df.agg(*aggs), items, ["column_name", "null_rows", "_rows"])
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("_rows").alias("row_count"),
                F.col("null_rows").cast("long").alias("null_rows"),
            )
        )
    return _union(frames)


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct rows (NULL equal to NULL) and the excess.

    One aggregation over all columns counts each distinct row's copies; a
    global sum of those counts gives the row count in the same pass.
    """
    frames = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        counts = copies.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        frames.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("excess_rows"),
            )
        )
    return _union(frames)


def run_primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Read the six keyed tables under ``root`` and audit their primary keys."""
    return primary_key_audit(load_tables(spark, root, PRIMARY_KEYS))


def run_string_length_audit(spark: SparkSession, root: str) -> DataFrame:
    """Read the nine tables with declared widths under ``root`` and audit text lengths."""
    return string_length_audit(load_tables(spark, root, TEXT_WIDTHS))


def run_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Read all ten tables under ``root`` and count NULLs per column."""
    return null_profile(load_tables(spark, root, TABLE_NAMES))


def run_duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Read all ten tables under ``root`` and count exact repeated rows."""
    return duplicate_row_audit(load_tables(spark, root, TABLE_NAMES))


run_foreign_key_audit = table_job(foreign_key_audit, "shop_orders", "customers")


# DuckDB statements stating the same results, used by the tests.

FOREIGN_KEY_AUDIT_SQL = """
SELECT o.order_id, o.customer_id FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""

PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table} WHERE {' OR '.join(f'{k} IS NULL' for k in key)}) AS null_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in key)}
                              GROUP BY {', '.join(key)} HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {table}
            WHERE {' AND '.join(f'{k} IS NOT NULL' for k in key)} GROUP BY {', '.join(key)})) AS excess_rows"""
    for table, key in PRIMARY_KEYS.items()
)

STRING_LENGTH_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, max(length({col})) AS max_length, "
    f"count(*) FILTER (WHERE length({col}) > {width}) AS violations FROM {table}"
    for table, widths in TEXT_WIDTHS.items()
    for col, width in widths.items()
)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_rows FROM {t}"
    for t in TABLE_NAMES
    for f in SCHEMAS[t].fields
)

DUPLICATE_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS excess_rows"
    for t in TABLE_NAMES
)
