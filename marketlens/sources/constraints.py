"""Loading under declared keys and text widths: valid rows are kept, all others quarantined.

Each row gets the first outcome that applies: a text longer than its column allows, a NULL
in the key, an order of a customer that was not accepted, a key that another row has
already. Of rows with one key, one is accepted.

Most keys belong to one row. A count over the key columns alone finds the others, and only
their rows are set apart with the refused ones, numbered and compared. No key is gathered in
one task, however many rows share it: an aggregation folds their numbers before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.session import new_run_id, saved, shared_folder
from marketlens.sources.schemas import PRIMARY_KEYS, SCHEMAS, TEXT_WIDTHS
from marketlens.sources.tables import load_tables

ACCEPTED, TOO_LONG, NULL_KEY = "accepted", "too_long", "null_key"
UNKNOWN_CUSTOMER, DUPLICATE_KEY = "unknown_customer", "duplicate_key"
BROADCAST_IDS = 1_000_000


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def with_row_outcome(rows: DataFrame, table: str) -> DataFrame:
    """Add ``outcome``, as far as a row's own values decide it; NULL for the others."""
    long = _any([F.coalesce(F.length(c) > width, F.lit(False)) for c, width in TEXT_WIDTHS[table].items()])
    null = _any([F.col(c).isNull() for c in PRIMARY_KEYS.get(table, ())])
    return rows.withColumn("outcome", F.when(long, TOO_LONG).when(null, NULL_KEY))


def mark_unknown_customers(orders: DataFrame, customers: DataFrame, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """Set the outcome of open rows whose ``customer_id`` no row of ``customers`` has."""
    named = orders.filter("outcome IS NULL AND customer_id IS NOT NULL").select("customer_id").distinct()
    unknown = saved(named.join(customers.select("customer_id"), "customer_id", "left_anti")).withColumn("unknown", F.lit(True))
    if unknown.limit(broadcast_ids + 1).count() <= broadcast_ids:
        unknown = F.broadcast(unknown)
    marked = orders.join(unknown, "customer_id", "left")
    outcome = F.when(F.col("outcome").isNull() & F.col("unknown"), UNKNOWN_CUSTOMER).otherwise(F.col("outcome"))
    return marked.withColumn("outcome", outcome).select(orders.columns)


def split_by_key(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The open rows with one row for each key, and all other rows with their outcome."""
    repeated = saved(rows.groupBy(keys).count().filter("count > 1").select(keys)).withColumn("repeated", F.lit(True))
    apart = rows.join(repeated, keys, "left").filter("outcome IS NOT NULL OR repeated").select(*rows.columns, F.monotonically_increasing_id().alias("row"))
    apart = saved(apart)
    kept = apart.filter("outcome IS NULL").groupBy(keys).agg(F.min("row").alias("row")).select("row")
    single = rows.filter("outcome IS NULL").join(repeated, keys, "left_anti")
    refused = apart.join(kept, "row", "left_anti").withColumn("outcome", F.coalesce("outcome", F.lit(DUPLICATE_KEY)))
    return single.unionByName(apart.join(kept, "row", "left_semi").drop("row")).select(rows.columns), refused.select(rows.columns)


def enforce_constraints(tables: dict[str, DataFrame], target: str, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """Store accepted and quarantined rows of all tables; one row of counts for each table and outcome.

    ``tables`` must hold ``customers`` if it holds ``shop_orders``. Tables without a key
    may repeat rows. ``accepted`` always has a row, other outcomes only when they occur.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    # customers first: orders refer to them
    for table in sorted(tables, key=lambda t: (t != "customers", t)):
        columns = SCHEMAS[table].names
        rows = with_row_outcome(tables[table].select(columns), table)
        if table == "shop_orders":
            rows = mark_unknown_customers(rows, read_accepted(spark, target, "customers"), broadcast_ids)
        if table in PRIMARY_KEYS:
            accepted, refused = split_by_key(rows, list(PRIMARY_KEYS[table]))
        else:
            accepted, refused = rows.filter("outcome IS NULL"), rows.filter("outcome IS NOT NULL")
        accepted.drop("outcome").write.parquet(f"{target}/accepted/{table}")
        refused.write.partitionBy("outcome").parquet(f"{target}/quarantine/{table}")
        counts.append(read_accepted(spark, target, table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), F.lit(ACCEPTED).alias("outcome"), "row_count"))
        refusals = read_quarantine(spark, target, table).groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(refusals.select(F.lit(table).alias("table_name"), "outcome", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def read_accepted(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The valid rows that ``enforce_constraints`` stored under ``target``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{target}/accepted/{table}")


def read_quarantine(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The refused rows of ``table`` with their ``outcome``."""
    return spark.read.schema(StructType([*SCHEMAS[table].fields, StructField("outcome", StringType())])).parquet(f"{target}/quarantine/{table}")


def run_enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine tables under ``root`` with their constraints into a new folder."""
    return enforce_constraints(load_tables(spark, root, TEXT_WIDTHS), f"{shared_folder(spark, 'constraints')}/run={new_run_id()}")
