"""Global positions and ranks without funnelling rows into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` sorts every row in a
single task. For results whose size grows with the data (sellers, products,
people) ``ordered_index`` splits the work instead:

1. range-partition the rows on the full ordering (``repartitionByRange``),
   so every partition holds a contiguous slice of the order;
2. number rows, run sums and rank values inside each slice, and store the
   result, so slices stay as they are even if a task is retried;
3. add the counts and sums of all earlier slices, taken from a summary
   that has one row per slice (a proven size bound, so it is broadcast).

A value shared by a third of the rows may fill several slices. The summary therefore
also carries where the value that a slice begins with began.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import saved

_PART = "_slice"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_index(
    df: DataFrame,
    order: Sequence[Column],
    *,
    position: str = "position",
    sums: Sequence[str] = (),
    ties: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based ``position`` of each row in ``order`` and inclusive running sums.

    ``order`` must be a total order (end it with a unique key) for positions
    to be deterministic. For each column ``c`` in ``sums`` a column
    ``running_<c>`` holds the sum of ``c`` over this row and all rows before it
    and ``grand_<c>`` the sum over all rows (from the per-slice summary, so
    the input is not aggregated a second time).

    ``ties`` names the column that ``order`` begins with, to rank by it alone: ``rows_before``
    and ``values_before`` then count the rows and distinct values that come strictly before a
    row's value (NULL is a value). ``1 + rows_before`` is SQL ``RANK``, ``1 + values_before`` ``DENSE_RANK``.
    """
    sliced = df.repartitionByRange(_partitions(df, partitions), *order).withColumn(_PART, F.spark_partition_id())
    within = Window.partitionBy(_PART).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {"_local_pos": F.row_number().over(within), **{f"_local_{c}": F.sum(c).over(running) for c in sums}}
    if ties:
        by_value = Window.partitionBy(_PART).orderBy(order[0])
        local |= {"_local_rank": F.rank().over(by_value), "_local_dense": F.dense_rank().over(by_value)}
    stored = saved(sliced.withColumns(local))

    totals = [F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_total_{c}") for c in sums]]
    if ties:
        value = F.struct(ties)
        totals += [F.min_by(value, "_local_pos").alias("_first"), F.max_by(value, "_local_pos").alias("_last")]
        totals += [F.max("_local_rank").alias("_last_rank"), F.max("_local_dense").alias("_values")]
    summary = stored.groupBy(_PART).agg(*totals)
    slices = Window.orderBy(_PART)
    before = slices.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = summary.withColumn("_rows_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    kept = [_PART, "_rows_before"]
    for c in sums:
        offsets = offsets.withColumn(f"_before_{c}", F.sum(f"_total_{c}").over(before)).withColumn(f"grand_{c}", F.sum(f"_total_{c}").over(everything))
        kept += [f"_before_{c}", f"grand_{c}"]
    if ties:
        goes_on = F.coalesce(F.col("_first").eqNullSafe(F.lag("_last").over(slices)), F.lit(False))
        offsets = offsets.withColumn("_goes_on", goes_on)
        # rows before the last value of a slice, if that value begins there
        begins = F.when(~F.col("_goes_on") | (F.col("_values") > 1), F.col("_rows_before") + F.col("_last_rank") - 1)
        offsets = offsets.withColumn("_begins", begins).withColumns(
            {
                "_first_before": F.when(F.col("_goes_on"), F.last("_begins", ignorenulls=True).over(before)).otherwise(F.col("_rows_before")),
                "_values_before": F.coalesce(F.sum("_values").over(before), F.lit(0)) - F.sum(F.col("_goes_on").cast("int")).over(slices),
            }
        )
        kept += ["_first_before", "_values_before"]

    found = {position: F.col("_rows_before") + F.col("_local_pos")}
    for c in sums:
        local_sum, before_sum = F.col(f"_local_{c}"), F.col(f"_before_{c}")
        found[f"running_{c}"] = F.when(before_sum.isNull(), local_sum).when(local_sum.isNull(), before_sum).otherwise(local_sum + before_sum)
    if ties:
        later = F.col("_rows_before") + F.col("_local_rank") - 1
        found["rows_before"] = F.when(F.col("_local_rank") == 1, F.col("_first_before")).otherwise(later)
        found["values_before"] = F.col("_values_before") + F.col("_local_dense") - 1
    out = stored.join(F.broadcast(offsets.select(*kept)), _PART).withColumns(found)
    return out.select(*df.columns, *[f"grand_{c}" for c in sums], *found)
