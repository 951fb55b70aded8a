"""Global order with consecutive positions, without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the rows are range-partitioned on the sort columns and
sorted within each partition; each row's position is its offset inside its
partition plus the number of rows in all earlier partitions.  Only the tiny
per-partition count table (one row per partition) is gathered, and it is
broadcast.

Range bounds on the sort columns alone would send all rows of one key to one task.
So every row first gets a number of its own, which is stored with it and is the last
column of the bounds: a very common key then covers several partitions, and a task that
is repeated after a lost executor sends each row to the same place again.  The placed rows
are stored once more; sizes and positions both come from that copy, so they always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.session import stored


def placed_by_range(df: DataFrame, order_by: Sequence[str], num_partitions: int) -> DataFrame:
    """The rows with ``_pid``, the number of their range, and ``_local``, their 1-based place in it."""
    cols = [F.col(c).asc_nulls_first() for c in order_by]
    numbered = stored(df.withColumn("_tie", F.monotonically_increasing_id()), "numbered-rows")
    ordered = numbered.repartitionByRange(num_partitions, *cols, "_tie").sortWithinPartitions(*cols, "_tie")
    # monotonically_increasing_id is (partition id << 33) + row index in the task,
    # assigned in the sorted order without another exchange.
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33) + 1
    return stored(ordered.drop("_tie").withColumns({"_pid": F.spark_partition_id(), "_local": local}), "sorted-rows")


def with_sorted_position(df: DataFrame, order_by: Sequence[str], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ascending order of ``order_by`` (NULLs first)."""
    placed = placed_by_range(df, order_by, num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint")
    return placed.join(F.broadcast(offsets), "_pid").withColumn(name, pos).drop("_pid", "_local", "_offset")
