"""Global positions 1..n in a sort order, computed in parallel.

``row_number()`` over an unpartitioned window moves the whole table into one
task.  Instead the table is range-partitioned and sorted (the usual global
sort), saved once with ``checkpoint()`` so both passes see the same
partitions, and each row's position is its partition's offset (the row
counts of all earlier partitions, one small row per partition) plus its index
within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """All rows in ``order`` with a consecutive ``name`` from 1.

    Rows come back in position order, partition by partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    # monotonically_increasing_id packs (partition << 33) + index in partition.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", F.coalesce(before, F.lit(0)).alias("_off"))
    # One row per partition: a size bound known before the join.
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("long"))
            .select(*df.columns, name))
