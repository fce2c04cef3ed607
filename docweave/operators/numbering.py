"""Positional numbering of rows in a global order, without a single-task window.

Rows are range-partitioned on the order columns (plus a tie-breaker, so one hot
key or a large group of identical rows still spreads over many partitions),
sorted inside each partition and written once to the checkpoint folder. Each
partition's size is then counted; a running sum over that small per-partition
table gives every partition its first number, and a row's number is that start
plus its position inside the partition. The per-partition table has one row
per partition, so broadcasting it has a fixed bound.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.session import checkpoint_root

_PART_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order, out: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add `out`: 0, 1, 2, ... over all rows in the order of the `order` columns.

    Rows that are equal in the order columns get consecutive numbers in an
    unspecified order among themselves. Numbers do not depend on the input's
    partitioning. The result is checkpointed, which also cuts its lineage.
    `partitions` sets the number of ranges (default: the larger of the
    shuffle partitions and the cluster's parallelism); size it so a range
    fits an executor's memory.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          spark.sparkContext.defaultParallelism)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    # The range partitioner samples its input in a job of its own before the
    # shuffle reads it; persisting lets both passes share one evaluation of
    # whatever produced the rows.
    staged = df.withColumn("_tie", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    ranged = staged.repartitionByRange(n, *order, F.col("_tie")).sortWithinPartitions(*order, F.col("_tie"))
    placed = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.col("_part").cast("long") * F.lit(_PART_SHIFT)
    ).checkpoint(eager=True)
    staged.unpersist()
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    numbered = placed.join(F.broadcast(starts), "_part")
    return numbered.withColumn(out, (F.col("_start") + F.col("_pos")).cast("long")).drop(
        "_tie", "_part", "_pos", "_start"
    )
