"""Order-dependent operators that stay distributed.

A global ``row_number()`` without ``partitionBy`` moves every row into one task.
These helpers get the same numbers with a range shuffle: rows are range
partitioned on the sort key, each partition is numbered locally, and a small
table of per-partition counts (one row per partition) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize, run_folder


def global_row_number(df: DataFrame, order: list[str], name: str = "pos",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (ascending).

    ``order`` should end with a unique column so positions are deterministic;
    including it also splits heavy ties over several range partitions."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("__part", F.spark_partition_id()))
    # Written once: ranges are drawn from a sample, so counts and rows must come from one run.
    local = materialize(ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order))),
        run_folder(df.sparkSession, "global_row_number"))
    counts = local.groupBy("__part").agg(F.max("__local").alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return (local.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local"))
            .drop("__part", "__local", "__offset"))


def prefix_max_before(df: DataFrame, key: str, value: str, name: str,
                      block: Column | None = None) -> DataFrame:
    """For each distinct ``key`` of ``df``: the greatest ``value`` among rows with a
    strictly smaller key (null when none).

    Two levels keep it distributed: a running maximum within each block of keys
    (default: the calendar day of a timestamp key), then a running maximum over
    the per-block maxima, which has one row per block."""
    blk = F.date_trunc("day", F.col(key)) if block is None else block
    per_key = df.groupBy(key).agg(F.max(value).alias("__m")).withColumn("__blk", blk)
    within = per_key.withColumn(
        "__in_block",
        F.max("__m").over(Window.partitionBy("__blk").orderBy(key)
                          .rowsBetween(Window.unboundedPreceding, -1)))
    blocks = per_key.groupBy("__blk").agg(F.max("__m").alias("__bm"))
    before_block = blocks.select(
        "__blk",
        F.max("__bm").over(Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__before"))
    return (within.join(before_block, "__blk")
            .select(key, F.greatest("__in_block", "__before").alias(name)))
