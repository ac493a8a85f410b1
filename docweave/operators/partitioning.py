"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.session import work_dir


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before CPU-heavy per-row work.

    A small table stored as one file is read by one task; parsing JSON bodies or
    analysing text row by row would then use one core. When the input already has
    enough partitions (any large table), the frame is returned unchanged, so this
    adds no shuffle at scale.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the input as is.
        return df
    return df if current >= target else df.repartition(target)


# Largest dimension (rows) joined by broadcast without relying on table statistics.
DIMENSION_ROWS = 100_000


def small_dimension(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """Mark a dimension table for broadcast after checking that it is small.

    Roles and genres have a handful of distinct ids; joining a bridge to them by a
    shuffle would put every row of one role in one task. File sources let Catalyst
    broadcast them by size on its own, but a source without statistics (JDBC) would
    not be. The row count here is an action on the small table only; beyond
    ``max_rows`` the frame is returned as is and the join stays a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def key_ranges(keys: DataFrame, n: int) -> DataFrame:
    """Cut each table's keys into at most ``n`` ranges of similar numbers of rows.

    ``keys`` has a row ``(table, key)`` per table row. Returns ``(table, range_no, lower,
    upper, rows)``, ``lower`` inclusive, ``upper`` exclusive, NULL meaning no bound. A key
    belongs to the n-th part of the table in which its first row falls, so no range exceeds
    that part by more than the rows of its last key.

    No task sees a whole table: counts per key are summed within range partitions, and the
    sums of the partitions before are added from a table of one row per partition.
    """
    spark = keys.sparkSession
    work_dir(spark)
    counts = keys.groupBy("table", "key").agg(F.count(F.lit(1)).alias("rows"))
    # Range bounds come from sampling, so both passes must read one stored partitioning.
    placed = (counts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "table", "key")
              .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    whole = Window.partitionBy("table")
    earlier = (Window.unboundedPreceding, -1)
    parts = placed.groupBy("table", "part").agg(F.sum("rows").alias("n")).select(
        "table", "part", F.sum("n").over(whole).alias("total"),
        F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    within = F.sum("rows").over(Window.partitionBy("table", "part").orderBy("key").rowsBetween(*earlier))
    first_row = F.col("before") + F.coalesce(within, F.lit(0))
    cut = (placed.join(F.broadcast(parts), ["table", "part"])
           .select("table", "key", "rows", F.floor(first_row * n / F.col("total")).alias("at"))
           .groupBy("table", "at").agg(F.min("key").alias("first"), F.sum("rows").alias("rows")))
    in_order = whole.orderBy("at")
    number = F.row_number().over(in_order)
    return cut.select("table", number.alias("range_no"), F.when(number > 1, F.col("first")).alias("lower"),
                      F.lead("first").over(in_order).alias("upper"), "rows")
