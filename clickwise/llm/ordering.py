"""Positions and running sums in a global id order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.session import materialize


def range_slices(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with a ``slice`` number; every slice holds the next range of ``order``.

    The table is written once, because a second run of the range partitioning could
    draw other borders. Keep ``rows`` narrow: ids and sizes, not texts.
    """
    return materialize(spark, rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "slices")


def running_sums(sliced: DataFrame, order: list[str], values: dict[str, str]) -> DataFrame:
    """For each ``name: column`` of ``values``, the sum over all earlier rows as ``name``
    and over all rows as ``all_<name>``. ``sliced`` comes from ``range_slices``.

    Rows are summed within their slice; the totals of earlier slices are added. The
    totals are one row per partition, which bounds what is sorted alone and broadcast.
    """
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("slice").agg(*(F.sum(c).alias(f"_{n}") for n, c in values.items()))
    totals = totals.select(
        "slice",
        *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in values),
        *(F.sum(f"_{n}").over(Window.partitionBy()).alias(f"all_{n}") for n in values),
    )
    within = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = sliced.select("*", *(F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_own_{n}") for n, c in values.items()))
    joined = own.join(F.broadcast(totals), "slice")
    sums = [(F.col(f"_before_{n}") + F.col(f"_own_{n}")).alias(n) for n in values]
    return joined.select(*sliced.columns, *sums, *(f"all_{n}" for n in values))
