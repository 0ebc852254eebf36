"""Place rows in a total order without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.llm.linking import saved


def ranked(rows: DataFrame, group: Column, order: list[Column], name: str) -> DataFrame:
    """The rows with ``place``, each one's number within its group, from 0, and ``size``, that of the group.

    Rows are sorted into ranges, so a group as large as the table is spread over
    all tasks. A row's place is then its place in its range, plus the group's
    rows in the ranges before. Rows without a group form one of their own. They
    are saved under ``name`` on the way.
    """
    by = [group.asc_nulls_first(), *order]
    # A struct equals another one with the same content, nulls included.
    placed = saved(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumns({
        "_group": F.struct(group.alias("group")), "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), name)
    parts = placed.groupBy("_range", "_group").agg(F.min("_row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_range", "_group", F.sum("rows").over(whole).alias("size"),
                         (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"))
    return (placed.join(parts, ["_range", "_group"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_range", "_row", "_group", "_shift"))
