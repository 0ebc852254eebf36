"""Products that the same persons buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.analytics import is_live
from starmart.session import saved_table


def bought_together(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per pair of products with common buyers: the persons who bought both, and the lift over chance.

    Repeated purchases count once. Persons who bought a single product can't form a
    pair and leave before the pairs are made, which is most of them.
    """
    lines = items.join(orders.where(is_live()), "order_id").join(customers, "customer_id")
    bought = saved_table(lines.select(F.col("customer_unique_id").alias("person"), "product_id").distinct(), "bought")
    persons = bought.agg(F.count_distinct("person")).first()[0]
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    several = bought.join(bought.groupBy("person").count().where("count > 1").select("person"), "person", "left_semi")
    pairs = (several.withColumnRenamed("product_id", "product_a")
             .join(several.withColumnRenamed("product_id", "product_b"), "person").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("buyers_both")))
    return (pairs.join(buyers.toDF("product_a", "buyers_a"), "product_a").join(buyers.toDF("product_b", "buyers_b"), "product_b")
            .withColumn("lift", F.lit(float(persons)) * F.col("buyers_both") / (F.col("buyers_a").cast("double") * F.col("buyers_b")))
            .select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b", "lift"))
