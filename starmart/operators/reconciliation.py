"""Money paid for orders against money charged for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.analytics import money_sum, revenue


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with lines or payments: what it cost, what was paid, and whether they match.

    Both sides are added up before they meet, so nothing counts twice.
    """
    invoiced = items.groupBy("order_id").agg(money_sum(revenue()).alias("invoiced"))
    paid = payments.groupBy("order_id").agg(money_sum(F.col("payment_value")).alias("paid"))
    zero = F.lit(0).cast("decimal(18,2)")
    difference = (F.coalesce("paid", zero) - F.coalesce("invoiced", zero)).cast("decimal(18,2)")
    outcome = (F.when(F.col("invoiced").isNull(), "no_lines").when(F.col("paid").isNull(), "no_payment")
               .when(F.col("difference") == 0, "matched").when(F.col("difference") < 0, "underpaid").otherwise("overpaid"))
    return (invoiced.join(paid, "order_id", "full").join(orders.select("order_id", "order_status"), "order_id", "left")
            .withColumn("difference", difference)
            .select("order_id", "order_status", "invoiced", "paid", "difference", outcome.alias("outcome")))
