"""Data-quality jobs on the warehouse built from a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality
from starmart.operators.model import Star
from starmart.session import scratch_path
from starmart.plans.ingest import replay_of
from starmart.plans.warehouse import build_warehouse

FACT_ROW_CEILING = 5_000_000


def _star(spark: SparkSession, data_dir: str):
    return build_warehouse(spark, data_dir).star


def check_row_count(spark: SparkSession, data_dir: str, max_rows: int = FACT_ROW_CEILING) -> DataFrame:
    return quality.check_row_count(_star(spark, data_dir).fact, 1, max_rows)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_star(spark, data_dir).fact,
                                  ["order_id", "customer_key", "order_date_key"])


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return quality.check_foreign_key(s.fact, {"customer_key": s.dim_customer,
                                              "product_key": s.dim_product,
                                              "seller_key": s.dim_seller})


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_star(spark, data_dir).fact, ["order_id", "order_item_id"])


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_non_negative(_star(spark, data_dir).fact, ["delivery_days", "payment_value"])


def check_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_one_current(_star(spark, data_dir).dim_customer, "customer_id")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = build_warehouse(spark, data_dir)
    return quality.check_constraints(wh.star.tables(), replay_of(spark, data_dir).load_log())


def all_checks(star, load_log: DataFrame | None, max_rows: int = FACT_ROW_CEILING) -> list[DataFrame]:
    """Every check of the quality gate on one warehouse."""
    return (quality.fact_checks(star.fact, star.dim_customer, star.dim_product, star.dim_seller,
                                max_rows)
            + [quality.check_one_current(star.dim_customer, "customer_id"),
               quality.check_constraints(star.tables(), load_log)])


def materialized(star: Star) -> Star:
    """The star's tables computed once and saved as Parquet in the shared scratch folder.

    Forty-odd checks read the same tables, each only a few columns; checking
    saved candidates instead of re-deriving them per check is what the
    pipeline's gate does too.
    """
    spark, saved = star.fact.sparkSession, {}
    for name, df in star.tables().items():
        path = scratch_path(spark, f"candidate-{name}")
        df.write.parquet(path)
        saved[name] = spark.read.parquet(path)
    return Star(fact=saved["fact_orders"], dim_date=saved["dim_date"],
                dim_customer=saved["dim_customer"], dim_product=saved["dim_product"],
                dim_seller=saved["dim_seller"], dim_geography=saved.get("dim_geography"))


def quality_report(spark: SparkSession, data_dir: str, max_rows: int = FACT_ROW_CEILING) -> DataFrame:
    """The gate's report: every check, and whether all passed."""
    star = materialized(build_warehouse(spark, data_dir).star)
    return quality.gate_report(all_checks(star, replay_of(spark, data_dir).load_log(), max_rows))


def quality_gate(spark: SparkSession, data_dir: str, max_rows: int = FACT_ROW_CEILING,
                 report_path: str | None = None) -> DataFrame:
    """Write the gate's report, then raise ``QualityGateFailed`` if any check failed.

    ``report_path`` is a new folder for the report, by default one in the
    shared scratch folder.
    """
    path = report_path or scratch_path(spark, "quality-report")
    quality_report(spark, data_dir, max_rows).coalesce(1).write.parquet(path)
    report = spark.read.parquet(path)
    quality.enforce(report)
    return report
