"""Where parties are, how far lines travel, why orders are late, and which will be."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import round_ratio
from starmart.functions.parse import parse_timestamp
from starmart.functions.text import strip
from starmart.operators.model import delivery_columns, delivery_metrics
from starmart.session import saved_table

EARTH_RADIUS_KM = 6371
BAND_KM = 500


def geography_enrichment(customers: DataFrame, sellers: DataFrame, geography: DataFrame) -> DataFrame:
    """Every customer and seller with the coordinates and modal city of their postal prefix.

    ``customers`` is the customer history, of which the current versions count,
    ``sellers`` the clean table and ``geography`` the dimension. Prefixes match as
    text, once stripped. Parties without a match keep their row.
    """
    current = customers.groupBy("customer_id").agg(
        F.max_by(F.struct("customer_zip_prefix", "customer_city", "customer_state"), "version").alias("c"))
    parties = current.select(F.lit("customer").alias("party_type"), F.col("customer_id").alias("party_id"), "c.*").union(
        sellers.select(F.lit("seller"), "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"))
    parties = parties.toDF("party_type", "party_id", "zip_code_prefix", "city", "state").withColumn(
        "zip_code_prefix", strip("zip_code_prefix"))
    places = geography.select("zip_code_prefix", F.col("city").alias("geo_city"), F.col("state").alias("geo_state"), "lat", "lng")
    return parties.join(places, "zip_code_prefix", "left").select(
        "party_type", "party_id", "zip_code_prefix", "city", "state", "geo_city", "geo_state", "lat", "lng")


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance, NULL if a coordinate is missing or impossible."""
    valid = (F.abs(lat) <= 90) & (F.abs(other_lat) <= 90) & (F.abs(lng) <= 180) & (F.abs(other_lng) <= 180)
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), F.lit(2)) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(
        F.sin(F.radians(other_lng - lng) / 2), F.lit(2))
    return F.when(valid, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def freight_by_distance(orders: DataFrame, items: DataFrame, parties: DataFrame) -> DataFrame:
    """Freight, delivery days and late share of order lines by how far apart seller and customer are.

    Lines are added up per seller and customer location before the seller's
    location is looked up, so a seller with very many lines does not fill one task.
    """
    def located(kind: str) -> DataFrame:
        return parties.where(F.col("party_type") == kind).select(
            F.col("party_id").alias(f"{kind}_id"), F.col("lat").alias(f"{kind}_lat"), F.col("lng").alias(f"{kind}_lng"))

    late = F.col("is_late")
    sums = {"lines": F.count("*"), "freight": F.sum((F.col("freight_value") * 100).cast("long")), "days": F.sum("delivery_days"),
            "delivered": F.count("delivery_days"), "late": F.count_if(late), "judged": F.count(late)}
    lines = (orders.select("order_id", "customer_id").join(delivery_metrics(orders), "order_id")
             .join(items.select("order_id", "seller_id", "freight_value"), "order_id")
             .join(located("customer"), "customer_id", "left")
             .groupBy("seller_id", "customer_lat", "customer_lng").agg(*(s.alias(n) for n, s in sums.items()))
             .join(located("seller"), "seller_id", "left"))
    km = distance_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    total = lines.groupBy((F.floor(km / BAND_KM) * BAND_KM).cast("int").alias("distance_from_km")).agg(*(F.sum(n).alias(n) for n in sums))
    return total.select("distance_from_km", "lines", round_ratio(F.col("freight"), 100 * F.col("lines"), 2).alias("avg_freight"),
                        round_ratio(F.col("days"), F.col("delivered"), 1).alias("avg_delivery_days"),
                        round_ratio(100 * F.col("late"), F.col("judged"), 1).alias("pct_late_deliveries")).orderBy("distance_from_km")


def late_delivery_causes(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Late order lines per seller state, by who caused it: the seller, who handed over after the limit, or the carrier.

    Lines are counted per seller before the seller's state is looked up.
    """
    handed, limit = F.to_date("order_delivered_carrier_date"), F.to_date(parse_timestamp("shipping_limit_date"))
    delivered, promised = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    cause = F.when(handed > limit, "seller").when(handed <= limit, "carrier").otherwise("unknown")
    late = orders.where(delivered > promised).join(items, "order_id")
    each = late.groupBy("seller_id", cause.alias("cause")).agg(F.count("*").alias("late_lines"), F.sum(F.date_diff(delivered, promised)).alias("days"))
    return (each.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .groupBy(F.coalesce("seller_state", F.lit("UNKNOWN")).alias("seller_state"), "cause")
            .agg(F.sum("late_lines").alias("late_lines"), F.sum("days").alias("days"))
            .select("seller_state", "cause", "late_lines", round_ratio(F.col("days"), F.col("late_lines"), 1).alias("avg_days_late")))


#: What is known of an order when it is placed.
RISK_FEATURES = ["promised_days", "no_promise", "sooner", "lines", "sellers", "price", "freight", "no_lines", "other_state"]


def purchase_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                      also: dict[str, Column] | None = None) -> DataFrame:
    """One row per order: order_id, ``RISK_FEATURES``, none of them NULL, and ``also``, values of the order by name."""
    # A seller's many lines are spread by order before each seller's state is looked up.
    own = (items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").groupBy("order_id")
           .agg(F.count("*").alias("lines"), F.count_distinct("seller_id").alias("sellers"), F.sum("price").alias("price"),
                F.sum("freight_value").alias("freight"), F.max("seller_state").alias("seller_state")))
    promised = F.date_diff(F.to_date("order_estimated_delivery_date"), F.to_date("order_purchase_timestamp")).cast("double")
    near = F.least(F.greatest(promised, F.lit(0.0)), F.lit(90.0))
    rows = (orders.join(own, "order_id", "left").join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    amounts = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in ("lines", "sellers", "price", "freight")]
    return rows.select(
        "order_id", F.coalesce(near, F.lit(25.0)).alias("promised_days"), promised.isNull().cast("double").alias("no_promise"),
        F.coalesce(F.exp(-near / 10), F.lit(0.1)).alias("sooner"), *amounts, F.col("lines").isNull().cast("double").alias("no_lines"),
        F.coalesce((F.col("seller_state") != F.col("customer_state")).cast("double"), F.lit(0.5)).alias("other_state"),
        *(value.alias(name) for name, value in (also or {}).items()))


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, since: date) -> DataFrame:
    """Each order placed on or after ``since``: order_id, late_probability and is_late, the real outcome if known.

    A logistic regression learns from the orders placed and delivered before. If those
    were all late, or none was, every order has that probability; without any it is 0.5.
    """
    start = F.lit(since).cast("timestamp_ntz")
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    late = delivery_columns(bought, delivered, F.col("order_estimated_delivery_date"))["is_late"]
    # Learning reads the rows several times, so they are computed once.
    rows = saved_table(purchase_features(orders, items, customers, sellers, {
        "is_late": late, "is_new": bought >= start, "is_past": (bought < start) & (delivered < start)}), "order-features")
    past = rows.where("is_past and is_late is not null").withColumn("label", F.col("is_late").cast("double"))
    new = rows.where("is_new")
    known, late = past.agg(F.count("*"), F.count_if("is_late")).first()
    if late in (0, known):
        return new.select("order_id", F.lit(late / known if known else 0.5).alias("late_probability"), "is_late")
    model = Pipeline(stages=[VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
                             LogisticRegression(regParam=1e-3, maxIter=50)]).fit(past)
    return model.transform(new).select("order_id", vector_to_array("probability")[1].alias("late_probability"), "is_late")
