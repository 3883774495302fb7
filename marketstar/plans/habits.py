"""Buying and shipping habits: freight, distance, review answers, retention, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.functions.text import pad_zip_prefix
from marketstar.functions.timestamps import hours_between, strict_timestamp
from marketstar.operators.shares import percent_of
from marketstar.plans.reports import GEOLOCATION_ZIP_CENTROIDS_SQL, geolocation_zip_centroids
from marketstar.plans.result_sql import strict_ts
from marketstar.plans.star import REVIEW_DIMENSION_SQL, review_dimension
from marketstar.sources.exports import read_export

MONEY = "decimal(22,2)"
EARTH_RADIUS_KM = 6371.0


# --------------------------------------------------------------------- freight


def freight_share_by_category(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category, freight as a percentage of item value.

    Items without a price enter neither sum and are counted apart. Items are summed per
    product first, so only one row per product meets the products table.
    """
    priced = F.col("price").isNotNull()
    sold = items.distinct().join(orders.select("order_id"), "order_id", "left_semi")
    per_product = sold.groupBy("product_id").agg(
        F.count("price").alias("items"),
        F.count_if(~priced).alias("unpriced_items"),
        F.sum("price").alias("item_value"),
        F.sum(F.when(priced, F.col("freight_value"))).alias("freight"),
    )
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c)
    per_category = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("product_category_name")
        .agg(F.sum("items").alias("items"), F.sum("unpriced_items").alias("unpriced_items"), money("item_value"), money("freight"))
    )
    return per_category.join(categories, "product_category_name", "left").select(
        "product_category_name",
        "product_category_name_english",
        "items",
        "unpriced_items",
        "item_value",
        "freight",
        percent_of(F.col("freight"), F.col("item_value").cast("double")).alias("freight_share"),
    )


FREIGHT_SHARE_BY_CATEGORY_SQL = """
WITH i AS (SELECT DISTINCT * FROM market_order_items WHERE order_id IN (SELECT order_id FROM market_orders)),
g AS (
  SELECT p.product_category_name, count(price) AS items, count(*) - count(price) AS unpriced_items,
         CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS item_value,
         CAST(coalesce(sum(freight_value) FILTER (price IS NOT NULL), 0) AS DECIMAL(22,2)) AS freight
  FROM i LEFT JOIN market_products p ON p.product_id = i.product_id GROUP BY 1)
SELECT g.product_category_name, c.product_category_name_english, items, unpriced_items, item_value, freight,
       CASE WHEN item_value <> 0 THEN 100 * CAST(freight AS DOUBLE) / CAST(item_value AS DOUBLE) END AS freight_share
FROM g LEFT JOIN category_names c ON c.product_category_name = g.product_category_name
"""


def run_freight_share_by_category(spark: SparkSession, dataset_dir: str) -> DataFrame:
    names = ("market_orders", "market_order_items", "market_products", "category_names")
    return freight_share_by_category(*(read_export(spark, dataset_dir, name) for name in names))


def _places(df: DataFrame, key: str, zip_column: str, centroids: DataFrame, side: str) -> DataFrame:
    # The mean coordinate of each row's zip prefix, in radians.
    placed = df.select(key, pad_zip_prefix(zip_column).alias("zip_code_prefix")).join(centroids, "zip_code_prefix")
    return placed.select(key, F.radians("lat").alias(f"{side}_lat"), F.radians("lng").alias(f"{side}_lng"))


def item_shipping_distance(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Great-circle distance from seller to customer for every item, beside its freight.

    Both ends are placed at the mean coordinate of their zip prefix; the distance is null
    when an end is unknown.
    """
    centroids = geolocation_zip_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    buyers = _places(customers, "customer_id", "customer_zip_code_prefix", centroids, "to")
    origins = _places(sellers, "seller_id", "seller_zip_code_prefix", centroids, "from")
    sent = items.distinct().join(orders.select("order_id", "customer_id"), "order_id")
    ends = sent.join(buyers, "customer_id", "left").join(origins, "seller_id", "left")
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), F.lit(2.0))
    chord = half("to_lat", "from_lat") + F.cos("to_lat") * F.cos("from_lat") * half("to_lng", "from_lng")
    # ``least`` skips nulls, so an unknown end must be left out before it.
    distance = F.when(chord.isNotNull(), F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM))
    return ends.select("order_id", "order_item_id", distance.alias("distance_km"), "freight_value")


ITEM_SHIPPING_DISTANCE_SQL = f"""
WITH g AS ({GEOLOCATION_ZIP_CENTROIDS_SQL}),
c AS (SELECT customer_id, radians(lat) AS lat, radians(lng) AS lng FROM market_customers JOIN g
      ON zip_code_prefix = repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix),
s AS (SELECT seller_id, radians(lat) AS lat, radians(lng) AS lng FROM market_sellers JOIN g
      ON zip_code_prefix = repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix)
SELECT i.order_id, i.order_item_id,
       {2 * EARTH_RADIUS_KM} * asin(sqrt(pow(sin((c.lat - s.lat) / 2), 2)
         + cos(c.lat) * cos(s.lat) * pow(sin((c.lng - s.lng) / 2), 2))) AS distance_km,
       i.freight_value
FROM (SELECT DISTINCT * FROM market_order_items) i JOIN market_orders o ON o.order_id = i.order_id
LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN s ON s.seller_id = i.seller_id
"""


def run_item_shipping_distance(spark: SparkSession, dataset_dir: str) -> DataFrame:
    names = ("market_orders", "market_order_items", "market_customers", "market_sellers", "market_geolocation")
    return item_shipping_distance(*(read_export(spark, dataset_dir, name) for name in names))


# --------------------------------------------------------------------- reviews


def review_answer_hours(reviews_dim: DataFrame) -> DataFrame:
    """Per review score: reviews, answered ones, and the mean hours from creation to answer."""
    hours = hours_between(F.col("review_creation_date"), F.col("review_answer_timestamp"))
    return reviews_dim.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(hours).alias("answered"), F.avg(hours).alias("avg_hours")
    )


REVIEW_ANSWER_HOURS_SQL = f"""
SELECT review_score, count(*) AS reviews, count(review_answer_timestamp - review_creation_date) AS answered,
       avg(epoch(review_answer_timestamp - review_creation_date)) / 3600 AS avg_hours
FROM ({REVIEW_DIMENSION_SQL}) GROUP BY 1
"""


def run_review_answer_hours(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return review_answer_hours(review_dimension(read_export(spark, dataset_dir, "market_reviews")))


# ---------------------------------------------------------------------- buyers


def buyer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many buyers of each first-purchase month buy again in each later month.

    A buyer's purchase months are gathered as a set, which holds at most one entry per
    calendar month however many orders the buyer placed.
    """
    month = F.trunc(F.to_date(strict_timestamp("order_purchase_timestamp")), "month")
    bought = orders.select("customer_id", month.alias("month")).where("month is not null")
    buyers = bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    months = buyers.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    visits = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = visits.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"))
    # Every buyer of a cohort bought in its first month.
    whole = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_buyers", whole).withColumn(
        "retention", percent_of(F.col("buyers"), F.col("cohort_buyers"))
    )


BUYER_COHORT_RETENTION_SQL = f"""
WITH v AS (
  SELECT DISTINCT c.customer_unique_id AS buyer,
         CAST(date_trunc('month', {strict_ts('o.order_purchase_timestamp')}) AS DATE) AS month
  FROM market_orders o JOIN market_customers c ON c.customer_id = o.customer_id
  WHERE {strict_ts('o.order_purchase_timestamp')} IS NOT NULL),
f AS (SELECT buyer, min(month) AS cohort_month FROM v GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_buyers FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, v.month) AS INTEGER) AS months_since,
       count(*) AS buyers, any_value(cohort_buyers) AS cohort_buyers, 100.0 * count(*) / any_value(cohort_buyers) AS retention
FROM v JOIN f ON f.buyer = v.buyer JOIN n ON n.cohort_month = f.cohort_month GROUP BY 1, 2
"""


def run_buyer_cohort_retention(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return buyer_cohort_retention(
        read_export(spark, dataset_dir, "market_orders"), read_export(spark, dataset_dir, "market_customers")
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, and their lift over chance.

    Lift is 1 when two products meet as often as their own order counts suggest. The pairs
    of one order grow with the square of its distinct products, not of its item rows.
    """
    held = items.select("order_id", "product_id").distinct()
    pairs = held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
    counts = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = items.agg(F.count_distinct("order_id")).scalar()
    of = lambda side: per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(side))
    lift = F.col("orders").cast("double") * all_orders / (F.col("a").cast("double") * F.col("b"))
    return (
        counts.join(of("a"), "product_a").join(of("b"), "product_b").select("product_a", "product_b", "orders", lift.alias("lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM market_order_items),
c AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM h x JOIN h y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM market_order_items) / (a.n * b.n) AS lift
FROM p JOIN c a ON a.product_id = product_a JOIN c b ON b.product_id = product_b
"""


def run_products_bought_together(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return products_bought_together(read_export(spark, dataset_dir, "market_order_items"))
