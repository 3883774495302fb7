"""Reports over single exports: shares, counts, pages, distributions and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.text import fold_place_name, has_visible_text, pad_zip_prefix, strip_unicode_space
from marketstar.functions.timestamps import days_between, hours_between, strict_timestamp
from marketstar.operators.latest import best_per_key
from marketstar.operators.ranking import first_rows, paginate, ranked_first_rows
from marketstar.operators.shares import largest_first, percent_of, share_of_total
from marketstar.plans.result_sql import strict_ts
from marketstar.schemas import ORDER_FIELDS
from marketstar.session import work_dir
from marketstar.sources.exports import read_export
from marketstar.sources.pages import page_index, read_page, store_in_order
from marketstar.sources.store import overwrite_table, read_table_at

# --------------------------------------------------------------------------- shares


def customer_share_by_city(customers: DataFrame) -> DataFrame:
    """Each city's percentage of all customer records (non-null ids), largest first.

    City text is taken as stored; a null city is a group. Repeated ids count each time.
    """
    shares = share_of_total(customers, "customer_city", "customer_id")
    return largest_first(shares, "perc", "customer_city")


CUSTOMER_SHARE_BY_CITY_SQL = """
SELECT customer_city,
       CAST(count(customer_id) AS DOUBLE) * 100 / (SELECT count(customer_id) FROM market_customers) AS perc
FROM market_customers GROUP BY customer_city
"""


def run_customer_share_by_city(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return customer_share_by_city(read_export(spark, dataset_dir, "market_customers"))


def customer_share_by_state(customers: DataFrame) -> DataFrame:
    """Each state's percentage of all customer records, largest first."""
    return largest_first(share_of_total(customers, "customer_state", "customer_id"), "perc", "customer_state")


CUSTOMER_SHARE_BY_STATE_SQL = """
SELECT customer_state,
       CAST(count(customer_id) AS DOUBLE) * 100 / (SELECT count(customer_id) FROM market_customers) AS perc
FROM market_customers GROUP BY customer_state
"""


def run_customer_share_by_state(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return customer_share_by_state(read_export(spark, dataset_dir, "market_customers"))


def seller_share_by_city(sellers: DataFrame) -> DataFrame:
    """Each seller city's percentage of all sellers, largest first."""
    return largest_first(share_of_total(sellers, "seller_city", "seller_id"), "perc", "seller_city")


SELLER_SHARE_BY_CITY_SQL = """
SELECT seller_city,
       CAST(count(seller_id) AS DOUBLE) * 100 / (SELECT count(seller_id) FROM market_sellers) AS perc
FROM market_sellers GROUP BY seller_city
"""


def run_seller_share_by_city(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return seller_share_by_city(read_export(spark, dataset_dir, "market_sellers"))


def buyer_share_by_city(customers: DataFrame) -> DataFrame:
    """Each city's percentage of distinct buyers (``customer_unique_id``).

    A buyer belongs to the city of their customer row with the smallest customer_id.
    """
    # Rows without a customer_id sort last; a buyer with no identified row has no city.
    buyers = best_per_key(
        customers.where(F.col("customer_unique_id").isNotNull()),
        ["customer_unique_id"],
        [F.col("customer_id").isNull(), F.col("customer_id")],
        ["customer_id", "customer_city"],
        pick="min",
    ).withColumn("customer_city", F.when(F.col("customer_id").isNotNull(), F.col("customer_city")))
    per_city = buyers.groupBy("customer_city").agg(F.count(F.lit(1)).alias("buyers"))
    total = per_city.agg(F.sum("buyers")).scalar()
    return per_city.select("customer_city", "buyers", percent_of(F.col("buyers"), total).alias("perc"))


BUYER_SHARE_BY_CITY_SQL = """
WITH r AS (
  SELECT customer_unique_id, CASE WHEN customer_id IS NOT NULL THEN customer_city END AS customer_city,
         row_number() OVER (PARTITION BY customer_unique_id
                            ORDER BY customer_id NULLS LAST, customer_city NULLS FIRST) AS rn
  FROM market_customers WHERE customer_unique_id IS NOT NULL),
b AS (SELECT * FROM r WHERE rn = 1)
SELECT customer_city, count(*) AS buyers,
       CAST(count(*) AS DOUBLE) * 100 / (SELECT count(*) FROM b) AS perc
FROM b GROUP BY customer_city
"""


def run_buyer_share_by_city(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return buyer_share_by_city(read_export(spark, dataset_dir, "market_customers"))


def customer_share_by_normalized_city(customers: DataFrame) -> DataFrame:
    """Each city's share of all customer records after folding spellings together.

    The city text loses edge white space, accents and case, so 'São Paulo ' and
    'sao paulo' are one city; ``spellings`` counts the raw texts folded into it. A null
    city is a group. Shares are of non-null customer ids, as in the plain report.
    """
    folded = customers.select("customer_id", "customer_city", fold_place_name("customer_city").alias("city_key"))
    per_city = folded.groupBy("city_key").agg(
        F.count("customer_id").alias("_n"), F.count_distinct("customer_city").alias("spellings")
    )
    total = per_city.agg(F.sum("_n")).scalar()
    return largest_first(
        per_city.select("city_key", "spellings", percent_of(F.col("_n"), total).alias("perc")), "perc", "city_key"
    )


CUSTOMER_SHARE_BY_NORMALIZED_CITY_SQL = r"""
WITH f AS (
  SELECT customer_id, customer_city,
         lower(strip_accents(regexp_replace(customer_city, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')))
           AS city_key
  FROM market_customers)
SELECT city_key, count(DISTINCT customer_city) AS spellings,
       CAST(count(customer_id) AS DOUBLE) * 100 / (SELECT count(customer_id) FROM market_customers) AS perc
FROM f GROUP BY city_key
"""


def run_customer_share_by_normalized_city(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return customer_share_by_normalized_city(read_export(spark, dataset_dir, "market_customers"))


# --------------------------------------------------------------------------- counts


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Payment records per payment type (every row, null type a group), largest first."""
    counts = payments.groupBy("payment_type").count()
    return largest_first(counts, "count", "payment_type")


PAYMENT_TYPE_COUNTS_SQL = """
SELECT payment_type, count(*) AS count FROM market_payments GROUP BY payment_type
"""


def run_payment_type_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return payment_type_counts(read_export(spark, dataset_dir, "market_payments"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status text as stored (case kept, null a group), largest first."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return largest_first(counts, "orders", "order_status")


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS orders FROM market_orders GROUP BY order_status
"""


def run_order_status_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return order_status_counts(read_export(spark, dataset_dir, "market_orders"))


def payment_value_by_type(payments: DataFrame) -> DataFrame:
    """Payment records, total and average value per payment type."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value")
    ).withColumn("avg_value", F.col("total_value").cast("double") / F.col("payments"))


PAYMENT_VALUE_BY_TYPE_SQL = """
SELECT payment_type, count(*) AS payments, sum(payment_value) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value
FROM market_payments GROUP BY payment_type
"""


def run_payment_value_by_type(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return payment_value_by_type(read_export(spark, dataset_dir, "market_payments"))


def payment_installments_by_type(payments: DataFrame) -> DataFrame:
    """Payment records and value per (payment type, number of installments)."""
    return payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value")
    )


PAYMENT_INSTALLMENTS_BY_TYPE_SQL = """
SELECT payment_type, payment_installments, count(*) AS payments, sum(payment_value) AS total_value
FROM market_payments GROUP BY payment_type, payment_installments
"""


def run_payment_installments_by_type(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return payment_installments_by_type(read_export(spark, dataset_dir, "market_payments"))


# --------------------------------------------------------------------- approximate


def approx_distinct_buyers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per state (HyperLogLog++, relative std. error ``rsd``)."""
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers")
    )


def run_approx_distinct_buyers_by_state(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return approx_distinct_buyers_by_state(read_export(spark, dataset_dir, "market_customers"))


def approx_payment_value_percentiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact payment count and estimated 50th, 90th and 99th percentile of value per type.

    ``percentile_approx`` returns values of the group whose rank error is at most
    n / accuracy; the sketch merges map-side, so a hot type is no burden.
    """
    q = F.percentile_approx(F.col("payment_value"), [0.5, 0.9, 0.99], accuracy)
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), q.alias("_q")
    ).select(
        "payment_type",
        "payments",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def run_approx_payment_value_percentiles(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return approx_payment_value_percentiles(read_export(spark, dataset_dir, "market_payments"))


# ------------------------------------------------------------------ rows and pages


def report_top_rows(report: DataFrame, order, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report in report order, ranked 1..n."""
    return ranked_first_rows(report, order, n)


def customer_share_top_rows(customers: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the customer share report, as the report prints them."""
    report = share_of_total(customers, "customer_city", "customer_id")
    order = [F.col("perc").desc(), F.col("customer_city").asc_nulls_first()]
    return report_top_rows(report, order, n).select("rank", "customer_city", "perc")


REPORT_TOP_ROWS_SQL = """
WITH s AS (
  SELECT customer_city,
         CAST(count(customer_id) AS DOUBLE) * 100 / (SELECT count(customer_id) FROM market_customers) AS perc
  FROM market_customers GROUP BY customer_city)
SELECT CAST(row_number() OVER (ORDER BY perc DESC, customer_city ASC NULLS FIRST) AS INTEGER) AS rank,
       customer_city, perc
FROM s QUALIFY rank <= 20
"""


def run_report_top_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return customer_share_top_rows(read_export(spark, dataset_dir, "market_customers"))


def orders_snapshot_head(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the smallest order_id (byte order), all columns as stored."""
    return first_rows(orders, [F.col("order_id").asc()], n)


ORDERS_SNAPSHOT_HEAD_SQL = """
SELECT * FROM market_orders ORDER BY order_id LIMIT 10
"""


def run_orders_snapshot_head(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write the head of the order export as the snapshot collection, replacing it."""
    target = work_dir(spark, "orders-snapshot")
    head = orders_snapshot_head(read_export(spark, dataset_dir, "market_orders"))
    overwrite_table(head, target)
    return read_table_at(spark, target)


def paginate_collection(sellers: DataFrame, page: int = 2, size: int = 10) -> DataFrame:
    """One page of the sellers collection ordered by seller_id, pages from 1."""
    return paginate(sellers, [F.col("seller_id").asc()], page, size)


PAGINATE_COLLECTION_SQL = """
SELECT * FROM market_sellers ORDER BY seller_id LIMIT 10 OFFSET 10
"""


def run_paginate_collection(spark: SparkSession, dataset_dir: str, page: int = 2, size: int = 10) -> DataFrame:
    """Store the sellers in id order and read one page of them."""
    path = work_dir(spark, "sellers")
    store_in_order(read_export(spark, dataset_dir, "market_sellers"), path, "seller_id")
    return read_page(spark, path, page, size)


def run_collection_page_index(spark: SparkSession, dataset_dir: str, size: int = 10) -> DataFrame:
    """Store the orders in id order with an index of their pages, each page one row."""
    path = work_dir(spark, "orders-in-order")
    store_in_order(read_export(spark, dataset_dir, "market_orders"), path, "order_id")
    pages = page_index(spark, path, "order_id", size)
    overwrite_table(pages.toDF("page", "first_order_id", "last_order_id", "orders"), f"{path}/pages")
    return read_table_at(spark, f"{path}/pages")


COLLECTION_PAGE_INDEX_SQL = """
WITH o AS (SELECT order_id, (row_number() OVER (ORDER BY order_id) - 1) // 10 + 1 AS page FROM market_orders)
SELECT page, min(order_id) AS first_order_id, max(order_id) AS last_order_id, count(*) AS orders FROM o GROUP BY page
"""


# -------------------------------------------------------------------- free text


def review_comment_stats(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, how many carry a title or a message, mean message length.

    Length is in code points after trimming Unicode white space, over messages holding
    visible text.
    """
    has_msg = has_visible_text("review_comment_message")
    msg_len = F.char_length(strip_unicode_space("review_comment_message"))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(has_visible_text("review_comment_title")).alias("with_title"),
        F.count_if(has_msg).alias("with_message"),
        F.avg(F.when(has_msg, msg_len)).alias("avg_message_chars"),
    )


REVIEW_COMMENT_STATS_SQL = r"""
SELECT review_score, count(*) AS reviews,
  count(*) FILTER (WHERE regexp_matches(review_comment_title, '[^\s\x0B\x{85}\p{Z}]')) AS with_title,
  count(*) FILTER (WHERE regexp_matches(review_comment_message, '[^\s\x0B\x{85}\p{Z}]')) AS with_message,
  avg(length(regexp_replace(review_comment_message,
        '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')))
      FILTER (WHERE regexp_matches(review_comment_message, '[^\s\x0B\x{85}\p{Z}]')) AS avg_message_chars
FROM market_reviews GROUP BY review_score
"""


def run_review_comment_stats(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return review_comment_stats(read_export(spark, dataset_dir, "market_reviews"))


# ------------------------------------------------------------------ geolocation


def geolocation_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean coordinate per zip prefix (prefix left-padded with zeros to 5 characters)."""
    return (
        geolocation.withColumn("zip_code_prefix", pad_zip_prefix("geolocation_zip_code_prefix"))
        .groupBy("zip_code_prefix")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
        )
    )


GEOLOCATION_ZIP_CENTROIDS_SQL = """
SELECT CASE WHEN length(geolocation_zip_code_prefix) >= 5 THEN geolocation_zip_code_prefix
            ELSE lpad(geolocation_zip_code_prefix, 5, '0') END AS zip_code_prefix,
       count(*) AS points, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM market_geolocation GROUP BY 1
"""


def run_geolocation_zip_centroids(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return geolocation_zip_centroids(read_export(spark, dataset_dir, "market_geolocation"))


def customer_locations(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every customer record placed at its zip prefix's mean coordinate (null if none)."""
    centroids = geolocation_zip_centroids(geolocation).select(
        F.col("zip_code_prefix").alias("_zip"), "lat", "lng"
    )
    return (
        customers.select("customer_id", "customer_zip_code_prefix")
        .withColumn("_zip", pad_zip_prefix("customer_zip_code_prefix"))
        .join(centroids, "_zip", "left")
        .select("customer_id", "customer_zip_code_prefix", "lat", "lng")
    )


CUSTOMER_LOCATIONS_SQL = """
WITH g AS (
  SELECT CASE WHEN length(geolocation_zip_code_prefix) >= 5 THEN geolocation_zip_code_prefix
              ELSE lpad(geolocation_zip_code_prefix, 5, '0') END AS zip,
         avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM market_geolocation GROUP BY 1)
SELECT c.customer_id, c.customer_zip_code_prefix, g.lat, g.lng
FROM market_customers c LEFT JOIN g ON g.zip =
  CASE WHEN length(c.customer_zip_code_prefix) >= 5 THEN c.customer_zip_code_prefix
       ELSE lpad(c.customer_zip_code_prefix, 5, '0') END
"""


def run_customer_locations(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return customer_locations(
        read_export(spark, dataset_dir, "market_customers"),
        read_export(spark, dataset_dir, "market_geolocation"),
    )


# ---------------------------------------------------------------------- buyers


def repeat_buyer_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers with an order, those with two or more distinct orders, and their share."""
    per_buyer = (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return per_buyer.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers")
    ).select("buyers", "repeat_buyers", percent_of(F.col("repeat_buyers"), F.col("buyers")).alias("share"))


REPEAT_BUYER_SHARE_SQL = """
WITH b AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM market_orders o JOIN market_customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) * 100 / count(*) END AS share
FROM b
"""


def run_repeat_buyer_share(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return repeat_buyer_share(
        read_export(spark, dataset_dir, "market_orders"), read_export(spark, dataset_dir, "market_customers")
    )


# -------------------------------------------------------------------- durations


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    """Per order: hours to approval, carrier and delivery; days delivered vs. estimate."""
    ts = {c: strict_timestamp(c) for c in ORDER_FIELDS[3:]}
    bought = ts["order_purchase_timestamp"]
    return orders.select(
        "order_id",
        hours_between(bought, ts["order_approved_at"]).alias("hours_to_approval"),
        hours_between(bought, ts["order_delivered_carrier_date"]).alias("hours_to_carrier"),
        hours_between(bought, ts["order_delivered_customer_date"]).alias("hours_to_delivery"),
        days_between(ts["order_estimated_delivery_date"], ts["order_delivered_customer_date"]).alias(
            "days_vs_estimate"
        ),
    )


ORDER_LIFECYCLE_DURATIONS_SQL = f"""
SELECT order_id,
  date_diff('second', {strict_ts('order_purchase_timestamp')}, {strict_ts('order_approved_at')}) / 3600.0 AS hours_to_approval,
  date_diff('second', {strict_ts('order_purchase_timestamp')}, {strict_ts('order_delivered_carrier_date')}) / 3600.0 AS hours_to_carrier,
  date_diff('second', {strict_ts('order_purchase_timestamp')}, {strict_ts('order_delivered_customer_date')}) / 3600.0 AS hours_to_delivery,
  date_diff('second', {strict_ts('order_estimated_delivery_date')}, {strict_ts('order_delivered_customer_date')}) / 86400.0 AS days_vs_estimate
FROM market_orders
"""


def run_order_lifecycle_durations(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return order_lifecycle_durations(read_export(spark, dataset_dir, "market_orders"))


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, late deliveries and mean delay (days) against the estimate, per state."""
    delivered = strict_timestamp("order_delivered_customer_date")
    estimated = strict_timestamp("order_estimated_delivery_date")
    done = orders.select(
        "customer_id", delivered.alias("_delivered"), estimated.alias("_estimated")
    ).where(F.col("_delivered").isNotNull() & F.col("_estimated").isNotNull())
    located = done.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return located.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("_delivered") > F.col("_estimated")).alias("late_orders"),
        F.avg(days_between(F.col("_estimated"), F.col("_delivered"))).alias("avg_delay_days"),
    )


DELIVERY_DELAY_BY_STATE_SQL = f"""
WITH d AS (
  SELECT customer_id, {strict_ts('order_delivered_customer_date')} AS dl,
         {strict_ts('order_estimated_delivery_date')} AS es
  FROM market_orders)
SELECT c.customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE dl > es) AS late_orders,
       avg(date_diff('second', es, dl) / 86400.0) AS avg_delay_days
FROM d LEFT JOIN market_customers c ON c.customer_id = d.customer_id
WHERE dl IS NOT NULL AND es IS NOT NULL GROUP BY c.customer_state
"""


def run_delivery_delay_by_state(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return delivery_delay_by_state(
        read_export(spark, dataset_dir, "market_orders"), read_export(spark, dataset_dir, "market_customers")
    )
