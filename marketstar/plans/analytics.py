"""Analytics over the order fact: revenue, rankings, rollups, flows and review scores.

Every report aggregates before it joins: lookups (English category names, states)
are joined to the grouped result, or to order-grain rows, not to every item row,
unless the grouping key itself comes from the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.functions.timestamps import hours_between, strict_timestamp
from marketstar.operators.ranking import ranked_first_rows, top_k_per_group
from marketstar.operators.shares import percent_of
from marketstar.plans.result_sql import strict_ts
from marketstar.plans.star import ORDER_FACT_SQL, fact_from, ordered_items_from
from marketstar.sources.exports import read_export

REVENUE = "decimal(22,2)"


def _revenue(col: str = "price") -> F.Column:
    # Sum of prices, nulls skipped, 0 when there is nothing to add.
    return F.coalesce(F.sum(col), F.lit(0).cast(REVENUE)).cast(REVENUE)


def _english(categories: DataFrame) -> DataFrame:
    return categories.select("product_category_name", "product_category_name_english")


# ------------------------------------------------------------------ categories


def revenue_by_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Item rows and revenue per category (null category a group), with English name."""
    per_category = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast(REVENUE).alias("revenue"))
    )
    return per_category.join(_english(categories), "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", "items", "revenue"
    )


REVENUE_BY_CATEGORY_SQL = f"""
WITH f AS ({ORDER_FACT_SQL})
SELECT f.product_category_name, c.product_category_name_english, count(*) AS items, sum(price) AS revenue
FROM f LEFT JOIN category_names c ON c.product_category_name = f.product_category_name
WHERE f.product_id IS NOT NULL
GROUP BY f.product_category_name, c.product_category_name_english
"""


def run_revenue_by_category(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return revenue_by_category(fact_from(spark, dataset_dir), read_export(spark, dataset_dir, "category_names"))


def top_products_per_category(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with most item rows per category, ties by product id."""
    counts = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_category_name", "product_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    ranked = top_k_per_group(
        counts,
        ["product_category_name"],
        [F.col("items").desc(), F.col("product_id").asc()],
        k,
        salt_by=["product_id"],
    )
    return ranked.select("product_category_name", "rank", "product_id", "items")


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
c AS (SELECT product_category_name, product_id, count(*) AS items FROM f
      WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT product_category_name,
       CAST(row_number() OVER (PARTITION BY product_category_name ORDER BY items DESC, product_id) AS INTEGER) AS rank,
       product_id, items
FROM c QUALIFY rank <= 3
"""


def run_top_products_per_category(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return top_products_per_category(fact_from(spark, dataset_dir))


def category_monthly_revenue_rollup(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue by (month, English category), month subtotals and a grand total.

    ``level`` tells the rows apart, since a null English name is a group of its own at
    the finest level and also marks a subtotal. Items are summed per month and stored
    category first, so only those sums are joined and added up further. The grand total
    is there even when nothing was sold.
    """
    sums = (
        fact.where(F.col("product_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"), "product_category_name")
        .agg(F.count(F.lit(1)).alias("items"), _revenue().alias("revenue"))
        .join(_english(categories), "product_category_name", "left")
    )
    added = [F.coalesce(F.sum("items"), F.lit(0)).alias("items"), _revenue("revenue").alias("revenue")]
    name = "product_category_name_english"
    by_category = sums.groupBy("month", name).agg(*added).withColumn("level", F.lit("month_category"))
    by_month = sums.groupBy("month").agg(*added).withColumn("level", F.lit("month"))
    total = sums.agg(*added).withColumn("level", F.lit("all"))
    every = by_category.unionByName(by_month, allowMissingColumns=True).unionByName(total, allowMissingColumns=True)
    return every.select("level", "month", name, "items", "revenue")


CATEGORY_MONTHLY_REVENUE_ROLLUP_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
r AS (SELECT CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS month,
             c.product_category_name_english AS e, f.price
      FROM f LEFT JOIN category_names c ON c.product_category_name = f.product_category_name
      WHERE f.product_id IS NOT NULL AND f.order_purchase_timestamp IS NOT NULL)
SELECT CASE grouping(month, e) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, e AS product_category_name_english, count(*) AS items,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
FROM r GROUP BY ROLLUP (month, e)
"""


def run_category_monthly_revenue_rollup(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return category_monthly_revenue_rollup(
        fact_from(spark, dataset_dir), read_export(spark, dataset_dir, "category_names")
    )


# --------------------------------------------------------------------- sellers


def seller_revenue_ranking(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest item revenue, ties by seller id, ranked."""
    per_seller = (
        fact.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("items"), _revenue().alias("revenue"))
    )
    order = [F.col("revenue").desc(), F.col("seller_id").asc()]
    return ranked_first_rows(per_seller, order, n).select("rank", "seller_id", "items", "revenue")


SELLER_REVENUE_RANKING_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
s AS (SELECT seller_id, count(*) AS items, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
      FROM f WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, items, revenue
FROM s QUALIFY rank <= 10
"""


def run_seller_revenue_ranking(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return seller_revenue_ranking(ordered_items_from(spark, dataset_dir))


def seller_customer_state_flows(fact: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Item rows, orders and revenue between each seller state and customer state."""
    flows = (
        fact.where(F.col("seller_id").isNotNull())
        .select("order_id", "customer_id", "seller_id", "price")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    return flows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        _revenue().alias("revenue"),
    )


SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""
WITH f AS ({ORDER_FACT_SQL})
SELECT s.seller_state, c.customer_state, count(*) AS items, count(DISTINCT f.order_id) AS orders,
       CAST(coalesce(sum(f.price), 0) AS DECIMAL(22,2)) AS revenue
FROM f LEFT JOIN market_sellers s ON s.seller_id = f.seller_id
LEFT JOIN market_customers c ON c.customer_id = f.customer_id
WHERE f.seller_id IS NOT NULL GROUP BY 1, 2
"""


def run_seller_customer_state_flows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return seller_customer_state_flows(
        ordered_items_from(spark, dataset_dir),
        read_export(spark, dataset_dir, "market_sellers"),
        read_export(spark, dataset_dir, "market_customers"),
    )


# ------------------------------------------------------------------ time series


def _order_revenue(fact: DataFrame) -> DataFrame:
    """One row per order of the fact with its purchase time, customer and item revenue."""
    return fact.groupBy("order_id", "customer_id", "order_purchase_timestamp").agg(
        F.sum("price").alias("_revenue")
    )


def daily_revenue_running_total(fact: DataFrame) -> DataFrame:
    """Item revenue per purchase day and the running total from the first day.

    The running sum is a window over the per-day rows (one row per calendar day), so
    its single ordered partition holds days, not items.
    """
    daily = (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
        .agg(_revenue().alias("revenue"))
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(upto).cast("decimal(32,2)"))


DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day,
             CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
      FROM f WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT day, revenue, CAST(sum(revenue) OVER (ORDER BY day) AS DECIMAL(32,2)) AS running_revenue FROM d
"""


def run_daily_revenue_running_total(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return daily_revenue_running_total(ordered_items_from(spark, dataset_dir))


def monthly_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, distinct buyers and item revenue per purchase month (null month a group)."""
    per_order = _order_revenue(fact).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "left"
    )
    return per_order.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("buyers"),
        _revenue("_revenue").alias("revenue"),
    )


MONTHLY_ORDERS_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
o AS (SELECT order_id, customer_id, order_purchase_timestamp, sum(price) AS rev FROM f GROUP BY 1, 2, 3)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, count(*) AS orders,
       count(DISTINCT c.customer_unique_id) AS buyers, CAST(coalesce(sum(rev), 0) AS DECIMAL(22,2)) AS revenue
FROM o LEFT JOIN market_customers c ON c.customer_id = o.customer_id GROUP BY 1
"""


def run_monthly_orders(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return monthly_orders(ordered_items_from(spark, dataset_dir), read_export(spark, dataset_dir, "market_customers"))


def customer_order_history(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer: orders, first and last purchase, and item spend."""
    per_order = _order_revenue(fact).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    ).where(F.col("customer_unique_id").isNotNull())
    return per_order.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        _revenue("_revenue").alias("spent"),
    )


CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
o AS (SELECT order_id, customer_id, order_purchase_timestamp, sum(price) AS rev FROM f GROUP BY 1, 2, 3)
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase,
       CAST(coalesce(sum(rev), 0) AS DECIMAL(22,2)) AS spent
FROM o JOIN market_customers c ON c.customer_id = o.customer_id
WHERE c.customer_unique_id IS NOT NULL GROUP BY 1
"""


def run_customer_order_history(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return customer_order_history(
        ordered_items_from(spark, dataset_dir), read_export(spark, dataset_dir, "market_customers")
    )


def seller_delivery_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: items, items whose order reached the carrier after their shipping
    limit, and the mean hours late of those.

    Items are the distinct item rows of known orders; both dates parse strictly, and
    an item whose dates do not both parse is counted in ``items`` only. The orders are
    reduced to (order id, carrier time) before the join, which is on order_id.
    """
    carrier = orders.select("order_id", strict_timestamp("order_delivered_carrier_date").alias("_carrier"))
    rows = (
        items.distinct()
        .select("order_id", "seller_id", strict_timestamp("shipping_limit_date").alias("_limit"))
        .join(carrier, "order_id")
        .withColumn("_late_hours", hours_between(F.col("_limit"), F.col("_carrier")))
    )
    late = F.col("_late_hours") > 0
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("_late_hours").alias("dated_items"),
        F.count_if(late).alias("late_items"),
        F.avg(F.when(late, F.col("_late_hours"))).alias("avg_hours_late"),
    )


SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM market_order_items),
r AS (
  SELECT i.seller_id,
         date_diff('second', {strict_ts('i.shipping_limit_date')},
                   {strict_ts('o.order_delivered_carrier_date')}) / 3600.0 AS h
  FROM i JOIN market_orders o ON o.order_id = i.order_id)
SELECT seller_id, count(*) AS items, count(h) AS dated_items, count(*) FILTER (WHERE h > 0) AS late_items,
       avg(h) FILTER (WHERE h > 0) AS avg_hours_late
FROM r GROUP BY seller_id
"""


def run_seller_delivery_performance(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return seller_delivery_performance(
        read_export(spark, dataset_dir, "market_order_items"), read_export(spark, dataset_dir, "market_orders")
    )


def payment_mix_by_state(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Payment records and value per customer state and payment type, with each type's
    share of its state's payment records.

    Every payment row of a known order counts, exact repeats included; the state comes
    from the order's customer record (null when there is none). Orders are reduced to
    (order id, state) before they meet the payments, and the share's window is
    partitioned by state over the grouped rows, a handful per state.
    """
    order_state = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    ).select("order_id", "customer_state")
    grouped = (
        payments.select("order_id", "payment_type", "payment_value")
        .join(order_state, "order_id")
        .groupBy("customer_state", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(REVENUE).alias("total_value"))
    )
    per_state = Window.partitionBy("customer_state")
    return grouped.withColumn(
        "share", F.col("payments").cast("double") * 100.0 / F.sum("payments").over(per_state)
    )


PAYMENT_MIX_BY_STATE_SQL = """
WITH p AS (
  SELECT c.customer_state, p.payment_type, p.payment_value
  FROM market_payments p JOIN market_orders o ON o.order_id = p.order_id
  LEFT JOIN market_customers c ON c.customer_id = o.customer_id),
g AS (SELECT customer_state, payment_type, count(*) AS payments, sum(payment_value) AS total_value
      FROM p GROUP BY customer_state, payment_type)
SELECT customer_state, payment_type, payments, total_value,
       CAST(payments AS DOUBLE) * 100.0 / sum(payments) OVER (PARTITION BY customer_state) AS share
FROM g
"""


def run_payment_mix_by_state(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return payment_mix_by_state(
        read_export(spark, dataset_dir, "market_payments"),
        read_export(spark, dataset_dir, "market_orders"),
        read_export(spark, dataset_dir, "market_customers"),
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders per basket size: the number of item rows an order has in the fact.

    Orders without items (one fact row with null item fields) have size 0. Sizes are
    counted per order first, so the second grouping sees one row per order and ends
    in a handful of rows; ``share`` is each size's percentage of all orders.
    """
    sizes = fact.groupBy("order_id").agg(F.count("order_item_id").alias("items"))
    per_size = sizes.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    total = per_size.agg(F.sum("orders")).scalar()
    return per_size.select("items", "orders", percent_of(F.col("orders"), total).alias("share"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
s AS (SELECT order_id, count(order_item_id) AS items FROM f GROUP BY order_id)
SELECT CAST(items AS BIGINT) AS items, count(*) AS orders,
       CAST(count(*) AS DOUBLE) * 100 / (SELECT count(*) FROM s) AS share
FROM s GROUP BY items
"""


def run_basket_size_distribution(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return basket_size_distribution(ordered_items_from(spark, dataset_dir))


def seller_repeat_buyers(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller: buyers, buyers with two or more distinct orders from the seller, and
    their share.

    A buyer is the ``customer_unique_id`` of the order's customer record; item rows
    of unknown orders and orders without a customer record are left out. Grouping on
    (seller, buyer) first keeps a hot seller's work spread over many buyers.
    """
    buyers = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    ).where(F.col("customer_unique_id").isNotNull())
    per_pair = (
        items.select("order_id", "seller_id")
        .where(F.col("seller_id").isNotNull())
        .join(buyers.select("order_id", "customer_unique_id"), "order_id")
        .groupBy("seller_id", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return per_pair.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers")
    ).withColumn("share", percent_of(F.col("repeat_buyers"), F.col("buyers")))


SELLER_REPEAT_BUYERS_SQL = """
WITH b AS (
  SELECT i.seller_id, c.customer_unique_id, count(DISTINCT i.order_id) AS n
  FROM market_order_items i JOIN market_orders o ON o.order_id = i.order_id
  JOIN market_customers c ON c.customer_id = o.customer_id
  WHERE i.seller_id IS NOT NULL AND c.customer_unique_id IS NOT NULL
  GROUP BY 1, 2)
SELECT seller_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) * 100 / count(*) AS share
FROM b GROUP BY seller_id
"""


def run_seller_repeat_buyers(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return seller_repeat_buyers(
        read_export(spark, dataset_dir, "market_order_items"),
        read_export(spark, dataset_dir, "market_orders"),
        read_export(spark, dataset_dir, "market_customers"),
    )


# ---------------------------------------------------------------------- reviews


def _review_pairs(reviews: DataFrame) -> DataFrame:
    # Distinct (review, order) rows that carry a score.
    return reviews.where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", "review_score"
    ).distinct()


def review_score_by_category(
    reviews: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Mean review score per product category, each review counted once per category of its order."""
    order_categories = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .select("order_id", "product_category_name")
        .distinct()
    )
    pairs = _review_pairs(reviews).join(order_categories, "order_id")
    per_category = pairs.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")
    )
    return per_category.join(_english(categories), "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", "reviews", "avg_score"
    )


REVIEW_SCORE_BY_CATEGORY_SQL = """
WITH oc AS (SELECT DISTINCT i.order_id, p.product_category_name
            FROM market_order_items i LEFT JOIN market_products p ON p.product_id = i.product_id),
pr AS (SELECT DISTINCT review_id, order_id, review_score FROM market_reviews WHERE review_score IS NOT NULL)
SELECT oc.product_category_name, c.product_category_name_english, count(*) AS reviews,
       avg(pr.review_score) AS avg_score
FROM pr JOIN oc ON oc.order_id = pr.order_id
LEFT JOIN category_names c ON c.product_category_name = oc.product_category_name
GROUP BY 1, 2
"""


def run_review_score_by_category(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return review_score_by_category(
        read_export(spark, dataset_dir, "market_reviews"),
        read_export(spark, dataset_dir, "market_order_items"),
        read_export(spark, dataset_dir, "market_products"),
        read_export(spark, dataset_dir, "category_names"),
    )


def seller_review_scores(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders served, orders with a scored review, mean score over review pairs."""
    seller_orders = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    joined = seller_orders.join(
        _review_pairs(reviews).withColumnRenamed("order_id", "_reviewed"),
        F.col("order_id") == F.col("_reviewed"),
        "left",
    )
    return joined.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("_reviewed").alias("reviewed_orders"),
        F.avg("review_score").alias("avg_score"),
    )


SELLER_REVIEW_SCORES_SQL = """
WITH so AS (SELECT DISTINCT seller_id, order_id FROM market_order_items WHERE seller_id IS NOT NULL),
pr AS (SELECT DISTINCT review_id, order_id, review_score FROM market_reviews WHERE review_score IS NOT NULL)
SELECT so.seller_id, count(DISTINCT so.order_id) AS orders, count(DISTINCT pr.order_id) AS reviewed_orders,
       avg(pr.review_score) AS avg_score
FROM so LEFT JOIN pr ON pr.order_id = so.order_id GROUP BY 1
"""


def run_seller_review_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return seller_review_scores(
        read_export(spark, dataset_dir, "market_order_items"), read_export(spark, dataset_dir, "market_reviews")
    )


# -------------------------------------------------------------- reconciliation


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: item value (price + freight), amount paid, and their difference.

    Items and payments are reduced to one row per order before the joins; all three
    sides are then partitioned by order_id, so the joins add no further shuffle.
    """
    item_totals = items.distinct().groupBy("order_id").agg(
        F.sum("price").alias("_p"), F.sum("freight_value").alias("_f")
    )
    paid = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    zero = F.lit(0).cast(REVENUE)
    items_total = (F.coalesce("_p", zero) + F.coalesce("_f", zero)).cast("decimal(23,2)")
    paid_total = F.coalesce("_paid", zero).cast(REVENUE)
    return (
        orders.select("order_id")
        .join(item_totals, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            items_total.alias("items_total"),
            paid_total.alias("paid_total"),
            (paid_total - items_total).cast("decimal(24,2)").alias("difference"),
        )
    )


ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(price) AS p, sum(freight_value) AS f
           FROM (SELECT DISTINCT * FROM market_order_items) GROUP BY 1),
pay AS (SELECT order_id, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM market_payments) GROUP BY 1)
SELECT o.order_id,
       CAST(coalesce(i.p, 0) + coalesce(i.f, 0) AS DECIMAL(23,2)) AS items_total,
       CAST(coalesce(pay.v, 0) AS DECIMAL(22,2)) AS paid_total,
       CAST(coalesce(pay.v, 0) - (coalesce(i.p, 0) + coalesce(i.f, 0)) AS DECIMAL(24,2)) AS difference
FROM market_orders o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN pay ON pay.order_id = o.order_id
"""


def run_order_payment_reconciliation(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return order_payment_reconciliation(
        read_export(spark, dataset_dir, "market_orders"),
        read_export(spark, dataset_dir, "market_order_items"),
        read_export(spark, dataset_dir, "market_payments"),
    )
