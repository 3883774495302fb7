"""The star schema: five dimensions around an item-grain order fact.

* ``customer_dim``, ``seller_dim``: one row per key, text exactly as stored.
* ``category_dim``: every category name in use or translated, with its English name.
* ``product_dim``: products with their translated category.
* ``review_dim``: one row per review id, dates parsed strictly.
* ``order_fact``: one row per distinct item row of a known order, plus one row (null
  item fields) per order without items, carrying direct keys to every dimension.

Reviews are many per order, so they are reduced to the latest one per order *before*
joining; joining raw reviews to items would repeat item rows and inflate revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.timestamps import strict_timestamp
from marketstar.operators.latest import best_per_key
from marketstar.operators.lookup import look_up
from marketstar.operators.quality import union_all
from marketstar.plans.result_sql import strict_ts
from marketstar.schemas import ORDER_DATE_FIELDS
from marketstar.session import work_dir
from marketstar.sources.exports import read_export
from marketstar.sources.store import read_table_at, write_warehouse_table

# ------------------------------------------------------------------- dimensions


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer record, text as stored."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


CUSTOMER_DIMENSION_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM market_customers
"""


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """One row per seller, text as stored."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


SELLER_DIMENSION_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM market_sellers
"""


def category_dimension(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every non-null category name in the translation list or in use, with its English name."""
    names = (
        categories.select("product_category_name")
        .unionByName(products.select("product_category_name"))
        .where(F.col("product_category_name").isNotNull())
        .distinct()
    )
    return names.join(categories, "product_category_name", "left").select(
        "product_category_name", "product_category_name_english"
    )


CATEGORY_DIMENSION_SQL = """
WITH n AS (
  SELECT product_category_name FROM category_names
  UNION SELECT product_category_name FROM market_products)
SELECT n.product_category_name, c.product_category_name_english
FROM n LEFT JOIN category_names c USING (product_category_name)
WHERE n.product_category_name IS NOT NULL
"""


def product_category_translate(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with the English name of its category (null when untranslated)."""
    return products.select("product_id", "product_category_name").join(
        categories, "product_category_name", "left"
    ).select("product_id", "product_category_name", "product_category_name_english")


PRODUCT_CATEGORY_TRANSLATE_SQL = """
SELECT p.product_id, p.product_category_name, c.product_category_name_english
FROM market_products p LEFT JOIN category_names c USING (product_category_name)
"""


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product with every figure and the translated category."""
    return products.join(categories, "product_category_name", "left").select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


PRODUCT_DIMENSION_SQL = """
SELECT p.product_id, p.product_category_name, c.product_category_name_english,
       CAST(p.product_name_lenght AS INTEGER) AS product_name_lenght,
       CAST(p.product_description_lenght AS INTEGER) AS product_description_lenght,
       CAST(p.product_photos_qty AS INTEGER) AS product_photos_qty,
       CAST(p.product_weight_g AS INTEGER) AS product_weight_g,
       CAST(p.product_length_cm AS INTEGER) AS product_length_cm,
       CAST(p.product_height_cm AS INTEGER) AS product_height_cm,
       CAST(p.product_width_cm AS INTEGER) AS product_width_cm
FROM market_products p LEFT JOIN category_names c USING (product_category_name)
"""


def review_dimension(reviews: DataFrame) -> DataFrame:
    """One row per review id.

    Values come from the row with the greatest creation text, then answer text (null
    lowest), then order id; ``order_count`` is the number of orders carrying the id.
    """
    picked = reviews.groupBy("review_id").agg(
        F.max(
            F.struct(
                "review_creation_date",
                "review_answer_timestamp",
                "order_id",
                "review_score",
                "review_comment_title",
                "review_comment_message",
            )
        ).alias("_r"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return picked.select(
        "review_id",
        F.col("_r.review_score").alias("review_score"),
        F.col("_r.review_comment_title").alias("review_comment_title"),
        F.col("_r.review_comment_message").alias("review_comment_message"),
        strict_timestamp(F.col("_r.review_creation_date")).alias("review_creation_date"),
        strict_timestamp(F.col("_r.review_answer_timestamp")).alias("review_answer_timestamp"),
        "order_count",
    )


REVIEW_DIMENSION_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY review_id
      ORDER BY review_creation_date DESC, review_answer_timestamp DESC NULLS LAST, order_id DESC) AS rn,
    count(DISTINCT order_id) OVER (PARTITION BY review_id) AS order_count
  FROM market_reviews)
SELECT review_id, review_score, review_comment_title, review_comment_message,
       {strict_ts('review_creation_date')} AS review_creation_date,
       {strict_ts('review_answer_timestamp')} AS review_answer_timestamp, order_count
FROM r WHERE rn = 1
"""


# ------------------------------------------------------------------------ fact


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """The review id of each order's latest review (creation text, then review id)."""
    return best_per_key(
        reviews, ["order_id"], [F.col("review_creation_date"), F.col("review_id")], ["review_id"]
    )


def ordered_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with its items: the order fact without reviews and categories.

    Repeated item rows count once; items of unknown orders are left out; an order
    without items keeps one row with null item fields.
    """
    order_side = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[strict_timestamp(c).alias(c) for c in ORDER_DATE_FIELDS],
    )
    # Distinct over every item column: exact repeats count once, and are combined before
    # the shuffle however many one order has.
    item_side = items.distinct().select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    return order_side.join(item_side, "order_id", "left")


def order_fact(orders: DataFrame, items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """The item-grain order fact with direct keys to every dimension.

    The order side, the items and the reduced reviews all join on order_id, so they
    share one hash partitioning.
    """
    reviewed = ordered_items(orders, items).join(latest_review_per_order(reviews), "order_id", "left")
    fact = look_up(reviewed, products.select("product_id", "product_category_name"), "product_id", spread="order_id")
    return fact.select(
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        "product_category_name",
        "review_id",
        "price",
        "freight_value",
        "order_status",
        *ORDER_DATE_FIELDS,
    )


ORDER_FACT_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM market_order_items),
r AS (SELECT order_id, arg_max(review_id, (review_creation_date, review_id)) AS review_id
      FROM market_reviews GROUP BY order_id)
SELECT o.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
       p.product_category_name, r.review_id, i.price, i.freight_value, o.order_status,
       {strict_ts('o.order_purchase_timestamp')} AS order_purchase_timestamp,
       {strict_ts('o.order_approved_at')} AS order_approved_at,
       {strict_ts('o.order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {strict_ts('o.order_delivered_customer_date')} AS order_delivered_customer_date,
       {strict_ts('o.order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM market_orders o
LEFT JOIN i ON i.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id
LEFT JOIN market_products p ON p.product_id = i.product_id
"""


def order_fact_enriched(
    fact: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    categories: DataFrame,
    reviews_dim: DataFrame,
) -> DataFrame:
    """The fact with customer, seller, category and review attributes, one hop each.

    Every lookup key is unique in its table, so no fact row repeats. Rows without a
    seller, category or review are spread by their order; AQE splits a hot seller.
    """
    rows = fact.join(customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left")
    rows = look_up(rows, sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", spread="order_id")
    rows = look_up(rows, categories, "product_category_name", spread="order_id")
    rows = look_up(rows, reviews_dim.select("review_id", "review_score"), "review_id", spread="order_id")
    return rows.select(
        *fact.columns,
        "customer_city",
        "customer_state",
        "seller_city",
        "seller_state",
        "product_category_name_english",
        "review_score",
    )


ORDER_FACT_ENRICHED_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
rd AS (
  SELECT review_id, review_score FROM (
    SELECT review_id, review_score, row_number() OVER (PARTITION BY review_id
        ORDER BY review_creation_date DESC, review_answer_timestamp DESC NULLS LAST, order_id DESC) AS rn
    FROM market_reviews) WHERE rn = 1)
SELECT f.*, c.customer_city, c.customer_state, s.seller_city, s.seller_state,
       cn.product_category_name_english, rd.review_score
FROM f
LEFT JOIN market_customers c ON c.customer_id = f.customer_id
LEFT JOIN market_sellers s ON s.seller_id = f.seller_id
LEFT JOIN category_names cn ON cn.product_category_name = f.product_category_name
LEFT JOIN rd ON rd.review_id = f.review_id
"""


# ---------------------------------------------------------------- dataset jobs


def _fact_inputs(spark: SparkSession, dataset_dir: str) -> tuple[DataFrame, ...]:
    return tuple(
        read_export(spark, dataset_dir, name)
        for name in ("market_orders", "market_order_items", "market_products", "market_reviews")
    )


def fact_from(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The order fact built from a dataset folder's exports."""
    return order_fact(*_fact_inputs(spark, dataset_dir))


def ordered_items_from(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Orders with their items, for reports that need neither categories nor reviews."""
    return ordered_items(*(read_export(spark, dataset_dir, name) for name in ("market_orders", "market_order_items")))


# Tables whose rows are replaced by key later.
TABLE_KEYS = {"order_fact": "order_id"}


def written_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as warehouse table ``name`` under ``root`` (a fresh folder when not
    given), replacing earlier contents, and return the table as written."""
    path = write_warehouse_table(df, root or work_dir(spark, "warehouse"), name, key=TABLE_KEYS.get(name))
    return read_table_at(spark, path)


def run_customer_dimension(spark: SparkSession, dataset_dir: str, root: str | None = None) -> DataFrame:
    dim = customer_dimension(read_export(spark, dataset_dir, "market_customers"))
    return written_table(spark, dim, "customer_dim", root)


def run_seller_dimension(spark: SparkSession, dataset_dir: str, root: str | None = None) -> DataFrame:
    dim = seller_dimension(read_export(spark, dataset_dir, "market_sellers"))
    return written_table(spark, dim, "seller_dim", root)


def run_category_dimension(spark: SparkSession, dataset_dir: str, root: str | None = None) -> DataFrame:
    dim = category_dimension(
        read_export(spark, dataset_dir, "category_names"), read_export(spark, dataset_dir, "market_products")
    )
    return written_table(spark, dim, "category_dim", root)


def run_product_dimension(spark: SparkSession, dataset_dir: str, root: str | None = None) -> DataFrame:
    dim = product_dimension(
        read_export(spark, dataset_dir, "market_products"), read_export(spark, dataset_dir, "category_names")
    )
    return written_table(spark, dim, "product_dim", root)


def run_product_category_translate(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return product_category_translate(
        read_export(spark, dataset_dir, "market_products"), read_export(spark, dataset_dir, "category_names")
    )


def run_review_dimension(spark: SparkSession, dataset_dir: str, root: str | None = None) -> DataFrame:
    dim = review_dimension(read_export(spark, dataset_dir, "market_reviews"))
    return written_table(spark, dim, "review_dim", root)


def run_order_fact(spark: SparkSession, dataset_dir: str, root: str | None = None) -> DataFrame:
    return written_table(spark, fact_from(spark, dataset_dir), "order_fact", root)


def run_order_fact_enriched(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return order_fact_enriched(
        fact_from(spark, dataset_dir),
        read_export(spark, dataset_dir, "market_customers"),
        read_export(spark, dataset_dir, "market_sellers"),
        read_export(spark, dataset_dir, "category_names"),
        review_dimension(read_export(spark, dataset_dir, "market_reviews")),
    )


# ------------------------------------------------------------------- warehouse

WAREHOUSE_TABLES = ("customer_dim", "product_dim", "seller_dim", "review_dim", "category_dim", "order_fact")


def star_tables(spark: SparkSession, dataset_dir: str) -> dict[str, DataFrame]:
    """The six star tables of a dataset folder, by warehouse table name."""
    orders, items, products, reviews = _fact_inputs(spark, dataset_dir)
    categories = read_export(spark, dataset_dir, "category_names")
    return {
        "customer_dim": customer_dimension(read_export(spark, dataset_dir, "market_customers")),
        "product_dim": product_dimension(products, categories),
        "seller_dim": seller_dimension(read_export(spark, dataset_dir, "market_sellers")),
        "review_dim": review_dimension(reviews),
        "category_dim": category_dimension(categories, products),
        "order_fact": order_fact(orders, items, products, reviews),
    }


def write_star(
    tables: dict[str, DataFrame], root: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> dict[str, str]:
    """Write each star table under ``root``, replacing earlier contents. Returns paths.

    ``options`` go to the writer of every table, such as the ``url`` of ``fmt='jdbc'``.
    """
    return {name: write_warehouse_table(df, root, name, fmt, options, TABLE_KEYS.get(name)) for name, df in tables.items()}


def written_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows per written table, counted from the written files."""
    return union_all(
        [
            read_table_at(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, path in paths.items()
        ]
    )


def run_build_star_warehouse(spark: SparkSession, dataset_dir: str, root: str | None = None) -> DataFrame:
    """Build the star and write it as six warehouse tables; returns rows written per table."""
    target = root or work_dir(spark, "warehouse")
    paths = write_star(star_tables(spark, dataset_dir), target)
    return written_row_counts(spark, paths)


BUILD_STAR_WAREHOUSE_SQL = f"""
SELECT 'customer_dim' AS table_name, (SELECT count(*) FROM ({CUSTOMER_DIMENSION_SQL})) AS row_count
UNION ALL SELECT 'product_dim', (SELECT count(*) FROM ({PRODUCT_DIMENSION_SQL}))
UNION ALL SELECT 'seller_dim', (SELECT count(*) FROM ({SELLER_DIMENSION_SQL}))
UNION ALL SELECT 'review_dim', (SELECT count(*) FROM ({REVIEW_DIMENSION_SQL}))
UNION ALL SELECT 'category_dim', (SELECT count(*) FROM ({CATEGORY_DIMENSION_SQL}))
UNION ALL SELECT 'order_fact', (SELECT count(*) FROM ({ORDER_FACT_SQL}))
"""
