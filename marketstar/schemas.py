"""Declared schemas of the marketplace entities and of topic records.

One ``StructType`` per entity is shared by every reader, encoder and decoder, so a
CSV file, a Parquet export and a JSON message of the same entity always bind the same
columns with the same types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The eight fields of an order, in export and message order.
ORDER_FIELDS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# The five lifecycle dates of an order, kept as text in exports and messages.
ORDER_DATE_FIELDS = ORDER_FIELDS[3:]

ORDERS = _struct(*[(name, S) for name in ORDER_FIELDS])

CUSTOMERS = _struct(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

ORDER_ITEMS = _struct(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", S),
    ("price", MONEY),
    ("freight_value", MONEY),
)

PAYMENTS = _struct(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", MONEY),
)

REVIEWS = _struct(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", S),
    ("review_answer_timestamp", S),
)

# Column names are spelled as the marketplace's export spells them.
PRODUCTS = _struct(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", I),
    ("product_description_lenght", I),
    ("product_photos_qty", I),
    ("product_weight_g", I),
    ("product_length_cm", I),
    ("product_height_cm", I),
    ("product_width_cm", I),
)

SELLERS = _struct(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", S),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

CATEGORIES = _struct(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

# One record of a message topic, as a broker (or the file topic log) stores it.
TOPIC_RECORD = _struct(
    ("topic", S),
    ("partition", I),
    ("offset", L),
    ("timestamp", T.TimestampType()),
    ("key", S),
    ("value", S),
)

# A message ready to publish: topic, key and JSON value.
MESSAGE = _struct(("topic", S), ("key", S), ("value", S))

# Payload of an order_payment message; payment_value arrives as a JSON number.
PAYMENT_PAYLOAD_FIELDS = [
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
]


@dataclass(frozen=True)
class Entity:
    """An exported entity: its table name, schema, topic and message key column."""

    name: str
    schema: T.StructType
    topic: str
    key: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Entity registry. Topic names and message keys per entity.
ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in [
        Entity("market_customers", CUSTOMERS, "customer", "customer_id"),
        Entity("market_geolocation", GEOLOCATION, "geo", "geolocation_zip_code_prefix"),
        Entity("market_order_items", ORDER_ITEMS, "order_item", "order_id"),
        Entity("market_payments", PAYMENTS, "order_payment", "order_id"),
        Entity("market_reviews", REVIEWS, "order_review", "review_id"),
        Entity("market_orders", ORDERS, "order", "order_id"),
        Entity("market_products", PRODUCTS, "product", "product_id"),
        Entity("market_sellers", SELLERS, "seller", "seller_id"),
        Entity("category_names", CATEGORIES, "category", "product_category_name"),
    ]
}

ORDER_TOPIC = ENTITIES["market_orders"].topic
PAYMENT_TOPIC = ENTITIES["market_payments"].topic
TOPIC_LOG_TABLE = "order_topic"
