"""Which delivered orders are likely to get a bad review, learned from those that have one.

Late deliveries, long waits and what was bought say most of it. A logistic regression weighs
them; it is saved, so that later orders can be rated without learning again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.timestamps import strict_timestamp
from marketstar.session import work_dir
from marketstar.sources.exports import read_export

LOW_SCORE = 2
DAY = 86400.0
MEASURES = ["late", "days_late", "days_early", "days_to_deliver", "days_to_ship", "items", "sellers", "price", "freight", "no_estimate", "no_carrier_date"]


def delivered_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order with a valid delivery date, with what its risk rests on; none of it is null."""
    basket = items.distinct().groupBy("order_id").agg(
        F.count("*").alias("items"), F.count_distinct("seller_id").alias("sellers"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight")
    )
    dates = {
        "bought": "order_purchase_timestamp",
        "shipped": "order_delivered_carrier_date",
        "delivered": "order_delivered_customer_date",
        "promised": "order_estimated_delivery_date",
    }
    at = {name: strict_timestamp(column).cast("timestamp").cast("double") for name, column in dates.items()}
    known = orders.withColumns(at).where("delivered is not null").join(basket, "order_id", "left")
    # Long tails are flattened, and a missing date counts as neither late nor early.
    days = lambda a, b: F.coalesce(F.log1p(F.greatest((F.col(a) - F.col(b)) / DAY, F.lit(0.0))), F.lit(0.0))
    size = lambda c: F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    measures = {
        "late": F.coalesce(F.col("delivered") > F.col("promised"), F.lit(False)).cast("double"),
        "days_late": days("delivered", "promised"),
        "days_early": days("promised", "delivered"),
        "days_to_deliver": days("delivered", "bought"),
        "days_to_ship": days("shipped", "bought"),
        **{c: size(c) for c in ("items", "sellers", "price", "freight")},
        "no_estimate": F.col("promised").isNull().cast("double"),
        "no_carrier_date": F.col("shipped").isNull().cast("double"),
    }
    return known.select("order_id", *[measures[m].alias(m) for m in MEASURES])


def learn_review_risk(delivered: DataFrame, reviews: DataFrame) -> PipelineModel:
    """Learn from the orders that have a score; an order is low if its lowest one is 1 or 2."""
    scores = reviews.groupBy("order_id").agg(F.min("review_score").alias("score")).where("score is not null")
    labelled = delivered.join(scores, "order_id").withColumn("low", (F.col("score") <= LOW_SCORE).cast("double"))
    steps = [
        VectorAssembler(inputCols=MEASURES, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="scaled"),
        LogisticRegression(featuresCol="scaled", labelCol="low", regParam=1e-3),
    ]
    return Pipeline(stages=steps).fit(labelled)


def rate_orders(delivered: DataFrame, model: PipelineModel) -> DataFrame:
    """``order_id`` and ``risk``, the chance from 0 to 1 that the order is low."""
    return model.transform(delivered).select("order_id", vector_to_array("probability")[1].alias("risk"))


def run_low_review_risk(spark: SparkSession, dataset_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn from reviewed orders, save the model to ``model_dir``, and rate every delivered order.

    Orders whose id ends in 0, 1, 2 or 3 are held out, so that the risk can be tested on them.
    """
    model_dir = model_dir or work_dir(spark, "review-risk")
    orders, items, reviews = (read_export(spark, dataset_dir, f"market_{n}") for n in ("orders", "order_items", "reviews"))
    delivered = delivered_orders(orders, items)
    learn_review_risk(delivered.where(~F.col("order_id").rlike("[0-3]$")), reviews).write().overwrite().save(model_dir)
    return rate_orders(delivered, PipelineModel.load(model_dir))
