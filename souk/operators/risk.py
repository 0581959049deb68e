"""Refund risk: learn from past refunds how likely a placed order is refunded.

Features are built per placed order with DataFrame aggregations (basket
value and shape, catalogue attributes, timing, the customer's earlier
orders and refunds), a Spark ML logistic regression is fitted on the orders
before a time cut-off and every placed order is scored. Training and scoring
are distributed; nothing is collected to the driver but the fitted
coefficients. The features are stored first: fitting reads them many times, and
their joins and windows would otherwise run again for each step.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import KNOWN_STATUSES
from souk.plans.analytics import distinct_cart_rows
from souk.session import fresh_location
from souk.sources.store import table_location, write_table
from souk.sources.tables import Tables

NUMERIC_FEATURES = ("log_value", "units", "lines", "categories", "sellers", "max_price",
                    "no_seller_share", "mean_weight", "no_weight_share", "hour",
                    "prior_orders", "prior_refund_rate", "ship_delay_days", "has_shipping")
CATEGORICAL_FEATURES = ("gender_key", "status_key", "weekday")


def order_features(t: Tables) -> DataFrame:
    """One row per placed order with its features and ``label`` (refunded or not)."""
    orders = t.shop_orders.where(F.col("order_time").isNotNull())
    # Lines are sent by product and then by order, unaggregated: nearly every line differs, so
    # hash tables of them before a shuffle only fill memory and spill.
    carts = t.shopping_carts.where(F.col("amount").isNotNull()).repartition("product_id")
    lines = (distinct_cart_rows(carts)
             .join(t.products.select("product_id", "price", "weight", "category_id"),
                   "product_id", "left")
             .select("order_id", "seller_id", "amount", "price", "weight", "category_id"))
    basket = lines.repartition("order_id").groupBy("order_id").agg(
        F.sum(F.col("amount") * F.col("price")).cast("double").alias("value"),
        F.sum("amount").cast("double").alias("units"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.size(F.collect_set("category_id")).cast("double").alias("categories"),
        F.size(F.collect_set("seller_id")).cast("double").alias("sellers"),
        F.max("price").cast("double").alias("max_price"),
        F.avg(F.col("seller_id").isNull().cast("double")).alias("no_seller_share"),
        F.avg(F.col("weight").cast("double")).alias("mean_weight"),
        F.avg(F.col("weight").isNull().cast("double")).alias("no_weight_share"))
    refunded = t.refunds.select("order_id").distinct().withColumn("label", F.lit(1.0))
    status_key = F.when(F.col("status").isin(*KNOWN_STATUSES), F.col("status")).otherwise("OTHER")
    gender_key = F.when(F.col("gender").isin("M", "F"), F.col("gender")).otherwise("OTHER")
    base = (orders.join(basket, "order_id", "left")
            .join(refunded, "order_id", "left")
            .join(t.customers.select("customer_id", "gender"), "customer_id", "left")
            .select("order_id", "customer_id", "order_time",
                    F.coalesce("label", F.lit(0.0)).alias("label"),
                    F.log1p(F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0)))
                    .alias("log_value"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in
                      ("units", "lines", "categories", "sellers", "max_price",
                       "no_seller_share", "mean_weight", "no_weight_share")],
                    F.hour("order_time").cast("double").alias("hour"),
                    F.weekday("order_time").cast("string").alias("weekday"),
                    status_key.alias("status_key"), gender_key.alias("gender_key"),
                    (F.timestamp_diff("SECOND", F.col("order_time"), F.col("shipping_time"))
                     / 86400.0).alias("_delay")))
    base = base.select("*", F.coalesce("_delay", F.lit(0.0)).alias("ship_delay_days"),
                       F.col("_delay").isNotNull().cast("double").alias("has_shipping")
                       ).drop("_delay")
    # The customer's earlier orders and refunds; orders of one customer are few.
    earlier = (Window.partitionBy("customer_id").orderBy("order_time", "order_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    prior_orders = F.count(F.lit(1)).over(earlier)
    prior_refunds = F.coalesce(F.sum("label").over(earlier), F.lit(0.0))
    return base.select(
        "*", prior_orders.cast("double").alias("prior_orders"),
        F.when(prior_orders > 0, prior_refunds / prior_orders).otherwise(0.0)
        .alias("prior_refund_rate"))


def refund_model(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Encoding, scaling and a regularised logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES,
                                           *[f"{c}_vec" for c in CATEGORICAL_FEATURES]],
                                outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


def time_cutoff(features: DataFrame, train_share: float = 0.8) -> object:
    """The order time before which orders train the model."""
    seconds = features.select(F.unix_micros(F.col("order_time").cast("timestamp"))
                              .cast("double").alias("t"))
    q = seconds.approxQuantile("t", [train_share], 0.001)
    return q[0] if q else None


def fit_and_score(features: DataFrame, train_share: float = 0.8,
                  reg_param: float = 0.01) -> tuple[DataFrame, PipelineModel, float | None]:
    """Fit on the earliest ``train_share`` of orders; score every order.

    Returns the scored orders, the model and the area under the ROC curve on
    the held-out later orders (None when they hold a single class).
    """
    location = fresh_location(features.sparkSession, "refund_risk")
    features = write_table(features, location, "order_features")
    cut = time_cutoff(features, train_share)
    t_col = F.unix_micros(F.col("order_time").cast("timestamp")).cast("double")
    flagged = features.withColumn("in_training", t_col <= F.lit(cut))
    # A model just fitted holds its training summary and with it the session, which can't be
    # sent to tasks once the session has observed a table. The stored model has no summary.
    refund_model(reg_param).fit(flagged.where("in_training")).save(table_location(location, "model"))
    model = PipelineModel.load(table_location(location, "model"))
    scored = model.transform(flagged).withColumn(
        "refund_score", vector_to_array(F.col("probability"))[1])
    held_out = scored.where(~F.col("in_training"))
    classes = held_out.select("label").distinct().count()
    auc = None
    if classes == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(held_out)
    return scored, model, auc


def refund_risk_scores(t: Tables) -> DataFrame:
    """Every placed order with its learned refund probability."""
    scored, _, _ = fit_and_score(order_features(t))
    return scored.select("order_id", "customer_id", "order_time", "refund_score",
                         (F.col("label") == 1.0).alias("refunded"), "in_training")
