"""Predictive models on Spark ML: late deliveries, low review scores, repeat purchases,
customer segments and lifetime-value forecasts.

Features are built with DataFrame aggregations per order or per person (map-
side partial aggregates, joins on keys) and the models are Spark ML
estimators, so fitting and scoring are distributed. Fitting reads its rows many
times, so features are stored once instead of being joined again for each pass.
Splits are by time: a model never sees rows from the period it is scored on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_days
from marketlens.operators.facts import delivered, order_payment_totals, with_people
from marketlens.session import new_run_id, saved, shared_folder
from marketlens.sources.tables import load_tables

SPLIT_DATE = "2023-01-01"
SEED = 7


@dataclass
class FittedModel:
    """A fitted pipeline, its held-out scores and held-out quality figure."""

    model: PipelineModel
    scores: DataFrame
    metric_name: str
    metric: float | None


def _save(spark: SparkSession, fitted: FittedModel, name: str) -> str:
    """Save the fitted pipeline and its held-out metric under the shared model folder."""
    path = f"{shared_folder(spark, 'models')}/{name}/run={new_run_id()}"
    fitted.model.write().save(f"{path}/model")
    spark.createDataFrame(
        [(name, fitted.metric_name, fitted.metric)], "model string, metric string, value double"
    ).coalesce(1).write.parquet(f"{path}/metrics")
    return path


def _num(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("double"), F.lit(0.0))


def order_features(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    products: DataFrame | None = None,
    payments: DataFrame | None = None,
) -> DataFrame:
    """Per order: basket, sellers, route, promise, calendar and approval time.

    ``products`` adds the basket's weight and ``payments`` how it was paid.
    """
    lines = items.select("order_id", "product_id", "seller_id", "price", "freight_value").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    weight = []
    if products is not None:
        lines = lines.join(products.select("product_id", "product_weight_g"), "product_id", "left")
        weight = [F.sum("product_weight_g").alias("weight_g")]
    states = customers.select("customer_id", "customer_state")
    basket = (
        lines.join(orders.select("order_id", "customer_id"), "order_id")
        .join(states, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_distinct("seller_id").alias("n_sellers"),
            F.sum("price").alias("goods"),
            F.sum("freight_value").alias("freight"),
            *weight,
            F.count_if(F.upper(F.trim("seller_state")) != F.upper(F.trim("customer_state"))).alias(
                "cross_state_items"
            ),
        )
    )
    ts = F.col("order_purchase_timestamp")
    base = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        ts,
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "order_approved_at",
        calendar_days("order_estimated_delivery_date", ts).alias("promised_days"),
        F.month(ts).alias("month"),
        F.weekday(ts).alias("weekday"),
        F.hour(ts).alias("hour"),
        (F.timestamp_diff("MINUTE", ts, F.col("order_approved_at")) / 60.0).alias("approval_hours"),
    )
    out = base.join(basket, "order_id", "left")
    if payments is not None:
        pay = payments.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("payment_value").alias("paid"),
            F.max("payment_installments").alias("max_installments"),
            F.count_if(F.col("payment_type") == "voucher").alias("voucher_rows"),
        )
        out = out.join(pay, "order_id", "left")
    return out


# Known at the moment of purchase.
PURCHASE_FEATURES = [
    "promised_days",
    "month",
    "weekday",
    "hour",
    "n_items",
    "n_sellers",
    "goods",
    "freight",
    "cross_state_items",
]


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select("*", *[_num(c).alias(f"f_{c}") for c in features])


def _classifier(features: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in features], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def _p_true() -> Column:
    return vector_to_array(F.col("probability"))[1]


def fit_late_delivery_classifier(
    orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame
) -> FittedModel:
    """Logistic model of arriving after the estimated date, from purchase-time features.

    Trained on delivered orders bought before the split date; scored on every
    order bought on or after it.
    """
    features = [*PURCHASE_FEATURES, "weight_g"]
    ts = F.col("order_purchase_timestamp")
    done = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull() & F.col(
        "order_estimated_delivery_date"
    ).isNotNull()
    late = calendar_days("order_delivered_customer_date", "order_estimated_delivery_date") > 0
    feats = order_features(orders, items, sellers, customers, products).select(
        "order_id", ts, F.when(done, late.cast("double")).alias("label"), *features
    )
    feats = _assembled(saved(feats), features)
    labelled = feats.where(F.col("label").isNotNull())
    train = labelled.where(ts < F.lit(SPLIT_DATE).cast("timestamp_ntz"))
    model = _classifier(features).fit(train)
    later = feats.where(ts >= F.lit(SPLIT_DATE).cast("timestamp_ntz"))
    scored = model.transform(later).select("order_id", _p_true().alias("p_late"))
    held_out = model.transform(labelled.where(ts >= F.lit(SPLIT_DATE).cast("timestamp_ntz")))
    auc = _auc(held_out)
    return FittedModel(model, scored, "areaUnderROC", auc)


def _auc(predictions: DataFrame) -> float | None:
    if predictions.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(predictions)


REVIEW_FEATURES = PURCHASE_FEATURES + [
    "approval_hours",
    "delay_days",
    "delivery_days",
    "late",
    "undelivered",
    "n_payments",
    "paid",
    "max_installments",
    "voucher_rows",
]


def fit_low_review_score_model(
    reviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
) -> FittedModel:
    """Logistic model of a low review score (1 or 2) from the order, its items, payments and route.

    Examples are distinct scored reviews of delivered orders; reviews created
    before the split date train, later ones are scored. No feature comes from
    the review row itself.
    """
    feats = order_features(orders, items, sellers, customers, payments=payments).withColumn(
        "delay_days", calendar_days("order_delivered_customer_date", "order_estimated_delivery_date")
    ).withColumn(
        "delivery_days", calendar_days("order_delivered_customer_date", "order_purchase_timestamp")
    ).withColumn("late", (F.col("delay_days") > 0).cast("int")).withColumn(
        "undelivered", F.col("order_delivered_customer_date").isNull().cast("int")
    )
    feats = feats.where(F.col("order_status") == "delivered").select("order_id", *REVIEW_FEATURES)
    examples = (
        reviews.distinct()
        .where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score", "review_creation_date")
        .join(feats, "order_id")
        .withColumn("label", (F.col("review_score") <= 2).cast("double"))
    )
    examples = _assembled(saved(examples), REVIEW_FEATURES)
    split = F.lit(SPLIT_DATE).cast("timestamp_ntz")
    train = examples.where(F.col("review_creation_date") < split)
    later = examples.where(F.col("review_creation_date") >= split)
    model = _classifier(REVIEW_FEATURES).fit(train)
    held_out = model.transform(later)
    auc = _auc(held_out)
    scores = (
        held_out.select("review_id", "order_id", _p_true().alias("p_low"))
        .groupBy("review_id", "order_id")
        .agg(F.avg("p_low").alias("p_low"))
    )
    return FittedModel(model, scores, "areaUnderROC", auc)


def person_purchases(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each purchase of a known person that was not canceled: who bought, when, and what was paid."""
    timed = orders.where(F.col("order_purchase_timestamp").isNotNull() & (F.col("order_status") != "canceled"))
    people = with_people(timed.select("order_id", "customer_id", "order_purchase_timestamp"), customers)
    totals = order_payment_totals(payments).select("order_id", "payment_total")
    return (
        people.where(F.col("customer_unique_id").isNotNull())
        .join(totals, "order_id", "left")
        .select("customer_unique_id", "order_purchase_timestamp", "payment_total")
    )


def person_history(purchases: DataFrame, orders: DataFrame, until: Column | None = None) -> DataFrame:
    """Per person: recency (days before ``until``), frequency, spend and tenure of their purchases.

    Without ``until``, days count back from the day after the newest of the ``orders``.
    """
    if until is not None:
        purchases = purchases.where(F.col("order_purchase_timestamp") < until)
    per_person = purchases.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("payment_total"), F.lit(0)).alias("monetary"),
    )
    if until is None:
        kept = orders.where(F.col("order_status") != "canceled")
        end = kept.agg(F.date_add(F.max(F.to_date("order_purchase_timestamp")), 1).alias("_until"))
        # One row (the day after the newest purchase), broadcast beside every person.
        per_person = per_person.crossJoin(F.broadcast(end))
    else:
        per_person = per_person.withColumn("_until", F.to_date(until))
    return per_person.select(
        "customer_unique_id",
        F.datediff("_until", F.to_date("_last")).alias("recency_days"),
        "frequency",
        "monetary",
        F.datediff("_until", F.to_date("_first")).alias("tenure_days"),
    )


def customer_kmeans_segments(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, k: int = 5
) -> DataFrame:
    """Five segments of buying people by k-means on log-scaled recency, frequency and spend."""
    people = saved(person_history(person_purchases(customers, orders, payments), orders))
    logged = people.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("f_r"),
        F.log1p(F.col("frequency").cast("double")).alias("f_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_r", "f_f", "f_m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        "customer_unique_id",
        F.col("segment").cast("int").alias("segment"),
        "recency_days",
        "frequency",
        F.col("monetary").cast("decimal(20,2)").alias("monetary"),
    )


CLV_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days"]


def fit_clv_forecast(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, horizon_months: int = 12
) -> FittedModel:
    """Gradient-boosted forecast of each person's payments over the next ``horizon_months``.

    Trained on history up to ``horizon_months`` before the last purchase, with the
    payments of the following window as the target; then applied to each person's
    full history to forecast the window after the data. The error comes from a model
    trained one window earlier and checked on the last one, which it never saw; it is
    None if the data do not reach back that far.
    """
    purchases = saved(person_purchases(customers, orders, payments))
    ts = F.col("order_purchase_timestamp")
    last = orders.agg(F.max(ts).cast("string").alias("_last")).first()["_last"]

    def examples(windows_back: int) -> DataFrame:
        """Histories up to some windows before the last purchase, labelled with the payments of the next window."""
        start, end = (F.add_months(F.lit(last).cast("timestamp_ntz"), -horizon_months * n).cast("timestamp_ntz") for n in (windows_back, windows_back - 1))
        inside = (ts >= start) & (ts < end if windows_back > 1 else F.lit(True))
        future = purchases.where(inside).groupBy("customer_unique_id").agg(F.sum("payment_total").alias("_future"))
        before = person_history(purchases, orders, until=start)
        return _assembled(saved(before.join(future, "customer_unique_id", "left").withColumn("label", _num("_future"))), CLV_FEATURES)

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"f_{c}" for c in CLV_FEATURES], outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=SEED),
        ]
    )
    earlier, latest = examples(2), examples(1)
    rmse = None
    if not earlier.isEmpty():
        rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(pipeline.fit(earlier).transform(latest))
    model = pipeline.fit(latest)
    now = _assembled(person_history(purchases, orders), CLV_FEATURES)
    forecast = model.transform(now).select(
        "customer_unique_id",
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("forecast_12m"),
    )
    return FittedModel(model, forecast, "rmse", rmse)


def fit_repeat_purchase_propensity(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    horizon_months: int = 6,
) -> FittedModel:
    """Logistic model of a second order within ``horizon_months`` of a person's first order.

    People whose first order leaves a full horizon before the end of the data
    train the model. Scored are the one-time buyers whose horizon is still open, so
    nobody is both. The metric comes from a model fitted on the earlier four fifths
    of the training period's buyers and checked on the later ones. Features describe the
    first order: value, basket, payment, delivery and its review score.
    """
    ts = F.col("order_purchase_timestamp")
    timed = with_people(
        orders.where(ts.isNotNull()).select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            calendar_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_days"),
            calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        ),
        customers,
    ).where(F.col("customer_unique_id").isNotNull())
    # The first two orders tell all that is needed of a person; others are dropped before the shuffle.
    by_person = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    early = timed.withColumn("_n", F.row_number().over(by_person)).where(F.col("_n") <= 2)
    of_first = lambda c: F.min(F.when(F.col("_n") == 1, F.col(c)))
    firsts = early.groupBy("customer_unique_id").agg(
        of_first("order_id").alias("order_id"),
        of_first("order_purchase_timestamp").alias("_first_ts"),
        of_first("delay_days").alias("delay_days"),
        of_first("delivery_days").alias("delivery_days"),
        F.min(F.when(F.col("_n") == 2, ts)).alias("_second_ts"),
    )
    pay = order_payment_totals(payments).select("order_id", "payment_total", "payment_rows")
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("goods"), F.sum("freight_value").alias("freight")
    )
    score = reviews.distinct().groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    feats_cols = ["payment_total", "payment_rows", "n_items", "goods", "freight", "review_score",
                  "delay_days", "delivery_days", "month"]
    in_time = F.col("_second_ts") <= F.add_months(F.col("_first_ts"), horizon_months)
    frame = (
        firsts.join(pay, "order_id", "left")
        .join(basket, "order_id", "left")
        .join(score, "order_id", "left")
        .withColumn("month", F.month("_first_ts"))
        .withColumn("label", F.coalesce(in_time, F.lit(False)).cast("double"))
    )
    frame = saved(frame.select("customer_unique_id", "_first_ts", "_second_ts", "label", *feats_cols))
    frame = _assembled(frame, feats_cols)
    data_end = orders.agg(F.max(ts).cast("string").alias("_end")).first()["_end"]
    over = F.add_months(F.col("_first_ts"), horizon_months) <= F.lit(data_end).cast("timestamp_ntz")
    train = frame.where(over)
    model = _classifier(feats_cols).fit(train)
    one_time = frame.where(F.col("_second_ts").isNull() & ~over)
    scored = model.transform(one_time)
    scores = scored.select("customer_unique_id", _p_true().alias("p_repeat"))
    day = F.unix_date(F.to_date("_first_ts"))
    cut = train.agg(F.percentile_approx(day, 0.8).alias("cut")).first()["cut"]
    auc = _auc(_classifier(feats_cols).fit(train.where(day < cut)).transform(train.where(day >= cut)))
    return FittedModel(model, scores, "areaUnderROC", auc)


def run_late_delivery_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the tables under ``root``, save the model, return later orders' late probabilities."""
    t = load_tables(spark, root, ("shop_orders", "order_items", "products", "sellers", "customers"))
    fitted = fit_late_delivery_classifier(
        t["shop_orders"], t["order_items"], t["products"], t["sellers"], t["customers"]
    )
    _save(spark, fitted, "late_delivery_classifier")
    return fitted.scores


def run_low_review_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on reviews before the split date, save the model and AUC, return later reviews' p_low."""
    t = load_tables(
        spark,
        root,
        ("order_reviews", "shop_orders", "order_items", "order_payments", "sellers", "customers"),
    )
    fitted = fit_low_review_score_model(
        t["order_reviews"], t["shop_orders"], t["order_items"], t["order_payments"], t["sellers"],
        t["customers"],
    )
    _save(spark, fitted, "low_review_score_model")
    return fitted.scores


def run_repeat_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the repeat-purchase model; return one-time buyers' probabilities."""
    t = load_tables(spark, root, ("customers", "shop_orders", "order_items", "order_payments", "order_reviews"))
    fitted = fit_repeat_purchase_propensity(
        t["customers"], t["shop_orders"], t["order_items"], t["order_payments"], t["order_reviews"]
    )
    _save(spark, fitted, "repeat_purchase_propensity")
    return fitted.scores


def run_customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segment the buying people of the tables under ``root``."""
    t = load_tables(spark, root, ("customers", "shop_orders", "order_payments"))
    return customer_kmeans_segments(t["customers"], t["shop_orders"], t["order_payments"])


def run_clv_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the lifetime-value forecaster; return each person's 12-month forecast."""
    t = load_tables(spark, root, ("customers", "shop_orders", "order_payments"))
    fitted = fit_clv_forecast(t["customers"], t["shop_orders"], t["order_payments"])
    _save(spark, fitted, "clv_forecast_model")
    return fitted.scores
