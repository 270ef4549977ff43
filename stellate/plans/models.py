"""Learned reports: the chance that an order line comes back, and monthly product demand.

Both train and score as distributed Spark jobs: features are DataFrame columns,
the return model is a Spark ML pipeline, and the demand forecast picks among
seasonal estimators by back-testing them on the previous year, all as aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.joins import broadcast_if_small
from stellate.plans.base import Sources, sales_lines
from stellate.session import materialize


def held_out(code: F.Column) -> F.Column:
    """Lines whose detail code is a multiple of 5 are held out of training."""
    return code % 5 == 0


def _line_features(src: Sources) -> DataFrame:
    lines = sales_lines(src.order_details, src.order_header)
    types = broadcast_if_small(src.product_type.select("PRODUCT_TYPE_CODE", "PRODUCT_LINE_CODE"))
    product = src.product.select("PRODUCT_NUMBER", "PRODUCT_TYPE_CODE").join(types, "PRODUCT_TYPE_CODE", "left")
    price = F.col("UNIT_PRICE")
    discount = F.when(price > 0, 1 - F.col("UNIT_SALE_PRICE") / price).otherwise(F.lit(0.0))
    return (lines.join(product, "PRODUCT_NUMBER", "left")
            .select("ORDER_DETAIL_CODE",
                    F.coalesce(F.col("PRODUCT_TYPE_CODE").cast("string"), F.lit("none")).alias("type"),
                    F.coalesce(F.col("PRODUCT_LINE_CODE").cast("string"), F.lit("none")).alias("line"),
                    F.coalesce(F.col("ORDER_METHOD_CODE").cast("string"), F.lit("none")).alias("method"),
                    F.coalesce(discount, F.lit(0.0)).alias("discount"),
                    F.log1p(F.greatest(F.col("QUANTITY").cast("double"), F.lit(0.0))).alias("log_quantity"),
                    F.log1p(F.greatest(F.coalesce(F.col("UNIT_SALE_PRICE"), F.lit(0.0)), F.lit(0.0))).alias("log_price")))


def return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores each held-out order line with the learned chance that it is returned.

    Training sees only lines outside the hold-out and only their own return records.
    """
    src = Sources(spark, source_dir)
    returned = (src.returned_item.where(~held_out(F.col("ORDER_DETAIL_CODE")))
                .select("ORDER_DETAIL_CODE").distinct().withColumn("label", F.lit(1.0)))
    # Each learning step and the scoring read the lines again, so their joins are worked out once.
    features = materialize(_line_features(src).join(returned, "ORDER_DETAIL_CODE", "left").fillna({"label": 0.0}), "features")
    train = features.where(~held_out(F.col("ORDER_DETAIL_CODE")))
    stages = [
        StringIndexer(inputCols=["type", "line", "method"], outputCols=["type_i", "line_i", "method_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_i", "line_i", "method_i"], outputCols=["type_v", "line_v", "method_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["type_v", "line_v", "method_v", "discount", "log_quantity", "log_price"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(features.where(held_out(F.col("ORDER_DETAIL_CODE"))))
    score = vector_to_array(F.col("probability"))[1]
    return scored.groupBy("ORDER_DETAIL_CODE").agg(F.max(score).alias("score"))


def _monthly(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("PRODUCT_NUMBER", "year", "month")
            .agg(F.sum("QUANTITY").cast("double").alias("q"))
            .withColumn("m_index", F.col("year") * 12 + F.col("month") - 1))


def _predictions(monthly: DataFrame, cutoff_index: int, products: DataFrame) -> dict[str, DataFrame]:
    """Candidate forecasts for the six months from ``cutoff_index`` (months counted from year 0)."""
    hist = monthly.where(F.col("m_index") < cutoff_index)
    last6 = hist.where(F.col("m_index") >= cutoff_index - 6).groupBy("PRODUCT_NUMBER").agg(
        (F.sum("q") / 6).alias("level6"))
    last12 = hist.where(F.col("m_index") >= cutoff_index - 12).groupBy("PRODUCT_NUMBER").agg(
        (F.sum("q") / 12).alias("level12"))
    # Season index per calendar month from all products over the history.
    per_month = hist.groupBy("month").agg(F.sum("q").alias("mq"), F.countDistinct("year").alias("years"))
    overall = per_month.agg((F.sum(F.col("mq") / F.col("years")) / 12).alias("avg")).first()["avg"] or 1.0
    season = per_month.select("month", (F.col("mq") / F.col("years") / F.lit(overall)).alias("season"))
    last_year = hist.where(F.col("m_index") >= cutoff_index - 12).select(
        "PRODUCT_NUMBER", F.col("month"), F.col("q").alias("ly"))
    months = products.select("PRODUCT_NUMBER", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("step")).select(
        "PRODUCT_NUMBER", (F.lit(cutoff_index) + F.col("step")).alias("m_index"))
    months = months.withColumn("month", (F.col("m_index") % 12 + 1).cast("int")).withColumn(
        "year", (F.floor(F.col("m_index") / 12)).cast("int"))
    grid = (months.join(last6, "PRODUCT_NUMBER", "left").join(last12, "PRODUCT_NUMBER", "left")
            .join(F.broadcast(season), "month", "left").join(last_year, ["PRODUCT_NUMBER", "month"], "left")
            .fillna({"level6": 0.0, "level12": 0.0, "season": 1.0, "ly": 0.0}))
    return {
        "recent_mean": grid.withColumn("pred", F.col("level6")),
        "seasonal_level": grid.withColumn("pred", F.col("level12") * F.col("season")),
        "blend": grid.withColumn("pred", 0.5 * F.col("level6") + 0.5 * F.col("level12") * F.col("season")),
        "blend_last_year": grid.withColumn("pred", 0.5 * F.col("level6") + 0.5 * F.col("ly")),
    }


def _relative_error(pred: DataFrame, monthly: DataFrame) -> float:
    actual = monthly.select("PRODUCT_NUMBER", "m_index", F.col("q").alias("actual"))
    joined = pred.join(actual, ["PRODUCT_NUMBER", "m_index"], "left").fillna({"actual": 0.0})
    row = joined.agg(F.sum(F.abs(F.col("pred") - F.col("actual"))).alias("e"), F.sum("actual").alias("a")).first()
    return (row["e"] or 0.0) / (row["a"] or 1.0)


def monthly_demand_forecast(spark: SparkSession, source_dir: str,
                            forecast_start: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Quantity forecast for each product sold in the half-year before ``forecast_start``, six months ahead.

    The estimator (recent mean, seasonal level, or blends) is chosen by its error on the
    same six months one year earlier, using only data before that back-test window.
    """
    src = Sources(spark, source_dir)
    lines = sales_lines(src.order_details, src.order_header)
    start = forecast_start.year * 12 + forecast_start.month - 1
    monthly = _monthly(lines).where(F.col("m_index") < start).cache()
    backtest_products = monthly.where((F.col("m_index") >= start - 18) & (F.col("m_index") < start - 12)).select(
        "PRODUCT_NUMBER").distinct()
    errors = {name: _relative_error(pred, monthly)
              for name, pred in _predictions(monthly, start - 12, backtest_products).items()}
    best = min(errors, key=errors.get)
    products = monthly.where(F.col("m_index") >= start - 6).select("PRODUCT_NUMBER").distinct()
    chosen = _predictions(monthly, start, products)[best]
    return chosen.select("PRODUCT_NUMBER", "year", "month",
                         F.greatest(F.col("pred"), F.lit(0.0)).alias("predicted_quantity"))
