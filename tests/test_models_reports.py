import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrameWriter, functions as F

from stellate import session
from stellate.plans import insights, models, reports, retail, sales
from stellate.plans.base import Sources, sales_lines
from tests.sql_check import duck_rows
from stellate.plans.sales import SALES_LINES_SQL


def test_return_model_beats_bar(spark, sf001):
    scores = models.return_risk_model(spark, sf001)
    assert scores.where((F.col("ORDER_DETAIL_CODE") % 5 != 0) | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    labels = Sources(spark, sf001).returned_item.select("ORDER_DETAIL_CODE").distinct().withColumn("label", F.lit(1.0))
    scored = scores.join(labels, "ORDER_DETAIL_CODE", "left").fillna({"label": 0.0})
    assert BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored) >= 0.60


def test_return_model_joins_lines_once(spark, sf001, monkeypatch):
    fit, plans = models.Pipeline.fit, []
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, train: plans.append(train) or fit(self, train))
    models.return_risk_model(spark, sf001)
    assert "Join" not in plans[0]._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [insights.products_bought_together, insights.sales_cube, retail.fact_order_details])
def test_more_rows_get_more_partitions(spark, sf001, monkeypatch, query):
    seen, write, setting = [], DataFrameWriter.parquet, "spark.sql.shuffle.partitions"
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 2000)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: seen.append(int(spark.conf.get(setting))) or write(*a, **k))
    usual = spark.conf.get(setting)
    query(spark, sf001)
    rows = Sources(spark, sf001).order_details.count()
    assert seen and min(seen) == -(-rows // 2000) > int(usual) == int(spark.conf.get(setting))


def test_forecast_beats_recent_mean(spark, sf001):
    forecast = models.monthly_demand_forecast(spark, sf001)
    src = Sources(spark, sf001)
    lines = sales_lines(src.order_details, src.order_header).where(F.col("year") == 2024)
    actual = lines.groupBy("PRODUCT_NUMBER", "year", "month").agg(F.sum("QUANTITY").alias("actual"))
    base = actual.where(F.col("month") <= 6).groupBy("PRODUCT_NUMBER").agg((F.sum("actual") / 6).alias("base"))
    j = (forecast.join(actual, ["PRODUCT_NUMBER", "year", "month"], "left").fillna({"actual": 0})
         .join(base, "PRODUCT_NUMBER", "left").fillna({"base": 0.0}))
    r = j.agg(F.sum(F.abs(F.col("predicted_quantity") - F.col("actual"))).alias("e"),
              F.sum(F.abs(F.col("base") - F.col("actual"))).alias("b")).first()
    assert forecast.where(F.col("predicted_quantity") < 0).count() == 0
    assert r["e"] <= 1.05 * r["b"]


def test_approximate_reports_within_bounds(spark, sf001):
    got = {(r.year, r.month): (r.contacts, r.orders) for r in reports_contacts(spark, sf001)}
    _, exact = duck_rows(sf001, SALES_LINES_SQL + """
        SELECT year, month, count(DISTINCT RETAILER_CONTACT_CODE), count(*) FROM orders
        WHERE RETAILER_CONTACT_CODE IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for y, m, contacts, orders in exact:
        assert got[(y, m)][1] == orders
        assert abs(got[(y, m)][0] - contacts) <= 0.03 * contacts
    quant = {r.year: r for r in sales.approx_order_value_quantiles(spark, sf001).collect()}
    _, values = duck_rows(sf001, SALES_LINES_SQL + "SELECT year, sum(revenue) FROM sales GROUP BY ORDER_NUMBER, year")
    import math
    by_year = {}
    for y, v in values:
        by_year.setdefault(y, []).append(v)
    for y, vs in by_year.items():
        vs.sort()
        n = len(vs)
        assert quant[y].orders == n
        for q, got_v in ((0.5, quant[y].p50), (0.9, quant[y].p90), (0.99, quant[y].p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - got_v) <= 1e-6 * max(1.0, abs(v))]
            assert any(abs(rk - math.ceil(q * n)) <= 0.01 * n for rk in ranks)


def reports_contacts(spark, d):
    return sales.approx_distinct_contacts_by_month(spark, d).collect()


def test_profile_and_names(spark, sf001):
    profile = {(r.table_name, r.column_name): r for r in reports.profile_source_columns(spark, sf001).collect()}
    _, exact = duck_rows(sf001, "SELECT count(*), count(*) - count(ORDER_METHOD_CODE), count(DISTINCT ORDER_METHOD_CODE), "
                                "count(DISTINCT ORDER_NUMBER), min(length(RETAILER_NAME)), max(length(RETAILER_NAME)) "
                                "FROM order_header")
    rows, nulls, methods, numbers, lo, hi = exact[0]
    m = profile[("order_header", "ORDER_METHOD_CODE")]
    assert (m.rows, m.nulls, m.approx_distinct) == (rows, nulls, methods)
    assert abs(profile[("order_header", "ORDER_NUMBER")].approx_distinct - numbers) <= 0.05 * numbers
    name = profile[("order_header", "RETAILER_NAME")]
    assert (name.min_length, name.max_length) == (lo, hi)
    assert reports.name_key("  Café   ALPINE Store ") == reports.name_key("café alpine store")
    conformed = reports.conform_retailer_names(spark, sf001)
    total = conformed.agg(F.sum("orders")).first()[0]
    assert total == Sources(spark, sf001).order_header.where("RETAILER_NAME IS NOT NULL").count()
