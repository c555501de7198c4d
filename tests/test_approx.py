"""Approximate aggregates against exact brute-force counts on built rows (made up for the tests)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from campaignkit.plans import approx


def _lines(spark, n=60000):
    # One model holds a third of all lines; a few more are moderately heavy; the rest is a long tail.
    model = (F.when(F.col("id") % 3 == 0, F.lit(1))
             .when(F.col("id") % 97 == 1, F.lit(2))
             .when(F.col("id") % 151 == 2, F.lit(3))
             .otherwise(F.col("id") % 20011 + 100))
    return (spark.range(n).repartition(7)
            .select(model.cast("bigint").alias("model_id"), (F.col("id") % 50).alias("shop_id"),
                    (F.col("id") % 9000).alias("order_id")))


def test_heavy_models_bounds(spark):
    lines = _lines(spark)
    total = lines.count()
    exact = {r["model_id"]: r["n"] for r in lines.groupBy("model_id").agg(F.count("*").alias("n")).collect()}
    got = {r["model_id"]: (r["lines"], r["share"]) for r in approx.approx_heavy_models(lines).collect()}
    for m, n in exact.items():
        if n / total >= 0.005:
            assert m in got
    for m, (est, share) in got.items():
        assert exact[m] / total >= 0.004
        assert abs(est - exact[m]) <= 0.001 * total
        assert math.isclose(share, est / total)


def test_distinct_orders_within_tolerance(spark):
    lines = _lines(spark).union(spark.createDataFrame([(5, 999, 1), (5, 999, 1), (6, 999, 2)],
                                                      "model_id bigint, shop_id bigint, order_id bigint"))
    exact = {r["shop_id"]: r["n"] for r in lines.groupBy("shop_id").agg(F.countDistinct("order_id").alias("n")).collect()}
    for r in approx.approx_distinct_orders_by_shop(lines).collect():
        n = exact[r["shop_id"]]
        bound = 1 if n < 20 else 0.05 * n
        assert abs(r["distinct_orders"] - n) <= bound


def test_offer_quantile_ranks(spark):
    rows = [(1, 1, float(v), 1, 0.0, 0, 0, 0) for v in range(1, 201)] + [(1, 2, 5.0, 1, 0.0, 0, 0, 0)]
    facts = spark.createDataFrame(rows, "item_id bigint, model_id bigint, unit_price double, quantity bigint, "
                                        "rebate_amount double, offer_id bigint, is_wholesale int, is_sbd int")
    out = {r["model_id"]: r for r in approx.approx_offer_price_quantiles(facts).collect()}
    assert out[1]["offers"] == 200 and abs(out[1]["p50"] - 100) <= 2 and abs(out[1]["p90"] - 180) <= 2
    assert out[2]["p50"] == 5.0 and out[2]["p90"] == 5.0
