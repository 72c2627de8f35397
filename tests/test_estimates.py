"""Estimates within their stated error, the real-time model's accuracy, and the
journey reconstruction's invariants."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quaystar.plans import analytics, model, silver
from quaystar.sources.inputs import read_source

SF = "sf0.01"


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, SF)


def test_distinct_stops_estimate(spark, src):
    est = {r["LineRef"]: r["approx_stops"] for r in analytics.approx_distinct_stops_per_line(spark, src).collect()}
    exact = {r["LineRef"]: r["n_stops"] for r in analytics.line_stop_counts(spark, src).collect()}
    assert set(est) == set(exact)
    for line, n in exact.items():
        if n < 20:
            assert est[line] == n
        else:
            assert abs(est[line] - n) <= 0.05 * n


def test_dwell_quantiles_rank_error(spark, src):
    est = {r["StopCode"]: r for r in analytics.approx_dwell_quantiles(spark, src).collect()}
    silver_calls = silver.silver_calls_all(read_source(spark, src, "raw_calls"))
    dwells = analytics.dwell_of(silver_calls).groupBy("StopCode").agg(F.collect_list("dwell_s").alias("d")).collect()
    for r in dwells:
        d = sorted(r["d"])
        e = est[r["StopCode"]]
        assert e["n_calls"] == len(d)
        for q, v in [(0.5, e["p50"]), (0.9, e["p90"])]:
            assert v in d
            # With ties a value holds every rank from the share below it to the
            # share not above it; that span must come within 0.01 of q.
            below = sum(1 for x in d if x < v) / len(d)
            upto = sum(1 for x in d if x <= v) / len(d)
            if len(d) >= 100:
                assert below <= q + 0.01 and upto >= q - 0.01
            else:
                lo = d[max(0, int(q * len(d) + 0.999999) - 1)]
                hi = d[min(len(d) - 1, int(q * len(d)))]
                assert lo <= v <= hi


def test_realtime_model_quality(spark, src):
    scored = model.realtime_flag_model(spark, src)
    labels = silver.silver_calls_all(read_source(spark, src, "raw_calls")).select("id", F.col("IsRealTime").cast("double").alias("label"))
    j = scored.join(labels, "id")
    assert j.count() == scored.count()
    assert scored.where("p_realtime < 0 OR p_realtime > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_realtime", labelCol="label").evaluate(j)
    mean_p, share = j.agg(F.avg("p_realtime"), F.avg("label")).first()
    assert auc >= 0.62
    assert abs(mean_p - share) <= 0.03
    later = silver.silver_calls_all(read_source(spark, src, "raw_calls")).where(F.col("ResponseTimestamp") >= F.lit(model.TRAIN_BEFORE).cast("timestamp_ntz"))
    assert scored.count() == later.count()


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(20_000 * 19).select((F.col("id") % 20_000).cast("string").alias("LineRef"), F.concat(F.col("id").cast("string"), F.lit("A")).alias("StopCode"))
    assert analytics.approx_stops_per_line_of(rows).where("approx_stops != 19").isEmpty()
