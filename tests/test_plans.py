"""Physical-plan properties: work stays in the JVM, filters reach the scan, and the
per-row reports never funnel data rows through one partition."""

import os

import pytest
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.operators.load import estimated_bytes
from quaystar.plans import analytics, gold, quality, silver
from quaystar.sources.inputs import read_source


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_normalising_runs_on_distinct_names_only(spark, src):
    p = plan(analytics.name_variants_of(read_source(spark, src, "raw_calls")))
    assert "ArrowEvalPython" in p
    # Plans print top-down: the UDF must sit above the bottom-most aggregation (the
    # (stop, name) grouping of scanned rows), so it sees distinct names only.
    assert p.index("ArrowEvalPython") < p.rindex("HashAggregate")


def test_repeated_keys_are_found_in_parts_by_size(spark, src, monkeypatch):
    calls = read_source(spark, src, "raw_calls")
    calls = calls.unionByName(calls.where("id % 3 = 0").withColumn("id", -F.col("id")))
    expected = calls.dropna(subset=specs.CALL_KEY).groupBy(*specs.CALL_KEY).agg(F.count("id").alias("n_rows"), F.min("id").alias("first_id")).where("n_rows > 1")
    monkeypatch.setattr(quality, "KEYS_PART_BYTES", estimated_bytes(calls) // 10)
    found = quality.duplicate_keys_of(calls)
    assert found.rdd.getNumPartitions() >= 10
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def made_up_calls(spark, n):
    """Calls made up for the test: number 0 comes three times, its second poll first."""
    rows = spark.range(n).unionByName(spark.createDataFrame([(n,), (n + 1,)], "id long"))
    number = F.when(F.col("id") < n, F.col("id")).otherwise(0)
    poll = F.when(F.col("id") == n, "2026-01-01 07:00:00").otherwise("2026-01-01 08:00:00")
    values = {"ExpectedDepartureTime": F.lit("2026-01-01 09:00:00"), "ExpectedArrivalTime": F.lit("2026-01-01 09:00:00"), "IsRealTime": F.lit(True), "IsCheckOut": F.lit(True), "ResponseTimestamp": poll}
    return rows.select(*[values.get(f.name, F.col("id") if f.name == "id" else F.concat(F.lit("x"), number)).cast(f.dataType).alias(f.name) for f in specs.CALLS])


@pytest.mark.parametrize("limit", [silver.REPEATED_KEYS_LIMIT, -1])
def test_only_calls_with_repeated_keys_are_grouped(spark, monkeypatch, limit):
    monkeypatch.setattr(silver, "REPEATED_KEYS_LIMIT", limit)
    calls = made_up_calls(spark, 50)
    new = silver.new_silver_calls(calls, calls.limit(0))
    assert "Exchange hashpartitioning" not in plan(new)
    assert sorted(r.id for r in new.collect()) == [*range(1, 51)]
    held = calls.where("id in (0, 7)").localCheckpoint()
    assert sorted(r.id for r in silver.new_silver_calls(calls, held).collect()) == [*range(1, 7), *range(8, 50)]


def test_directions_are_reduced_before_they_are_sorted(spark):
    p = plan(gold.directions_of(made_up_calls(spark, 5)))
    assert p.rindex("HashAggregate") > p.rindex("SortAggregate")
