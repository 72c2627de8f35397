"""Properties of the load operators over generated small batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quaystar.operators import insert_ignore, upsert

KEYS = st.sampled_from(["a", "b", "c", None])
ROWS = st.lists(st.tuples(KEYS, KEYS, st.integers(0, 3)), min_size=0, max_size=12)
SCHEMA = "k1 string, k2 string, v int, o long"


def frame(spark, rows, start=0):
    return spark.createDataFrame([(a, b, v, start + i) for i, (a, b, v) in enumerate(rows)], SCHEMA)


def multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, batch=ROWS)
def test_replaying_a_batch_adds_only_null_key_rows(spark, target, batch):
    t = frame(spark, target)
    b = frame(spark, batch, start=100)
    first = insert_ignore(t, b, ["k1", "k2"], ["o"])
    after = t.unionByName(first)
    again = insert_ignore(after, b, ["k1", "k2"], ["o"])
    assert all(r["k1"] is None or r["k2"] is None for r in again.collect())
    complete = [r for r in first.collect() if r["k1"] is not None and r["k2"] is not None]
    assert len({(r["k1"], r["k2"]) for r in complete}) == len(complete)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, batch=ROWS)
def test_upsert_twice_is_upsert_once(spark, target, batch):
    t = frame(spark, target).where("k1 IS NOT NULL").dropDuplicates(["k1"]).drop("k2")
    b = frame(spark, batch, start=100).where("k1 IS NOT NULL").drop("k2")
    once = upsert(t, b, ["k1"], on_duplicate="last", order=["o"])
    twice = upsert(once, b, ["k1"], on_duplicate="last", order=["o"])
    assert multiset(once) == multiset(twice)
    assert once.groupBy("k1").count().where("count > 1").count() == 0
