"""Which response brought a call, and taking faulty responses back out of all layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.operators.clean import first_per_key
from quaystar.operators.load import assign_ids, complete_key, id_bucket, insert_ignore, within_range_of
from quaystar.plans.bronze import RESPONSE_ORDER, UNNEST_CALLS_SQL, call_records
from quaystar.plans.common import seeded_warehouse, written
from quaystar.plans.gold import RESPONSE_TABLES, STAR_SCHEMA_REFRESH_SQL, add_directions, fact_of, refresh_tables, with_new_bronze
from quaystar.plans.silver import SILVER_CALLS_PENDING_SQL, qualifying_calls
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import Warehouse

KEY = specs.CALL_KEY
#: Columns in which two rows of one call may differ.
VALUES = [c for c in specs.CALL_FIELDS if c not in KEY]
ARRIVAL = [*RESPONSE_ORDER, "journey_pos", "call_pos"]
DEPARTURE = "ExpectedDepartureTime"


def refreshed_tables(spark: SparkSession, source_dir: str, label: str, root: str | None = None) -> tuple[Warehouse, DataFrame]:
    """(tables after a run of the whole chain over the saved responses, the timetable
    responses)."""
    wh = seeded_warehouse(spark, source_dir, label, root)
    feeds = {f: read_source(spark, source_dir, t) for f, t in RESPONSE_TABLES.items()}
    refresh_tables(wh, feeds)
    return wh, feeds["timetable"]


# ---------------------------------------------------------------- lineage


def trace_calls(calls: DataFrame, responses: DataFrame, before: DataFrame) -> DataFrame:
    """The ``id`` of each row in ``calls`` that ``responses`` brought, with the response and
    the place in it that was loaded: ``response_id``, ``source_path``, ``journey_pos``,
    ``call_pos`` and ``journey_ref``.

    ``before`` holds the bronze calls from before these responses. A call is loaded from the
    first response that carries it, unless it was there before, so its key tells where it
    came from and the layers need not store it.
    """
    carried = written(call_records(responses, [*RESPONSE_ORDER, "source_path"]).where(complete_key(KEY)), "carried-calls")
    brought = insert_ignore(before, carried, KEY, ARRIVAL, prune_on=DEPARTURE).drop(*VALUES)
    rows = within_range_of(calls, carried, DEPARTURE).select("id", *KEY).join(brought, KEY)
    return rows.select("id", "response_id", "source_path", "journey_pos", "call_pos", "journey_ref")


def fact_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The response file and vehicle journey behind each fact row that the saved responses
    brought."""
    wh, responses = refreshed_tables(spark, source_dir, "fact-lineage")
    rows = trace_calls(wh.read("silver_calls"), responses, read_source(spark, source_dir, "raw_calls"))
    return rows.withColumn("id", F.col("id").cast("string")).join(wh.read("fact_calls").select("id"), "id", "left_semi")


# ---------------------------------------------------------------- withdrawal


def _fixes(rows: DataFrame, table: str, removed: Column) -> DataFrame:
    """Corrections of ``table``; columns that ``rows`` lacks are NULL."""
    own = [F.col(n).cast(t) if n in rows.columns else F.lit(None).cast(t) for n, t in specs.CALL_COLUMNS]
    return rows.select(F.lit(table).alias("corrects"), F.col("id").cast("string").alias("id"), removed.alias("removed"), *[c.alias(n) for c, (n, _) in zip(own, specs.CALL_COLUMNS)])


def _bronze_fixes(loaded: DataFrame, gone: DataFrame, kept: DataFrame) -> DataFrame:
    """What the bronze rows that came with withdrawn calls become: (``id``, call columns,
    ``removed``).

    ``loaded`` are the bronze rows that responses brought, ``gone`` the calls that withdrawn
    responses carried, ``kept`` those of the others. A call that is also in ``kept`` takes
    the values of its first response there. Calls without a whole key are loaded each time
    they come, so as many of the equal rows go as were carried.
    """
    whole = complete_key(KEY)
    keys = gone.where(whole).select(KEY).distinct()
    now = first_per_key(kept.where(whole).join(keys, KEY, "left_semi"), KEY, ARRIVAL)
    now = now.select(*KEY, F.struct(*VALUES).alias("_now"))
    rows = loaded.where(whole).join(keys, KEY, "left_semi").join(now, KEY, "left")
    shared = rows.select("id", *KEY, *[F.col("_now")[c].alias(c) for c in VALUES], F.col("_now").isNull().alias("removed"))
    # Structs are equal if the same fields are NULL.
    call = F.struct(*specs.CALL_FIELDS).alias("_call")
    times = gone.where(~whole).groupBy(call).agg(F.count(F.lit(1)).alias("_times"))
    parts = loaded.where(~whole).withColumn("_call", call).join(times, "_call")
    newest = F.row_number().over(Window.partitionBy("_call").orderBy(F.desc("id")))
    parts = parts.withColumn("_n", newest).where("_n <= _times").withColumn("removed", F.lit(True))
    return shared.unionByName(parts.select(shared.columns))


def withdraw(wh: Warehouse, responses: DataFrame, faulty: DataFrame) -> None:
    """Takes the timetable responses whose ``response_id`` is in ``faulty`` back out of
    bronze, silver and the fact, as if they had never been loaded.

    ``responses`` must still hold all loaded responses. Calls that an other one carries too
    stay, with their id. All layers change with one commit, to the table of corrections: a
    run that stops before it changes nothing. Withdrawn responses stay listed as loaded, so
    later runs don't load them again, and withdrawing them again changes nothing. Responses
    that no run has loaded yet are not concerned. Reports derived from the fact are not
    corrected; they have to be built anew.
    """
    fixes = wh.read("call_corrections")
    earlier = fixes.where("corrects = 'timetable_responses'").select(F.col("id").cast("long").alias("response_id"))
    claimed = wh.read("claimed_timetable")
    ids = faulty.select("response_id").distinct().join(claimed, "response_id", "left_semi").join(earlier, "response_id", "left_anti")
    ids = written(ids, "withdrawn")
    if ids.isEmpty():
        return
    gone = written(call_records(responses.join(ids, "response_id", "left_semi"), RESPONSE_ORDER), "withdrawn-calls")
    kept = responses.join(claimed, "response_id", "left_semi").join(ids.unionByName(earlier), "response_id", "left_anti")
    loaded, replaced = wh.read("raw_calls", after=0), wh.replacements("raw_calls")
    loaded = loaded if replaced is None else loaded.unionByName(replaced)
    bronze = written(_bronze_fixes(loaded, gone, call_records(kept, RESPONSE_ORDER)), "bronze-fixes")

    calls = bronze.where(complete_key(KEY))
    now = qualifying_calls(calls.where("NOT removed")).select(*KEY, F.struct(*VALUES).alias("_now"))
    held = within_range_of(wh.read("silver_calls"), calls, DEPARTURE).join(calls.select(KEY), KEY, "left_semi")
    silver = written(held.withColumn("_was", F.struct(*VALUES)).drop(*VALUES).join(now, KEY, "full"), "silver-fixes")
    value = [F.col("_now")[c].alias(c) for c in VALUES]
    stay = silver.where("id IS NOT NULL AND (_now IS NULL OR _now != _was)").select("id", *KEY, *value, F.col("_now").isNull().alias("removed"))
    # Calls that silver lacked, as the withdrawn response gave them no time of the poll.
    new = silver.where("id IS NULL").select(*KEY, *value).join(calls.select(*KEY, F.col("id").alias("_bronze_id")), KEY)
    new = written(assign_ids(new, ["_bronze_id"], [id_bucket("_bronze_id")], start=wh.newest_max("silver_calls", "id") or 0), "new-calls")
    if not new.isEmpty():
        add_directions(wh, new)

    removed, added = F.col("removed"), F.lit(False)
    changes = [
        _fixes(ids.select(F.col("response_id").alias("id")), "timetable_responses", F.lit(True)),
        _fixes(bronze, "raw_calls", removed),
        _fixes(stay, "silver_calls", removed),
        _fixes(new, "silver_calls", added),
        _fixes(stay.where(removed), "fact_calls", removed),
        _fixes(fact_of(new, wh.read("dim_stations"), wh.read("dim_lines")), "fact_calls", added),
    ]
    latest = changes[0]
    for rows in changes[1:]:
        latest = latest.unionByName(rows)
    latest = written(latest, "corrections")
    wh.write("call_corrections", fixes.join(latest, ["corrects", "id"], "left_anti").select(fixes.columns).unionByName(latest))


def withdraw_responses(
    spark: SparkSession, source_dir: str, start: dt.datetime = dt.datetime(2026, 11, 1, 12, tzinfo=dt.timezone.utc), end: dt.datetime = dt.datetime(2026, 11, 1, 18, tzinfo=dt.timezone.utc), root: str | None = None
) -> DataFrame:
    """The fact after the timetable responses stored from ``start`` to before ``end`` turned
    out faulty and were withdrawn."""
    wh, responses = refreshed_tables(spark, source_dir, "withdrawal", root)
    at = lambda moment: F.lit(moment.isoformat()).cast("timestamp")
    withdraw(wh, responses, responses.where((F.col("fetched_at") >= at(start)) & (F.col("fetched_at") < at(end))))
    return wh.read("fact_calls")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEY_SQL = ", ".join(KEY)

FACT_LINEAGE_SQL = f"""
WITH u AS (
  SELECT u.*, r.source_path, row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY r.fetched_at, response_id, journey_pos, call_pos) AS nth
  FROM ({UNNEST_CALLS_SQL}) u JOIN timetable_responses r USING (response_id) WHERE {" AND ".join(f"{c} IS NOT NULL" for c in KEY)})
SELECT CAST(s.id AS VARCHAR) AS id, response_id, source_path, journey_pos, call_pos, journey_ref
FROM ({with_new_bronze(SILVER_CALLS_PENDING_SQL)}) s JOIN u USING ({_KEY_SQL}) ANTI JOIN raw_calls USING ({_KEY_SQL})
WHERE nth = 1 AND CAST(s.id AS VARCHAR) IN (SELECT id FROM ({STAR_SCHEMA_REFRESH_SQL}))
"""
