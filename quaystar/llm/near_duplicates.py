"""Near-duplicate documents: an exact Jaccard join over word shingles by token groups.

Two documents link when the Jaccard similarity of their sets of word shingles reaches a
threshold. The join never compares all documents, nor all pairs of a group of copies:

1. Documents with equal sets become one class, so exact copies count once.
2. Shingles that only one class holds can't link it. A class whose other shingles are
   too few for the threshold is done.
3. Classes that resemble one another form families, each with a base.
4. A token-group matrix stores the union of each group's tokens. What a class has in
   common with the unions of other groups bounds its similarity to their members; only
   groups that reach the bound are opened, and their members checked exactly. Between
   families, the tokens are shingles. Inside a family they are the shingles in which a
   class differs from the base, since all members share most others.
5. Links give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm import hashing
from quaystar.llm.sharing import shared_tokens
from quaystar.llm.tables import stored, table
from quaystar.operators.graph import components_of

SIMILARITY_PERCENT = 80
#: Classes this similar to a leader belong to its family.
FAMILY_PERCENT = 50
#: Passes that look for leaders, each by another order of the tokens. More of them make
#: fewer and larger families; the links found are the same.
LEADER_PASSES = 4
#: Further orders for rows that have found no leader by then, and how similar these have to
#: be: from a third on, sets of one size differ in no more tokens than either has.
LATE_ORDERS = 16
LATE_PERCENT = 33


def _sets(column: str, shingle_words: int):
    def sets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for s in hashing.slices(batch.column(column), hashing.SMALL_SLICE_BYTES):
            tokens, bounds = hashing.shingles(*hashing.words(s.data, s.offsets), shingle_words)
            yield hashing.digests(tokens, bounds), tokens, bounds

    return sets


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per document its id, the size of its shingle set, and a digest equal for equal sets."""
    sets = _sets("text", shingle_words)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(digest, np.diff(bounds)) for digest, _, bounds in sets(batch)]
            if found:
                digest, n = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n.astype(np.int64)), pa.array(digest)], ["id", "n", "digest"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(measure, "id long, n long, digest long")


def _overlap(a: str, b: str) -> F.Column:
    return F.size(F.array_intersect(a, b))


def _linked(common: F.Column, n: str, other: str, percent: int) -> F.Column:
    return 100 * common >= percent * (F.col(n) + F.col(other) - common)


def _near_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Leaders that the rows of (id, n, tokens) resemble: (id, leader, own, linked).

    Similar sets mostly agree in the least token of a random order, so rows look for a
    leader among those that do. The row with the fewest tokens of its own leads: it is
    the nearest to what the copies started from.
    """
    led = sets.select(F.col("id").alias("leader"), F.col("n").alias("leader_n"), F.col("tokens").alias("leader_tokens"))
    first = F.min_by("id", F.struct(F.col("n") - F.size("tokens"), "id")).alias("leader")
    found = []
    for turn in range(LEADER_PASSES):
        keyed = sets.withColumn("key", _least(turn))
        leaders = keyed.groupBy("key").agg(first, F.count(F.lit(1)).alias("rows")).where("rows > 1").select("key", "leader").join(led, "leader")
        found.append(_resembling(keyed.join(leaders, "key"), percent))
    # The few rows still without a leader try more orders at once: one distant copy outside
    # the family would have all tokens of all its members compared with it.
    left = stored(sets.join(reduce(DataFrame.unionByName, found).select("id").distinct(), "id", "left_anti"), "left")
    keyed = left.select("id", (F.col("n") - F.size("tokens")).alias("own"), F.explode(F.array(*(_least(LEADER_PASSES + turn) for turn in range(LATE_ORDERS)))).alias("key"))
    leaders = keyed.groupBy("key").agg(F.min_by("id", F.struct("own", "id")).alias("leader"))
    met = keyed.join(leaders, "key").where("id != leader").select("id", "leader").distinct()
    found.append(_resembling(met.join(left, "id").join(led, "leader"), percent, LATE_PERCENT))
    return reduce(DataFrame.unionByName, found)


def _least(turn: int) -> F.Column:
    """The least of a row's tokens in the random order ``turn``."""
    return F.array_min(F.transform("tokens", lambda t: F.xxhash64(t, F.lit(turn))))


def _resembling(met: DataFrame, percent: int, family_percent: int = FAMILY_PERCENT) -> DataFrame:
    """The rows of ``met`` that resemble the leader beside them."""
    met = met.where("id != leader").withColumn("common", _overlap("tokens", "leader_tokens"))
    own, linked = F.col("leader_n") - F.size("leader_tokens"), _linked(F.col("common"), "n", "leader_n", percent)
    near = met.where(_linked(F.col("common"), "n", "leader_n", min(percent, family_percent)))
    return stored(near.select("id", "leader", own.alias("own"), linked.alias("linked")), "leaders")


def _families(near: DataFrame) -> DataFrame:
    """(id, base) of the rows in families of two or more."""
    up = near.groupBy("id").agg(F.min_by("leader", F.struct("own", "leader")).alias("base"))
    for _ in range(2):  # leaders follow their own leaders, and the family with them
        above = up.select(F.col("id").alias("base"), F.col("base").alias("above"))
        up = up.join(above, "base", "left").select("id", F.coalesce("above", "base").alias("base"))
    bases = up.select("base").distinct().join(up.select(F.col("id").alias("base")), "base", "left_anti")
    return stored(up.unionByName(bases.select(F.col("base").alias("id"), "base")), "families")


def _differences(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """The rows of families, with the tokens that either they or their base hold."""
    bases = sets.select(F.col("id").alias("base"), F.col("tokens").alias("base_tokens"))
    rows = sets.join(families, "id").join(bases, "base")
    apart = F.concat(F.array_except("tokens", "base_tokens"), F.array_except("base_tokens", "tokens"))
    own = F.col("n") - F.size("tokens")
    rows = rows.select("id", "n", "base", own.alias("own"), apart.alias("apart"))
    tokens = F.transform("apart", lambda t: F.xxhash64("base", t))
    return stored(rows.select("id", "n", "base", (F.col("own") + F.size("apart")).alias("size"), tokens.alias("tokens"), F.floor(F.col("n") * (100 - percent) / percent).alias("slack")), "differences")


def _distance(percent: int) -> F.Column:
    """Two sets link if and only if the tokens in which they differ are few: their
    distances from a common base, less twice what these have in common, sum up to 0 or less."""
    return (100 + percent) * F.col("size") - (100 - percent) * F.col("n")


def _links_near_base(rows: DataFrame, percent: int) -> DataFrame:
    """Links between rows so near their base that they link whatever they differ in."""
    rows = rows.select("id", "base", _distance(percent).alias("distance"))
    nearest = rows.groupBy("base").agg(F.min(F.struct("distance", "id")).alias("x"))
    near = rows.join(nearest, "base").where((F.col("distance") + F.col("x")["distance"] <= 0) & (F.col("id") != F.col("x")["id"]))
    return near.select(F.col("id").alias("src"), F.col("x")["id"].alias("dst"))


def _open_groups(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may link with another group by what they have in common with others,
    and in how many groups each token of several groups is.

    A large group of copies that shares a short passage with others is settled here: at once
    by the tokens of the whole group, or else each copy by its own. Copies are alike, so of
    each only the tokens that one row of the group lacks are looked up.
    """
    union = rows.select("group", F.explode("tokens").alias("token")).distinct()
    common = stored(union.groupBy("token").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1"), "common")
    held = union.join(common, "token").groupBy("group").agg(F.count(F.lit(1)).alias("held"))
    rows = stored(rows.join(held, "group").where("size - held <= slack").select(rows.columns), "open-groups")

    model = rows.groupBy("group").agg(F.min_by("tokens", F.struct(F.col("id") != F.col("group"), "id")).alias("model"))
    known = model.select("group", F.explode("model").alias("token")).join(common, "token").groupBy("group").agg(F.collect_list("token").alias("known"))
    model = model.join(known, "group", "left").withColumn("known", F.coalesce("known", F.array().cast("array<long>")))
    apart = rows.join(model, "group").select("id", _overlap("tokens", "known").alias("known"), F.array_except("tokens", "model").alias("apart"))
    apart = stored(apart, "apart")
    own = apart.select("id", F.explode("apart").alias("token")).join(common, "token").select("id", F.lit(1).alias("known"))
    held = apart.select("id", "known").unionByName(own).groupBy("id").agg(F.sum("known").alias("held"))
    return rows.join(held, "id").where("size - held <= slack").select(rows.columns), common


def _links_between_groups(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between different groups of (id, n, size, slack, tokens, group).

    ``size`` counts all tokens of a row, those that no other row has included; at most
    ``slack`` of them are missing in a row that it links with.

    The steps are written one by one: Spark plans a query anew after each of its shuffles,
    and all of them in one plan take hundreds of MB of the driver's memory.
    """
    rows, common = _open_groups(rows)
    held = rows.select("id", F.explode("tokens").alias("token")).join(common, "token").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("groups", "token"))).alias("open"))
    # Of two linked rows, the one with fewer tokens lacks at most half of the difference.
    half = F.floor(F.col("n") * (100 - percent) / (2 * percent))
    # Rarest tokens first, two linked rows have one in common right after as many as may
    # be missing. Tokens of no other group come before all these.
    alone = F.col("size") - F.size("open")
    held = held.join(rows.drop("tokens"), "id").where(alone <= F.col("slack"))
    left = lambda missing: F.greatest(F.lit(0), missing + 1 - alone).cast("int")
    rows = stored(held.select("id", "size", "group", _distance(percent).alias("distance"), F.transform("open", lambda x: x["token"]).alias("tokens"), (F.col("size") - half).alias("need"), left(half).alias("short"), left(F.col("slack")).alias("long")), "open")

    probe = lambda length: rows.select("id", "size", "group", "distance", "need", F.size("tokens").alias("open"), F.explode(F.slice("tokens", F.lit(1), F.col(length))).alias("token"))
    small = probe("short")
    large = probe("long").drop("need").withColumnsRenamed({c: f"other_{c}" for c in ("id", "size", "group", "distance", "open")})

    # Groups whose members are all too small or too far from the base aren't met at all.
    holders = large.groupBy("other_group", "token").agg(*(F.max(c).alias(c) for c in ("other_size", "other_open")), F.min("other_distance").alias("other_distance"))
    near = 2 * (100 + percent) * F.least("open", "other_open") >= F.col("distance") + F.col("other_distance")
    met = small.join(holders, "token").where((F.col("group") != F.col("other_group")) & (F.col("size") <= F.col("other_size")) & near)
    met = met.select("id", "need", "other_group").distinct()

    # The matrix: how much of each row lies in the token union of each group it meets. For
    # a group of one row, that is what the check of the pair finds.
    members = rows.groupBy(F.col("group").alias("other_group")).agg(F.count(F.lit(1)).alias("members"))
    met = met.join(members, "other_group")
    union = rows.select(F.col("group").alias("other_group"), F.explode("tokens").alias("token")).distinct()
    mine = met.where("members > 1").join(rows.select("id", F.explode("tokens").alias("token")), "id").join(union, ["other_group", "token"])
    opened = mine.groupBy("id", "need", "other_group").agg(F.count(F.lit(1)).alias("common")).where("common >= need").select("id", "other_group")
    opened = stored(opened.unionByName(met.where("members = 1").select("id", "other_group")), "opened")

    order = F.struct("size", "id") < F.struct("other_size", "other_id")
    pairs = small.join(opened, "id").join(large, ["other_group", "token"]).where(order & near).select("id", "other_id").distinct()
    a, b = sets.select("id", "n", "tokens"), sets.select(*(F.col(c).alias(f"other_{c}") for c in ("id", "n", "tokens")))
    checked = pairs.join(a, "id").join(b, "other_id").where(_linked(_overlap("tokens", "other_tokens"), "n", "other_n", percent))
    return stored(checked.select(F.col("id").alias("src"), F.col("other_id").alias("dst")), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT, shingle_words: int = hashing.SHINGLE_WORDS) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns for each row of ``docs`` its id, ``n_shingles`` (the size of its set), and
    ``component_id``, the smallest id that links lead to, its own included. Null and
    blank texts have no shingles and link with nothing. Rows with one id are separate
    documents; a row without an id gets no component. Other columns don't matter.
    """
    docs = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias(text_col))
    measured = stored(shingle_sets(docs, id_col, text_col, shingle_words), "shingles")
    classes = measured.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first"), F.min("n").alias("n"))
    total = measured.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    shared = shared_tokens(docs.select(F.col(text_col).alias("text")), _sets("text", shingle_words), total)
    sets = shared.groupBy(F.col("item").alias("digest")).agg(F.collect_set("token").alias("tokens")).join(classes, "digest")
    sets = stored(sets.where(100 * F.size("tokens") >= percent * F.col("n")).select(F.col("first").alias("id"), "n", "tokens"), "candidates")

    near = _near_leaders(sets, percent)
    families = _families(near)
    apart = _differences(sets, families, percent)
    links = near.where("linked").select(F.col("id").alias("src"), F.col("leader").alias("dst")).unionByName(_links_near_base(apart, percent))
    groups = components_of(links).withColumnsRenamed({"node": "id", "component": "group"})
    inside = apart.drop("base").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    between = sets.join(families, "id", "left").select("id", "n", F.col("n").alias("size"), "tokens", F.floor(F.col("n") * (100 - percent) / 100).alias("slack"), F.coalesce("base", "id").alias("group"))
    for rows in (inside, between):
        links = links.unionByName(_links_between_groups(rows, sets, percent))
    parts = components_of(links).withColumnRenamed("node", "first")
    classes = classes.join(parts, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    out = measured.join(classes, "digest", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by five-word shingles and similarity 0.8."""
    return near_duplicates(table(spark, source_dir, "documents"))
