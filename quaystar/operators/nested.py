"""Nested feed documents: decode, classify, unnest and walk for unknown fields.

A feed is declared as data (:class:`FeedSpec`): the root object, the chain of array
levels down to the record, the ancestor fields to carry, and the typed record. Each
body is parsed once into a VARIANT column (``try_parse_json``: invalid text gives
NULL instead of failing the job); all later steps navigate the binary variant inside
the JVM with higher-order functions, so a whole response is handled by one task and
the scan, parse and explode fuse into a single narrow stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.functions.timestamps import wall_clock


def _empty() -> Column:
    return F.array().cast("array<variant>")


@dataclass(frozen=True)
class Level:
    """One array level of a feed, below its parent object."""

    name: str
    # (output column, dotted field path inside an element, SQL type); carried down.
    carry: tuple[tuple[str, str, str], ...] = ()


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    root: str
    levels: tuple[Level, ...]  # the last level holds the records
    record_type: str  # SQL struct type of one record
    record_columns: tuple[tuple[str, str], ...]  # (output column, dotted field of the record)
    root_carry: tuple[tuple[str, str, str], ...] = ()
    response_ts: str = ""  # variant path of the response timestamp
    counts: tuple[tuple[str, str], ...] = ()  # (output column, level name) element counts
    parent_pos: str | None = None  # name of the position across the flattened parent level
    record_pos: str = "pos"
    timestamp_columns: tuple[str, ...] = ()  # text columns converted to wall-clock time
    known: dict = field(default_factory=dict)  # tree of the keys the loads read


def _path(name: str) -> str:
    return f"$['{name}']"


def _absent(node: Column, name: str) -> Column:
    got = F.variant_get(node, _path(name), "variant")
    return got.isNull() | F.is_variant_null(got)


def _array(node: Column, name: str) -> Column:
    return F.try_variant_get(node, _path(name), "array<variant>")


def _is_array(node: Column, name: str) -> Column:
    return F.try_variant_get(node, _path(name), "array<struct<>>").isNotNull()


def _children(nodes: Column, name: str) -> Column:
    """All elements of ``name`` arrays below a list of nodes, in document order."""
    return F.flatten(F.transform(nodes, lambda n: F.coalesce(_array(n, name), _empty())))


def _level_ok(name: str):
    return lambda n: _is_array(n, name) | _absent(n, name)


def _child(name: str):
    return lambda n: n[name]


def _outline_type(levels: tuple[Level, ...]) -> str:
    """SQL type of a feed's array levels alone, without the fields of their elements."""
    t = "struct<>"
    for lvl in reversed(levels):
        t = f"struct<`{lvl.name}`: array<{t}>>"
    return t


def _outline(root: Column, levels: tuple[Level, ...]) -> Column:
    """(ok, size of each level) of a root cast to its outline; NULL if any object lacks the
    array below it, which says nothing about the shape yet."""
    nodes, sizes = F.array(root), []
    for lvl in levels:
        nodes = F.flatten(F.transform(nodes, _child(lvl.name)))
        sizes.append(F.size(nodes).alias(lvl.name))
    return F.when(nodes.isNotNull(), F.struct(F.lit(True).alias("ok"), *sizes))


def _shape(root: Column, v: Column, spec: FeedSpec) -> Column:
    """The same for any document, level by level. Each level copies all that is below it."""
    nodes, sizes = F.array(F.variant_get(v, _path(spec.root), "variant")), []
    ok = root.isNotNull()
    for lvl in spec.levels:
        ok = ok & F.forall(nodes, _level_ok(lvl.name))
        nodes = _children(nodes, lvl.name)
        sizes.append(F.size(nodes).alias(lvl.name))
    return F.struct(ok.alias("ok"), *sizes)


def _object_or_elements(k: str):
    """An object child as a one-element list; an array child as its elements."""
    return lambda n: F.coalesce(
        _array(n, k),
        F.when(F.try_variant_get(n, _path(k), "struct<>").isNotNull(), F.array(F.variant_get(n, _path(k), "variant"))),
        _empty(),
    )


def classify(df: DataFrame, spec: FeedSpec, body: str = "body") -> DataFrame:
    """Add ``_v`` (parsed body), ``status``, ``reason``, element counts and ``response_ts``.

    ``reason`` is ``null_body``, ``invalid_json`` or ``wrong_shape`` (the root is not
    an object, or an array level holds something other than an array). Counts and the
    timestamp are NULL for rejected rows. A body must be exactly one JSON document: the
    parser stops after the first one, so the body is parsed as the content of an array,
    which shows text or documents that follow. Of a repeated key the last value counts.
    All results come from one expression over the parsed body, so it is parsed once. The
    shape mostly shows in the outline of the array levels; only documents that lack an array
    somewhere are walked object by object.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def check(documents: Column) -> Column:
        v = F.get(documents, F.lit(0))
        one = F.coalesce(F.size(documents) == 1, F.lit(False))
        root = F.try_variant_get(v, _path(spec.root), _outline_type(spec.levels))
        shape = F.transform(F.array(root), lambda r: F.coalesce(_outline(r, spec.levels), _shape(r, v, spec)))

        def result(s: Column) -> Column:
            reason = F.when(~one, F.lit("invalid_json")).when(~s["ok"], F.lit("wrong_shape"))
            return F.struct(
                v.alias("document"),
                reason.alias("reason"),
                *[s[level].cast("bigint").alias(out) for out, level in spec.counts],
                *([F.variant_get(v, spec.response_ts, "string").alias("response_ts")] if spec.response_ts else []),
            )

        return F.transform(shape, result)[0]

    documents = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))), "$", "array<variant>")
    df = df.withColumn("_checked", F.transform(F.array(documents), check)[0])
    reason = F.when(F.col(body).isNull(), F.lit("null_body")).otherwise(F.col("_checked.reason"))
    df = df.withColumns({"_v": F.col("_checked.document"), "reason": reason})
    parsed = F.col("reason").isNull()
    df = df.withColumn("status", F.when(parsed, F.lit("parsed")).otherwise(F.lit("rejected")))
    for out, _ in spec.counts:
        df = df.withColumn(out, F.when(parsed, F.col(f"_checked.{out}")))
    if spec.response_ts:
        df = df.withColumn("response_ts", F.when(parsed, wall_clock(F.col("_checked.response_ts"))))
    return df.drop("_checked")


def _struct_ddl(fields: list[tuple[str, str]]) -> str:
    """SQL struct type holding dotted field paths with their types."""
    tree: dict = {}
    for path, typ in fields:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = typ

    def ddl(node: dict) -> str:
        return "struct<" + ", ".join(f"`{k}`: {ddl(v) if isinstance(v, dict) else v}" for k, v in node.items()) + ">"

    return ddl(tree)


def _element_types(spec: FeedSpec) -> list[str]:
    """Typed element of each array level, innermost (the record) last."""
    types = [spec.record_type]
    for i in range(len(spec.levels) - 2, -1, -1):
        lvl, below = spec.levels[i], spec.levels[i + 1]
        fields = [(path, t) for _, path, t in lvl.carry] + [(below.name, f"array<{types[0]}>")]
        types.insert(0, _struct_ddl(fields))
    return types


def _root_type(spec: FeedSpec) -> str:
    first = spec.levels[0]
    return _struct_ddl([(path, t) for _, path, t in spec.root_carry] + [(first.name, f"array<{_element_types(spec)[0]}>")])


def _field(c: Column, path: str) -> Column:
    for part in path.split("."):
        c = c[part]
    return c


def _descend_typed(lvl: Level, carried: tuple[str, ...], elem_type: str):
    def step(p):
        return F.transform(
            F.coalesce(p["_node"][lvl.name], F.array().cast(f"array<{elem_type}>")),
            lambda e: F.struct(
                *[p[c].alias(c) for c in carried],
                *[_field(e, path).alias(c) for c, path, _ in lvl.carry],
                e.alias("_node"),
            ),
        )

    return step


def unnest_parents(parsed: DataFrame, spec: FeedSpec, keep: list[str] | None = None) -> DataFrame:
    """One row per parent of the record level (for calls: per journey), carrying the
    ancestor fields, the parent position and the typed record array ``_records``.
    Takes classified responses (only parsed ones produce rows) or parsed ones.

    The parsed document is cast once to the feed's typed structure (fields the feed
    does not declare are skipped, mistyped ones become NULL); the levels are then
    walked as plain arrays of structs.
    """
    keep = list(keep or [])
    root = F.try_variant_get(F.col("_v"), _path(spec.root), _root_type(spec))
    elems = _element_types(spec)
    carried: list[str] = [c for c, _, _ in spec.root_carry]
    parents = F.array(F.struct(*[_field(root, path).alias(c) for c, path, _ in spec.root_carry], root.alias("_node")))
    for i, lvl in enumerate(spec.levels[:-1]):
        parents = F.flatten(F.transform(parents, _descend_typed(lvl, tuple(carried), elems[i])))
        carried += [c for c, _, _ in lvl.carry]
    if "status" in parsed.columns:
        # Rejected responses explode nothing; guarding here rather than filtering
        # keeps the parse out of any filter the optimizer would push to the scan.
        parents = F.when(F.col("status") == "parsed", parents)
    leaf = spec.levels[-1].name
    ppos = spec.parent_pos or "_ppos"
    out = parsed.select(*keep, F.posexplode(parents).alias(ppos, "_p"))
    cols = [F.col(c) for c in keep] + [F.col(ppos).cast("int").alias(ppos)]
    for c in carried:
        e = F.col(f"_p.{c}")
        cols.append((wall_clock(e) if c in spec.timestamp_columns else e).alias(c))
    return out.select(*cols, F.col(f"_p._node.{leaf}").alias("_records"))


def unnest(parsed: DataFrame, spec: FeedSpec, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every parsed response, with carried ancestor fields.

    Intermediate levels are flattened across the whole response, so ``parent_pos``
    counts in document order across deliveries and frames; ``record_pos`` is the
    position inside the record's own array. Empty or missing arrays give no rows.
    Absent and mistyped fields are NULL; unknown fields are ignored.
    """
    keep = list(keep or [])
    carried = [c for c, _, _ in spec.root_carry] + [c for lvl in spec.levels[:-1] for c, _, _ in lvl.carry]
    ppos = spec.parent_pos or "_ppos"
    out = unnest_parents(parsed, spec, keep).select(
        *keep, ppos, *carried, F.posexplode("_records").alias(spec.record_pos, "_r")
    )
    cols: list[Column] = [F.col(c) for c in keep]
    if spec.parent_pos:
        cols.append(F.col(ppos))
    cols.append(F.col(spec.record_pos).cast("int").alias(spec.record_pos))
    cols += [F.col(c) for c in carried]
    for c, f in spec.record_columns:
        e = F.col(f"_r.{f}")
        if c in spec.timestamp_columns:
            e = wall_clock(e)
        cols.append(e.alias(c))
    return out.select(*cols)


def unknown_field_occurrences(parsed: DataFrame, spec: FeedSpec, keep: list[str] | None = None) -> DataFrame:
    """One row per occurrence of a key the loads do not read, with its dotted path.

    The walk follows only known object keys; array levels add nothing to a path and
    keys below an unknown key are not visited.
    """
    keep = list(keep or [])
    found: list[Column] = []

    def walk(nodes: Column, tree: dict, prefix: str) -> None:
        known = list(tree.keys())
        keys = F.flatten(
            F.transform(
                nodes,
                lambda n: F.coalesce(
                    F.map_keys(F.try_variant_get(n, "$", "map<string,variant>")), F.array().cast("array<string>")
                ),
            )
        )
        unknown = F.filter(keys, lambda k: ~k.isin(*known)) if known else keys
        found.append(F.transform(unknown, lambda k: F.concat(F.lit(prefix), k)))
        for k, sub in tree.items():
            if not sub:
                continue
            # An object child is visited itself; an array child through its elements.
            below = F.flatten(F.transform(nodes, _object_or_elements(k)))
            walk(below, sub, f"{prefix}{k}.")

    walk(F.array(F.col("_v")), spec.known, "")
    return parsed.select(*keep, F.explode(F.concat(*found)).alias("field_path"))
