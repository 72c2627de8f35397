"""Near duplicates, repeated lines and benchmark passages against plain Python."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from quaystar.llm import line_dedup as line_dedup_module
from quaystar.llm import near_duplicates as near_duplicates_module
from quaystar.llm.contamination import contamination
from quaystar.llm.line_dedup import dedup_lines, documents_without_repeated_lines
from quaystar.llm.near_duplicates import near_duplicates
from quaystar.llm.tables import table


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def similar(a, b):
    common = len(a & b)
    return bool(a) and 100 * common >= 80 * (len(a) + len(b) - common)


def groups(rows):
    sets, first = {k: shingles(t) for k, t in rows}, {k: k for k, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if first[a] < first[b] and similar(sets[a], sets[b]):
                    first[b], changed = first[a], True
    return {k: (len(sets[k]), first[k]) for k in sets}


def edited(n, *places):
    words = [f"w{k}" for k in range(n)]
    for p in places:
        words[p] = f"edit{p}"
    return " ".join(words)


def test_groups_of_copies(spark):
    # Made-up copies: each text is similar to the next, the ends of the chain are not.
    rows = [(20 - k, edited(120, *range(5, 5 + 7 * k, 7))) for k in range(8)]
    rows += [(100 + k, edited(200, k)) for k in range(30)] + [(200 + k, "same few words") for k in range(9)] + [(300, None), (301, "")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == groups(rows)


def test_links_are_found_in_small_plans(spark, monkeypatch):
    plans, components_of = [], near_duplicates_module.components_of

    def components(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components_of(links)

    monkeypatch.setattr(near_duplicates_module, "components_of", components)
    near_duplicates(spark.createDataFrame([(k, edited(120, k)) for k in range(9)], "doc_id long, text string"))
    assert all(p.count("Join") <= 2 for p in plans)


@pytest.mark.parametrize("passes", [0, 1])
def test_groups_inside_families(spark, monkeypatch, passes):
    # Made-up copies of copies: most are too far from the first text to link with it, and
    # with few or no links to leaders, the joins have to find the rest.
    random = Random(7)
    places = [random.sample(range(150), 6) for _ in range(12)]
    rows = [(k, edited(150, *places[k % 12][: random.randrange(7)], *random.sample(range(150), random.randrange(3)))) for k in range(90)]
    if passes == 0:
        found = near_duplicates_module._near_leaders
        monkeypatch.setattr(near_duplicates_module, "_near_leaders", lambda *a: found(*a).withColumn("linked", F.lit(False)))
    monkeypatch.setattr(near_duplicates_module, "LEADER_PASSES", 1)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == groups(rows)


def test_copies_with_a_common_passage_stay_closed(spark):
    # Made-up tokens: 30 copies have two of their 50 in common with other texts, which
    # are alike in nine of ten.
    rows = [(k, 50, 50, 10, [*range(48), 900, 901], 0) for k in range(30)]
    rows += [(100 + k, 10, 10, 2, [*range(900, 909), 1000 + k], 100 + k) for k in range(2)]
    found, _ = near_duplicates_module._open_groups(spark.createDataFrame(rows, "id long, n long, size long, slack long, tokens array<long>, group long"))
    assert sorted(r.id for r in found.collect()) == [100, 101]


def test_copies_stay_closed_if_only_their_group_has_enough_in_common(spark):
    # Made-up tokens: 30 copies, each with one of 30 tokens of other texts. Together they
    # have more in common with those than one text has tokens.
    rows = [(k, 50, 50, 10, [*range(48), 900 + k, 2000 + k], 0) for k in range(30)] + [(100, 50, 50, 10, [*range(20), *range(900, 930)], 100)]
    rows += [(200 + k, 50, 50, 10, [*range(3000, 3045), *range(5 * k, 5 * k + 5)], 200 + k) for k in range(2)]
    found, _ = near_duplicates_module._open_groups(spark.createDataFrame(rows, "id long, n long, size long, slack long, tokens array<long>, group long"))
    assert sorted(r.id for r in found.collect()) == [100, 200, 201]


def test_distant_copies_join_the_family(spark):
    # Made-up tokens: copies that hold 80 of 160, too few to find the first text in most orders.
    random = Random(3)
    rows = [(0, 160, [*range(160)])] + [(k, 160, [*random.sample(range(160), 90), *range(1000 * k, 1000 * k + 70)]) for k in range(1, 60)]
    near = near_duplicates_module._near_leaders(spark.createDataFrame(rows, "id long, n long, tokens array<long>"), 80)
    assert {r.id for r in near.select("id").collect()} >= set(range(2, 60))


def test_groups_of_documents(spark, small):
    docs = table(spark, small, "documents")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == groups([tuple(r) for r in docs.select("doc_id", "text").collect()])


def without_repeats(rows):
    seen, out = [], {}
    for k, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            own = shingles(line)
            if not any(similar(own, x) for x in seen):
                kept.append(line)
            seen.append(own)
        out[k] = "\n".join(kept)
    return out


def test_repeated_lines(spark):
    # Made-up lines: one and its edits in many texts, exact repeats, short ones, and blank ones.
    rows = [(k, f"own line of text number {k} a\n{edited(80, k)}\n{edited(40)}\nshort\n\nShort\nAll rights reserved.\nshort {k}") for k in range(30)]
    rows.append((31, "one two three four five\n" * 40))
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == without_repeats(rows)


def test_distant_edits_of_a_line_are_not_compared(spark, monkeypatch):
    # Made-up edits of one line, each too far from it and from all others to be similar.
    line = lambda k: " ".join(f"edit{k}" if k and p % 40 == 20 else f"w{p}" for p in range(120))
    rows = [(k, line(k)) for k in range(40)]
    compared, found = [], line_dedup_module._to_compare

    def count(*args):
        pairs = found(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(line_dedup_module, "_to_compare", count)
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == without_repeats(rows) == dict(rows)
    assert len(compared) == 2 and sum(compared) < 2 * len(rows)


def test_texts_of_documents_without_repeated_lines(spark, small):
    docs = [tuple(r) for r in table(spark, small, "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: r.text for r in documents_without_repeated_lines(spark, small).collect()}
    assert got == without_repeats(docs) != dict(docs)


def passages(docs, items):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    out = {}
    for k, text in docs:
        w, hit, held = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if found := windows.get(tuple(w[at : at + n])):
                    held |= found
                    hit |= set(range(at, at + n))
        out[k] = (len(w), len(hit), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest(), bool(hit))
    return out


def test_passages(spark):
    docs = [(1, "a b c d e f g h i j k"), (2, None), (3, ""), (4, "x THE ΟΔΟΣ'Σ end"), (5, "zz a B c d, e f-g h i j zz a b c d e f g h i j k"), (6, "K Z")]
    items = [(1, "A b c d e f g h i j"), (10, "ΟΔΟΣ Σ"), (2, None), (3, "the"), (4, "b c d e f g h i j k q"), (5, "É")]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == passages(docs, items)


@pytest.mark.parametrize("operator", [near_duplicates, dedup_lines])
def test_odd_rows(spark, odd_texts, operator):
    got = operator(odd_texts).collect()
    assert len(got) == odd_texts.count()
    assert operator(odd_texts.limit(0)).count() == 0
    if operator is near_duplicates:
        assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, None: None, 8: 8}


def test_odd_passages(spark, odd_texts):
    items = odd_texts.where("doc_id in (1, 2, 4)").withColumnRenamed("doc_id", "item_id")
    got = {r.doc_id: r.n_hit for r in contamination(odd_texts, items).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 30_000, 5: 30_000, 6: 0, None: 0, 8: 0}
    assert contamination(odd_texts, items.limit(0)).where("contaminated").count() == 0
