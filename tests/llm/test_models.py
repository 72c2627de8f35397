"""Models by their accuracy on rows that they haven't seen; search and rules by brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from quaystar.llm import language, language_model, nearest, quality, url_filter
from quaystar.llm.tables import table


def test_language_of_held_out_documents(spark, small):
    got = language.document_languages(spark, small).join(table(spark, small, "documents"), "doc_id").where("held_out")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_rows(spark, odd_texts, small):
    model = language.train_language_model(table(spark, small, "documents"))
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(odd_texts, model).collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] in model.languages
    assert language.train_language_model(odd_texts.limit(0).withColumn("lang", F.lit("en"))) is None
    assert {r.lang_pred for r in language.identify_languages(odd_texts, None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, small):
    got = quality.document_quality(spark, small).join(table(spark, small, "labels"), "doc_id").where("held_out and quality is not null")
    assert got.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_of_odd_rows(spark, odd_texts):
    labels = odd_texts.select("doc_id", F.lit(1).alias("quality"))
    model = quality.train_quality_model(odd_texts, labels)
    got = quality.score_quality(odd_texts, model).collect()
    assert len(got) == odd_texts.count() and all(r.predicted == 1 for r in got)
    assert quality.keep_good_texts(odd_texts, model).columns == odd_texts.columns


def test_quality_is_learned_from_all_labels(spark):
    # Made-up texts, more than a lot holds; the good ones have fewer marks.
    rng = np.random.Generator(np.random.PCG64(3))
    texts = ["word " * int(a) + "!" * int(b) for a, b in zip(rng.integers(1, 40, 25_000), rng.integers(0, 30, 25_000), strict=True)]
    rows = [(k, t, int(t.count("!") + k % 7 < 12)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality_model(docs, docs.select("doc_id", "quality"))
    sizes = np.log1p([len(t) for t in texts])
    assert math.isclose(model.middle[0], sizes.mean(), rel_tol=1e-12) and math.isclose(model.spread[0], sizes.std(), rel_tol=1e-9)
    found = [(r.value,) for r in quality.score_quality(docs, model).select(F.col("score").alias("value")).collect()]
    kept = np.mean([x >= quality.CUT for x, in found])
    assert abs(kept - np.mean([good for _, _, good in rows])) < 0.01
    for share in (0, 0.3, 0.5, 1):
        assert math.isclose(quality.exact_quantile(spark.createDataFrame(found, "value double"), share), np.quantile(found, share), rel_tol=1e-9)


def test_few_good_texts_meet_all_others(spark, monkeypatch):
    monkeypatch.setattr(quality, "LOT_TEXTS", 50)
    marked = spark.range(1000).select("id", (F.col("id") < 3).cast("int").alias("good"))
    lots = quality._dealt_out(marked).groupBy("lot").agg(F.sum("good").alias("good"), F.count_if(~F.col("again")).alias("own")).collect()
    assert len(lots) == 20 and all(r.good == 3 for r in lots) and sum(r.own for r in lots) == 1000


def test_model_beats_frequencies_on_held_out_documents(spark, small):
    got = language_model.document_scores(spark, small).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def test_probabilities_of_all_tokens_add_up_to_one():
    words = language_model.Vocabulary(np.arange(1, 101, dtype=np.uint64), np.arange(200, 100, -1), 20_000)
    part, rng = language_model.Part(words), np.random.Generator(np.random.PCG64(2))
    seen = rng.integers(0, 100, 3000).astype(np.uint64)
    before = seen % np.uint64(7) << np.uint64(language_model.ID_BITS)
    first = part.logs(seen | before, learn=True).mean()
    assert part.logs(seen | before).mean() > first
    leaves = np.flatnonzero(words.parent[: words.parent.size - len(words.start)] >= 0).astype(np.uint64)
    assert math.isclose(np.exp(part.logs(leaves | np.uint64(3 << language_model.ID_BITS))).sum(), 1, rel_tol=1e-4)


def test_scores_of_odd_rows(spark, odd_texts):
    got = {r.doc_id: r for r in language_model.score_texts(odd_texts, F.lit(True)).collect()}
    assert got[1].n_tokens == got[2].n_tokens == 1 and got[4].n_known == 30_001
    n, known = got[1].train_tokens, 9
    words = {w for r in odd_texts.collect() for w in (r.text or "").lower().split()}
    assert math.isclose(got[1].base_score, math.log10((known + 0.1) / (n + 0.1 * (len(words) + 2))))
    assert language_model.score_texts(odd_texts, F.lit(False)).where("score < 0").count() == odd_texts.count()


def test_nearest_matches_brute_force(spark):
    rng = np.random.Generator(np.random.PCG64(1))
    made = [(k, [float(x) for x in rng.normal(size=8).round(1)]) for k in range(700)] + [(1000 + k, [0.5] * 8) for k in range(60)]
    odd = [(2000, None), (2020, [1.0] * 7 + [None]), (2040, [1.0] * 7 + [math.nan]), (2060, []), (None, [1.0] * 8)]
    got = nearest.top_k(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    ids, rows = np.array([k for k, _ in made]), np.floor(64 * np.array([v for _, v in made]))
    want = []
    for k, v in zip(ids.tolist(), rows, strict=True):
        if k % 20 == 0:
            scores = rows @ v
            best = [x for x in np.lexsort((ids, -scores)) if ids[x] != k][:20]
            want += [(k, n + 1, int(ids[x]), int(scores[x])) for n, x in enumerate(best)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_url_rules(spark):
    urls = [None, "", "no scheme.org/", "http://A.Example.ORG/es/x?y=/en/", "https://example.org/en/12", "https://example.org/en/2", "http://notexample.org/es/", "http://x.com/de/", "http://x.com#/de/", "http://com/fr/"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filter.PAGE_RULES).orderBy("page_id").collect()
    assert [r.rule for r in got] == [None, None, None, "example.org/es/", "example.org/en/1", "org/", "org/", "com/de/", None, "com/fr/"]
    assert [r.verdict for r in got] == ["allow"] * 3 + ["block", "block", "allow", "allow", "block", "allow", "allow"]
