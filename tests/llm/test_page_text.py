"""Main texts of made-up pages, and the alignment of lines against the usual table."""

import html
import random
import re

from quaystar.llm import page_text


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(row[k + 1], new[k]))
        row = new
    return row[-1]


def test_common_lines_are_a_longest_subsequence(monkeypatch):
    rng = random.Random(4)
    for turn in range(600):
        if turn == 300:
            monkeypatch.setattr(page_text, "TABLE_BITS", 20)
        a, b = ([rng.randrange(rng.choice((2, 6))) for _ in range(rng.randrange(25))] for _ in "ab")
        found = [a[k] for k in sorted(page_text._common(a, b))]
        rest = iter(b)
        assert all(x in rest for x in found) and len(found) == longest(a, b)


def test_lines_and_marks():
    page = """<!doctype html><title>No</title><body class="has-ads"><header>Top</header><div class='with-sidebar'><article><header><h1>A &amp; B</h1></header>
    <p>One<b>two</b>  three<br>four <!-- <p> --><p class="ad-slot">Buy<p>5 < 6 &lt;p&gt;<aside>Note</aside><script>"</p>"</script>
    <section id="comments"><article>First!</article></section></article></div><footer>End<p>more"""
    lines, marks = page_text.page_lines(page)
    assert lines == ["Top", "A & B", "Onetwo three four", "Buy", "5 < 6 <p>", "Note", "First!", "End", "more"]
    kept = [line for line, mark in zip(lines, marks) if not mark & page_text.OTHER]
    assert kept == ["A & B", "Onetwo three four", "5 < 6 <p>"]
    assert all(bool(mark & page_text.IN_ARTICLE) == (line not in ("Top", "End", "more")) for line, mark in zip(lines, marks))
    assert page_text.page_lines("plain") == (["plain"], [0]) and page_text.page_lines("<div <p 'x") == ([], [])
    assert page_text.page_lines("</div>" * 50_000 + "<div>" * 50_000 + "x")[0] == ["x"]


def test_template_without_telling_markup(spark):
    """Pages made of plain blocks: what the neighbours share goes, their own text stays."""
    page = lambda *own: "".join(f"<div>{x}</div>" for x in ("Home", "About us", *own, "All rights reserved"))
    rows = [(k, f"http://a.example.org/en/{k:03}", page(f"Text {k}", f"More {k}"), "x") for k in range(300)]
    rows += [(1000, "http://A.example.org/en/004", rows[4][2], "copy"), (1001, "http://b.example.org/", page("Alone"), None), (1002, None, page("No url"), None), (1003, "http://a.example.org/en/005", None, None), (1004, "not a url", "", None), (None, "http://a.example.org/en/006b", page("No id"), None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, lines string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(pages).collect()}
    assert len(got) == len(rows)
    text = lambda *lines: ("\n".join(lines), len("\n".join(lines)))
    for k in range(300):
        assert got[k] == text(f"Text {k}", f"More {k}")
    assert got[1000] == got[4] and got[None] == text("No id") and got[1003] == got[1004] == text()
    assert got[1001] == text("Home", "About us", "Alone", "All rights reserved")
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_articles_stay_whole(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    want = {}
    for r in pages.collect():
        blocks = re.split(r"</?(?:p|h1)>", re.search(r"<article>(.*?)</article>", r.html, re.S)[1])
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks)
        want[r.page_id] = "\n".join(b for b in blocks if b)
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == want
