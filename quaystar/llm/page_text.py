"""The main text of web pages, found by comparing pages of one site.

What the pages of a host have in common is its template: menus, notices, footers. Each page
is therefore paired with the page whose URL is nearest to its own on the same host. Their
lines are aligned by longest common subsequence, and the lines that both have are deleted.

Pages of a host also share passages, or whole articles, that are no template. And some of a
page's own lines, like adverts or readers' comments, are no article. The markup settles both:
lines in an article element stay, and lines in elements that are made for other things go.
"""

from __future__ import annotations

import html
import os.path
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.tables import table
from quaystar.operators.ordered import previous_in_order

#: Elements that begin and end a line.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol optgroup option p pre search section select summary table "
    "tbody td template tfoot th thead tr ul".split()
)
#: Of these, those that are closed by an end tag, so that what is inside them is known.
SECTIONS = BLOCKS - set("body caption dd dt h1 h2 h3 h4 h5 h6 head hr html li option p tbody td tfoot th thead tr".split())
ARTICLES = {"article", "main"}
#: Elements that hold no part of an article.
OTHERS = set("aside button dialog footer form menu nav noscript search select template".split())
#: Beginnings of class names and ids of such parts.
OTHER_NAMES = re.compile(
    r"(?i)(?:^|\s)(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|notification|pagination|popup|promo|related|replies|share|sidebar|site-header|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?=$|[\s_-])"
)
_NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    rf"""(?is)<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|iframe|xmp)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\b[^>]*>|\Z)"""
    rf"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>|<[a-z/!?][^>]*(?:>|\Z)"""
)
IN_ARTICLE, OTHER = 1, 2


def page_lines(page: str) -> tuple[list[str], list[int]]:
    """The visible text of a page, a line for each block, and what its markup says of each:
    whether it is in an article element, and whether in one for other things. Character
    references are decoded, white space is one space."""
    lines, marks, held, at = [], [], [], 0
    inside, opened, mark, own = [], Counter(), 0, 0

    def end_line() -> None:
        if held:
            text = " ".join("".join(held).split())
            held.clear()
            if text:
                lines.append(text)
                marks.append(mark | own)

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            held.append(html.unescape(page[at : found.start()]))
        at = found.end()
        name = (found["name"] or "").lower()
        if name == "br":
            held.append(" ")
        if name not in BLOCKS:
            continue
        end_line()
        own = 0
        if found["end"]:
            while opened[name]:  # what was left open inside ends too
                last, mark = inside.pop()
                opened[last] -= 1
                if last == name:
                    break
            continue
        names = " ".join("".join(x) for x in _NAMES.findall(found["attributes"])) if found["attributes"] else ""
        new = OTHER if name in OTHERS or name == "header" and not mark & IN_ARTICLE or OTHER_NAMES.search(names) else 0
        if name not in SECTIONS:
            own = new
            continue
        inside.append((name, mark))
        opened[name] += 1
        mark |= new | (IN_ARTICLE if name in ARTICLES else 0)
    held.append(html.unescape(page[at:]))
    end_line()
    return lines, marks


def _common(a: list[int], b: list[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Rows of the usual table are kept as the bits of one number each; a table too large for
    that is split at the middle of ``a``."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    found = {*range(start), *range(len(a) - end, len(a))}
    both = set(a[start : len(a) - end]) & set(b[start : len(b) - end])
    places = [k for k in range(start, len(a) - end) if a[k] in both]
    rest = [x for x in b[start : len(b) - end] if x in both]
    return found | {places[k] for k in _align([a[k] for k in places], rest)}


def _table(a: list[int], b: list[int]) -> Iterator[int]:
    """For each beginning of ``a`` the places of ``b`` at which its longest common
    subsequence with the beginnings of ``b`` does not grow, as bits."""
    at: dict[int, int] = {}
    for k, x in enumerate(b):
        at[x] = at.get(x, 0) | 1 << k
    full = (1 << len(b)) - 1
    row = full
    yield row
    for x in a:
        hit = row & at.get(x, 0)
        row = (row + hit | row - hit) & full
        yield row


#: Bits of a table that is kept whole.
TABLE_BITS = 1 << 27


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` with each beginning of ``b``."""
    for row in _table(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits[: len(b)] == 0)])


def _align(a: list[int], b: list[int]) -> Iterator[int]:
    if not a or not b:
        return
    if len(a) * len(b) > TABLE_BITS and len(a) > 1:
        half = len(a) // 2
        cut = int((_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
        yield from _align(a[:half], b[:cut])
        yield from (half + k for k in _align(a[half:], b[cut:]))
        return
    rows, width = list(_table(a, b)), len(b)
    for k in range(len(a), 0, -1):
        # The last place that counts for this row; if it doesn't for the row before, the
        # two lines meet there.
        counts = ~rows[k] & (1 << width) - 1
        if not counts:
            return
        last = counts.bit_length() - 1
        if rows[k - 1] >> last & 1:
            yield k - 1
            width = last


def _digests(lines: list[str]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(line) - 2**63 for line in lines]


def _split_pages(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` with the lines of ``html``, joined, in its place; their marks;
    the digests of the lines, and one for the page among those of its host."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.slice(first, 64)
                split = [page_lines(page or "") for page in part.column("html").to_pylist()]
                digests = [_digests(lines) for lines, _ in split]
                keys = [xxhash.xxh3_64_intdigest(np.array(d, np.int64).tobytes() + (host or "").encode()) - 2**63 for d, host in zip(digests, part.column("host").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "url", "host", "path")), pa.array(["\n".join(lines) for lines, _ in split], pa.string()), pa.array([bytes(marks) for _, marks in split], pa.binary()), pa.array(digests, pa.list_(pa.int64())), pa.array(keys, pa.int64())],
                    ["id", "url", "host", "path", "text", "marks", "lines", "page"],
                )

    return pages.mapInArrow(run, "id long, url string, host string, path string, text string, marks binary, lines array<long>, page long")


def _neighbours(split: DataFrame) -> DataFrame:
    """For each page of a host (copies are one page) its neighbours by URL path: (``page``,
    ``near``), a list of paths and line digests. Only these travel."""
    pages = split.where("host IS NOT NULL AND size(lines) > 0")
    pages = pages.groupBy("page").agg(F.min("host").alias("host"), F.min("path").alias("path"), F.first("lines").alias("lines"))
    # A host's paths are ordered in parts, by their first letters.
    order = previous_in_order(pages.drop("lines"), ["host"], ["path", "page"], F.substring("path", 1, 6), ["page"]).where("prev_page IS NOT NULL")
    both = order.select("page", F.col("prev_page").alias("other")).unionByName(order.select(F.col("prev_page").alias("page"), F.col("page").alias("other")))
    near = both.join(pages.select(F.col("page").alias("other"), F.struct("path", "lines").alias("near")), "other")
    return near.groupBy("page").agg(F.collect_list("near").alias("near"))


def _main_text(text: str, marks: bytes, path: str, near: list[dict] | None) -> str:
    """The lines that the nearest page doesn't have, as the markup corrects them."""
    lines, shared = text.split("\n") if text else [], set()
    if near and lines:
        digests, closeness = _digests(lines), lambda x: (len(os.path.commonprefix([x["path"], path])), x["path"])
        for other in sorted(near, key=closeness, reverse=True):
            shared = _common(digests, other["lines"])
            # A page that has nothing in common, or everything, says nothing of the template.
            if 0 < len(shared) < len(lines):
                break
            shared = set()
    return "\n".join(line for k, (line, mark) in enumerate(zip(lines, marks, strict=True)) if not mark & OTHER and (mark & IN_ARTICLE or k not in shared))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: (id column, url column, ``text``, ``n_chars``).

    Blocks of text are lines. A null or empty page has an empty text. Pages without a host
    in their URL, or alone on it, have no page to compare with; their markup decides. Pages
    with the same lines on one host count as one page there, and repeated rows stay. Other
    columns don't matter.
    """
    part = lambda k: F.regexp_extract(F.col(url_col), r"(?s)^[^:/?#]*://([^/?#]*)(.*)$", k)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.nullif(F.lower(part(1)), F.lit("")).alias("host"), part(2).alias("path"), F.col(html_col).alias("html"))
    split = _split_pages(rows)
    # Pages are split twice, which costs less than to keep what the first pass finds.
    joined = split.drop("lines", "host").join(_neighbours(split.select("host", "path", "lines", "page")), "page", "left").drop("page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.slice(first, 64)
                texts = [_main_text(*row) for row in zip(*(part.column(c).to_pylist() for c in ("text", "marks", "path", "near")), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["id", "url", "text", "n_chars"])

    return joined.mapInArrow(run, "id long, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, source_dir, "pages"))
