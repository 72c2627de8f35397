"""Allow and block rules for URLs, held in a sorted array of 64-bit digests.

A rule is a host and the beginning of a path, such as ``example.org/es/``. It fits its
host and all subdomains; of several that fit, the longest decides. Each task maps the
array into memory and searches it for many URLs at once. A digest that is found counts
only if the full rule stored with it is the same.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.tables import table

ALLOW, BLOCK = "allow", "block"
#: (verdict, host, path) of the rules for web pages.
PAGE_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def pack_rules(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The rules as one block of bytes: their number, digests in ascending order, the
    bounds of the rule texts, verdicts, and the texts. Of two verdicts for one rule the
    block stays."""
    verdicts: dict[bytes, str] = {}
    for verdict, host, path in rules:
        rule = (host.lower() + path).encode()
        verdicts[rule] = BLOCK if BLOCK in (verdict, verdicts.get(rule)) else ALLOW
    texts = sorted(verdicts, key=lambda x: (xxhash.xxh64_intdigest(x), x))
    digests = np.array([xxhash.xxh64_intdigest(x) for x in texts], "<u8")
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype("<i8")
    blocked = np.array([verdicts[x] == BLOCK for x in texts], np.uint8)
    return b"".join([np.array([len(texts)], "<i8").tobytes(), digests.tobytes(), bounds.tobytes(), blocked.tobytes(), *texts])


class RuleArray:
    """The packed rules, mapped from a file that has no name and goes with the task."""

    def __init__(self, packed: bytes):
        self._file = tempfile.TemporaryFile()
        self._file.write(packed)
        self._file.flush()
        n = int(np.frombuffer(packed, "<i8", 1)[0])
        part = lambda kind, at, count: np.memmap(self._file, kind, "r", at, (count,)) if count else np.zeros(0, kind)
        self._digests = part("<u8", 8, n)
        self._bounds = part("<i8", 8 + 8 * n, n + 1)
        self._blocked = part(np.uint8, 16 + 16 * n, n)
        self._texts = part(np.uint8, 16 + 17 * n, int(self._bounds[-1]))

    def find(self, rules: list[bytes]) -> np.ndarray:
        """The place of each text among the rules, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, rules), np.uint64, len(rules))
        at = np.searchsorted(self._digests, digests)
        out = np.full(len(rules), -1)
        todo = np.arange(len(rules))
        while len(todo := todo[at[todo] < len(self._digests)]) and len(todo := todo[self._digests[at[todo]] == digests[todo]]):
            same = np.array([self.text(int(at[k])) == rules[k] for k in todo], bool)
            out[todo[same]] = at[todo[same]]
            todo = todo[~same]
            at[todo] += 1
        return out

    def text(self, k: int) -> bytes:
        return self._texts[self._bounds[k] : self._bounds[k + 1]].tobytes()

    def blocks(self, k: int) -> bool:
        return bool(self._blocked[k])


def url_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host, A-Z in lower case, and path of a URL; both empty without a ``://``."""
    rest = lambda pattern, group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    start = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(rest(start, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), rest(start, 2)


def judge_urls(urls: DataFrame, rules: Iterable[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """The verdict on each URL: (id column, ``host``, ``path``, ``rule``, ``verdict``).

    URLs that no rule fits get ``default`` and a null rule, as do null and malformed
    ones. Repeated rows stay; other columns don't matter. The list of rules has to fit in
    the memory of one machine.
    """
    rules = list(rules)
    shared = urls.sparkSession.sparkContext.broadcast(pack_rules(rules))
    lengths = sorted({len(path) for _, _, path in rules})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RuleArray(shared.value)
        for batch in batches:
            probes, owner = [], []
            for k, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                labels = host.split(".")
                for i in range(len(labels)):
                    domain = ".".join(labels[i:])
                    probes += [(domain + path[:n]).encode() for n in lengths if len(path) >= n]
                    owner += [k] * (len(probes) - len(owner))
            found = known.find(probes)
            longest: dict[int, int] = {}
            for p in np.flatnonzero(found >= 0).tolist():
                if len(probes[p]) > len(probes[longest[owner[p]]] if owner[p] in longest else b""):
                    longest[owner[p]] = p
            rule, verdict = [None] * len(batch), [default] * len(batch)
            for k, p in longest.items():
                rule[k], verdict[k] = probes[p].decode(), BLOCK if known.blocks(int(found[p])) else ALLOW
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], ["id", "host", "path", "rule", "verdict"])

    host, path = url_parts(url_col)
    parts = urls.select(F.col(id_col).cast("long").alias("id"), host.alias("host"), path.alias("path"))
    return parts.mapInArrow(run, "id long, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages the rules allow or block."""
    return judge_urls(table(spark, source_dir, "pages"), PAGE_RULES)
