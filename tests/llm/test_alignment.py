"""Aligned tokens against a plain version over whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quaystar.llm import alignment
from quaystar.llm.pieces import PieceEncoder


def plain(rows, folder):
    """For rows of (id, text): what each text should give."""
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_TOKENIZER))
    letters, names = alignment._byte_of_letter(), {k: t for t, k in a.get_vocab().items()}
    found, docs = [], Counter()
    for key, text in rows:
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        tokens = [bytes(letters[c] for c in names[k]) for k in ids[0]], [alignment._piece_bytes(b.id_to_piece(k)) for k in ids[1]]
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            found.append((key, ids and ([], []), [], Counter()))
            continue
        ends = [{}, {}]
        for own, side in zip(tokens, ends):
            at = 0
            for k, t in enumerate(own, 1):
                at += len(t)
                side[at] = k
        groups, i, j = [], 0, 0
        for at in sorted(ends[0].keys() & ends[1].keys()):
            groups.append((ids[0][i : ends[0][at]], ids[1][j : ends[1][at]]))
            i, j = ends[0][at], ends[1][at]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        docs.update(links.keys())
        found.append((key, ids, groups, links))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for key, ids, groups, links in found:
        listed = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        n_best = sum(n for pair, n in links.items() if docs[pair] == best[pair[0]])
        yield key, len(ids[0]), len(ids[1]), len(groups), links.total(), n_best, sum(n * docs[pair] for pair, n in links.items()), hashlib.sha256(listed.encode()).hexdigest() if groups else ""


@pytest.mark.parametrize("batch_bytes", [alignment.BATCH_BYTES, 20_000])
def test_matches_plain_version(spark, small, odd_texts, tokenizers, monkeypatch, batch_bytes):
    monkeypatch.setattr(alignment, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(alignment, "SLICE_BYTES", batch_bytes)
    made = [(-1, "<|endoftext|> </s> <0x41>"), (-2, "▁x"), (-3, "😀" * 300 + "\n\n  \t"), (-4, " x" * 5 + "ﬁ"), (-5, "\u0007" * 200)]
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").unionByName(odd_texts.select("doc_id", "text")).union(spark.createDataFrame(made, "doc_id long, text string"))
    paths = [os.path.join(tokenizers, x) for x in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    got = alignment.align_tokenizers(docs.repartition(3), *paths).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain([tuple(r) for r in docs.collect()], tokenizers)))


def test_both_tokenizers_share_remembered_words(tokenizers):
    files = []
    for name in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER):
        with open(os.path.join(tokenizers, name), "rb") as f:
            files.append(f.read())
    aligner = alignment.Aligner(*files)
    words = [f"{a}{b}" for a in "bcdfghjk" for b in "aeiou"]
    aligner.align([" ".join(words)])
    # Each word once, and once as a piece of the byte-level tokenizer.
    assert sum(len(x._places) for x in vars(aligner).values() if isinstance(x, PieceEncoder)) == 2 * len(words)


def test_large_groups_and_no_rows(spark, odd_texts, tokenizers, monkeypatch):
    paths = [os.path.join(tokenizers, x) for x in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    want = sorted(map(repr, map(tuple, alignment.align_tokenizers(odd_texts, *paths).collect())))
    monkeypatch.setattr(alignment, "LARGE_GROUP", 2)
    assert sorted(map(repr, map(tuple, alignment.align_tokenizers(odd_texts, *paths).collect()))) == want
    assert alignment.align_tokenizers(odd_texts.limit(0), *paths).count() == 0
