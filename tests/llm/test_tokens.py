"""Token ids against the public tokenizer libraries, and files read back."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from quaystar.llm import byte_bpe, token_files
from quaystar.llm.pieces import SPLIT_PATTERN
from quaystar.session import run_dir


def texts(count):
    rng = random.Random(1)
    made = ["".join(rng.choice("ab e'\n\t1é😀-ñ \x1c\x85​ 　ͅ²ΣΑσ가") for _ in range(rng.randrange(200))) for _ in range(count)]
    return ["", "x" * 3000, " " * 500, "I'LL  be\n\n there 12345 ...!!!", *made]


def test_byte_bpe_matches_library(tokenizers):
    with open(os.path.join(tokenizers, byte_bpe.RANK_FILE), "rb") as f:
        raw = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe, made = byte_bpe.ByteBpe(raw), texts(400)
    ids, bounds = bpe.encode(made)
    for text, a, b in zip(made, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids[a:b]).tobytes() == text.encode()


def test_decoded_texts_are_the_encoded_ones(spark, odd_texts, tokenizers):
    path = os.path.join(tokenizers, byte_bpe.RANK_FILE)
    got = byte_bpe.decode_texts(byte_bpe.encode_texts(odd_texts, path), path).collect()
    want = [(r.doc_id, r.text or "") for r in odd_texts.collect()]
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(k), text) for k, text in want)
    digests = byte_bpe.digest_texts(odd_texts, path).collect()
    assert sorted(r.decoded_sha256 for r in digests) == sorted(hashlib.sha256(text.encode()).hexdigest() for _, text in want)


def test_token_files_match_library(spark, tokenizers):
    path = os.path.join(tokenizers, token_files.TOKENIZER_FILE)
    library, made = Tokenizer.from_file(path), texts(200)
    folder = run_dir(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(5), folder, path)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, folder).orderBy("id").collect(), made, strict=True):
        want = [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        start += len(want)


def test_packing_all_sizes():
    numbers, bounds = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32), np.array([0, 0, 5, 7])
    got, at = token_files.unpack(np.diff(bounds), *token_files.pack(numbers, bounds))
    assert got.tolist() == numbers.tolist() and at.tolist() == bounds.tolist()


def test_odd_rows(spark, odd_texts, tokenizers):
    ranks, words = (os.path.join(tokenizers, x) for x in (byte_bpe.RANK_FILE, token_files.TOKENIZER_FILE))
    assert {r.doc_id: len(r.ids) for r in byte_bpe.encode_texts(odd_texts, ranks).collect()}[1] == 0
    for docs in (odd_texts, odd_texts.limit(0)):
        folder = run_dir(spark, "test-token-files")
        token_files.write_token_files(docs, folder, words)
        assert token_files.read_token_files(spark, folder, lambda ids, b: [np.array([zlib.crc32(b"")] * (len(b) - 1))], "x long").count() == docs.count()


def test_long_words_match_library(tokenizers):
    with open(os.path.join(tokenizers, byte_bpe.RANK_FILE), "rb") as f:
        raw = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, bpe = random.Random(7), byte_bpe.ByteBpe(raw)
    words = ["".join(rng.choice(letters) for _ in range(n)) for letters, n in (("abcdefghijklmnopqrst", 9000), ("an", 5000), ("éñ中", 3000))]
    ids, bounds = bpe.encode(words)
    for word, a, b in zip(words, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == library.encode_ordinary(word)
    assert len(bpe.decode(bpe.encode(["ab" * 250_000])[0])) == 500_000
