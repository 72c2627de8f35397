"""How tokens are packed on their way to the ranges that compare them."""

import numpy as np

from quaystar.llm import sharing


def test_long_texts_are_packed_in_parts():
    # Made-up tokens of one text and a short one.
    n = sharing.BATCH_TOKENS
    tokens = np.arange(1, 2 * n + n // 2, dtype=np.uint64)
    batches = list(sharing._packed([None], lambda _: [(np.array([7, 8]), tokens, np.array([0, len(tokens) - 3, len(tokens)]))], 16))
    sizes = [sum(len(x) for x in b.column("tokens").to_pylist()) // 8 for b in batches]
    assert max(sizes) <= n and sum(sizes) == len(tokens)
