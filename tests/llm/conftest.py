import os

import pytest


@pytest.fixture
def odd_texts(spark):
    """Made-up rows: nulls, empty, blank and very long texts, repeated rows, other scripts,
    and a column whose name operators use themselves."""
    long = " ".join(f"word{k}" for k in range(30_000))
    rows = [(1, None, 1), (2, "", 2), (3, " \t\n ", 3), (4, long, 4), (5, long + " end", 5), (6, "Éa ΣΑΣ' 中文 2²", 6), (6, "Éa ΣΑΣ' 中文 2²", 6), (None, "no id here, only a text", 7), (8, "short", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long")


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")
