"""Small corpora for the tests of the corpus operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented texts: nulls, blanks, ties, repeated rows, a long text and extra columns."""
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    near = [*base[:150], "changed", *base[151:]]
    texts = [None, "", " \n\t", "one", "one", " ".join(base), " ".join(near), " ".join(base),
             "\n".join(" ".join(base[k:k + 10]) for k in range(0, 300, 10)),
             " ".join(rng.choice(words) for _ in range(9000)), "same " * 200]
    rows = [(k, text, "en", None if k % 4 == 0 else f"src{k % 3}", 1, "x")
            for k, text in enumerate(texts)]
    rows += [rows[5], (None, " ".join(base[:200]), None, "src1", None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size long, start string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
