"""Small document tables for tests; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

#: Names that the operators use inside themselves, as columns of the input.
CLASHING = "row string, match string, findings string, score double, node long, component string, n_words string"

VOCABULARY = ["".join(random.Random(i).choices("abdeginorst", k=3 + i % 6)) for i in range(900)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def documents(spark, rows, extra: str = CLASHING):
    """``rows``: (doc_id, text). The other columns have clashing names and hold nulls."""
    width = len(extra.split(","))
    return spark.createDataFrame([(*r, *[None] * width) for r in rows], f"doc_id long, text string, {extra}")


def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json")
