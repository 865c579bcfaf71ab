from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: near and exact copies, nulls, empty and long texts, a repeated row, extra columns."""
    words = [f"word{k}é" for k in range(120)]
    base, edited = " ".join(words), " ".join([*words[:60], "other", *words[61:]])
    line = "This line stands in several of the documents, and it is long enough to count."
    texts = [
        (1, base), (2, edited), (3, base), (4, None), (5, ""), (6, " \n\t "), (7, "one two"), (8, "ONE two"),
        (9, f"{line}\nfirst of its own kind here"), (10, f"something else entirely goes here\n{line}"),
        (11, f"{line[:-1]}!\nthe third has a line of its own too"), (12, "a" * 700), (13, "$$$ ### " * 60),
        (14, " ".join(f"x{k}" for k in range(9000))), (None, base), (7, "one two"),
    ]
    return spark.createDataFrame([(i, t, "made up", 0, 1.5) for i, t in texts], "doc_id long, text string, component_id string, kept int, size double")
