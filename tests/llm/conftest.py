from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Builds ``documents`` with extra columns whose names an operator might use itself."""

    def build(rows):
        schema = "doc_id bigint, text string, source string, kept boolean, size string, digest string, hash string, doc string"
        return spark.createDataFrame([(*row, *[None] * (3 - len(row)), None, "x", "y", "z", "d") for row in rows], schema)

    return build
