import os

import pytest


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request, data_dir):
    """Tables with ordinary rows, and with nulls and repeated rows and keys."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="session")
def documents(spark, folder):
    """(doc_id, text) of every document; null texts are empty."""
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [(row.doc_id, row.text or "") for row in rows]


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
