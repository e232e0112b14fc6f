"""The stages from raw documents to packed sequences, one by one and together."""

import os

import pytest

import corpus_pipeline
from headway.llm.tokens import WordEncoder
from tests.llm.helpers import same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
GOOD = "We walked to the harbour in the morning, bought some fish, and came home before the rain."
OTHER = "Nothing here is like the rest, said the clerk, who closed the heavy book for good."
# The passage and the credential are made up.
PASSAGE = "which of these seven rivers flows from the northern lake into the warm sea"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in texts], SCHEMA)


@pytest.fixture
def landed(spark, tmp_path):
    spark.createDataFrame([("q1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def packed_texts(rows, tokenizer):
    """The text of every document from its pieces, and the fill of every sequence."""
    import numpy as np

    plain = WordEncoder(tokenizer).tokenizer
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.piece, bytes(r.ids)))
        places.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    return {i: plain.decode(np.frombuffer(b"".join(ids for _, ids in sorted(p)), "<u4")[:-1].tolist()) for i, p in pieces.items()}


def test_every_stage_has_its_effect(spark, landed, tokenizer):
    copies = f"{GOOD} This one was told twice, word for word, by two people who never met."
    texts = [
        (1, f"{GOOD}\nAll rights reserved."), (2, "junk"), (3, None), (4, ""), (5, copies), (6, copies),
        (7, f"The exam asked {PASSAGE} and nobody knew, so we all went home early."),
        (8, f"The old server was retired last week, its token=abcd1234efgh is of no use to anybody now."),
    ]
    documents(spark, texts).write.parquet(f"{landed}/documents.parquet")
    found = packed_texts(corpus_pipeline.run(spark, landed).collect(), tokenizer)
    kept = found.pop(5, None) or found.pop(6)
    assert kept == copies
    assert found == {1: GOOD, 8: "The old server was retired last week, its [SECRET] is of no use to anybody now."}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_nulls_repeated_rows_and_empty_tables(spark, landed, name, stage):
    docs = documents(spark, [(1, GOOD), (1, GOOD), (None, GOOD), (None, None), (2, None), (3, ""), (4, OTHER)])
    done = stage(spark, docs, landed)
    if name == "packing":
        assert done.count() == 7
    else:
        assert done.columns == docs.columns
        kept = [(r.doc_id, r.text) for r in done.collect()]
        assert (4, OTHER) in kept and set(kept) <= {(r.doc_id, r.text) for r in docs.collect()}
        # Only two stages drop any of these: texts without words, and copies.
        assert len(kept) == {"quality rules": 4, "near duplicates": 3}.get(name, 7)
    assert stage(spark, docs.limit(0), landed).count() == 0


def test_all_documents_of_the_tables(spark, folder, tokenizer):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    found = packed_texts(corpus_pipeline.run(spark, folder).collect(), tokenizer)
    assert set(found) < set(docs)
    bad = {r.doc_id for r in labels if r.quality == 0}
    assert len(bad & set(found)) <= 0.3 * len(bad)
    # What is left of a text is in the text, line by line, but for its secrets.
    for doc_id, text in found.items():
        assert all(part in docs[doc_id] for line in text.split("\n") for part in line.split("[SECRET]"))


def test_an_empty_corpus(spark, landed):
    documents(spark, []).write.parquet(f"{landed}/documents.parquet")
    assert corpus_pipeline.run(spark, landed).count() == 0
    assert os.path.isdir(f"{landed}/documents.parquet")
