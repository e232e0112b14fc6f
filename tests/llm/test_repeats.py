import random
from collections import Counter

import pytest

from headway.llm import repeats, reports
from headway.llm.repeats import remove_repeats
from tests.llm.helpers import same_rows, sha256


def cut(texts, length):
    """(bytes, removed, runs, digest of the rest), by counting every window of every text."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        removed = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                removed[i : i + length] = b"\1" * length
        runs = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        yield len(text), sum(removed), runs, sha256(bytes(c for c, r in zip(text, removed) if not r))


def test_documents_lose_what_a_count_of_all_windows_finds(spark, folder, documents):
    expected = [(i, *found) for (i, _), found in zip(documents, cut([t.encode() for _, t in documents], 400), strict=True)]
    assert any(0 < row[2] < row[1] for row in expected)
    same_rows(reports.repeated_passages(spark, folder), expected)


@pytest.mark.parametrize("max_spans", [1, 3, 10_000])
def test_passages_with_many_neighbours(spark, max_spans, monkeypatch):
    """Short limits send the busiest anchors through window counts, and long texts through chunks."""
    monkeypatch.setattr(repeats, "CHUNK", 64)
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abé", k=n))
    passages = [letters(rng.randint(20, 60)) for _ in range(3)]
    texts = [letters(rng.randint(0, 30)) + rng.choice(passages)[rng.randint(0, 9) :] + letters(rng.randint(0, 30)) for _ in range(60)]
    texts += [texts[0], texts[0], "", None, "a" * 90]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = remove_repeats(docs, length=24, gram=6, max_spans=max_spans).collect()
    got = [(r.row.doc_id, len(r.kept) + sum(p.end - p.start for p in r.removed), len(r.removed), sha256(bytes(r.kept))) for r in found]
    want = [(i, n, runs, digest) for i, (n, _, runs, digest) in enumerate(cut([(t or "").encode() for t in texts], 24))]
    assert sorted(got) == want


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "text string, text_key int, removed int")).count() == 0
