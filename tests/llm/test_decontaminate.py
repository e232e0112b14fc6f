import re

from headway.llm import decontaminate, reports
from headway.llm.decontaminate import drop_contaminated, find_benchmark_text
from tests.llm.helpers import same_rows, sha256

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(documents, items):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    for doc_id, text in documents:
        words, hit, ids = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i : i + size]))
                if found:
                    hit |= set(range(i, i + size))
                    ids |= found
        ids = sorted(str(i) for i in ids if i is not None)
        yield doc_id, len(words), len(hit), len(ids), sha256(",".join(ids)), bool(hit)


def test_overlap_equals_a_plain_search(spark, folder, documents, monkeypatch):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = list(overlap(documents, items))
    assert any(row[-1] for row in expected)
    same_rows(reports.benchmark_overlap(spark, folder), expected)
    monkeypatch.setattr(decontaminate, "MAX_ITEM_BYTES", 2_000)  # several automata, same result
    same_rows(reports.benchmark_overlap(spark, folder), expected)


def test_spans_are_offsets_of_the_original(spark):
    docs = spark.createDataFrame([(1, "É 😀 -- The  quick,\nBROWN fox! ok"), (2, None), (3, "the quick brown"), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "the quick brown fox"), (8, None), (9, "?!")], "item_id long, text string")
    rows = {r.doc_id: r for r in find_benchmark_text(docs, items).select("row.doc_id", "row.text", "found.*").collect()}
    (span,) = rows[1].spans
    assert rows[1].text[span.start : span.end] == "The  quick,\nBROWN fox"
    assert rows[1]["items"] == ["7"]
    same_rows(drop_contaminated(docs, items), [(2, None), (3, "the quick brown"), (4, "")])
    same_rows(drop_contaminated(docs, items.limit(0)), [tuple(r) for r in docs.collect()])
