import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from headway.llm import filter_audit, reports
from headway.llm.filter_audit import _words, audit_filters, mark_later_copies, subset_survivors
from tests.llm.helpers import same_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text, copy):
    words = WORD.findall(text)
    return "".join(
        letter
        for letter, fails in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": copy,
        }.items()
        if fails
    )


def test_every_step_equals_applying_the_filters(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    first = {}
    for r in rows:
        first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    docs = [(r.source or "", failures(r.text or "", first[r.text or ""] < r.doc_id), labels.get(r.doc_id)) for r in rows]
    expected, total = [], {}
    for part in {p for p, _, _ in docs}:
        mine = [(fails, label) for p, fails, label in docs if p == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                total[part, letter] = total.get((part, letter), 0) + len(gone)
                good = sum(d[1] is not None and d[1].quality == 1 for d in gone)
                toxic = sum(d[1] is not None and d[1].toxic == 1 for d in gone)
                fails = sum(letter in d[0] for d in mine)
                expected.append((part, "".join(order), step, len(left), len(gone), fails - len(gone), sum(d[0] == letter for d in mine), good, toxic))
    same_rows(reports.filter_overlap(spark, folder), [(*row, total[row[0], row[1][row[2] - 1]]) for row in expected])


def test_subsets_equal_a_plain_sum():
    cells = np.random.default_rng(5).integers(0, 9, (16, 2))
    for subset, left in enumerate(subset_survivors(cells)):
        assert left.tolist() == sum(cells[m] for m in range(16) if not m & subset).tolist()


def test_words_are_counted_across_blocks(monkeypatch):
    monkeypatch.setattr(filter_audit, "BLOCK", 7)
    for text in (b"a bb a  ccc bb dddddddddddddddddddd a", b"x" * 30, b"  one two  ", b"aaaaaaa bbbbbbb", b" " * 20):
        assert _words(text) == (len(text.split()), len(set(text.split())))


def test_null_conditions_ids_and_parts(spark):
    rows = [(None, "x", None), (None, "x", None), (2, "x", None), (2, "x", True), (5, "x", False)]
    docs = spark.createDataFrame(rows, "id long, part string, mask boolean")
    marked = mark_later_copies(docs, "part", "id", "copy")
    assert sorted((r.id or 0, r.copy) for r in marked.collect()) == [(0, False), (0, False), (2, False), (2, False), (5, True)]
    found = audit_filters(marked, {"m": F.col("mask"), "c": F.col("copy")}, F.col("part"))
    assert [tuple(r) for r in found.orderBy("filter_order", "step").collect()] == [
        ("x", "cm", 1, 4, 1, 0, 1, 2), ("x", "cm", 2, 3, 1, 0, 1, 2), ("x", "mc", 1, 4, 1, 0, 1, 2), ("x", "mc", 2, 3, 1, 0, 1, 2),
    ]
    assert audit_filters(docs.limit(0), {"m": F.col("mask")}, F.col("part")).count() == 0
