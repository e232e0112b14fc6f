import re
from collections import Counter

import xxhash

from headway.llm import reports
from headway.llm.line_quality import clean_documents, failed_rule, judge_lines, repeated_words, shared_lines
from tests.llm.helpers import same_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_counts_equal_a_plain_count(spark, folder, documents):
    judged = reports.line_quality(spark, folder)
    same_rows(judged.drop("kept", "lost"), [(i, *counted(text)) for i, text in documents])
    assert judged.filter("base_failed and kept").isEmpty()


def test_windows_are_exact_when_numbers_outgrow_64_bits():
    words = [b"%d" % i for i in range(20_000)]
    assert repeated_words(words) == 0
    assert repeated_words(words + words[100:107]) == 14


def test_good_text_is_kept_and_junk_is_not(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropna()
    judged = reports.line_quality(spark, folder).filter("not base_failed").join(labels, "doc_id")
    good, bad = judged.filter("quality = 1"), judged.filter("quality = 0")
    assert good.filter("kept").count() >= 0.99 * good.count()
    assert bad.filter("not kept").count() >= 0.7 * bad.count()


def test_rules_name_what_is_wrong():
    assert failed_rule(b"Home | News | Sport | Weather") == "navigation"
    assert failed_rule(b"WIN!! BIG!! PRIZES!! NOW!! TODAY!!") == "punctuation"
    assert failed_rule(b"All rights reserved.") == "boilerplate"
    assert failed_rule(b"one " * 12) == "repetition"
    assert failed_rule(b"We walked to the harbour, then home.") is None
    assert failed_rule(b" \t") is None


def test_cleaning_keeps_columns_and_rows(spark):
    good = "We walked to the harbour and bought some fish for dinner."
    rows = [(1, f"{good}\nAll rights reserved.", "a"), (1, f"{good}\nAll rights reserved.", "a"), (2, None, "b"), (3, "", None), (None, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    same_rows(clean_documents(docs), [(1, good, "a"), (1, good, "a"), (None, good, None)])
    assert clean_documents(docs.limit(0)).count() == 0


def test_shared_lines_are_told_from_copied_texts(spark):
    # Made-up pages: one footer everywhere, one text copied often with a changed word, and repeated openings.
    footer, story = "  Find us  on every channel\r", ["We left before dawn.", "The road was long", "and nobody spoke."]
    pages = [f"Page {i} tells of {i * 7}.\n\n{footer}\nIts end is {i % 50}." for i in range(60)]
    copies = ["\n".join([*story, "In the end we arrived on day one." if i % 5 else f"In the end we arrived on day {i}."]) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*pages, *copies, None, "", "\n \n"])], "doc_id long, text string")
    assert shared_lines(docs) == {xxhash.xxh64_intdigest(b"Find us  on every channel", 42)}
    assert shared_lines(docs.limit(0)) == set()
    cleaned = {r.doc_id: r.text for r in judge_lines(docs).select("row.doc_id", "quality.text").collect()}
    assert cleaned[3] == "Page 3 tells of 21.\n\nIts end is 3." and cleaned[70] == copies[10]
