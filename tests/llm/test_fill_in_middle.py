import hashlib
import re

import pytest

from headway.llm import fill_in_middle, reports
from headway.llm.fill_in_middle import digests, read_frames, restore, store_texts, to_frames
from tests.llm.helpers import same_rows, sha256


def rearranged(doc_id, text):
    """The whole transformation on one plain string."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def expected(documents):
    for doc_id, text in documents:
        *shape, output = rearranged(doc_id, text)
        yield doc_id, *shape, sha256(output), sha256(text)


def test_documents_equal_a_plain_transformation(spark, folder, documents):
    same_rows(reports.middle_filling(spark, folder), expected(documents))


def test_long_and_odd_texts(spark):
    words = " ".join(f"word{i} été <S <M" for i in range(40_000))
    texts = ["", None, "a", "é", "<", "x<M>y", "z" * 300_000, words, words + "!", "😀" * 50_000, "a<", "<P", "S>", "\x00 \n"]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts * 3)], "doc_id long, text string, row long, stored string")
    output = fill_in_middle.fill_in_middle(store_texts(docs)).withColumn("d", digests("output.frames", "output.form"))
    found = output.select("row.doc_id", "n_units", "output.form", "output.prefix_chars", "output.middle_chars", "d.*")
    same_rows(found, expected((i, t or "") for i, t in enumerate(texts * 3)))
    assert fill_in_middle.fill_in_middle(store_texts(docs.limit(0))).count() == 0
    assert output.filter("row.row = row.doc_id and row.stored = 'x'").count() == len(texts) * 3


def test_repeated_and_missing_ids_draw_alike(spark):
    docs = spark.createDataFrame([(None, "one two three")] * 2 + [(7, "four five")] * 2, "doc_id long, text string")
    output = fill_in_middle.fill_in_middle(store_texts(docs)).select("row.doc_id", "output.form", "output.prefix_chars")
    assert output.distinct().count() == 2


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_any_cuts_restore_from_small_frames(form):
    import zstandard

    compress, decompress = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
    text = "ab, <cdé<S fgh\n<<P i<M"
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    for size in (1, 3, 8, 100):
        stored = to_frames(text.encode(), compress, size)
        assert (stored["n_units"], stored["n_chars"]) == (len(units), len(text))
        for a in range(len(units) + 1):
            for b in range(a, len(units) + 1):
                made = fill_in_middle.rearrange(stored, a, b, form, compress, decompress)
                parts = {"P": "".join(units[:a]), "M": "".join(units[a:b]), "S": "".join(units[b:])}
                order = "PSM" if form == "psm" else "SPM"
                assert b"".join(read_frames(made["frames"])).decode() == "".join(f"<{k}>{parts[k]}" for k in order)
                assert b"".join(restore(made["frames"], form)).decode() == text
