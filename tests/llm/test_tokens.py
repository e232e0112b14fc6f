import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from headway.llm import reports, tokens
from headway.llm.packing import cut, pack_documents, plan_sequences
from headway.llm.token_files import read_token_files, write_token_files
from headway.llm.tokens import WordEncoder
from tests.llm.helpers import same_rows

ODD = ["", " ", "  a", "a  b", "a \n b", "\n\na", "a\n b c", "x <|endoftext|> y", "it's don't 's", "a\u00a0 b", " ½ ² x_y", " a  ", "a\x0b b", "😀 \u0301é", "a.b, c!"]


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_words_encode_as_whole_texts_do(tokenizer, documents, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KEPT", 500)  # so that the stores start anew again and again
    plain, fast = Tokenizer.from_file(tokenizer), WordEncoder(tokenizer)
    for text in [*ODD, *(text for _, text in documents[:300])]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == ids_of(plain, text), text[:80]


def test_token_files_read_back(spark, folder, documents, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    found = reports.token_file_documents(spark, folder).collect()
    expected = [(i, ids_of(plain, text)) for i, text in documents]
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in found) == sorted((i or -1, len(ids), crc(ids)) for i, ids in expected)
    by_place = sorted(found, key=lambda r: r.start)
    assert [r.doc_id or -1 for r in by_place] == sorted(i or -1 for i, _ in expected)
    assert [r.start for r in by_place] == np.cumsum([0, *(r.n_tokens for r in by_place)])[:-1].tolist()


def test_single_documents_can_be_read(spark, tokenizer):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(100)] + [(7, "again"), (None, None)], "doc_id long, text string")
    catalog = write_token_files(docs, tokenizer, files=3)
    found = read_token_files(catalog, [7, 42, 1000]).collect()
    plain = Tokenizer.from_file(tokenizer)
    assert sorted(plain.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in found) == ["again", "text number 42", "text number 7"]
    assert read_token_files(write_token_files(docs.limit(0), tokenizer)).count() == 0


def test_damaged_frames_are_noticed(spark, tokenizer):
    import io

    from headway.llm.token_files import read_file, write_file

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    out = io.BytesIO()
    write_file(out, [(1, bytes(400)), (2, np.arange(100, dtype="<u4").tobytes())], 2)
    good = out.getvalue()
    assert [(d[1], d[3]) for d in read_file(Source(good), 2)] == [(1, 100), (2, 100)]
    with pytest.raises(Exception):  # the last byte of the second frame is changed for this test
        at = good.index(bytes.fromhex("502a4d18")) - 1
        list(read_file(Source(good[:at] + bytes([good[at] ^ 255]) + good[at + 1 :]), 2))


def check_packing(rows, texts, plain, capacity):
    """Every document's pieces in order, and sequences without gaps or overlaps."""
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts:
        ids = ids_of(plain, text)
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [(r.start, r.length) for r in pieces] == cut(len(ids), capacity)
        assert [r.ids_crc32 for r in pieces] == [crc(ids[r.start : r.start + r.length]) for r in pieces]
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_packing_places_every_piece_once(spark, folder, documents, tokenizer):
    ids = [i for i, _ in documents]
    unique = [(i, text) for i, text in documents if ids.count(i) == 1]
    rows = reports.packed_pieces(spark, folder).collect()
    sequences = check_packing(rows, unique, Tokenizer.from_file(tokenizer), 2048)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    tokens = sum(r.length for r in rows)
    assert sequences <= 1.03 * tokens / 2048 + 2


def test_packing_of_odd_tables(spark, tokenizer):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b c"), (2, "word " * 50)], "doc_id long, text string")
    packed = pack_documents(docs, tokenizer, capacity=16)
    assert packed.filter("length(ids) > 64").isEmpty()
    assert packed.filter("doc_id = 1").count() == 2
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_plans_use_every_piece_and_fill_exact_complements():
    def used(plan, capacity):
        counts = [0] * (capacity + 1)
        for lengths, times in plan:
            assert sum(lengths) <= capacity
            for length in lengths:
                counts[length] += times
        return counts

    rng = np.random.default_rng(3)
    for capacity in (1, 7, 64):
        counts = rng.integers(0, 50, capacity + 1)
        counts[0] = 0
        assert used(plan_sequences(counts, capacity), capacity) == counts.tolist()
    exact = np.bincount([60, 4, 30, 30, 4, 40, 10, 8, 6], minlength=65)
    assert sum(times for _, times in plan_sequences(exact, 64)) == 3
    assert plan_sequences(np.zeros(65, dtype=int), 64) == []
