import random
import re

import numpy as np
import pytest
import xxhash

from headway.llm import reports
from headway.llm.components import connected_components
from headway.llm.simhash import keep_one_per_group, links_within, near_links
from tests.llm.helpers import same_rows


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_groups_equal_a_comparison_of_all_pairs(spark, folder, documents):
    prints = [(doc_id, plain_fingerprint(text)) for doc_id, text in documents]
    values = sorted({p for _, p in prints})
    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= 4]
    group = components(values, near)
    lowest = {}
    for doc_id, value in prints:
        if doc_id is not None:
            lowest[group[value]] = min(doc_id, lowest.get(group[value], doc_id))
    assert near
    same_rows(reports.near_duplicates(spark, folder), [(i, f"{v:016x}", lowest.get(group[v])) for i, v in prints])


@pytest.mark.parametrize(("blocks", "max_group"), [(1, 1 << 14), (2, 1 << 14), (1, 40)])
def test_every_choice_of_groups_finds_the_same_components(spark, blocks, max_group):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    while len(values) < 600:
        start = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 40])):
            values.add(start)
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    prints = np.array(sorted(values), dtype=np.uint64)
    near = [(a, b) for i, a in enumerate(prints.tolist()) for b in prints[i + 1 :].tolist() if (a ^ b).bit_count() <= 4]
    table = spark.createDataFrame([(int(v),) for v in prints.view(np.int64)], "print long")
    links = [(a % 2**64, b % 2**64) for a, b in near_links(table, 4, blocks, max_group).collect()]
    assert all((a ^ b).bit_count() <= 4 or max_group for a, b in links)
    assert components(prints.tolist(), links) == components(prints.tolist(), near)


def test_dense_groups_return_a_forest():
    prints = np.array(sorted({1 << a | 1 << b for a in range(64) for b in range(64)}), dtype=np.uint64)
    a, b = links_within(prints, 4, tile=128)
    assert len(a) < 40 * len(prints)
    assert len(set(components(prints.tolist(), zip(a.tolist(), b.tolist())).values())) == 1


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, n) for n in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {(n, 0) for n in range(51)} | {(n, 100) for n in range(100, 140)} | {(n, 200) for n in (200, 201, 202)}
    same_rows(found, expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text, 1), (2, text, 1), (2, text, 1), (5, "something else entirely, quite short", 1), (None, None, 1), (None, "", 1), (None, "no id but a text", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or -1, r.text or "") for r in kept.collect())
    assert found == [(-1, ""), (-1, "no id but a text"), (2, text), (5, "something else entirely, quite short")]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_groups_that_share_an_id_or_have_none_stay_apart(spark):
    words = [f"word{i}" for i in range(400)]
    near = " ".join([*words[:-1], "other"])
    rows = [(1, "a text of its own with six or more words"), (1, "nothing like the first one, yet under the same id"), (None, " ".join(words)), (None, near)]
    kept = [tuple(r) for r in keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert set(rows[:2]) < set(kept) and len(kept) == 3
