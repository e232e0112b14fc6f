import re

import pytest
from pyspark.sql import functions as F

from headway.llm import reports
from headway.llm.source_mix import mix_sources, repeat_rows, source_targets, word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_out(sizes, weights, most):
    """Targets by filling up: share by weight, stop at the cap, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, left = {}, set(sizes), sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not over:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_ -= over
    return targets


def test_mix_of_all_documents(spark, folder):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    size = {i: len(WORD.findall(r.text or "")) for i, r in docs.items()}
    sources = {r.source: 0 for r in docs.values()}
    for i, r in docs.items():
        sources[r.source] += size[i]
    targets = shared_out(sources, (5, 2, 1), 3)
    found = reports.source_mixture(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    taken = dict.fromkeys(sources, 0)
    for r in found:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], sources[source])
        assert r.target == pytest.approx(targets[source])
        assert r.taken in [k * r.size for k in range(4)]
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(s for i, s in size.items() if docs[i].source == source) / 2
    assert sorted(found) == sorted(reports.source_mixture(spark, folder).collect())


@pytest.mark.parametrize("sizes", [{"a": 1, "b": 1000, None: 50}, {"a": 0, "b": 10}, {"": 5, "b": 2, "c": 90, "d": 1, "é": 0}, {None: 3}])
def test_targets_equal_filling_up(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, (5, 2, 1)).collect()}
    assert found == pytest.approx(shared_out(sizes, (5, 2, 1), 3))


def test_large_sources_meet_their_target_across_buckets(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "hot").alias("source"), (F.col("id") % 97).alias("size"))
    mixed = mix_sources(docs, (5, 2)).withColumn("taken", F.col("size") * F.col("copies"))
    for r in mixed.groupBy("row.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 1
    # Every document has the same chance, whatever its size.
    by_size = mixed.where("row.source = 'hot'").groupBy((F.col("size") > 48).alias("long")).agg(F.avg("copies").alias("rate")).collect()
    assert by_size[0].rate == pytest.approx(by_size[1].rate, rel=0.05)


def test_preferred_documents_are_drawn_more_often(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"), F.lit(10).alias("size"))
    better = F.col("doc_id") % 3 == 0
    mixed = mix_sources(docs, (3, 1), preference=F.when(better, 4.0).otherwise(1.0)).where("row.source = 'b'")
    rate = {r.better: r.rate for r in mixed.groupBy((F.col("row.doc_id") % 3 == 0).alias("better")).agg(F.avg("copies").alias("rate")).collect()}
    assert rate[True] > 1.5 * rate[False]
    assert mixed.agg(F.sum("copies")).first()[0] == 5000


def test_odd_rows(spark):
    rows = [(1, None, 4, "p"), (1, None, 4, "p"), (None, "a", None, "q"), (2, "a", 0, "r"), (3, "b", 7, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    mixed = mix_sources(docs, (1,))
    assert mixed.count() == 5
    assert mixed.where("row.source = 'a' and copies > 0").count() == 0
    assert repeat_rows(mixed).columns == docs.columns
    assert repeat_rows(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0), (1,)).count() == 0


def test_words_of_sliced_and_empty_texts(spark):
    texts = ["", None, " a", "a ", "a b c", "\t\n", "x y\x0bz", "é è", "a\x1cb"]
    docs = spark.createDataFrame([(t,) for t in texts * 3], "text string").coalesce(1)
    assert [r.n for r in docs.select(word_count().alias("n")).collect()] == [len(WORD.findall(t or "")) for t in texts * 3]
