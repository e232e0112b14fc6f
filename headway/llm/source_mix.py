"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words. The whole copies that its documents certainly need are allocated
first; what is left of the target is a sample of its documents. Each document gets random odds, divided
by its odds of inclusion, and the smallest ranks are taken until the words are reached. Ranks are
counted in buckets, so only one bucket of each source, the one in which the sample ends, is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import utf8

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _count_words(texts: pa.Array) -> pa.Array:
    if not len(texts):
        return pa.array([], pa.int64())
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    inside = ~SPACE[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets -= offsets[0]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]  # where texts begin, a word may too
    starts[first] = inside[first]
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(starts), offsets)))


def word_count(text_col: str = "text") -> Column:
    """Runs of anything but ASCII white space in the whole text; null has none."""
    return F.arrow_udf(_count_words, "long").asNondeterministic()(utf8(text_col))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = 3) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size): how much the mix takes of it.

    The sources share the sum of all sizes by weight; the weights repeat over the sources in order, null
    last. No target exceeds ``most`` times its source; the excess goes to the others by weight.
    """
    everything = Window.partitionBy()
    numbered = sizes.withColumn("_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
    cap = most * F.col("source_size")
    weighed = numbered.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_no") % len(weights) + 1).cast("int")))
    # Sources reach their cap in the order of cap by weight; with the first k full, the rest share evenly.
    by_cap = Window.orderBy(cap / F.col("_weight"), "_no")
    full = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    shares = F.sum("_weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighed.withColumn("_level", (F.sum("source_size").over(everything) - full) / shares)
    fits = F.when(F.col("_level") <= cap / F.col("_weight"), F.col("_level"))
    level = level.withColumn("_level", F.coalesce(F.max(fits).over(everything), F.max(cap / F.col("_weight")).over(everything)))
    return level.withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("_weight"))).drop("_no", "_weight", "_level")


def _take_what_fits(table: pa.Table) -> pa.Table:
    """For the documents of one source among which its sample ends: take by rank what still fits."""
    sizes, left = table.column("size").to_numpy(), table.column("_left")[0].as_py()
    taken, skipped = np.zeros(len(sizes), dtype=np.int32), None
    for i in np.lexsort([sizes, table.column("rank").to_numpy()]).tolist():
        size = int(sizes[i])
        if size <= left:
            taken[i] = 1
            left -= size
        elif skipped is None or size < sizes[skipped]:
            skipped = i
    if skipped is not None and sizes[skipped] - left < left:
        taken[skipped] = 1
    return table.drop_columns(["_left"]).append_column("_extra", pa.array(taken))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
    most: int = 3, seed: int = 1, preference: Column | None = None,
) -> DataFrame:
    """(row, size, source_size, target, copies) for every document.

    Each source's copies add up to its target, to within half of its smallest document that was left out
    of the last bucket. No document has more than ``most`` copies. ``preference`` multiplies a document's
    odds of inclusion; without it they differ by source only. A null size is 0. The draw depends on seed,
    id, source and size alone, so that reruns agree; ids should be unique, as equal rows are drawn next to
    each other. An empty table gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), F.col(size_col))
    chance = (F.shiftrightunsigned(key, 11) + 0.5) / float(1 << 53)
    odds = F.lit(1.0) if preference is None else preference.cast("double")
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
        (chance / (1 - chance) / odds).alias("_odds"),
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = source_targets(totals, weights, most).withColumn("_whole", F.floor(ratio).cast("int")).withColumn("_part", ratio - F.col("_whole"))
    # As many buckets as keep both their number and their size near the square root of the source's rows.
    sources = sources.withColumn("_buckets", F.greatest(F.lit(1), F.floor(F.sqrt("_n") / 16)))
    joined = rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rank = F.when(F.col("_part") > 0, F.col("_odds") / (F.col("_part") / (1 - F.col("_part"))))
    ranked = joined.withColumn("rank", rank).withColumn("_bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * F.col("_buckets")))

    filled = ranked.where("rank IS NOT NULL").groupBy("source", "_bucket").agg(F.sum("size").alias("_words"), F.first(F.col("_part") * F.col("source_size")).alias("_goal"))
    before = F.coalesce(F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = filled.withColumn("_left", F.col("_goal") - before).where("_left > 0").groupBy("source").agg(F.max_by(F.struct("_bucket", "_left"), "_bucket").alias("_end"))
    placed = ranked.join(ends.withColumnRenamed("source", "_ends"), F.col("source").eqNullSafe(F.col("_ends")), "left")

    columns = ["row", "source", "size", "source_size", "target", "_whole", "rank"]
    last = F.coalesce(F.col("_bucket") == F.col("_end._bucket"), F.lit(False))
    sure = placed.where(~last).select(*columns, F.coalesce((F.col("_bucket") < F.col("_end._bucket")).cast("int"), F.lit(0)).alias("_extra"))
    open_ = placed.where(last).select(*columns, F.col("_end._left").alias("_left"))
    drawn = open_.groupBy("source").applyInArrow(_take_what_fits, sure.schema)
    return sure.unionByName(drawn).select("row", "size", "source_size", "target", (F.col("_whole") + F.col("_extra")).alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document's row as often as it has copies."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
