"""URL lists at scale: a blocked Bloom filter screens URLs, a hash join settles what it lets through.

A list holds rules (a host and the start of a path, for the host and its subdomains) and single
canonical URLs. Each URL is turned into the few keys that could be listed: every parent domain with
every path start as long as some rule's, and its canonical form. Keys that the filter does not know
end there. The others are joined exactly with the list, so false positives have no effect.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import pin

#: Bits for each listed key; the filter passes about one unlisted key in a hundred.
BITS_PER_KEY = 12
#: Largest filter that is broadcast. A longer list passes more keys on to the join.
MAX_FILTER_BYTES = 16 << 20
BLOCK_WORDS = 8
#: Odd multipliers that choose one bit in each word of a block.
SALTS = (0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31)

AUTHORITY = r"^(?s).*?://([^/?#]*)"
PATH = r"^(?s).*?://[^/?#]*([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, query, fragment or end; empty without ``://``."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.`` and default port, path without a last slash, query without tracking."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(url, r"^(?s)[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|ref|fbclid|gclid)="))
    query = F.array_join(F.array_sort(kept), "&")
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(F.lit("rule "), host, path)


def _url_key(url: Column) -> Column:
    return F.concat(F.lit("url "), canonical(url))


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block and its bit in every word of the block."""
    high, low = hashes >> np.uint64(32), (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    block = (high * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    bits = (low[:, None] * np.array(SALTS, dtype=np.uint32)) >> np.uint32(27)
    return block, np.uint32(1) << bits


def build_filter(keys: DataFrame) -> np.ndarray:
    """The blocked Bloom filter of the column ``key``; each task fills one and they are joined by or."""
    count = keys.count()
    blocks = max(1, min(MAX_FILTER_BYTES // (4 * BLOCK_WORDS), -(-count * BITS_PER_KEY // (32 * BLOCK_WORDS))))

    def fill(batches):
        words = np.zeros((blocks, BLOCK_WORDS), dtype=np.uint32)
        for batch in batches:
            block, bits = _place(batch.column(0).to_numpy().view(np.uint64), blocks)
            np.bitwise_or.at(words, block, bits)
        used = np.flatnonzero(words.any(axis=1))
        packed = [pa.array(words[used, i].astype(np.int64)) for i in range(BLOCK_WORDS)]
        yield pa.RecordBatch.from_arrays([pa.array(used), *packed], ["block", *(f"w{i}" for i in range(BLOCK_WORDS))])

    names = [f"w{i}" for i in range(BLOCK_WORDS)]
    parts = keys.select(F.xxhash64("key")).mapInArrow(fill, "block long, " + ", ".join(f"{n} long" for n in names))
    joined = parts.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).toArrow()
    words = np.zeros((blocks, BLOCK_WORDS), dtype=np.uint32)
    if joined.num_rows:
        words[joined.column("block").to_numpy()] = np.stack([joined.column(n).to_numpy() for n in names], axis=1).astype(np.uint32)
    return words


def _distinct(rules: DataFrame, shape: Column) -> list[int]:
    """The different values of a rule's length or depth, ascending."""
    return [row[0] for row in rules.select(shape.alias("n")).where("n >= 0").distinct().orderBy("n").collect()]


def _labels(host: str) -> Column:
    """Number of parts between dots."""
    return F.length(host) - F.length(F.translate(host, ".", "")) + 1


def _present(items: Iterable[Column]) -> Column:
    return F.filter(F.array(*items), lambda item: item.isNotNull())


def judge_urls(urls: DataFrame, rules: DataFrame, listed: DataFrame, url_col: str = "url") -> DataFrame:
    """(url, host, path, rule, verdict) of every distinct URL.

    ``rules`` has ``host``, ``path`` and ``verdict``; the longest rule that fits wins, and of equally
    long ones the smallest. ``listed`` has ``url``: these are blocked, in whatever form they are
    written, unless a rule says otherwise. Everything else is allowed, null and malformed URLs too.
    """
    spark = urls.sparkSession
    entries = rules.select(_rule_key(F.col("host"), F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    entries = entries.dropna(subset=["key"]).unionByName(
        listed.filter("url is not null").select(_url_key(F.col("url")).alias("key"), F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))
    )
    # Read three times: to count and to hash the keys, and by the join.
    entries = pin(entries.groupBy("key").agg(F.min(F.struct("rule", "verdict")).alias("entry")), "url-entries")
    words = spark.sparkContext.broadcast(build_filter(entries.select("key")))
    # Path starts need trying at the lengths that rules have, parent domains at their numbers of labels, so
    # a URL has as many keys as the rules have shapes, however long it is.
    lengths = _distinct(rules, F.length("path"))
    depths = _distinct(rules, F.size(F.split("host", r"\.")))

    @F.arrow_udf("array<boolean>")
    def may_be_listed(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        block, bits = _place(flat, len(words.value))
        known = ((words.value[block] & bits) == bits).all(axis=1)
        sizes = np.concatenate(([0], np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))))
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(known))

    distinct = urls.select(F.col(url_col).cast("string").alias("url")).filter("url is not null").distinct()
    parsed = distinct.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parents = _present(F.when(_labels("host") >= n, F.substring_index("host", ".", -n)) for n in depths)
    starts = _present(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)
    fitting = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: _rule_key(h, p)))) if lengths and depths else F.array().cast("array<string>")
    keyed = parsed.withColumn("keys", F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(F.concat(fitting, F.array(_url_key(F.col("url"))))))
    screened = keyed.withColumn("known", may_be_listed(F.transform("keys", lambda k: F.xxhash64(k))))
    passed = screened.select("url", F.explode(F.filter(F.arrays_zip("keys", "known"), lambda k: k["known"])).alias("hit")).select("url", F.col("hit.keys").alias("key"))
    found = passed.join(entries, "key").select("url", "entry.*")
    best = found.groupBy("url").agg(F.min(F.struct(-F.coalesce(F.length("rule"), F.lit(-1)), "rule", "verdict")).alias("best"))
    return parsed.join(best, "url", "left").select("url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url_col: str = "url") -> DataFrame:
    """(row, host, path, rule, verdict) of every row; equal URLs are judged once."""
    # Written first, so that the join can split a URL with very many rows.
    verdicts = pin(judge_urls(pages, rules, listed, url_col), "url-verdicts").withColumnRenamed("url", "judged_url")
    rows = pages.select(F.struct("*").alias("row"))
    joined = rows.join(verdicts, F.col(f"row.`{url_col}`").cast("string") == F.col("judged_url"), "left")
    blank = lambda c: F.coalesce(c, F.lit("")).alias(c)
    return joined.select("row", blank("host"), blank("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
