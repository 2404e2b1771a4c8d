"""Exact set-similarity join of documents by partition-enumeration signatures.

A document's features are its distinct runs of ``words`` words. Two sets with a
Jaccard similarity of at least t differ in at most k = (1-t)/(1+t) * (a+b)
features, so if the feature domain is cut into more than k parts, the sets agree
on at least one part. With groups of ``GROUP`` parts of which ``GROUP - 1`` may
differ, each group contributes the subsets of its parts that remain as
signatures. Sets are compared within bands of similar size, as k depends on it.
There are more parts than k + 1, so similar sets share several signatures; those
that meet under fewer, say for a common passage, need no comparison.

Documents with equal sets are one from the start: the smallest stands for all.

1. Every document sends one signature per part and band; equal signatures meet.
2. Each document is verified against one it met: among the smallest of all
   groups it is in, that with which it shares the most signatures.
3. Documents that still share a signature but not a component are verified
   pair by pair. As similar ones share several signatures, each document first
   leaves its most common ones, all but one of those it must share; two similar
   documents still meet under the rarest they share. So a passage that many
   documents hold brings few of them together. Of all signatures with the same
   members one is enough. Where two documents meet, a bitmap of each set bounds
   their difference from below, so few far pairs leave the join; a bound from
   feature counts removes more before any text is compared.

All pairs at or above the threshold are either verified or already in the same
component, so components are exact; copies never expand into all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demographix.llm.components import connected_components
from demographix.llm.staging import staged
from demographix.llm.text_hashing import BLANK_SEPARATED, mix, split_words, text_blocks

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
#: Parts per group, and how many of them each enumerated subset holds.
GROUP, SUBSET = 2, 1
_COUNTERS = 128
#: Words of 64 bits in the bitmap of a set.
_BITMAP = [f"bits{i}" for i in range(32)]


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order."""
    for _, data, offsets in text_blocks(texts):
        split = split_words(data, offsets, BLANK_SEPARATED)
        positions, hashes = split.grams(words)
        bounds = np.searchsorted(positions, split.first)
        lengths = np.diff(split.first)
        short = {}
        for n in range(1, words):
            if (lengths == n).any():
                at, whole = split.grams(n)
                rows = np.flatnonzero(lengths == n)
                short.update(zip(rows.tolist(), whole[np.searchsorted(at, split.first[rows])]))
        for i in range(len(lengths)):
            yield np.array([short[i]], np.uint64) if i in short else np.unique(hashes[bounds[i]:bounds[i + 1]])


@lru_cache(maxsize=None)
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest size, groups of parts and allowed differences of each size band."""
    tops, groups, allowed, size = [], [], [], 0
    while size < 1 << 40:
        size = max(size + 1, (size + 1) * 100 // percent)
        k = 2 * size * (100 - percent) // (100 + percent)
        # Some parts beyond the k that may differ, so that those without any
        # feature never make up all the parts that agree.
        parts = k + 1 + (math.ceil(0.08 * k + 1.2 * math.sqrt(k)) if k else 0)
        tops.append(size)
        groups.append(math.ceil(parts / (GROUP - SUBSET + 1)))
        allowed.append(k)
    return np.array(tops), np.array(groups), np.array(allowed)


def _cuts(features: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash range starts among the sorted features."""
    return np.searchsorted(features, (np.arange(parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64))


def fewest_shared(features: np.ndarray, percent: int = THRESHOLD_PERCENT) -> int:
    """How many signatures a set shares at least with any similar one.

    Of all parts at most k differ, so the others agree; those without features
    may have sent nothing. One signature is always shared.
    """
    if not len(features):
        return 1
    tops, groups, allowed = _bands(percent)
    band, fewest = int(np.searchsorted(tops, len(features))), []
    for b in (band, band + 1):
        parts, k = int(groups[b]) * GROUP, int(allowed[b])
        ends = np.append(_cuts(features, parts), len(features)) if k else None
        empty = int((np.diff(ends) == 0).sum()) if k else 0
        agreeing = parts - k
        fewest.append(max(1, agreeing - empty) if k else 1)
    return min(fewest)


def signatures(features: np.ndarray, percent: int = THRESHOLD_PERCENT) -> np.ndarray:
    """Signatures of a set: similar sets share at least one."""
    if not len(features):
        return np.zeros(0, np.uint64)
    tops, groups, allowed = _bands(percent)
    band = int(np.searchsorted(tops, len(features)))
    out = []
    for b in (band, band + 1):
        k = int(allowed[b])
        if k == 0:
            out.append(mix(np.array([features.sum() + np.uint64(b)])))
            continue
        parts = int(groups[b]) * GROUP
        # Features are sorted, so equal slices of the hash range are runs.
        cuts = _cuts(features, parts)
        sums = np.zeros(len(features) + 1, dtype=np.uint64)
        np.cumsum(mix(features), out=sums[1:])
        ends = np.append(cuts[1:], len(features))
        content = (sums[ends] - sums[cuts]).reshape(-1, GROUP)
        filled = (ends > cuts).reshape(-1, GROUP)
        # Only if the parts without features could be all that agree must they count.
        count_empty = parts - int(filled.sum()) >= parts - k
        for chosen in combinations(range(GROUP), SUBSET):
            salt = np.uint64(b * 1_000_003 + sum(1 << c for c in chosen))
            value = content[:, chosen].sum(axis=1, dtype=np.uint64)
            keys = mix(mix(np.arange(len(content), dtype=np.uint64) + (salt << np.uint64(20))) + value)
            out.append(keys if count_empty else keys[filled[:, chosen].any(axis=1)])
    return np.concatenate(out)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, needed, counters, bitmaps, digests = [], [], [], [], []
        for features in shingle_sets(batch.column(1)):
            sizes.append(len(features))
            needed.append(fewest_shared(features))
            slices = 64 * len(_BITMAP)
            counts = np.bincount((features >> np.uint64(65 - slices.bit_length())).astype(np.int64), minlength=slices)
            bitmaps.append(np.packbits((counts & 1).astype(np.uint8)).view(np.int64))
            counts = counts.reshape(_COUNTERS, -1).sum(axis=1)
            counters.append(counts.astype(np.uint32 if len(features) > 65535 else np.uint16).tobytes())
            digests.append(blake2b(features.tobytes(), digest_size=16).digest() if len(features) else None)
        bits = np.array(bitmaps, np.int64).reshape(-1, len(_BITMAP))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(needed, pa.int64()), pa.array(counters, pa.binary()),
             pa.array(digests, pa.binary()), *(pa.array(np.ascontiguousarray(column)) for column in bits.T)],
            ["doc_id", "n_shingles", "needed", "counters", "set_digest", *_BITMAP])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, size = batch.column(0).to_numpy(), [], []
        rows = []
        for i, features in enumerate(shingle_sets(batch.column(1))):
            keys.append(signatures(features))
            rows.append(ids[i])
            size.append(len(keys[-1]))
            if sum(size) > 500_000 or i == len(ids) - 1:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(rows, np.int64), size))],
                    ["signature", "doc_id"])
                keys, size, rows = [], [], []


def _similar(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            a, b = batch.column(0), batch.column(1)
            links = []
            left = batch.column(2)
            for i, features in enumerate(shingle_sets(batch.column(3))):
                if a[i].as_py() != last:
                    last, last_set = a[i].as_py(), next(shingle_sets(left.slice(i, 1)))
                both = len(np.intersect1d(last_set, features, assume_unique=True))
                links.append(both > 0 and 100 * both >= percent * (len(last_set) + len(features) - both))
            keep = pa.array(links, pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])

    return verify


def _near_enough(percent: int):
    """Keep pairs whose feature counts allow the threshold."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = left.as_buffer(), right.as_buffer()
                x = np.frombuffer(left, np.uint16 if left.size == 2 * _COUNTERS else np.uint32).astype(np.int64)
                y = np.frombuffer(right, np.uint16 if right.size == 2 * _COUNTERS else np.uint32).astype(np.int64)
                keep.append((100 + percent) * int(np.abs(x - y).sum()) <= (100 - percent) * int(x.sum() + y.sum()))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    return prune


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts reach the threshold."""
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    texts = pairs.join(right, "b").join(left, "a").select("a", "b", "a_text", "b_text")
    return texts.mapInArrow(_similar(percent), "a long, b long")


def _sharing_enough(met: DataFrame, profiles: DataFrame, originals: DataFrame) -> DataFrame:
    """Rows of originals that met others under as many signatures as they need."""
    counted = met.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    enough = (counted.join(profiles.select("doc_id", "needed"), "doc_id").where("n >= needed")
              .join(originals, "doc_id", "left_semi").select("doc_id"))
    return met.join(enough, "doc_id", "left_semi")


def _closest_hubs(met: DataFrame) -> DataFrame:
    """``(a, b)``: for each document b the hub a with which it shares most signatures."""
    shared = met.where("doc_id > hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("n"))
    return (shared.groupBy(F.col("doc_id").alias("b"))
            .agg(F.min(F.struct(-F.col("n"), "hub")).getField("hub").alias("a")))


def _rarest(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """``rows`` without the ``needed - 1`` most common signatures of each document.

    Two documents that share ``needed`` signatures of both have as many in one
    common order, so the rarest they share stays in both.
    """
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("members"), F.desc("signature"))
    kept = (rows.join(profiles.select("doc_id", "needed"), "doc_id")
            .withColumn("place", F.row_number().over(common_first)).where("place >= needed"))
    return kept.select("signature", "doc_id", "component")


def _one_per_member_set(rows: DataFrame) -> DataFrame:
    """``rows`` of one signature for every set of documents from several components.

    Close copies share most of their signatures, and would meet under each.
    Member sets are told apart by 128 bits of hashes.
    """
    groups = rows.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64(F.lit("again"), "doc_id")).alias("y"),
        F.min("component").alias("low"), F.max("component").alias("high"))
    chosen = groups.where("low < high").groupBy("x", "y").agg(F.min("signature").alias("signature"))
    return rows.join(chosen.select("signature"), "signature", "left_semi")


def _may_be_similar(percent: int) -> Column:
    """Whether the bitmaps of rows ``a`` and ``b`` allow the threshold.

    A bit tells if a set has an odd number of features in one slice of the hash
    range, so each feature that only one set has turns at most one bit.
    """
    different = reduce(add, (F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in _BITMAP))
    return (100 + percent) * different <= (100 - percent) * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def similar_documents(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both; ``component_id`` is the smallest linked document,
    directly or over others. A text with fewer words than a shingle is one
    shingle; a null or blank text has none and stays alone. ``doc_id`` must be
    unique and not null.
    """
    docs = docs.select("doc_id", "text")
    profiles = staged(docs.mapInArrow(
        _profile, "doc_id long, n_shingles long, needed long, counters binary, set_digest binary, "
        + ", ".join(f"{word} long" for word in _BITMAP)), "shingles")
    originals = staged(profiles.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("doc_id")), "originals")
    group = Window.partitionBy("signature")
    met = staged(_sharing_enough(
        docs.mapInArrow(_sign, "signature long, doc_id long")
        .select("signature", "doc_id", F.min("doc_id").over(group).alias("hub"), F.max("doc_id").over(group).alias("top"))
        .where("hub < top").select("signature", "doc_id", "hub"), profiles, originals), "signatures")
    first = staged(_closest_hubs(met), "hubs")
    links = staged(_verified(first, docs, percent), "links")
    named = connected_components(links)

    placed = (met.select("signature", "doc_id").join(named, met.doc_id == named.node, "left")
              .select("signature", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    open_groups = placed.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
    rarest = staged(_rarest(
        placed.join(open_groups.where("low < high").select("signature", "members"), "signature"), profiles), "open")
    # Columns that can't be null keep the comparison of bitmaps short.
    bitmaps = profiles.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_shingles", *_BITMAP)])
    open_rows = _one_per_member_set(rarest).join(bitmaps, "doc_id")
    pairs = (open_rows.alias("a").join(open_rows.alias("b"), "signature")
             .where("a.doc_id < b.doc_id AND a.component <> b.component").where(_may_be_similar(percent))
             .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
    counters = profiles.select("doc_id", "counters")
    near = (pairs.join(counters.toDF("a", "a_counters"), "a").join(counters.toDF("b", "b_counters"), "b")
            .select("a", "b", "a_counters", "b_counters").mapInArrow(_near_enough(percent), "a long, b long"))
    more = staged(_verified(staged(near, "pairs").join(first, ["a", "b"], "left_anti"), docs, percent), "links")
    named = connected_components(links.union(more))
    components = staged(
        originals.join(named, F.col("doc_id") == F.col("node"), "left")
        .select("set_digest", F.coalesce("component", "doc_id").alias("component")), "components")
    return (profiles.select("doc_id", "n_shingles", "set_digest").join(components, "set_digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``docs`` with the smallest document of each group of linked ones."""
    groups = similar_documents(docs, percent)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group every document with those that share most of its five-word runs."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
