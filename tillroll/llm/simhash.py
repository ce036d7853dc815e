"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; a bit is set when it is set in more
than half of the hashes of the document's word shingles. Documents whose
fingerprints differ in few bits are linked.

Comparison is bit-sliced: within a bucket of fingerprints that already agree
on some bits, the fingerprints are stored as 64 bit planes, so one machine
word holds the same bit of 64 fingerprints. The differences of 64 pairs are
then added at once with carry-save counters, plane by plane, and blocks in
which every pair is already beyond the radius are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import written
from tillroll.sources.tables import read_table

#: Fingerprints compared in one task group; larger buckets are split by more bits.
BUCKET_LIMIT = 4096


def text_fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of one UTF-8 text: A-Z lower-cased, words split at ASCII white
    space, XXH64 of each run of ``shingle_words`` words joined by spaces.
    Fewer words make one shingle; no words (or NULL) give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), seed) for i in range(last)),
        np.uint64, last,
    )
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, last // 65536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col), fingerprint(F.col(text_col).cast("binary")).alias("fingerprint"))


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: word b of plane k holds bit k of values 64 b to 64 b + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within_radius(values: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix of the pairs of ``values`` that differ in at most ``radius``
    bits: bit j of row i is set when values i and j are that close."""
    n, planes = len(values), _planes(values)
    blocks = planes.shape[1]
    near = np.zeros(n * blocks, np.uint64)
    alive = np.arange(n * blocks)
    digits = int(radius + 1).bit_length()
    # Counters start so that they overflow exactly when the radius is passed.
    start = (1 << digits) - radius - 1
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full(n * blocks, full if start >> d & 1 else np.uint64(0)) for d in range(digits)]
    beyond = np.zeros(n * blocks, np.uint64)
    query, block = np.divmod(alive, blocks)
    for k in range(64):
        flip = np.where(values[query] >> np.uint64(k) & np.uint64(1), full, np.uint64(0))
        carry = planes[k][block] ^ flip
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        beyond |= carry
        if k % 8 == 7:
            keep = np.flatnonzero(beyond != full)
            alive, query, block, beyond = alive[keep], query[keep], block[keep], beyond[keep]
            counters = [c[keep] for c in counters]
    near[alive] = ~beyond
    near = near.reshape(n, blocks)
    if n % 64:
        near[:, -1] &= np.uint64((1 << n % 64) - 1)
    return near


def close_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each connected group among ``values`` to its first
    member: at most one link per value, however many pairs are close."""
    near = within_radius(values, radius)
    group = np.full(len(values), -1)
    for i in range(len(values)):
        if group[i] >= 0:
            continue
        group[i], frontier = i, np.array([i])
        while len(frontier):
            reached = np.bitwise_or.reduce(near[frontier], axis=0)
            members = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[: len(values)])
            frontier = members[group[members] < 0]
            group[frontier] = i
    joined = np.flatnonzero(group != np.arange(len(values)))
    return values[joined], values[group[joined]]


def _agreeing_masks(free: int, radius: int) -> list[int]:
    """Masks of the bits two fingerprints can share: the ``free`` bits are cut
    into radius + 2 parts, and values within the radius agree on two of them."""
    bits = [k for k in range(64) if free >> k & 1]
    parts = [sum(1 << int(k) for k in part) for part in np.array_split(bits, min(len(bits), radius + 2))]
    return [a | b for a, b in combinations(parts, 2)]


def _bucket_links(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: tuple[list, list] = ([], [])
            for members in batch.column(0):
                values = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
                for end, found in zip(ends, close_links(values, radius)):
                    end.append(found.view(np.int64))
            columns = [pa.array(np.concatenate(end or [np.empty(0, np.int64)])) for end in ends]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])
    return link


def fingerprint_links(distinct: DataFrame, radius: int = 2, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect the fingerprints within ``radius`` bits.

    ``distinct`` has one row per fingerprint value. Values within the radius
    agree on two of radius + 2 parts of their bits, so only buckets that share
    two parts are compared. A bucket above ``bucket_limit`` values is split
    again by two parts of its remaining bits; each split leaves about half of
    the bits free, so a bucket of distinct values soon falls under the limit
    and no pair is lost.
    """
    if bucket_limit < 2 ** (radius + 2):
        raise ValueError("bucket_limit must be at least 2 ** (radius + 2)")
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
    pending, fixed, links = distinct.select("fingerprint", signed(0).alias("fixed")), [0], []
    while fixed:
        finer = {m: [m | x for x in _agreeing_masks(~m & (1 << 64) - 1, radius)] for m in fixed}
        masks = F.create_map(*[c for m, x in finer.items() for c in (signed(m), F.array(*map(signed, x)))])
        keyed = (
            pending.select("fingerprint", F.explode(masks[F.col("fixed")]).alias("fixed"))
            .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("fixed"))).distinct()
        )
        sizes = keyed.groupBy("fixed", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = written(keyed.join(sizes, ["fixed", "key"]), "fingerprint_buckets")
        buckets = shared.where(F.col("size") <= bucket_limit).groupBy("fixed", "key") \
            .agg(F.collect_list("fingerprint").alias("members")).select("members")
        links.append(buckets.mapInArrow(_bucket_links(radius), "a long, b long"))
        pending = shared.where(F.col("size") > bucket_limit).select("fingerprint", "fixed")
        fixed = [] if pending.isEmpty() else sorted({x for more in finer.values() for x in more})
    return reduce(DataFrame.union, links)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2,
) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over links,
    its own included. Empty and NULL texts have fingerprint zero and are
    linked to each other. Repeated rows come back once each; a row whose id is
    NULL takes part, but never names a component that has another id.
    """
    marked = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select(
        F.col(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: three-word
    shingles, links at two or fewer differing bits."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
