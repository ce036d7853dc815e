"""Ranked lexical search with bit-sliced Bloom signatures.

The index holds a signature of each document's terms. Signatures of a block
of documents are stored as bit slices: one bitmap over the documents for each
signature bit. The slices of a query term, put together with AND, mark every
document that has the term, and a few that have not. Marks summed with the
terms' weights therefore never underrate a document, and documents whose sum
stays below the score that the best ones surely reach need not be read. The
texts of all others are scored exactly.

Signatures also hold whether a term occurs at least 2, 4, 8 or 16 times, which
keeps the sums close to the true scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import join_measured, written
from tillroll.llm.words import mixed, word_hashes
from tillroll.sources.tables import read_table

#: Terms are runs of ASCII letters, digits and all non-ASCII characters; A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Occurrences from which on a term has another mark in the signature.
LEVELS = (1, 2, 4, 8, 16)
MARKS, BITS_PER_MARK = 4, 12
BLOCK_DOCS, BLOCK_BITS = 512, 1 << 25
BATCH_BYTES = 1 << 21
QUERIES_AT_ONCE = 1000


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _counted_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different terms of each text: its number, the term's hash and how often
    it occurs; and the number of terms of every text."""
    parts = [t.encode().translate(TERM_BYTES) + b" " for t in texts]
    starts, _, hashes = word_hashes(np.frombuffer(b"".join(parts), np.uint8))
    owner = np.searchsorted(np.cumsum([len(p) for p in parts]), starts, "right")
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    edges = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]), [True]])) if len(owner) else np.zeros(1, np.int64)
    return owner[edges[:-1]], hashes[edges[:-1]], np.diff(edges), np.bincount(owner, minlength=len(texts))


def _text_groups(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``BATCH_BYTES`` together, with the place of the first."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_BYTES or i + 1 == len(texts):
            yield first, texts[first:i + 1]
            first, size = i + 1, 0


def _slice_rows(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The slices that mark each hash at a level, one column per mark."""
    keys = mixed(hashes + np.uint64(0x632BE59BD9B4E019 * (level + 1) % (1 << 64)))
    step = mixed(keys) | np.uint64(1)
    return np.stack([((keys + np.uint64(m) * step) % np.uint64(bits)).astype(np.int64) for m in range(MARKS)], axis=-1)


def _signature_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        owner, hashes, counts, sizes = [], [], [], []
        for first, group in _text_groups(texts):
            found = _counted_terms(group)
            for kept, part in zip((owner, hashes, counts, sizes), (found[0] + first, *found[1:])):
                kept.append(part)
        owner, hashes, counts, sizes = (np.concatenate(x) for x in (owner, hashes, counts, sizes))
        level = np.searchsorted(LEVELS, counts, "right")
        marks = np.bincount(owner, level, len(ids)).astype(np.int64)
        edges = np.searchsorted(owner, np.arange(len(ids) + 1))
        order = np.argsort(marks, kind="stable")
        order = order[marks[order] > 0]
        # Documents with about as many marks share a block, whose slices fit the largest.
        while len(order):
            width = BLOCK_DOCS
            while width > 8 and width * marks[order[:width][-1]] * BITS_PER_MARK > BLOCK_BITS:
                width //= 2
            block, order = order[:width], order[width:]
            bits = int(marks[block[-1]]) * BITS_PER_MARK | 1
            plane = np.zeros((bits, -(-len(block) // 8) * 8), bool)
            for column, doc in enumerate(block.tolist()):
                own = slice(edges[doc], edges[doc + 1])
                for step in range(len(LEVELS)):
                    there = hashes[own][level[own] > step]
                    if len(there):
                        plane[_slice_rows(there, step, bits), column] = True
            yield pa.RecordBatch.from_arrays([
                pa.array([[ids[i] for i in block]], pa.list_(pa.int64())), pa.array([sizes[block]], pa.list_(pa.int64())),
                pa.array([bits]), pa.array([np.packbits(plane, axis=1).tobytes()]),
            ], ["ids", "sizes", "bits", "slices"])


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored signatures of all rows that have an integer id and a term, in
    blocks: ``ids``, ``sizes`` (terms with repeats), ``bits`` and ``slices``."""
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    return written(texts.mapInArrow(_signature_blocks, "ids array<long>, sizes array<long>, bits long, slices binary"), "signatures")


def _count_documents(listed: np.ndarray):
    """Counts, per partition, the documents that hold each listed term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(listed), np.int64)
        for batch in batches:
            for _, group in _text_groups(batch.column(0).to_pylist()):
                _, hashes, _, _ = _counted_terms(group)
                at = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
                seen += np.bincount(at[listed[at] == hashes], minlength=len(listed))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["term", "docs"])

    return count


@dataclass
class Queries:
    """Weighted terms of some queries over ``n_docs`` documents with ``n_terms``
    terms in all. ``hashes`` are those of all terms, ``terms[q]`` and
    ``weights[q]`` the places and weights of one query's."""

    ids: list[int]
    words: list[dict[bytes, int]]
    hashes: np.ndarray
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    n_docs: int
    n_terms: int

    def damping(self, size):
        """How much a document of ``size`` terms has its occurrences damped."""
        return 50 + 50 * size * self.n_docs // self.n_terms

    def bounds(self, ids: list[int], sizes: np.ndarray, bits: int, slices: bytes) -> np.ndarray:
        """An upper bound of every query's score (rows) for the documents of a
        block (columns)."""
        plane = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        total = np.zeros((len(self.ids), len(ids)), np.int64)
        damping = 20 * self.damping(sizes)
        before = np.zeros(len(ids), np.int64)
        for step, _ in enumerate(LEVELS):
            rows = _slice_rows(self.hashes, step, bits)
            marked = np.unpackbits(np.bitwise_and.reduce(plane[rows], axis=1), axis=1)[:, :len(ids)]
            most = np.full(len(ids), LEVELS[step + 1] - 1) if step + 1 < len(LEVELS) else sizes
            gain = np.maximum(1_000_000_000 * most // (1000 * most + damping), before)
            for q, (terms, weights) in enumerate(zip(self.terms, self.weights)):
                total[q] += (weights @ marked[terms].astype(np.float64)).astype(np.int64) * (gain - before)
            before = gain
        return total

    def score(self, q: int, counts: Counter, size: int) -> int:
        """The exact score of a document with these term counts."""
        damping = 20 * self.damping(size)
        return sum(w * (1_000_000_000 * counts[t] // (1000 * counts[t] + damping)) for t, w in self.words[q].items() if t in counts)


def weigh_queries(docs: DataFrame, index: DataFrame, queries: list[Row], text_col: str = "text") -> Queries | None:
    """Weights from how many documents hold each term. None if no document has a term."""
    n_docs, n_terms = index.select(F.size("ids").alias("n"), F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("terms")).agg(F.sum("n"), F.sum("terms")).first()
    words = [sorted(set(terms_of(text))) for _, text in queries]
    every = sorted(set().union(*words))
    if not n_docs or not every:
        return None
    _, _, by_word = word_hashes(np.frombuffer(b" ".join(every), np.uint8))
    listed = np.sort(by_word)
    counted = docs.where(F.col(text_col).isNotNull()).select(text_col).mapInArrow(_count_documents(listed), "term long, docs long")
    found = {r.term: r.docs for r in counted.groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
    place = dict(zip(every, np.searchsorted(listed, by_word).tolist()))
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[i] + 1))) for w, i in place.items() if i in found}
    kept = [{w: weight[w] for w in own if w in weight} for own in words]
    return Queries(
        [q for q, _ in queries], kept, listed, [np.array([place[w] for w in own], np.int64) for own in kept],
        [np.array(list(own.values()), np.float64) for own in kept], n_docs, n_terms)


def _likely_best(queries: Queries, k: int):
    """The ``k`` documents of each partition with the highest bounds, by query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries.ids), 0), np.int64)
        docs = best.copy()
        for batch in batches:
            for ids, sizes, bits, slices in zip(*(c.to_pylist() for c in batch.columns)):
                best = np.concatenate([best, queries.bounds(ids, np.array(sizes), bits, slices)], axis=1)
                docs = np.concatenate([docs, np.broadcast_to(np.array(ids), (len(docs), len(ids)))], axis=1)
                if best.shape[1] > k:
                    top = np.argpartition(-best, k - 1, axis=1)[:, :k]
                    best, docs = np.take_along_axis(best, top, 1), np.take_along_axis(docs, top, 1)
        q, column = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(docs[q, column]), pa.array(q.astype(np.int32)), pa.array(best[q, column])], ["id", "query", "bound"])

    return run


def _not_excluded(queries: Queries, least: np.ndarray):
    """The documents whose bound reaches the least useful score of any query,
    with a bitmap of these queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, bits, slices in zip(*(c.to_pylist() for c in batch.columns)):
                reached = queries.bounds(ids, np.array(sizes), bits, slices) >= least[:, None]
                kept = np.flatnonzero(reached.any(0))
                bitmaps = np.packbits(reached[:, kept], axis=0).T
                yield pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.int64)[kept]), pa.array([b.tobytes() for b in bitmaps], pa.binary())], ["id", "wanted"])

    return run


def _exact_scores(docs: DataFrame, candidates: DataFrame, queries: Queries, id_col: str, text_col: str) -> DataFrame:
    """Scores above 0 from the whole texts. ``candidates`` are ids with a bitmap
    of the queries they may answer; an id can have several."""

    @F.pandas_udf("array<struct<query:int,score:long>>")
    def scored(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        found = []
        for text, own in zip(texts, wanted):
            terms = terms_of(text)
            counts = Counter(terms)
            asked = np.concatenate([np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))) for b in own])
            scores = [(q, queries.score(q, counts, len(terms))) for q in set(asked.tolist())]
            found.append([{"query": q, "score": s} for q, s in scores if s > 0])
        return pd.Series(found, dtype=object)

    wanted = written(candidates.groupBy("id").agg(F.collect_list("wanted").alias("wanted")), "search_candidates")
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return written(join_measured(texts, wanted, "id").select("id", F.explode(scored("text", "wanted")).alias("_s")).select("id", "_s.query", "_s.score"), "search_scores")


def _search(docs: DataFrame, index: DataFrame, queries: Queries, k: int, id_col: str, text_col: str) -> DataFrame:
    @F.pandas_udf("binary")
    def query_bitmap(numbers: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(np.bincount(n).astype(bool)).tobytes() for n in numbers], dtype=object)

    first = Window.partitionBy("query").orderBy(F.desc("bound"), "id")
    likely = index.mapInArrow(_likely_best(queries, k), "id long, query int, bound long") \
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k) \
        .groupBy("id").agg(F.collect_set("query").alias("queries")).select("id", query_bitmap("queries").alias("wanted"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    seeds = _exact_scores(docs, likely, queries, id_col, text_col).withColumn("rank", F.row_number().over(best))
    least = np.ones(len(queries.ids), np.int64)
    for row in seeds.where(F.col("rank") == k).collect():
        least[row.query] = row.score
    found = _exact_scores(docs, index.mapInArrow(_not_excluded(queries, least), "id long, wanted binary"), queries, id_col, text_col)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 50, query_col: str = "item_id", query_text_col: str = "text", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query by weighted, damped term counts.

    Returns ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``; equal
    scores by id. Documents without a term of the query are left out, and so
    are rows without an id; rows that share an id rank each by itself. Queries
    are taken in blocks of ``QUERIES_AT_ONCE``; each row of ``items`` is one
    query, those without a term find nothing.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull())
    index, results, waiting = index_documents(docs, id_col, text_col), [], []

    def search() -> None:
        queries = weigh_queries(docs, index, waiting, text_col)
        if queries:
            names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, `{query_col}` {items.schema[query_col].dataType.simpleString()}")
            found = written(_search(docs, index, queries, k, id_col, text_col), "search_results")
            results.append(found.join(F.broadcast(names), "query").select(query_col, F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score"))

    for row in items.select(query_col, query_text_col).toLocalIterator():
        waiting.append(row)
        if len(waiting) == QUERIES_AT_ONCE:
            search()
            waiting = []
    if waiting:
        search()
    if not results:
        return spark.createDataFrame([], f"`{query_col}` {items.schema[query_col].dataType.simpleString()}, rank int, `{id_col}` long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def benchmark_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents closest in wording to each benchmark item."""
    return ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
