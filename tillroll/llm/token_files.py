"""Token ids on disk, compressed with a grammar (Re-Pair).

In each shard the most frequent pairs of neighbouring ids are replaced by new
symbols, again and again. The file keeps the rules, how many ids each symbol
stands for, and where each document starts, so any range of a document's ids
can be decoded without the rest of the file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import put_file, written
from tillroll.llm.tokens import WordEncoder, default_tokenizer_file
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_table

MAGIC = b"REPAIR01"
HEADER = "<8s6q"
SHARD_TOKENS = 1_000_000
#: Stands for a NULL document id in the files.
NO_ID = -(1 << 63)


def replace_pairs(ids: np.ndarray, ends: np.ndarray, min_count: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair over one shard: symbols, document ends in symbols, rules, and the
    number of the first new symbol.

    Each round counts the pairs of neighbours within documents and replaces
    all that occur ``min_count`` times or more, until there are none. Where
    such pairs overlap, every other one from the left is replaced. None of
    them is left then, so later rounds only count pairs with a symbol made in
    the round before.
    """
    first = newest = total = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.uint32), []
    while len(symbols) > 1:
        # Pairs of symbols under 2**16 fit 32 bits, which sort twice as fast.
        kind, half = (np.uint32, 16) if total < 0xFFFF else (np.uint64, 32)
        countable = np.ones(len(symbols) - 1, bool)
        if rules:
            new = symbols >= newest
            countable = new[:-1] | new[1:]
        countable[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
        places = np.flatnonzero(countable)
        pairs = symbols[places].astype(kind) << kind(half) | symbols[places + 1]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(ordered) else np.zeros(1, np.int64)
        chosen = ordered[edges[:-1][np.diff(edges) >= min_count]]
        if not len(chosen):
            break
        # A small table of hashes rules out most pairs before the exact search.
        short = lambda x: x * kind(0x9E3779B1 if half == 16 else 0x9E3779B97F4A7C15) >> kind(2 * half - 18)
        listed = np.zeros(1 << 18, bool)
        listed[short(chosen)] = True
        at = np.flatnonzero(listed[short(pairs)])
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        exact = chosen[rule] == pairs[at]
        at, rule = places[at[exact]], rule[exact]
        run_start = np.concatenate([[True], np.diff(at) > 1])
        offset = at - at[run_start][np.cumsum(run_start) - 1]
        at, rule = at[offset % 2 == 0], rule[offset % 2 == 0]
        symbols[at] = total + rule
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        symbols = symbols[keep]
        rules.append(np.stack([chosen >> kind(half), chosen & kind((1 << half) - 1)], axis=1).astype(np.uint32))
        newest, total = total, total + len(chosen)
    return symbols, ends, np.concatenate(rules or [np.empty((0, 2), np.uint32)]), first


def encode_shard(doc_ids: np.ndarray, texts: list[np.ndarray], start: int) -> list[bytes]:
    """File content for consecutive documents; ``start`` ids precede them."""
    ids = np.concatenate([*texts, np.empty(0, np.uint32)]).astype(np.uint32)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    symbols, symbol_ends, rules, first = replace_pairs(ids, ends)
    lengths = np.ones(first + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[first + i] = lengths[a] + lengths[b]
    width = 2 if first + len(rules) <= 1 << 16 else 4
    return [
        struct.pack(HEADER, MAGIC, len(texts), start, len(symbols), len(rules), first, width),
        doc_ids.astype("<i8").tobytes(), ends.astype("<i8").tobytes(), symbol_ends.astype("<i8").tobytes(),
        rules.astype("<u4").tobytes(), lengths[first:].astype("<u4").tobytes(), symbols.astype(f"<u{width}").tobytes(),
    ]


@dataclass
class TokenShard:
    """A token file in memory or memory-mapped."""

    doc_ids: np.ndarray
    start: int
    ends: np.ndarray
    symbol_ends: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    first: int

    @classmethod
    def open(cls, content: bytes | np.ndarray) -> TokenShard:
        magic, docs, start, symbols, rules, first, width = struct.unpack_from(HEADER, content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at, parts = struct.calcsize(HEADER), []
        for kind, n in (("<i8", docs), ("<i8", docs), ("<i8", docs), ("<u4", 2 * rules), ("<u4", rules), (f"<u{width}", symbols)):
            parts.append(np.frombuffer(content, kind, n, at))
            at += parts[-1].nbytes
        return cls(parts[0], start, parts[1], parts[2], parts[3].reshape(-1, 2), parts[4], parts[5], first)

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that each symbol stands for, end to end, and where they begin."""
        plain = np.arange(self.first, dtype=np.uint32)
        made: list[np.ndarray] = []
        side = lambda s: plain[s:s + 1] if s < self.first else made[s - self.first]
        for a, b in self.rules.tolist():
            made.append(np.concatenate([side(a), side(b)]))
        sizes = np.concatenate([np.ones(self.first, np.int64), self.lengths])
        return np.concatenate([plain, *made]), np.cumsum(sizes) - sizes

    def document(self, k: int, begin: int = 0, end: int | None = None, expansions=None) -> np.ndarray:
        """Ids ``begin`` to ``end`` of document k. Only the symbols that cover
        them are expanded; their lengths tell which."""
        flat, places = expansions or self.expansions()
        symbols = self.symbols[self.symbol_ends[k - 1] if k else 0:self.symbol_ends[k]].astype(np.int64)
        sizes = np.where(symbols < self.first, 1, self.lengths[np.maximum(symbols - self.first, 0)] if len(self.lengths) else 1).astype(np.int64)
        stops = np.cumsum(sizes)
        end = int(stops[-1]) if end is None and len(stops) else end or 0
        low, high = np.searchsorted(stops, begin, "right"), np.searchsorted(stops, end, "left") + 1
        symbols, sizes, stops = symbols[low:high], sizes[low:high], stops[low:high]
        if not len(symbols) or end <= begin:
            return np.empty(0, np.uint32)
        skipped = int(stops[0] - sizes[0])
        ids = flat[np.repeat(places[symbols] - (stops - sizes - skipped), sizes) + np.arange(sizes.sum())]
        return ids[begin - skipped:end - skipped]


def _write_shards(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = WordEncoder(tokenizer_file), TaskContext.get().partitionId()
        ids: list[int] = []
        texts: list[np.ndarray] = []
        shard = start = size = 0

        def flush() -> None:
            nonlocal ids, texts, shard, start, size
            put_file(folder, f"{part:06d}-{shard:06d}.tokens", encode_shard(np.array(ids, np.int64), texts, start))
            start, shard, size, ids, texts = start + size, shard + 1, 0, [], []

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                for doc_id, tokens in zip(rows.column(0).to_pylist(), encoder.encode_all(rows.column(1).to_pylist())):
                    ids.append(NO_ID if doc_id is None else doc_id)
                    texts.append(np.append(tokens, np.uint32(end_id)))
                    size += len(texts[-1])
                    if size >= SHARD_TOKENS:
                        flush()
        if texts:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([start], pa.int64())], ["part", "tokens"])

    return write


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode all rows into token files under ``folder``, in order of their
    integer ids (NULL ids first, equal ids by text).

    Each partition writes files of about ``SHARD_TOKENS`` ids, named by
    partition and number. Returns the number of ids of each ``part``; an empty
    or NULL text has ``end_id`` alone.
    """
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    return written(ordered.mapInArrow(_write_shards(folder, tokenizer_file, end_id), "part int, tokens long"), "token_parts")


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            shard = TokenShard.open(content.as_buffer())
            expansions = shard.expansions()
            ids = [shard.document(k, expansions=expansions).astype("<u4") for k in range(len(shard.doc_ids))]
            sizes = np.array([len(i) for i in ids], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array([int(name.rsplit("/", 1)[-1].split("-")[0])] * len(ids), pa.int32()),
                pa.array(shard.doc_ids, mask=shard.doc_ids == NO_ID), pa.array(shard.start + shard.ends - sizes), pa.array(sizes),
                pa.array([i.tobytes() for i in ids], pa.binary()),
            ], ["part", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """Documents of the files under ``folder``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` as little-endian unsigned
    32-bit numbers. ``parts`` is what writing returned, one row per partition."""
    offsets, total = {}, 0
    for row in parts.orderBy("part").collect():
        offsets[row.part], total = total, total + row.tokens
    if not total:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    before = spark.createDataFrame(list(offsets.items()), "part int, before long")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path", "content")
    found = files.mapInArrow(_read_shards, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and return each
    document's place, size and checksum."""
    folder = f"{new_run_folder(spark, 'token_files')}/shards"
    parts = write_token_files(read_table(spark, base_dir, "documents"), folder, default_tokenizer_file())
    return read_token_files(spark, folder, parts).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
