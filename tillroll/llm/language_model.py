"""Word bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs over the whole corpus. Each task counts its
own part with sorted arrays and sends them packed, split by hash; the parts
of a split are merged into one sorted array and written as a file. Scoring
tasks memory-map these files and look words and pairs up by binary search, so
no worker holds the model in its memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.folds import id_remainder
from tillroll.llm.storage import ensure_file, map_file, put_file, written
from tillroll.llm.words import mixed, word_hashes
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_table

#: Stand for the begin and the end of a text among the word hashes.
BEGIN, END = 0x8F1BBCDC5A827999, 0xCA62C1D66ED9EBA1
#: Text bytes for which one more split of the counts is made.
BYTES_PER_SPLIT = 24_000_000
BATCH_BYTES = 1 << 21
FLUSH_TOKENS = 4_000_000
PART = "split int, keys binary, counts binary"


def packed(values: np.ndarray) -> bytes:
    """Ascending or small numbers as compressed bytes: differences, with the
    bytes of equal weight side by side."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or the sum of its counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    totals = np.diff(np.append(edges, len(keys))) if counts is None else np.add.reduceat(counts, edges) if len(edges) else counts
    return keys[edges], totals.astype(np.uint64)


def token_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, each text between BEGIN and END, and the
    place where each text begins. A-Z are lower-cased; NULL counts as empty."""
    buffers = [(t or "").encode().lower() for t in texts]
    starts, _, hashes = word_hashes(np.frombuffer(b"\n".join(buffers), np.uint8))
    first = np.searchsorted(starts, np.cumsum([0] + [len(b) + 1 for b in buffers]))
    begins = first[:-1] + 2 * np.arange(len(texts))
    stream = np.empty(len(hashes) + 2 * len(texts), np.uint64)
    inner = np.ones(len(stream), bool)
    ends = begins + np.diff(first) + 1
    inner[begins] = inner[ends] = False
    stream[begins], stream[ends], stream[inner] = BEGIN, END, hashes
    return stream, begins


def streams(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Token streams of about ``BATCH_BYTES`` with the rows they come from."""
    for batch in batches:
        texts, start, size = batch.column(column).to_pylist(), 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= BATCH_BYTES or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), *token_stream(texts[start:i + 1])
                start, size = i + 1, 0


def spread(keys: np.ndarray, splits: int) -> np.ndarray:
    """Split of each key by its upper bits; ascending keys have ascending splits."""
    return ((keys >> np.uint64(32)) * np.uint64(splits) >> np.uint64(32)).astype(np.int64)


def _part_batch(split: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Keys and counts packed by split; within a split the keys ascend."""
    order = np.argsort(split, kind="stable")
    split, keys, counts = split[order], keys[order], counts[order]
    edges = np.flatnonzero(np.concatenate([[True], split[1:] != split[:-1]])).tolist() if len(split) else []
    spans = list(zip(edges, [*edges[1:], len(split)]))
    return pa.RecordBatch.from_arrays([
        pa.array(split[edges].astype(np.int32) if edges else np.empty(0, np.int32)),
        pa.array([packed(keys[a:b]) for a, b in spans], pa.binary()), pa.array([packed(counts[a:b]) for a, b in spans], pa.binary()),
    ], ["split", "keys", "counts"])


def _merged(parts: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return summed(np.concatenate([unpacked(p["keys"]) for p in parts]), np.concatenate([unpacked(p["counts"]) for p in parts]))


def _by_split(parts: DataFrame, splits: int, merge: Callable, schema: str) -> DataFrame:
    """Bring the parts of each split together and hand them to ``merge``, with
    as many tasks as there are splits."""
    together = parts.repartition(splits, "split").groupBy("split").agg(F.collect_list(F.struct("keys", "counts")).alias("parts"))
    return written(together.mapInArrow(merge, schema), "language_model_parts")


@dataclass
class BigramModel:
    """Where the model's files are, and the totals that smoothing needs.

    ``offsets[s]`` is the number of words before vocabulary split s.
    """

    folder: str
    splits: int
    offsets: list[int]
    tokens: int = 0
    words: int = 0
    hot: int = 0
    bigrams: int = 0
    discounts: tuple[float, ...] = (0.0, 0.5, 1.0, 1.5)
    word_discounts: tuple[float, ...] = (0.0, 0.5, 1.0, 1.5)
    word_backoff: float = 1.0
    _maps: dict = field(default_factory=dict, repr=False)

    def array(self, name: str, split: int, dtype: str) -> np.ndarray:
        key = name, split
        if key not in self._maps:
            self._maps[key] = map_file(self.folder, f"{name}-{split:06d}", dtype)
        return self._maps[key]

    def _look_up(self, name: str, keys: np.ndarray, split: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Split, places among ``keys`` and places in the file of all known keys."""
        for s in np.unique(split):
            own = np.flatnonzero(split == s)
            known = self.array(name, int(s), "<u8")
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                found = known[at] == keys[own]
                yield int(s), own[found], at[found]

    def find_words(self, hashes: np.ndarray, figures: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each ascending word hash (-1 if unknown), its count, and its
        successor and predecessor figures."""
        ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        kinds = np.zeros((len(hashes), 4), np.uint64)
        for s, own, at in self._look_up("words", hashes, spread(hashes, self.splits)):
            ids[own] = self.offsets[s] + at
            counts[own] = self.array("counts", s, "<u8")[at]
            if figures:
                kinds[own] = self.array("figures", s, "<u8").reshape(-1, 4)[at]
        return ids, counts, kinds

    def pair_splits(self, keys: np.ndarray, left: np.ndarray, left_counts: np.ndarray) -> np.ndarray:
        """All pairs of a word share a split, except for the few very frequent
        words, whose pairs are spread out."""
        return spread(mixed(np.where(left_counts > self.hot, keys, left.astype(np.uint64)) + np.uint64(1)), self.splits)

    def pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) * np.uint64(self.offsets[-1]) + right.astype(np.uint64)

    def token_scores(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the place before each token of ``stream`` but the first: the next
        token's training count, its base score and its log10 probability."""
        distinct, place = np.unique(stream, return_inverse=True)
        ids, counts, kinds = self.find_words(distinct)
        left, right = place[:-1], place[1:]
        base = np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.words + 1)))
        follows = kinds[:, 3].astype(np.int64)
        alone = np.maximum(follows - np.array(self.word_discounts)[np.minimum(follows, 3)], 0) / max(self.bigrams, 1)
        alone += self.word_backoff / (self.words + 1)

        pairs = np.zeros(len(left), np.int64)
        known = np.flatnonzero((ids[left] >= 0) & (ids[right] >= 0))
        keys, back = np.unique(self.pair_keys(ids[left[known]], ids[right[known]]), return_inverse=True)
        first = (keys // np.uint64(max(self.offsets[-1], 1))).astype(np.int64)
        by_id = np.argsort(ids)
        first_counts = counts[by_id[np.searchsorted(ids, first, sorter=by_id)]] if len(keys) else np.empty(0, np.int64)
        found = np.zeros(len(keys), np.int64)
        for s, own, at in self._look_up("pairs", keys, self.pair_splits(keys, first, first_counts)):
            found[own] = self.array("pair_counts", s, "<u8")[at]
        pairs[known] = found[back]

        discounts = np.array(self.discounts)
        seen = np.maximum(counts, 1)
        backoff = np.where(counts > 0, kinds[:, :3] @ discounts[1:] / seen, 1.0)
        chance = np.maximum(pairs - discounts[np.minimum(pairs, 3)], 0) / seen[left] + backoff[left] * alone[right]
        chance[stream[1:] == np.uint64(BEGIN)] = 1  # the step from one text to the next
        return counts[right], base[right], np.log10(chance)


def discounts_from(n: list[int]) -> tuple[float, ...]:
    """Discounts for counts of 0, 1, 2 and more from the numbers of keys that
    occur once to four times; small corpora that lack one get fixed values."""
    if not all(n[:4]):
        return 0.0, 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return 0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))


def train_bigram_model(texts: DataFrame, folder: str, text_col: str = "text") -> BigramModel:
    """Count the model over all rows of ``texts`` and write its files to the
    shared ``folder``. NULL and empty texts count as texts without a word."""
    texts = texts.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    splits = size // BYTES_PER_SPLIT + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for _, stream, _ in streams(batches, 0):
            waiting.append(stream)
            if sum(map(len, waiting)) >= FLUSH_TOKENS:
                keys, counts = summed(np.concatenate(waiting))
                waiting = []
                yield _part_batch(spread(keys, splits), keys, counts)
        if waiting:
            keys, counts = summed(np.concatenate(waiting))
            yield _part_batch(spread(keys, splits), keys, counts)

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split, parts in zip(*(c.to_pylist() for c in batch.columns)):
                keys, counts = _merged(parts)
                put_file(folder, f"words-{split:06d}", [keys.astype("<u8").tobytes()])
                put_file(folder, f"counts-{split:06d}", [counts.astype("<u8").tobytes()])
                begins = int(counts[keys == np.uint64(BEGIN)].sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.int64()) for x in (split, len(keys), int(counts.sum()) - begins, begins)], ["split", "n", "tokens", "texts"])

    stored = _by_split(texts.mapInArrow(count_words, PART), splits, store_words, "split long, n long, tokens long, texts long").collect()
    sizes = {r.split: r.n for r in stored}
    for split in range(splits):
        ensure_file(folder, f"words-{split:06d}")
    offsets = np.cumsum([0] + [sizes.get(s, 0) for s in range(splits)]).tolist()
    tokens = sum(r.tokens for r in stored)
    model = BigramModel(folder, splits, offsets, tokens, max(offsets[-1] - 1, 0), hot=tokens // (16 * splits))

    def part_of_pairs(waiting: list[np.ndarray]) -> pa.RecordBatch:
        stream = np.concatenate(waiting)
        distinct, place = np.unique(stream, return_inverse=True)
        ids, counts, _ = model.find_words(distinct, figures=False)
        inside = stream[1:] != np.uint64(BEGIN)
        keys, n = summed(model.pair_keys(ids[place[:-1][inside]], ids[place[1:][inside]]))
        left = (keys // np.uint64(model.offsets[-1])).astype(np.int64)
        by_id = np.argsort(ids)
        return _part_batch(model.pair_splits(keys, left, counts[by_id[np.searchsorted(ids, left, sorter=by_id)]]), keys, n)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for _, stream, _ in streams(batches, 0):
            waiting.append(stream)
            if sum(map(len, waiting)) >= FLUSH_TOKENS:
                yield part_of_pairs(waiting)
                waiting = []
        if waiting:
            yield part_of_pairs(waiting)

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes the pairs and passes on, by vocabulary split, what they say of
        each word: kinds of successors seen once, twice or more (figures 0 to 2)
        and kinds of predecessors (figure 3)."""
        for batch in batches:
            for split, parts in zip(*(c.to_pylist() for c in batch.columns)):
                keys, counts = _merged(parts)
                put_file(folder, f"pairs-{split:06d}", [keys.astype("<u8").tobytes()])
                put_file(folder, f"pair_counts-{split:06d}", [counts.astype("<u8").tobytes()])
                left, right = keys // np.uint64(model.offsets[-1]), keys % np.uint64(model.offsets[-1])
                figure, n = summed(np.concatenate([left * np.uint64(4) + np.minimum(counts, 3) - np.uint64(1), right * np.uint64(4) + np.uint64(3)]))
                word = (figure // np.uint64(4)).astype(np.int64)
                part = _part_batch(np.searchsorted(model.offsets, word, "right") - 1, figure, n)
                times = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()
                for i in range(part.num_rows):
                    yield part.slice(i, 1).append_column("times", pa.array([times if i == 0 else [0] * 4], pa.list_(pa.int64())))

    figures = _by_split(texts.mapInArrow(count_pairs, PART), splits, store_pairs, f"{PART}, times array<long>")
    times = figures.agg(*[F.sum(F.col("times")[k]).alias(f"n{k}") for k in range(4)]).first()

    def store_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split, parts in zip(*(c.to_pylist() for c in batch.columns)):
                keys, counts = _merged(parts)
                table = np.zeros(4 * (model.offsets[split + 1] - model.offsets[split]), "<u8")
                table[keys.astype(np.int64) - 4 * model.offsets[split]] = counts
                put_file(folder, f"figures-{split:06d}", [table.tobytes()])
                before = table.reshape(-1, 4)[:, 3].astype(np.int64)
                values = [*np.bincount(np.minimum(before, 5), minlength=6)[1:].tolist(), int(before.sum())]
                yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.int64()))], ["before"])

    rows = _by_split(figures.select("split", "keys", "counts"), splits, store_figures, "before array<long>").collect()
    before = np.sum([r.before for r in rows] or [[0] * 6], axis=0).tolist()
    for s in range(splits):
        for name in ("pairs", "pair_counts", "figures"):
            ensure_file(folder, f"{name}-{s:06d}")
    model.discounts = discounts_from([x or 0 for x in times])
    model.word_discounts = discounts_from(before[:4])
    model.bigrams = before[5]
    spared = np.dot([before[0], before[1], sum(before[2:5])], model.word_discounts[1:])
    model.word_backoff = float(spared) / before[5] if before[5] else 1.0
    return model


def score_texts(docs: DataFrame, model: BigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``base_score`` (log10, single words with 0.1 added to counts) and
    ``score`` (log10 probability under the model) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, stream, begins in streams(batches, 1):
            counts, base, chance = model.token_scores(stream)
            stops = np.append(begins[1:] - 1, len(stream) - 1)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (counts > 0, base, chance)]
            known, plain, full = (s[stops] - s[begins] for s in sums)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(stops - begins), pa.array(known), pa.array(plain), pa.array(full)],
                [id_col, "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model that learns from nine
    tenths of them."""
    docs = read_table(spark, base_dir, "documents")
    model = train_bigram_model(docs.where(id_remainder("doc_id", 10) != 0), new_run_folder(spark, "language_model"))
    return score_texts(docs, model).select(
        "doc_id", (id_remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
