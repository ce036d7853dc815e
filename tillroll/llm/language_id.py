"""Language identification by prediction by partial matching.

For each language a context tree over bytes is counted from labelled text:
how often each byte follows each context of up to ``order`` bytes. With these
counts frozen, a text's code length under a language is exact: each byte is
coded in its longest known context, and each context that lacks it adds the
price of an escape. The language with the shortest code wins.

The trees are kept as sorted arrays of windows (context and next byte) with
one column of code lengths per language, so a text is scored with array
look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.folds import id_remainder, share_of
from tillroll.sources.tables import read_table

UNKNOWN = "und"


def byte_windows(text: str, order: int) -> np.ndarray:
    """For each byte of the lower-cased text, the byte and the ``order`` bytes
    before it as one number; spaces stand before the text."""
    data = np.frombuffer(b" " * order + text.lower().encode(), np.uint8).astype(np.uint64)
    n = len(data) - order
    windows = np.zeros(n, np.uint64)
    for i in range(order + 1):
        windows = windows << np.uint64(8) | data[i:i + n]
    return windows


@dataclass
class ContextTrees:
    """Code lengths in bits: ``windows[k]`` and ``codes[k]`` for a byte after k
    bytes of context, ``contexts[k]`` and ``escapes[k]`` for leaving it."""

    languages: list[str]
    windows: list[np.ndarray]
    codes: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @property
    def order(self) -> int:
        return len(self.windows) - 1

    def cost(self, keys: np.ndarray, k: int) -> np.ndarray:
        """Code lengths of windows with k bytes of context, by language."""
        if k < 0:
            return np.full((len(keys), len(self.languages)), 8.0, np.float32)
        keys = keys & np.uint64((1 << 8 * (k + 1)) - 1)
        at = np.searchsorted(self.windows[k], keys)
        at[at == len(self.windows[k])] = 0
        costs = self.codes[k][at]
        missing = np.flatnonzero(self.windows[k][at] != keys)
        if len(missing):
            costs[missing] = self.escape(keys[missing], k) + self.cost(keys[missing], k - 1)
        return costs

    def escape(self, keys: np.ndarray, k: int) -> np.ndarray:
        contexts = keys >> np.uint64(8)
        at = np.searchsorted(self.contexts[k], contexts)
        at[at == len(self.contexts[k])] = 0
        return np.where((self.contexts[k][at] == contexts)[:, None], self.escapes[k][at], np.float32(0))

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the whole text takes under each language."""
        total = np.zeros(len(self.languages))
        keys = byte_windows(text, self.order)
        for i in range(0, len(keys), 1 << 16):
            total += self.cost(keys[i:i + (1 << 16)], self.order).sum(0, dtype=np.float64)
        return total


def build_trees(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int) -> ContextTrees:
    """Trees from each language's windows of full length and their counts."""
    trees = ContextTrees(sorted(counts), [], [], [], [])
    for k in range(order + 1):
        mask = np.uint64((1 << 8 * (k + 1)) - 1)
        own = {}
        for name, (keys, n) in counts.items():
            found, place = np.unique(keys & mask, return_inverse=True)
            own[name] = found, np.bincount(place, n)
        windows = np.unique(np.concatenate([w for w, _ in own.values()]))
        contexts, parent = np.unique(windows >> np.uint64(8), return_inverse=True)
        codes = np.zeros((len(windows), len(counts)), np.float32)
        escapes = np.zeros((len(contexts), len(counts)), np.float32)
        shorter = trees.cost(windows, k - 1)
        for column, name in enumerate(trees.languages):
            seen = np.zeros(len(windows))
            seen[np.searchsorted(windows, own[name][0])] = own[name][1]
            total = np.bincount(parent, seen)
            kinds = np.bincount(parent, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes[:, column] = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                known = np.log2((total + kinds)[parent] / seen)
            codes[:, column] = np.where(seen > 0, known, escapes[parent, column] + shorter[:, column])
        for part, value in ((trees.windows, windows), (trees.codes, codes), (trees.contexts, contexts), (trees.escapes, escapes)):
            part.append(value)
    return trees


def _count_windows(order: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in set(batch.column(0).to_pylist()):
                texts = [t for name, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if name == lang]
                keys, n = np.unique(np.concatenate([byte_windows(t, order) for t in texts]), return_counts=True)
                columns = [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "window", "n"])
    return count


def learn_trees(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    order: int = 4, rows_per_language: int = 2000,
) -> ContextTrees | None:
    """Count the context trees from about ``rows_per_language`` texts of each
    language, chosen by their ids. Rows without text or language are left out;
    without any row the result is None."""
    usable = labelled.where(F.col(text_col).isNotNull() & (F.length(text_col) > 0) & F.col(lang_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & share_of("id", min(1.0, max(rows_per_language, 1) / n)))
    windows = usable.where(chosen).select("lang", "text").mapInArrow(_count_windows(order), "lang string, window long, n long") \
        .groupBy("lang", "window").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(windows.column("lang").to_pylist(), object)
    keys, n = windows.column("window").to_numpy().view(np.uint64), windows.column("n").to_numpy()
    return build_trees({lang: (keys[names == lang], n[names == lang]) for lang in set(names)}, order)


def predict_text(text: str | None, trees: ContextTrees | None) -> tuple[str, float]:
    """Language and confidence. The confidence compares the code lengths after
    dividing them by the square root of the text's size, so it grows with the
    margin and the length; texts without a letter are ``und`` with 0. Of equally
    short languages the first by name wins."""
    if trees is None or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    bits = trees.code_lengths(text)
    best = int(bits.argmin())
    return trees.languages[best], float(1 / np.exp2((bits[best] - bits) / np.sqrt(len(text))).sum())


def identify_language(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict_text(t, shared.value) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.col(id_col), predict(F.col(text_col)).alias("_found")).select(id_col, "_found.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    trees = learn_trees(docs.where(id_remainder("doc_id", 4) != 2))
    return identify_language(docs, trees).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
