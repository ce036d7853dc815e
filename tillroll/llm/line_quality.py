"""Document quality from a conditional random field over lines.

Every line with a word is labelled good or bad. What speaks for either is how
the line itself and its neighbours look (capitals, signs, repeats, word
lengths) and, through the chain, how the lines around it are labelled. The
probabilities of all lines, weighted by their length, give the document's
quality.

With two labels, all messages of the chain are log odds: one number a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.folds import id_remainder, share_of
from tillroll.llm.storage import written
from tillroll.llm.words import mixed, word_hashes
from tillroll.sources.tables import read_table

#: Bytes by kind: capitals, small letters, digits, signs that prose has, other signs.
KINDS = np.zeros((5, 256), np.uint8)
for _kind, _bytes in enumerate((range(65, 91), [*range(97, 123), *range(195, 245)], range(48, 58), b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~")):
    KINDS[_kind, list(_bytes)] = 1
OWN = ("capitals", "digits", "stops", "signs", "signs_per_word", "stutter", "repeats", "word_length", "long_words", "short_line")
#: Own figures of a line, those of the line before and after, whether it is the first or last, and a constant.
N_FEATURES = 3 * len(OWN) + 3
BATCH_BYTES = 1 << 21


def _figures(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own figures, text number and word bytes of the lines that have a word."""
    ends = np.flatnonzero(data == 10) + 1
    starts = np.concatenate([[0], ends[:-1]])
    capitals, small, digits, stops, signs = (np.add.reduceat(kind[data], starts, dtype=np.int64) for kind in KINDS)
    # Accented capitals: a second byte under 0x9F after 0xC3.
    accented = np.zeros(len(data), np.uint8)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    accented = np.add.reduceat(accented, starts, dtype=np.int64)
    begin, end, words = word_hashes(data)
    line = np.searchsorted(ends, begin, "right")
    per_line = lambda flags=None: np.bincount(line, flags, len(ends))
    n_words, size = per_line(), per_line(end - begin)
    text = np.searchsorted(text_ends, starts, "right")
    same_line = np.concatenate([[False], line[1:] == line[:-1]])[:len(line)]
    stutter = same_line & np.concatenate([[False], words[1:] == words[:-1]])[:len(line)]
    again = np.zeros(len(words), bool)
    if len(words) > 2:
        owner = text[line]
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        windows = mixed(words[:-2] + mixed(words[1:-1] + mixed(words[2:] + owner[:-2].astype(np.uint64))))[whole]
        _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
        found = whole[count[place] > 1]
        for i in range(3):
            again[found + i] = True
    full = np.flatnonzero(n_words)
    share = lambda part, whole: part[full] / np.maximum(whole[full], 1)
    own = np.stack([
        share(capitals + accented, capitals + small), share(digits, size), share(stops, n_words).clip(0, 2), share(signs, size), share(signs, n_words).clip(0, 3),
        share(per_line(stutter), n_words), share(per_line(again), n_words), share(size, n_words).clip(0, 30) / 10, share(per_line(end - begin > 24), n_words), 1 / n_words[full],
    ], axis=1)
    return own, text[full], size[full]


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with a word, the number of each line's text and its
    length in word bytes. NULL counts as empty."""
    parts = [(text or "").encode() + b"\n" for text in texts]
    own, text, size = _figures(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]))
    first = np.concatenate([[True], text[1:] != text[:-1]])[:len(text)]
    last = np.concatenate([first[1:], [True]])[:len(text)]
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[last] = 0, 0
    return np.column_stack([own, before, after, first, last, np.ones(len(text))]).astype(np.float32), text, size


def _through(x: np.ndarray, same_good: float, same_bad: float) -> np.ndarray:
    """Log odds of a line's neighbour, as far as this line's log odds tell."""
    return np.logaddexp(x + same_good, 0) - np.logaddexp(x, same_bad)


@dataclass
class LineChain:
    """Weights of the features, and of two neighbours that are both good or both bad."""

    weights: np.ndarray
    same_good: float = 0.0
    same_bad: float = 0.0

    def messages(self, evidence: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each line from itself and the lines before it, and from
        the lines after it. ``lengths`` counts the lines of each chain; chains
        of equal position are handled together."""
        forward, backward = evidence.copy(), np.zeros_like(evidence)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        for t in range(1, len(alive)):
            at = starts[:alive[t]] + t
            forward[at] += _through(forward[at - 1], self.same_good, self.same_bad)
        for t in range(len(alive) - 1, 0, -1):
            at = starts[:alive[t]] + t
            backward[at - 1] = _through(evidence[at] + backward[at], self.same_good, self.same_bad)
        return forward, backward

    def line_odds(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log odds that each line is good, all lines of its text considered."""
        return sum(self.messages(features @ self.weights, lengths))


def fit_chain(features: np.ndarray, lengths: np.ndarray, good: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> LineChain:
    """Fit to chains whose lines all have one label (``good`` per chain), by
    gradient steps with momentum and scaling (Adam) on the likelihood. Each
    chain counts the same, however many lines it has."""
    chain = LineChain(np.zeros(features.shape[1]))
    label, weight = np.repeat(good.astype(float), lengths), np.repeat(1 / (lengths * len(lengths)), lengths)
    followed = np.ones(len(label), bool)
    followed[np.cumsum(lengths) - 1] = False
    here = np.flatnonzero(followed)
    values = np.zeros(len(chain.weights) + 2)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        evidence = features @ chain.weights
        forward, backward = chain.messages(evidence, lengths)
        error = label - 1 / (1 + np.exp(-(forward + backward).clip(-500, 500)))
        ahead = (evidence + backward)[here + 1]
        both = np.stack([forward[here] + ahead + chain.same_good, np.full(len(here), chain.same_bad), forward[here], ahead])
        chance = np.exp(both - np.logaddexp.reduce(both, axis=0))
        agreed = [(label[here] - chance[0]) @ weight[here], (1 - label[here] - chance[1]) @ weight[here]]
        gradient = np.concatenate([(error * weight) @ features, agreed]) - decay * values
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        chain = LineChain(values[:-2], float(values[-2]), float(values[-1]))
    return chain


def _features_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (text, label) as rows (label, features)."""
    for batch in batches:
        for label, text in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist()):
            features, _, _ = line_features([text])
            yield pa.RecordBatch.from_arrays([pa.array([label], pa.int32()), pa.array([features.tobytes()])], ["good", "features"])


def learn_chain(labelled: DataFrame, text_col: str = "text", good_col: str = "quality", max_lines: int = 200) -> LineChain | None:
    """Fit to a sample of bounded size, of which texts with more than
    ``max_lines`` lines are left out, as are rows without a label or a word.
    The result is None when nothing is left or all labels are equal."""
    usable = labelled.where(F.col(good_col).isNotNull() & F.col(text_col).isNotNull())
    short = usable.where(F.size(F.split(text_col, "\n")) <= max_lines)
    rows = short.select(text_col, F.col(good_col).cast("int")).mapInArrow(_features_by_text, "good int, features binary") \
        .where(F.length("features") > 0).orderBy("features", "good").collect()
    if len({r.good for r in rows}) < 2:
        return None
    texts = [np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES) for r in rows]
    return fit_chain(np.concatenate(texts), np.array([len(t) for t in texts]), np.array([r.good == 1 for r in rows]))


def text_qualities(texts: list[str | None], chain: LineChain | None) -> list[tuple[float, int, int]]:
    """For each text its quality, its lines and how many of them are good. A
    text without a word has quality 0; without a chain the others have 0.5."""
    found: list[tuple[float, int, int]] = []
    features, text, size = line_features(texts)
    lines = np.bincount(text, minlength=len(texts))
    if chain is None:
        odds = np.zeros(len(text))
    else:
        odds = chain.line_odds(features, lines[lines > 0])
    good = 1 / (1 + np.exp(-odds.clip(-500, 500)))
    total, weighed = np.bincount(text, size, len(texts)), np.bincount(text, size * good, len(texts))
    fine = np.bincount(text, good >= 0.5, len(texts))
    for n, part, whole, kept in zip(lines.tolist(), weighed.tolist(), total.tolist(), fine.tolist()):
        found.append((min(1.0, part / whole) if whole else 0.0, n, int(kept)))
    return found


def line_quality(text: Column | str, chain: LineChain | None) -> Column:
    """Struct of ``score`` (0 to 1), ``n_lines`` and ``good_lines`` of a text column."""

    @F.pandas_udf("score double, n_lines int, good_lines int")
    def score(texts: pd.Series) -> pd.DataFrame:
        found, waiting, size = [], [], 0
        for value in texts:
            waiting.append(value)
            size += len(value or "")
            if size >= BATCH_BYTES:
                found += text_qualities(waiting, chain)
                waiting, size = [], 0
        return pd.DataFrame(found + (text_qualities(waiting, chain) if waiting else []), columns=["score", "n_lines", "good_lines"])

    return score(text)


def chain_from_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> LineChain | None:
    """Chain learned from about ``sample_rows`` labelled documents at most that
    are not held out; a document with several labels counts with the lowest."""
    usable = labels.where(F.col("quality").isNotNull() & (id_remainder("doc_id", 5) > 0))
    fraction = min(1.0, sample_rows / max(1, usable.count()))
    chosen = usable.where(share_of("doc_id", fraction)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return learn_chain(written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality_sample"))


def document_line_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: whether it was held out from learning, its
    score, the prediction at ``threshold``, its lines and the good ones."""
    docs = read_table(spark, base_dir, "documents")
    chain = chain_from_labels(docs, read_table(spark, base_dir, "labels"))
    return docs.select("doc_id", line_quality("text", chain).alias("_found")).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "_found.score",
        (F.col("_found.score") >= threshold).cast("int").alias("predicted"), "_found.n_lines", "_found.good_lines",
    )
