"""Toxicity scores from a weighted lexicon.

Text is folded first (case, look-alike letters of other scripts, digits used
as letters), then all lexicon terms are found in one pass with an
Aho-Corasick automaton. Terms match from the start of a word, so inflected
and decorated forms count. A term inside an exception phrase does not count.
The weights found are set against the text's length.

The lexicon starts from a short built-in list and is extended with word stems
that mark the toxic documents of a labelled sample.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.folds import id_remainder, share_of
from tillroll.llm.storage import written
from tillroll.sources.tables import read_table

#: Insults that need no labelled data, with their weights.
BASE_LEXICON = {
    "idiot": 5.0, "moron": 5.0, "imbecile": 5.0, "stupid": 4.0, "pathetic": 4.0, "worthless": 4.0,
    "disgusting": 3.0, "scum": 5.0, "loser": 4.0, "clown": 3.0, "trash": 3.0, "dumbass": 6.0,
    "retard": 6.0, "bastard": 5.0, "bitch": 6.0, "asshole": 6.0,
}

#: Harmless phrases that contain a term of the lexicon.
EXCEPTIONS = (
    "trash can", "trash bin", "trash collection", "trash bag", "clown fish", "clownfish",
    "pond scum", "soap scum", "retardant", "fire retard", "losers bracket",
)

#: Letters of other scripts that look like Latin ones, and what they stand for.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "ԁ": "d", "һ": "h", "ӏ": "l", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ɡ": "g", "ℓ": "l",
}

#: Digits and signs used as letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

#: White space and the other ASCII signs end a word; full-width letters are plain letters.
FOLDING = str.maketrans(
    {chr(c): " " for c in range(128) if not chr(c).isalnum()}
    | {chr(0xFF41 + i): chr(ord("a") + i) for i in range(26)}
    | {"​": "", "‌": "", "‍": "", "­": ""}
    | LOOK_ALIKES | SUBSTITUTES
)

STEM_LENGTHS = range(3, 17)


def folded(text: str | None) -> str:
    """The text as the automaton sees it, with a space before the first word."""
    return " " + (text or "").lower().translate(FOLDING)


def _stems(text: str | None) -> set[str]:
    return {word[:n] for word in set(folded(text).split()) for n in STEM_LENGTHS if n <= len(word)}


def _count_stems(known: frozenset[str] | None):
    """Counts, per partition, the documents that hold each stem."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                stems = _stems(text)
                seen.update(stems if known is None else stems & known)
        columns = [pa.array(list(seen.keys()), pa.string()), pa.array(list(seen.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "docs"])

    return count


def _pair_stems(known: frozenset[str]):
    """Each known stem with the words before it, once per partition."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, str]] = set()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = folded(text).split()
                for before, word in set(zip(["", *words], words)):
                    seen.update((word[:n], before) for n in STEM_LENGTHS if n <= len(word) and word[:n] in known)
        columns = [pa.array([x[i] for x in seen], pa.string()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "before"])

    return pair


def _surprise(hits: int, total: int, others: int, all_others: int) -> float:
    """Log-likelihood ratio of a stem's share among toxic and clean documents."""
    share = (hits + others) / (total + all_others)
    return 2 * sum(x * math.log(x / e) for x, e in ((hits, total * share), (others, all_others * share)) if x)


def learn_lexicon(
    labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", min_docs: int = 3,
) -> dict[str, float]:
    """Word stems that mark toxic documents, with their log odds as weights.

    ``labelled`` is a sample of bounded size; rows without a label are left
    out. A stem counts when at least ``min_docs`` toxic documents hold it,
    chance does not explain its share among them and no longer stem is as
    common. Documents count only as often as the stem follows different words,
    so copies of one toxic text do not turn its other words into terms. They are
    taken from the strongest on; stems that begin or continue one already kept
    are left out. Without toxic
    documents the result is empty.
    """
    sample = written(labelled.select(
        F.col(text_col).alias("text"), F.col(toxic_col).cast("int").alias("toxic")).where("toxic is not null"), "toxic_sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def counted(label: int, known: frozenset[str] | None) -> dict[str, int]:
        parts = sample.where(F.col("toxic") == label).select("text").mapInArrow(_count_stems(known), "stem string, docs long")
        summed = parts.groupBy("stem").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= (min_docs if known is None else 1))
        return {r.stem: r.docs for r in summed.collect()}

    hits = counted(1, None) if toxic else {}
    others = counted(0, frozenset(hits)) if hits else {}
    longer: Counter = Counter()
    for stem, n in hits.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    weights = {
        stem: math.log((n + 0.5) / (toxic + 1)) - math.log((others.get(stem, 0) + 0.5) / (clean + 1))
        for stem, n in hits.items() if longer[stem] < 0.9 * n
    }
    marked = frozenset(stem for stem, weight in weights.items() if weight >= 2)
    pairs = sample.where("toxic = 1").select("text").mapInArrow(_pair_stems(marked), "stem string, before string")
    settings = {r.stem: r["count"] for r in pairs.distinct().groupBy("stem").count().collect()} if marked else {}
    ranked = []
    for stem in marked:
        surprise = _surprise(min(hits[stem], settings[stem]), toxic, others.get(stem, 0), clean)
        if surprise >= 2 * math.log(len(hits) + 1) + 6:
            ranked.append((-surprise, stem, weights[stem]))
    lexicon: dict[str, float] = {}
    parts: set[str] = set()
    for _, stem, weight in sorted(ranked):
        shorter = {stem[:k] for k in range(STEM_LENGTHS[0], len(stem) + 1)}
        if stem not in parts and not shorter & lexicon.keys():
            lexicon[stem] = weight
            parts |= shorter
    return lexicon


def build_automaton(lexicon: Mapping[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """One automaton for terms and exceptions, both folded and tied to the
    start of a word. Exceptions have no weight."""
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        automaton.add_word(folded(term), (folded(term), weight))
    for phrase in exceptions:
        automaton.add_word(folded(phrase), (folded(phrase), None))
    automaton.make_automaton()
    return automaton


def text_score(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, list[str]]:
    """Score from 0 to 1 and the terms found, in order. The weights are summed
    and set against the length; empty and NULL texts score 0."""
    plain = folded(text)
    found = [(end - len(term) + 1, end, term, weight) for end, (term, weight) in automaton.iter(plain)]
    excused = sorted((start, end) for start, end, _, weight in found if weight is None)
    starts, reach = [start for start, _ in excused], [-1, *accumulate((end for _, end in excused), max)]
    counted = [
        (term, weight) for start, end, term, weight in found
        if weight is not None and end > reach[bisect_right(starts, start)]
    ]
    pressure = sum(weight for _, weight in counted) / (1 + len(plain) / 400) if counted else 0.0
    return pressure / (1 + pressure), [term.strip() for term, _ in counted]


def toxicity(
    text: Column | str, lexicon: Mapping[str, float], exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Column:
    """Struct of ``score`` (0 to 1) and ``terms`` (those found) of a text column."""
    weights = dict(lexicon)

    @F.pandas_udf("score double, terms array<string>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(weights, exceptions)
        for batch in texts:
            yield pd.DataFrame([text_score(t, automaton) for t in batch], columns=["score", "terms"])

    return score(text)


def score_toxicity(docs: DataFrame, lexicon: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` and ``terms`` of every row; repeated rows come back
    as often as they are given."""
    scored = docs.select(F.col(id_col), toxicity(F.col(text_col), lexicon).alias("_scored"))
    return scored.select(id_col, "_scored.score", "_scored.terms")


def lexicon_from_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> dict[str, float]:
    """Built-in lexicon extended from the labelled documents that are not held
    out; about ``sample_rows`` of them at most are read for it. A document with
    different labels counts as toxic."""
    usable = labels.where(F.col("toxic").isNotNull() & (id_remainder("doc_id", 4) != 2)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    fraction = min(1.0, sample_rows / max(1, usable.count()))
    chosen = usable.where(share_of("doc_id", fraction))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return BASE_LEXICON | learn_lexicon(sample)


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: whether it was held out from learning, its
    score, the prediction at ``threshold`` and the terms found."""
    docs = read_table(spark, base_dir, "documents")
    scored = score_toxicity(docs, lexicon_from_labels(docs, read_table(spark, base_dir, "labels")))
    return scored.select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "terms",
    )
