"""Text quality from compression ratios.

Prose compresses to a share of its size that depends mostly on its length.
Text far below that share repeats itself; text far above it is noise, such as
encoded data. A document is judged as a whole and in fixed chunks, each
against the limits for its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

#: Compressed share of prose by length: bytes, lowest share, highest share.
#: Between two lengths the limits follow the logarithm of the length.
BANDS = (
    (128, 0.55, 1.10),
    (256, 0.52, 0.90),
    (512, 0.49, 0.76),
    (1024, 0.465, 0.70),
    (2048, 0.445, 0.64),
    (4096, 0.425, 0.60),
    (8192, 0.41, 0.58),
    (16384, 0.40, 0.57),
    (65536, 0.36, 0.56),
    (1048576, 0.30, 0.56),
)
#: By how much each further byte in a character lowers the lowest share and raises the highest.
WIDE_DROP, WIDE_RISE = 0.2, 0.1
CHUNK_BYTES = 4096
COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, odd_chunks double, in_band boolean"
)


def limits(size: int, char_bytes: float = 1.0, bands=BANDS) -> tuple[float, float]:
    """Lowest and highest compressed share for a text of ``size`` bytes.

    Where characters take several bytes, alphabets such as Devanagari or Thai
    compress further, while each Chinese character says more. Both limits give
    way with the mean number of bytes in a character.
    """
    lengths, low, high = (np.array(x, float) for x in zip(*bands))
    at = np.log(max(size, 1))
    extra = char_bytes - 1
    return float(np.interp(at, np.log(lengths), low)) * (1 - WIDE_DROP * extra), float(np.interp(at, np.log(lengths), high)) * (1 + WIDE_RISE * extra)


def compression_bands(data: bytes, packer: zstandard.ZstdCompressor, char_bytes: float = 1.0, bands=BANDS) -> tuple[float, float]:
    """Compressed share of the whole text, and the share of its fixed chunks
    that lie outside the limits. A last chunk under half size is left out
    unless it is the only one."""
    if not data:
        return 0.0, 1.0
    ratio = len(packer.compress(data)) / len(data)
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    if len(chunks) > 1 and len(chunks[-1]) < CHUNK_BYTES // 2:
        chunks.pop()
    odd = 0
    for chunk in chunks:
        low, high = limits(len(chunk), char_bytes, bands)
        odd += not low <= len(packer.compress(chunk)) / len(chunk) <= high
    return ratio, odd / len(chunks)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found more than once."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    a = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pairs = np.unique(a[:-1] * len(ids) + a[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(ids) + a[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(again) + i] |= again
    return int(covered.sum())


def text_profile(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of ``COLUMNS`` for one text. Words are runs without ASCII
    white space; a duplicate line has a word and equals an earlier line."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    char_bytes = len(data) / len(text) if text else 1.0
    ratio, odd = compression_bands(data, packer, char_bytes)
    low, high = limits(len(data), char_bytes)
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)), repeated_words(words), ratio, odd, low <= ratio <= high and odd <= 0.5,
    )


def profile_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", level: int = 3) -> DataFrame:
    """``id_col`` and the figures of ``COLUMNS`` for every row.

    ``in_band`` holds when the whole text and at least half of its chunks
    compress as prose of their length does. NULL counts as empty; an empty
    text has ratio 0 and is not in the band.
    """

    @F.pandas_udf(COLUMNS)
    def profile(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=level)
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        for batch in texts:
            yield pd.DataFrame([text_profile(t, packer) for t in batch], columns=names)

    return docs.select(F.col(id_col), profile(F.col(text_col)).alias("_profile")).select(id_col, "_profile.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict of every document. ``base_failed`` marks texts under 50
    words or with more than half of their words in repeated windows;
    ``kept`` asks the compression bands about the others."""
    profile = profile_quality(read_table(spark, base_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return profile.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "ratio", "odd_chunks",
    )
