"""Passages that repeat across documents, found by content-defined chunks.

A gear rolling hash over the last 16 bytes decides at which word ends a text
is cut, so equal passages fall into equal chunks wherever they stand and
whatever was inserted before them. Runs of neighbouring chunks that are long
enough to count as a passage are compared by digest, so a passage is found
whichever other documents hold its single sentences.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import join_measured, written
from tillroll.sources.tables import read_table

#: One random 16-bit number for each byte value, the same in every run.
GEAR = np.array([random.Random(f"gear {b}").getrandbits(16) for b in range(256)], np.uint16)
MIN_CHUNK, MAX_CHUNK = 24, 256
#: Text with no white space for this many bytes is cut between characters.
UNBROKEN = 64


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: every step shifts the sum left by one bit and
    adds the new byte's number, so 16 bits remember 16 bytes. The sums over
    1, 2, 4 and 8 bytes are doubled until they span 16."""
    sums = GEAR[data]
    for span in (1, 2, 4, 8):
        longer = sums.copy()
        longer[span:] += sums[:-span] << np.uint16(span)
        sums = longer
    return sums


def cut_points(text: bytes) -> list[int]:
    """Ends of the text's chunks, each of ``MIN_CHUNK`` bytes or more. A chunk
    ends after white space where the top bit of the gear hash is clear. Where
    white space is ``UNBROKEN`` bytes away, as in Chinese or Thai, it ends
    between characters where the top three bits are clear. Text without such a
    place, as one repeated character, is cut after ``MAX_CHUNK`` bytes."""
    data = np.frombuffer(text, np.uint8)
    hashes = gear_hashes(data)
    space = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13))) + 1
    places = [space[hashes[space - 1] < 1 << 15]]
    borders = np.concatenate([[0], space, [len(text)]])
    for gap in np.flatnonzero(np.diff(borders) > UNBROKEN):
        begin, end = borders[gap] + UNBROKEN, borders[gap + 1]
        places.append(np.flatnonzero((hashes[begin - 1:end - 1] < 1 << 13) & (data[begin:end] & 0xC0 != 0x80)) + begin)
    ends, last = [], 0
    for end in np.sort(np.concatenate(places)).tolist() + [len(text)]:
        while end - last > MAX_CHUNK:
            last += MAX_CHUNK
            while text[last] & 0xC0 == 0x80:
                last -= 1
            ends.append(last)
        if end - last >= MIN_CHUNK or end == len(text) > last:
            ends.append(end)
            last = end
    return ends


def passage_runs(ends: list[int], min_bytes: int) -> list[tuple[int, int]]:
    """Start and end of the shortest runs of whole chunks that span
    ``min_bytes``: one from each chunk on and one up to each chunk. Together
    they reach every chunk of any longer run, its first and last ones too."""
    borders, runs = [0, *ends], set()
    first, last = 0, 0
    for start in borders:
        while last < len(borders) and borders[last] - start < min_bytes:
            last += 1
        if last == len(borders):
            break
        runs.add((start, borders[last]))
    for end in ends:
        while end - borders[first + 1] >= min_bytes:
            first += 1
        if end - borders[first] >= min_bytes:
            runs.add((borders[first], end))
    return sorted(runs)


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 100) -> DataFrame:
    """Runs of chunks that stand in an earlier document too.

    Returns ``id``, ``start`` and ``size`` in UTF-8 bytes, and ``first_id`` and
    ``first_start``: the place in the document with the smallest id that holds
    the whole run. Runs are as short as ``min_bytes`` allows and overlap; a
    longer passage has many. Chunks lose up to a few words at each end of a
    passage, so ``min_bytes`` lies well under the length of the passages wanted.
    Repeats within one document, NULL and empty texts and rows without an id are
    left alone; rows that share an id count as one document.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, starts, sizes, hashes, new = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    seen = set()
                    for start, end in passage_runs(cut_points(text), min_bytes):
                        rows.append(row)
                        starts.append(start)
                        sizes.append(end - start)
                        hashes.append(xxhash.xxh3_64_intdigest(text[start:end]))
                        new.append(hashes[-1] not in seen)
                        seen.add(hashes[-1])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()),
                    pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(new, pa.bool_()),
                ], ["id", "start", "size", "digest", "new"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    runs = written(texts.mapInArrow(digests, f"id {kind}, start int, size int, digest long, new boolean"), "runs")
    # The first place comes out of the grouping, where each task sums up its own
    # rows; of a run that a document holds twice only the first counts. The
    # groups are stored, so that the join reads two plain shuffles, of which
    # Spark can split the partition of a very common passage.
    places = runs.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.min_by("start", F.when(F.col("new"), F.col("id"))).alias("first_start"))
    shared = written(places.where("first_id <> last_id").drop("last_id"), "shared_runs")
    return runs.join(shared, "digest").where("id <> first_id").select("id", "start", "size", "first_id", "first_start")


def main_passages(runs: list[dict], min_bytes: int) -> list[dict]:
    """Joins one document's runs that agree with the same earlier document at one
    distance. The longest passages go first; later ones are left out when they
    add less than ``min_bytes``, as pieces at the ends of a longer one do."""
    joined: list[dict] = []
    for run in sorted(runs, key=lambda r: (r["first_id"], r["start"] - r["first_start"], r["start"])):
        last, end = joined[-1] if joined else None, run["start"] + run["size"]
        if last and last["first_id"] == run["first_id"] and run["start"] <= last["end"] \
                and run["start"] - run["first_start"] == last["start"] - last["first_start"]:
            last["end"] = max(last["end"], end)
        else:
            joined.append({"first_id": run["first_id"], "start": run["start"], "end": end, "first_start": run["first_start"]})
    told, kept = np.zeros(max((p["end"] for p in joined), default=0), bool), []
    for passage in sorted(joined, key=lambda p: (p["start"] - p["end"], p["first_id"], p["start"], p["first_start"])):
        place = told[passage["start"]:passage["end"]]
        if len(place) - np.count_nonzero(place) >= min_bytes:
            place[:] = True
            kept.append(passage)
    return kept


def repeated_passages(chunks: DataFrame, min_bytes: int = 100) -> DataFrame:
    """One row per passage: a stretch that agrees with one earlier document at
    one distance throughout, and its bytes."""
    kind = chunks.schema["first_id"].dataType.simpleString()

    @F.pandas_udf(f"array<struct<first_id:{kind},start:int,end:int,first_start:int>>")
    def passages(runs: pd.Series) -> pd.Series:
        return pd.Series([main_passages(list(r), min_bytes) for r in runs], dtype=object)

    runs = F.collect_list(F.struct("first_id", "start", "size", "first_start"))
    return chunks.groupBy("id").agg(runs.alias("runs")).select("id", F.explode(passages("runs")).alias("passage")).select(
        "id", "passage.first_id", "passage.start", "passage.end",
        (F.col("passage.end") - F.col("passage.start")).cast("long").alias("repeated_bytes"), "passage.first_start",
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 100) -> DataFrame:
    """``docs`` with every repeated passage cut out of all documents but the
    first that holds it. Columns, their order and the number of rows stay."""

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def joined(runs: pd.Series) -> pd.Series:
        spans = []
        for places in runs:
            spans.append([])
            for place in places:
                start, end = place["start"], place["start"] + place["size"]
                if spans[-1] and start <= spans[-1][-1]["end"]:
                    spans[-1][-1]["end"] = max(end, spans[-1][-1]["end"])
                else:
                    spans[-1].append({"start": start, "end": end})
        return pd.Series(spans, dtype=object)

    runs = repeated_chunks(docs, id_col, text_col, min_bytes).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("runs"))
    spans = runs.select("id", joined("runs").alias("spans"))
    spans = written(spans.select(F.col("id").alias("_repeat_id"), F.col("spans").alias("_repeat_spans")), "repeat_spans")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = []
        for text, places in zip(texts, spans):
            if text is None or places is None:
                kept.append(text)
                continue
            data, at, parts = text.encode(), 0, []
            for place in places:
                parts.append(data[at:place["start"]])
                at = place["end"]
            kept.append(b"".join([*parts, data[at:]]).decode())
        return pd.Series(kept, dtype=object)

    marked = join_measured(docs, spans, docs[id_col] == F.col("_repeat_id"), "left", array_col="_repeat_spans")
    new_text = F.when(F.col("_repeat_spans").isNull(), F.col(text_col)).otherwise(cut(text_col, "_repeat_spans"))
    return marked.withColumn(text_col, new_text).select(*docs.columns)


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of a document that an earlier document holds too."""
    passages = repeated_passages(repeated_chunks(read_table(spark, base_dir, "documents")))
    return passages.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})
