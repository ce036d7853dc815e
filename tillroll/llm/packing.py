"""Documents packed into training sequences of fixed capacity.

A grouping genetic algorithm works on whole sequences instead of single
documents: a child takes well-filled sequences of one parent as they are,
drops the sequences of the other parent that hold the same pieces, and puts
the displaced pieces back by best fit. Each group of pieces evolves on
several islands, which pass their best packing on after each epoch.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written
from tillroll.llm.tokens import WordEncoder, default_tokenizer_file
from tillroll.sources.tables import read_table

Packing = list[list[int]]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token ids of every row, cut after each ``capacity`` ids.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). ``end_id``
    ends each document, so an empty or NULL text still has one id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, starts, pieces = [], [], []
                for row, ids in enumerate(encoder.encode_all(part.column(1).to_pylist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        rows.append(row)
                        starts.append(start)
                        pieces.append(ids[start:start + capacity].tobytes())
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows, pa.int64())), pa.array([s // capacity for s in starts], pa.int32()),
                    pa.array(starts, pa.int64()), pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary()),
                ], [id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def best_fit(order: list[int], lengths: list[int], capacity: int, bins: Packing) -> Packing:
    """Put the items of ``order`` one by one into the fullest bin that still
    has room, opening new bins as needed. ``bins`` is extended and returned.

    Bins are filed by free space; a bit mask of the spaces in use finds the
    smallest one that is large enough.
    """
    by_space: dict[int, list[int]] = {}
    used = 0
    for b, items in enumerate(bins):
        space = capacity - sum(lengths[i] for i in items)
        by_space.setdefault(space, []).append(b)
        used |= 1 << space
    for item in order:
        size = lengths[item]
        wide = used >> size
        if wide:
            space = size + (wide & -wide).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                used ^= 1 << space
        else:
            space, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        by_space.setdefault(space - size, []).append(b)
        used |= 1 << space - size
    return bins


def fitness(bins: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first, then fuller ones; smaller is better."""
    return len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def crossover(mother: Packing, father: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """Inject whole well-filled bins of the father into the mother."""
    ranked = sorted(father, key=lambda b: -sum(lengths[i] for i in b))
    injected = [b for b in ranked[:max(1, len(ranked) * 3 // 4)] if rng.random() < 0.5] or ranked[:1]
    taken = {i for b in injected for i in b}
    child, displaced = [list(b) for b in injected], []
    for b in mother:
        if taken.isdisjoint(b):
            child.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(sorted(displaced, key=lambda i: -lengths[i]), lengths, capacity, child)


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[Packing], population: int = 6, generations: int = 12) -> Packing:
    """Best packing that one island finds, starting from ``elites`` and packings
    of shuffled items. It ends early when no packing can have fewer bins."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    largest_first = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    alive = list(elites) or [best_fit(largest_first, lengths, capacity, [])]
    best = min(alive, key=lambda p: fitness(p, lengths))
    if len(best) <= least:
        return best
    while len(alive) < population:
        noisy = sorted(largest_first, key=lambda i: -lengths[i] * rng.uniform(0.8, 1))
        alive.append(best_fit(noisy, lengths, capacity, []))
    for _ in range(generations):
        mother, father = rng.sample(alive, 2)
        alive.append(crossover(mother, father, lengths, capacity, rng))
        alive.sort(key=lambda p: fitness(p, lengths))
        alive.pop()
        if len(alive[0]) <= least:
            break
    return alive[0]


def _island_epoch(capacity: int, epoch: int):
    """Evolves the packing of each row (grp, island, lengths, own, guest)."""

    def unpack(places: list[int] | None) -> list[Packing]:
        if places is None:
            return []
        bins: Packing = [[] for _ in range(max(places, default=-1) + 1)]
        for item, b in enumerate(places):
            bins[b].append(item)
        return [bins]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grp, island, lengths, own, guest in zip(*(c.to_pylist() for c in batch.columns)):
                best = evolve(lengths, capacity, hash((grp, island, epoch)), unpack(own) + unpack(guest))
                places = np.zeros(len(lengths), np.int32)
                for b, items in enumerate(best):
                    places[items] = b
                yield pa.RecordBatch.from_arrays([
                    pa.array([grp], pa.int64()), pa.array([island], pa.int32()), pa.array([len(best)], pa.int32()),
                    pa.array([places], pa.list_(pa.int32())),
                ], ["grp", "island", "bins", "places"])

    return run


def pack(items: DataFrame, capacity: int = 4096, group_items: int = 20_000, islands: int = 3, epochs: int = 2) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: where each row goes.

    ``items`` is a stored table with a ``length`` of at most ``capacity``; its
    other columns are carried along. Rows fall into groups of about
    ``group_items`` at random, so a group holds long and short pieces and
    wastes less than one sequence; groups are packed independently.
    """
    groups = -(-items.count() // group_items)
    row = F.struct(*[F.col(c) for c in items.columns])
    grouped = written(
        items.select(F.pmod(F.xxhash64(*items.columns), F.lit(max(groups, 1))).alias("grp"), row.alias("item"))
        .groupBy("grp").agg(F.collect_list("item").alias("items")), "packing_groups",
    )
    lengths = grouped.select("grp", F.col("items.length").alias("lengths"))
    schema = "grp long, island int, bins int, places array<int>"
    start = lengths.select("grp", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths")
    none = F.lit(None).cast("array<int>")
    found = written(start.repartition(max(groups, 1) * islands, "grp", "island").select("*", none.alias("own"), none.alias("guest"))
                    .mapInArrow(_island_epoch(capacity, 0), schema), "packing_epoch")
    for epoch in range(1, epochs):
        guests = found.select("grp", ((F.col("island") + 1) % islands).alias("island"), F.col("places").alias("guest"))
        state = start.join(found.select("grp", "island", F.col("places").alias("own")), ["grp", "island"]).join(guests, ["grp", "island"])
        found = written(state.select("grp", "island", "lengths", "own", "guest").mapInArrow(_island_epoch(capacity, epoch), schema), "packing_epoch")
    best = found.groupBy("grp").agg(F.min_by("places", F.struct("bins", "island")).alias("places"))

    # Within a sequence the pieces follow each other in the group's order.
    placed = grouped.join(best, "grp").select("grp", F.explode(F.arrays_zip("items", "places")).alias("x")) \
        .select("grp", F.col("x.places").alias("place"), F.col("x.items").alias("item"))
    order = [F.col(f"item.{c}") for c in items.columns]
    before = Window.partitionBy("grp", "place").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "item.*", (F.col("grp") * (1 << 20) + F.col("place")).alias("sequence_id"),
        F.coalesce(F.sum("item.length").over(before), F.lit(0)).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Pieces of all documents with their checksum and place in a sequence."""
    pieces = token_pieces(docs, tokenizer_file, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(written(pieces, "token_pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens of the word tokenizer."""
    return pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer_file())
