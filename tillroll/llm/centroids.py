"""K-means over embedding vectors with heap-ordered bounds.

For each vector the gap between the distances to its second nearest and to
its own centroid says how far centroids may drift before the vector can
change its cluster. Each cluster keeps its vectors in a heap of such gaps,
set against the drift that the cluster has seen since the start. A round
looks at the tops of the heaps: only vectors whose gap is used up are popped
and compared with all centroids again; the others are not touched.

Vectors lie in blocks. The blocks are stored once, bucketed by number; the
heaps of each round are stored in the same buckets, so a round joins the two
in place and moves no vector. Centroids follow from sums per cluster, of
which each round only adds and takes away the vectors that moved.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import written
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_table

BLOCK_ROWS = 2048
#: Larger components count as this, so that sums and squares fit 64 bits.
LARGEST = 1 << 27
#: Gaps are rounded numbers; this share of the distances is given to doubt.
DOUBT = 1e-9
STATE = "block long, sizes binary, gaps binary, members binary, moved array<struct<cluster:int,n:long,sums:array<long>>>"


def whole_components(vectors: DataFrame, dimensions: int = 64, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``components`` (floor of ``scale`` times each) of the vectors
    with exactly ``dimensions`` components, none of them NULL, NaN or infinite."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.where((F.size(x) == dimensions) & finite).select(
        F.col(id_col).alias("id"),
        F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * scale)))).alias("components"),
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, components) as blocks of ids and numbers."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            data = part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([data.tobytes()])], ["block", "ids", "data"])
            number += 1


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances as whole numbers, one column per centroid."""
    small = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20
    a, b = (x.astype(np.float64 if small else np.int64) for x in (points, centroids))
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class ClusterHeaps:
    """The vectors of one block, in one heap of (gap, row) per cluster. Stored
    heaps stay arrays until something has to be popped or pushed."""

    sizes: np.ndarray
    gaps: np.ndarray
    members: np.ndarray
    opened: dict[int, list[tuple[float, int]]] = field(default_factory=dict)

    def __post_init__(self):
        self.ends = np.cumsum(self.sizes)

    def stored(self, cluster: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[cluster] - self.sizes[cluster], self.ends[cluster])
        return self.gaps[part], self.members[part]

    def heap(self, cluster: int) -> list[tuple[float, int]]:
        if cluster not in self.opened:
            self.opened[cluster] = list(zip(*(x.tolist() for x in self.stored(cluster))))
        return self.opened[cluster]

    def expired(self, drift: np.ndarray) -> tuple[list[int], list[int]]:
        """Pop the vectors whose gap the drift of their cluster has used up:
        their rows, and the clusters they were in."""
        rows, clusters = [], []
        for cluster, used in enumerate(drift.tolist()):
            gaps, _ = self.stored(cluster)
            if len(gaps) and gaps[0] <= used:
                heap = self.heap(cluster)
                while heap and heap[0][0] <= used:
                    rows.append(heapq.heappop(heap)[1])
                    clusters.append(cluster)
        return rows, clusters

    def arrays(self) -> list[bytes]:
        gaps, members, sizes = [], [], self.sizes.copy()
        for cluster in range(len(sizes)):
            if cluster in self.opened:
                heap = self.opened[cluster]
                sizes[cluster] = len(heap)
                gaps.append(np.array([g for g, _ in heap], "<f8"))
                members.append(np.array([m for _, m in heap], "<i4"))
            else:
                for kept, part in zip((gaps, members), self.stored(cluster)):
                    kept.append(part)
        return [sizes.astype("<i4").tobytes(), np.concatenate(gaps).tobytes(), np.concatenate(members).tobytes()]


def assign(points: np.ndarray, heaps: ClusterHeaps | None, centroids: np.ndarray, drift: np.ndarray) -> tuple[ClusterHeaps, list[dict]]:
    """One round over a block: the new heaps, and for each cluster how many
    vectors it gained (or lost) and their sum."""
    k = len(centroids)
    if heaps is None:
        heaps = ClusterHeaps(np.zeros(k, np.int32), np.empty(0), np.empty(0, np.int32))
        rows, before = list(range(len(points))), [-1] * len(points)
    else:
        rows, before = heaps.expired(drift)
    if not rows:
        return heaps, []
    distances = squared_distances(points[rows], centroids)
    nearest = distances.argmin(1)
    own = np.sqrt(distances[np.arange(len(rows)), nearest])
    distances[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
    second = np.sqrt(distances.min(1))
    gaps = second - own - DOUBT * (1 + second) if k > 1 else np.full(len(rows), np.inf)
    gained, sums = np.zeros(k, np.int64), np.zeros((k, points.shape[1]), np.int64)
    for row, old, new, gap in zip(rows, before, nearest.tolist(), gaps.tolist()):
        heapq.heappush(heaps.heap(new), (gap + drift[new], row))
        if old != new:
            gained[new] += 1
            sums[new] += points[row]
            if old >= 0:
                gained[old] -= 1
                sums[old] -= points[row]
    changed = np.flatnonzero(gained.astype(bool) | sums.any(1))
    return heaps, [{"cluster": int(c), "n": int(gained[c]), "sums": sums[c].tolist()} for c in changed]


def _round(centroids: np.ndarray, drift: np.ndarray):
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, sizes, gaps, members in zip(*(c.to_pylist() for c in batch.columns)):
                points = np.frombuffer(data, "<i4").reshape(-1, width).astype(np.int64)
                heaps = None if sizes is None else ClusterHeaps(*(np.frombuffer(x, t) for x, t in ((sizes, "<i4"), (gaps, "<f8"), (members, "<i4"))))
                heaps, moved = assign(points, heaps, centroids, drift)
                kind = pa.list_(pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), *(pa.array([x]) for x in heaps.arrays()), pa.array([moved], kind)], ["block", "sizes", "gaps", "members", "moved"])

    return run


def _members(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, sizes, members in zip(*(c.to_pylist() for c in batch.columns)):
                points = np.frombuffer(data, "<i4").reshape(len(ids), -1).astype(np.int64)
                cluster = np.empty(len(ids), np.int32)
                cluster[np.frombuffer(members, "<i4")] = np.repeat(np.arange(len(centroids), dtype=np.int32), np.frombuffer(sizes, "<i4"))
                distance = ((points - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def moved_centroids(centroids: np.ndarray, sums: list[list[int]], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The componentwise floors of sum / count, and what each cluster's gaps
    lose by the move: its own drift and the largest drift of another one."""
    after = np.array([[s // n for s in row] if n else old.tolist() for old, row, n in zip(centroids, sums, counts)], np.int64).reshape(centroids.shape)
    drift = np.sqrt(((after - centroids).astype(np.float64) ** 2).sum(1)) * (1 + DOUBT)
    others = [np.delete(drift, c).max(initial=0) for c in range(len(drift))]
    return after, drift + others


def cluster_vectors(points: DataFrame, centroids: list[list[int]], rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's k-means on whole-number vectors.

    ``points`` has ``id`` and ``components``, all of one length; ``centroids``
    are the first ones. Each round assigns every vector to its nearest centroid
    (ties: the smaller number) and moves the centroids to the floors of their
    means; empty ones stay. Returns ``id``, ``cluster`` and squared ``distance``
    after one more assignment, and the centroids. Repeated rows count each time;
    NULL ids are kept.
    """
    spark = points.sparkSession
    if not centroids:
        return spark.createDataFrame([], "id long, cluster int, distance long"), np.empty((0, 0), np.int64)
    folder, run = new_run_folder(spark, "vector_clusters"), uuid.uuid4().hex
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables: list[str] = []

    def stored(frame: DataFrame, name: str) -> DataFrame:
        tables.append(f"clusters_{run}_{name}")
        frame.write.bucketBy(buckets, "block").option("path", f"{folder}/{name}").format("parquet").saveAsTable(tables[-1])
        return spark.table(tables[-1])

    centre = np.array(centroids, np.int64)
    k, width = centre.shape
    blocks = points.select(F.col("id").cast("long"), F.col("components").cast("array<long>")).mapInArrow(_blocks, "block long, ids array<long>, data binary")
    vectors = stored(blocks.repartition(buckets, "block"), "vectors")
    nothing = [F.lit(None).cast("binary").alias(name) for name in ("sizes", "gaps", "members")]
    state, drift = vectors.select("block", "data", *nothing), np.zeros(k)
    sums, counts = [[0] * width for _ in range(k)], [0] * k
    for number in range(rounds + 1):
        heaps = stored(state.mapInArrow(_round(centre, drift), STATE), f"round_{number}")
        if number < rounds:
            moved = heaps.select(F.inline("moved")).groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(width)])
            for cluster, n, *change in moved.collect():
                counts[cluster] += n
                sums[cluster] = [a + b for a, b in zip(sums[cluster], change)]
            centre, lost = moved_centroids(centre, sums, counts)
            drift = drift + lost
            state = vectors.select("block", "data").join(heaps.hint("shuffle_hash"), "block").select("block", "data", "sizes", "gaps", "members")
    final = vectors.join(heaps.hint("shuffle_hash"), "block").select("ids", "data", "sizes", "members")
    found = written(final.mapInArrow(_members(centre), "id long, cluster int, distance long"), "cluster_members")
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    return found, centre


def first_centroids(points: DataFrame, k: int, seed: int = 2) -> list[list[int]]:
    """Components of the ``k`` vectors whose ids come first when ordered by the
    SHA-256 of ``seed:id``; equal ids by their components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    return [r.components for r in points.where("id is not null").orderBy(order, "components").limit(k).select("components").collect()]


def clustered_embeddings(spark: SparkSession, base_dir: str, k: int = 40, rounds: int = 5) -> DataFrame:
    """Cluster of every usable embedding, with the squared distance to its
    centroid, the sums of these over the cluster and over all, and a digest of
    the centroid. Without usable vectors the result is empty."""
    points = whole_components(read_table(spark, base_dir, "embeddings"))
    members, centroids = cluster_vectors(points, first_centroids(points, k), rounds)
    inertia = {r.cluster: r.total for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(table), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
