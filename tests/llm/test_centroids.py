import hashlib
import math
import random

import numpy as np

from tillroll.llm import centroids


def plain_kmeans(points, centre, rounds):
    """Every vector against every centroid in every round."""
    nearest = lambda p: min(range(len(centre)), key=lambda c: (sum((a - b) ** 2 for a, b in zip(p, centre[c])), c))
    for _ in range(rounds):
        groups = {}
        for p in points:
            groups.setdefault(nearest(p), []).append(p)
        centre = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else old for c, old in enumerate(centre)]
    return [nearest(p) for p in points], centre


def made_points(n, width, seed=5, spread=40):
    rng = random.Random(seed)
    homes = [[rng.randrange(-200, 200) for _ in range(width)] for _ in range(6)]
    points = [[x + rng.randrange(-spread, spread) for x in rng.choice(homes)] for _ in range(n)]
    return points + [points[0]] * 30


def test_same_clusters_as_a_full_comparison(spark):
    points = made_points(700, 5)
    frame = spark.createDataFrame(list(enumerate(points)), "id long, components array<long>").repartition(5)
    for first in (points[:7], points[:3] + [points[0]] * 2, points[:1]):
        found, centre = centroids.cluster_vectors(frame, first, 4)
        want, want_centre = plain_kmeans(points, first, 4)
        rows = {r.id: r for r in found.collect()}
        assert [rows[i].cluster for i in range(len(points))] == want
        assert centre.tolist() == want_centre
        assert all(rows[i].distance == sum((a - b) ** 2 for a, b in zip(p, want_centre[want[i]])) for i, p in enumerate(points))


def test_few_vectors_are_compared_again():
    points = np.array(made_points(3000, 8, spread=20))
    centre = points[[0, 500, 900, 1300, 1700, 2100]]
    heaps, moved = centroids.assign(points, None, centre, np.zeros(6))
    counts = [0] * 6
    sums = [[0] * 8 for _ in range(6)]
    drift, looked_at = np.zeros(6), []
    for _ in range(6):
        for m in moved:
            counts[m["cluster"]] += m["n"]
            sums[m["cluster"]] = [a + b for a, b in zip(sums[m["cluster"]], m["sums"])]
        centre, lost = centroids.moved_centroids(centre, sums, counts)
        drift = drift + lost
        stored = [np.frombuffer(x, t) for x, t in zip(heaps.arrays(), ("<i4", "<f8", "<i4"))]
        looked_at.append(len(centroids.ClusterHeaps(*stored).expired(drift)[0]))
        heaps, moved = centroids.assign(points, centroids.ClusterHeaps(*stored), centre, drift)
    assert looked_at[-1] < len(points) / 4


def test_large_numbers_stay_exact():
    a = np.array([[centroids.LARGEST] * 64, [3] * 64])
    b = np.array([[-centroids.LARGEST] * 64, [4] * 64])
    assert centroids.squared_distances(a, b).tolist() == [[sum((int(x) - int(y)) ** 2 for x, y in zip(p, q)) for q in b] for p in a]


def test_odd_vectors(spark, tmp_path):
    rng = random.Random(1)
    good = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(60)]
    rows = [(i, v, "x") for i, v in enumerate(good)] + [(3, good[3], "again")]
    odd = [(90, None, ""), (91, [], ""), (92, good[0][:-1], ""), (93, [None] + good[0][1:], ""), (94, [math.nan] + good[0][1:], ""), (95, [math.inf] + good[0][1:], "")]
    schema = "vec_id long, embedding array<float>, cluster string"
    spark.createDataFrame(rows + odd, schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = centroids.clustered_embeddings(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in found) == sorted([*range(60), 3])
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    order = sorted(range(60), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    kept = spark.read.parquet(str(tmp_path / "embeddings.parquet"))
    first = centroids.first_centroids(centroids.whole_components(kept.where("vec_id < 60")).dropDuplicates(["id"]), 40)
    assert first == [[math.floor(256 * float(np.float32(x))) for x in good[i]] for i in order[:40]]
    spark.createDataFrame(odd, schema).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert centroids.clustered_embeddings(spark, str(tmp_path / "none")).count() == 0
