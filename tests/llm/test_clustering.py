"""Clustering along a space-filling curve, compared with plain integer arithmetic."""

import hashlib

import numpy as np

from cdrflow.llm import clustering

SCHEMA = "vec_id long, embedding array<double>"


def plain_clusters(vectors, clusters, rounds, seed):
    """Vectors by id to (cluster, distance, centroid), with Python's whole numbers and every centroid compared."""
    order = sorted(vectors, key=lambda i: (hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()))
    centroids = [vectors[i] for i in order[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for vector in vectors.values():
            members.setdefault(nearest(vector)[1], []).append(vector)
        for i, own in members.items():
            centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (*nearest(vector)[::-1], centroids[nearest(vector)[1]]) for i, vector in vectors.items()}


def check(spark, embeddings, clusters, rounds, dimensions):
    table = spark.createDataFrame(list(embeddings.items()), SCHEMA).repartition(3)
    found = clustering.cluster(table, clusters, rounds, 7, dimensions).collect()
    whole = {i: [int(np.floor(256 * x)) for x in vector] for i, vector in embeddings.items()}
    expected = plain_clusters(whole, clusters, rounds, 7)
    assert {row.vec_id: (row.cluster, row.distance, row.centroid) for row in found} == expected
    inertia = {}
    for cluster, distance, _ in expected.values():
        inertia[cluster] = inertia.get(cluster, 0) + distance
    assert all(row.cluster_inertia == inertia[row.cluster] and row.inertia == sum(inertia.values()) for row in found)


def test_clusters_match_plain_arithmetic(spark, monkeypatch):
    chance = np.random.default_rng(1)
    centres = chance.normal(0, 1, (5, 6))
    groups = {i: (centres[i % 5] + chance.normal(0, 0.2, 6)).tolist() for i in range(400)}
    copies = {i: [0.5] * 6 for i in range(400, 500)}
    monkeypatch.setattr(clustering, "BLOCK_VECTORS", 32)
    check(spark, groups | copies, 12, 4, 6)
    # Ties, components of very different and very great size, fewer vectors than clusters.
    check(spark, {i: [float(i % 3), 0.0] for i in range(30)}, 5, 3, 2)
    check(spark, {i: [(-1) ** i * 400_000.0 / (i + 1), i / 7] for i in range(30)}, 4, 3, 2)
    check(spark, {1: [1.0, 2.0], 5: [3.0, 4.0]}, 4, 2, 2)


def test_unusable_vectors_are_left_out(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [1.0, None]),
        (3, [float("nan"), 1.0]),
        (4, [float("inf"), 1.0]),
        (5, [1.0]),
        (6, None),
        (None, [1.0, 1.0]),
        (1, [1.0, 2.0]),
        (7, [1e30, 0.0]),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], f"{SCHEMA}, cluster string")
    found = clustering.cluster(table, 3, 2, 7, 2).collect()
    assert [(row.vec_id, row.cluster, row.distance) for row in found] == [(1, 0, 0)] * 2
    assert clustering.cluster(table.where("vec_id > 9"), 3, 2, 7, 2).collect() == []


def test_the_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        positions = clustering.hilbert_positions(cells, bits)
        assert sorted(positions.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[positions.argsort()], axis=0)).sum(1) == 1).all()


def test_a_box_rules_out_only_centroids_that_are_nearest_to_nothing_in_it():
    chance = np.random.default_rng(3)
    ruled_out = 0
    for _ in range(100):
        vectors = chance.integers(-50, 50, 4) + chance.integers(-9, 9, (20, 4))
        centroids = chance.integers(-60, 60, (15, 4))
        near = clustering.candidates(vectors.min(0), vectors.max(0), centroids)
        assert set(clustering.nearest_centroids(vectors, centroids)[0]) <= set(near)
        ruled_out += 15 - len(near)
    assert ruled_out > 500
