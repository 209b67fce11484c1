"""Clusters and codes of vectors against plain versions of the same rules."""

import hashlib

import numpy as np
import pytest

from adledger.llm.centroid_clusters import clustered, vector_clusters
from adledger.llm.vector_codes import coded_vectors, vector_codes
from adledger.llm.vectors import integer_vectors

COLUMNS = "vec_id bigint, embedding array<float>, label int, vector string"


def _rows(count, seed=1):
    """Invented vectors around a few centres, with ties, copies and unusable ones."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.3, (5, 64))
    made = (centres[draw.integers(0, 5, count)] + draw.normal(0, 0.05, (count, 64))).astype("f4")
    made[3] = made[7]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, "x") for i, v in enumerate(made)]
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [float("nan")] * 64, [0.5] * 63 + [float("inf")]]
    return rows, [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]


def _plain_codebook_round(parts, book):
    away = ((parts[:, None] - book[None]) ** 2).sum(2)
    return away.argmin(1), away.min(1)


def _moved(parts, nearest, book):
    return np.array(
        [parts[nearest == j].sum(0) // (nearest == j).sum() if (nearest == j).any() else c for j, c in enumerate(book)]
    )


def _whole(rows):
    return np.floor(np.array([r[1] for r in rows], "f4").astype(float) * 1024).astype(np.int64)


def test_clusters_match_a_plain_version(spark):
    rows, odd = _rows(400)
    table = spark.createDataFrame(rows + odd, COLUMNS).repartition(5)
    state, centroids = clustered(integer_vectors(table, "vec_id"), clusters=6, rounds=5, seed=9)
    x = _whole(rows)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"9:{i}".encode()).hexdigest())
    plain = x[order[:6]]
    for _ in range(5):
        plain = _moved(x, _plain_codebook_round(x, plain)[0], plain)
    nearest, away = _plain_codebook_round(x, plain)
    assert np.array_equal(centroids, plain)
    found = {r.vec_id: (r.cluster, r.distance) for r in state.collect()}
    assert found == {i: (nearest[i], away[i]) for i in range(len(x))}


@pytest.mark.parametrize("entries", [16, 256])
def test_codes_match_a_plain_version(spark, entries):
    rows, odd = _rows(400, seed=2)
    table = spark.createDataFrame(rows + odd, COLUMNS).repartition(5)
    codes, books = coded_vectors(integer_vectors(table, "vec_id", "label"), entries=entries, rounds=3)
    x = _whole(rows).reshape(-1, 4, 16)
    expected, errors = np.zeros((len(x), 4), np.uint8), 0
    for p in range(4):
        book = x[:entries, p]
        for _ in range(3):
            book = _moved(x[:, p], _plain_codebook_round(x[:, p], book)[0], book)
        assert np.array_equal(books[p], book)
        expected[:, p], away = _plain_codebook_round(x[:, p], book)
        errors = errors + away
    found = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert found == {i: (expected[i].tobytes().hex(), errors[i]) for i in range(len(x))}


def test_few_repeated_and_huge_vectors(spark):
    rows = [(1, [1e30] * 64, 1, "x"), (1, [1e30] * 64, 1, "x"), (None, [-1e30] * 64, None, "x")]
    vectors = integer_vectors(spark.createDataFrame(rows, COLUMNS), "vec_id").cache()
    state, centroids = clustered(vectors)
    assert len(centroids) == 3
    assert sorted((r.cluster, r.distance) for r in state.collect()) == [(0, 0), (0, 0), (2, 0)]
    codes, _ = coded_vectors(vectors)
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} == {(1, "00000000", 0), (None, "02020202", 0)}


def test_no_usable_vector_gives_no_rows(spark, scratch):
    _, odd = _rows(10)
    spark.createDataFrame(odd, COLUMNS).write.parquet(f"{scratch}/embeddings.parquet")
    assert vector_clusters(spark, scratch).collect() == []
    assert vector_codes(spark, scratch).collect() == []


def test_sums_over_clusters_and_labels(spark, scratch):
    rows, odd = _rows(300, seed=3)
    spark.createDataFrame(rows + odd, COLUMNS).write.parquet(f"{scratch}/embeddings.parquet")
    clusters = vector_clusters(spark, scratch).collect()
    assert len(clusters) == 300
    for row in clusters:
        assert row.inertia == sum(r.distance for r in clusters)
        assert row.cluster_inertia == sum(r.distance for r in clusters if r.cluster == row.cluster)
    codes = vector_codes(spark, scratch).collect()
    label = {r[0]: r[2] for r in rows}
    for row in codes:
        assert row.label_error == sum(r.error for r in codes if label[r.vec_id] == label[row.vec_id])
