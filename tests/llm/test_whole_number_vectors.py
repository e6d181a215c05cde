"""Clustering and code compression of vectors against plain Python versions."""

import hashlib
import math

import numpy as np
import pytest

from daybook.llm import centroid_clusters, vector_codes

ODD = [None, [], [1.0] * 7, [float("nan")] * 8, [1.0, None] + [0.0] * 6, [float("inf")] + [1.0] * 7]


def rows_with_odd_ones(seed=7, n=300):
    """Made-up vectors of 8 components around a few centres, with ties, repeats and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    vectors = [[float(np.float32(x)) for x in centres[i % 6] + rng.normal(size=8) * 0.3] for i in range(n)]
    vectors += [vectors[3], vectors[3], [0.0] * 8, [-0.001] * 8, *ODD]
    return [(i * 3 + 1, vector, None if i % 5 == 0 else i % 4) for i, vector in enumerate(vectors)]


def whole(vector):
    if vector is None or len(vector) != 8 or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def nearest(point, entries):
    return min(range(len(entries)), key=lambda i: (squared(point, entries[i]), i))


def moved(entries, points, chosen):
    out = []
    for i, entry in enumerate(entries):
        own = [p for p, c in zip(points, chosen, strict=True) if c == i]
        out.append([sum(x) // len(own) for x in zip(*own, strict=True)] if own else entry)
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(rows_with_odd_ones(), "vec_id long, embedding array<float>, label int").repartition(5)


@pytest.mark.parametrize("n_clusters, n_rounds", [(9, 4), (400, 2), (3, 0)])
def test_clusters_match_plain_version(table, n_clusters, n_rounds):
    points = {key: point for key, vector, _ in rows_with_odd_ones() if (point := whole(vector))}
    centroids = [points[key] for key in sorted(points, key=lambda key: sha(f"2:{key}"))[:n_clusters]]
    for _ in range(n_rounds):
        centroids = moved(centroids, points.values(), [nearest(p, centroids) for p in points.values()])
    chosen = {key: nearest(point, centroids) for key, point in points.items()}
    distance = {key: squared(points[key], centroids[c]) for key, c in chosen.items()}
    expected = {
        (key, c, distance[key], sum(distance[k] for k in chosen if chosen[k] == c), sum(distance.values()), sha(",".join(map(str, centroids[c]))))
        for key, c in chosen.items()
    }
    found = centroid_clusters.cluster_vectors(table, width=8, n_clusters=n_clusters, n_rounds=n_rounds)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {tuple(row) for row in found.collect()} == expected


def test_dot_products_follow_moved_centroids():
    rng = np.random.default_rng(1)
    points, old = rng.integers(-300, 300, (50, 8)), rng.integers(-300, 300, (5, 8))
    new = old.copy()
    new[2, 3] += 7
    new[4] -= 1
    dots = points @ old.T
    centroid_clusters.update_dots(dots, points, new - old)
    assert (dots == points @ new.T).all()


def test_codes_match_plain_version(table):
    rows = [(key, point, label) for key, vector, label in rows_with_odd_ones() if (point := whole(vector))]
    parts = [[point[i : i + 2] for _, point, _ in rows] for i in range(0, 8, 2)]
    books = [part[:64] for part in parts]
    for _ in range(2):
        books = [moved(book, part, [nearest(p, book) for p in part]) for book, part in zip(books, parts, strict=True)]
    codes = [[nearest(p, book) for p in part] for book, part in zip(books, parts, strict=True)]
    expected = {}
    for i, (key, _, label) in enumerate(rows):
        error = sum(squared(part[i], book[code[i]]) for part, book, code in zip(parts, books, codes, strict=True))
        expected[key] = (label, "".join(f"{code[i]:02x}" for code in codes), error)
    found, codebooks = vector_codes.compress_vectors(table, width=8, n_parts=4)
    assert {row.vec_id: (row.label, row.code, row.error) for row in found.collect()} == expected
    assert [book.entries.tolist() for book in codebooks] == books
    assert vector_codes.codebooks_digest(codebooks) == sha(",".join(str(x) for book in books for entry in book for x in entry))
    points = dict((key, point) for key, point, _ in rows)
    for row in found.withColumn("stands_for", vector_codes.decode_vector(found.code, codebooks)).collect():
        assert squared(points[row.vec_id], row.stands_for) == row.error


@pytest.mark.parametrize("n_entries", [1, 2, 63, 64])
def test_masks_find_the_nearest_entry(n_entries):
    rng = np.random.default_rng(n_entries)
    entries = rng.integers(-20, 20, (n_entries, 4))
    points = np.vstack([rng.integers(-60, 60, (500, 4)), entries])
    codebook = vector_codes.Codebook(entries)
    distances = ((points[:, None, :] - entries[None]) ** 2).sum(axis=2)
    number, distance = codebook.nearest(points)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
    measured = np.bitwise_count(codebook.candidates(points)).sum()
    assert measured <= distances.size * (0.6 if n_entries > 2 else 1)  # most entries are ruled out by the masks


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(i, vector, 1) for i, vector in enumerate(ODD)]):
        empty = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        assert centroid_clusters.cluster_vectors(empty, width=8).collect() == []
        codes, codebooks = vector_codes.compress_vectors(empty, width=8, n_parts=4)
        assert codes.collect() == [] and codebooks == []


def test_too_large_component_stops_the_job(spark):
    table = spark.createDataFrame([(1, [1e30] * 8, 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(Exception, match="too large for exact distances"):
        centroid_clusters.cluster_vectors(table, width=8)


def test_query_columns_on_tables_with_odd_rows(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    clusters = centroid_clusters.embedding_clusters(spark, folder).collect()
    codes = vector_codes.embedding_codes(spark, folder)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = codes.collect()
    assert len(rows) == len(clusters) and all(len(row.code) == 32 for row in rows)
    labels = {row.vec_id: row.label for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    for row in rows:
        assert row.label_error == sum(r.error for r in rows if labels[r.vec_id] == labels[row.vec_id])
