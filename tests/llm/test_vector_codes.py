import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from flowsieve.llm import queries
from flowsieve.llm.__main__ import main
from flowsieve.llm.vector_codes import (
    compress_vectors,
    nearest_entries,
    read_codes,
    group_by_annulus,
)
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import sort_rows


def vectors(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    conflicting_columns = ["code", "error", "kept", "point", "a.b"]
    return df.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))


def reference_nearest_centroids(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def reference_kmeans(rows, n_subspaces=4, n_centroids=256, n_iterations=4):
    """Run naive k-means per subspace on (id, vector) rows; return (id, code, error) rows and codebooks."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    points = np.array([[math.floor(1024 * x) for x in vector] for _, vector in rows])
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(points, n_subspaces):
        centroids = subvectors[:n_centroids].copy()
        for _ in range(n_iterations):
            assignments = reference_nearest_centroids(subvectors, centroids)
            for index in set(assignments):
                centroids[index] = (
                    subvectors[assignments == index].sum(axis=0)
                    // (assignments == index).sum()
                )
        codebooks.append(centroids)
        codes.append(reference_nearest_centroids(subvectors, centroids))
        errors += ((subvectors - centroids[codes[-1]]) ** 2).sum(axis=1)
    codes = map(bytes, np.transpose(codes).tolist())
    return list(zip([row[0] for row in rows], codes, errors.tolist())), np.array(
        codebooks
    )


@given(st.data(), st.integers(1, 12), st.sampled_from([1, 2**27 + 1]))
def test_annulus_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    data, n_centroids, scale
):
    points = data.draw(arrays(np.int64, (25, 2), elements=st.integers(-3, 3))) * scale
    centroids = (
        data.draw(arrays(np.int64, (n_centroids, 2), elements=st.integers(-3, 3)))
        * scale
    )
    prev_codes = data.draw(
        arrays(np.uint8, 25, elements=st.integers(0, n_centroids - 1))
    )
    assert list(nearest_entries(points, centroids, prev_codes)) == list(
        reference_nearest_centroids(points, centroids)
    )


def test_annulus_pruning_skips_most_distance_computations_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 2000, (200, 4))
    prev_codes = rng.integers(0, 200, 5000)
    points = centroids[prev_codes] + rng.integers(-120, 120, (5000, 4))
    groups = list(group_by_annulus(points, centroids, prev_codes))
    assert 0 < sum(len(members) for members, _ in groups) < len(points) / 2
    assert sum(len(members) * len(candidates) for members, candidates in groups) < len(
        points
    )


def test_codes_match_reference_kmeans_on_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(n, (rng.integers(-3, 3, 6) / 700).tolist()) for n in range(60)]
    valid_rows += [valid_rows[0]] * 30 + [
        (1, [-1.0] * 6),
        (None, [0.5] * 6),
        (-4, [900.0] * 6),
    ]
    short_rows = [(70, [0.25]), (71, [])]
    invalid_rows = [
        (-9, None),
        (-8, [None] * 9),
        (-7, [math.nan, 0.0]),
        (-6, [0.0, -math.inf]),
    ]
    codes_df, codebooks = compress_vectors(
        vectors(spark, valid_rows + short_rows + invalid_rows), 2, 8, 3, keep=["a.b"]
    )
    padded_rows = [(vec_id, [*vector, *[0] * 6][:6]) for vec_id, vector in short_rows]
    expected, centroids = reference_kmeans(valid_rows + padded_rows, 2, 8, 3)
    assert sort_rows(codes_df.select("vec_id", "code", "error").collect()) == sort_rows(
        expected
    )
    assert (
        np.array_equal(codebooks.entries, centroids)
        and codes_df.first()["a.b"] == "mine"
    )


def test_no_valid_rows_yield_no_codes_and_oversized_components_raise(spark):
    codes_df, codebooks = compress_vectors(vectors(spark, [(1, None)]), rounds=1)
    assert codes_df.isEmpty() and codebooks.sha256() == hashlib.sha256().hexdigest()
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(vectors(spark, [(1, [1e300] * 4)]))


def test_published_codes_decode_with_reported_reconstruction_error(
    spark, sample_dir, tmp_path
):
    source_path = f"{sample_dir}/embeddings.parquet"
    main(
        ["compress", source_path, str(tmp_path), "--parts", "8", "--rounds", "1"], spark
    )
    codes_df, codebooks = read_codes(spark, str(tmp_path))
    original = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(source_path).to_pylist()
    }
    decoded = codebooks.decode(codes_df).collect()
    assert len(decoded) == len(original)
    for row in decoded:
        residual = np.floor(1024 * np.array(original[row.vec_id])) - 1024 * np.array(
            row.embedding
        )
        assert (len(row.code), (residual**2).sum()) == (8, row.error)


def test_report_matches_reference_kmeans_with_errors_summed_by_label(
    spark, sample_dir, tmp_path
):
    source_table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = [row | {"label": row["label"] or None} for row in source_table.to_pylist()]
    pq.write_table(
        pa.Table.from_pylist(rows, source_table.schema), tmp_path / "embeddings.parquet"
    )
    encoded_rows, centroids = reference_kmeans(
        [(row["vec_id"], row["embedding"]) for row in rows]
    )
    label_by_id = {row["vec_id"]: row["label"] for row in rows}
    error_by_label = Counter()
    for vec_id, _, error in encoded_rows:
        error_by_label[label_by_id[vec_id]] += error
    digest = hashlib.sha256(",".join(map(str, centroids.flat)).encode()).hexdigest()
    expected = [
        (n, code.hex(), error, error_by_label[label_by_id[n]], digest)
        for n, code, error in encoded_rows
    ]
    assert sort_rows(queries.vector_codes(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )
