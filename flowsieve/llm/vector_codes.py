"""Product quantization to one byte per subvector, using Ball k-means codebooks (Xia et al., 2020).

Components are quantized to the integers `floor(scale * x)`, and each vector is split into `parts`
contiguous subvectors of equal length. Each subspace has a codebook, initialized from the rows with
the smallest ids. An iteration assigns every subvector to its nearest centroid and updates each
centroid to the floor of its cluster's mean. Every iteration uses all rows. Assignments are staged
in shared storage between iterations, and only codebook-sized sums are shuffled. All arithmetic is
exact.

- Rows whose vector is null, or contains a null or non-finite component, are dropped.
- Vectors are zero-padded to the maximum length, rounded up to a multiple of `parts`.
- Ties go to the lower index, and an empty cluster keeps its centroid. With fewer rows than
  `entries` the codebooks are smaller; an empty table gives empty codebooks and no rows.
- Duplicate rows all count. During initialization, rows with the same id are ordered by vector, and
  null ids sort last. Columns that were not requested are ignored.
- Components large enough to overflow a 64-bit squared distance or sum are rejected.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.columns import as_struct
from flowsieve.llm.batches import run_starts
from flowsieve.llm.matrices import (
    matrix_rows,
    serialize_rows,
    sum_matrices,
    deserialize_rows,
)
from flowsieve.llm.steps import materialize_as_parquet
from flowsieve.session import register_pickle_by_value
from flowsieve.sources.folders import VersionedFolder, read_json, write_json
from flowsieve.sources.scratch import staged_table

register_pickle_by_value(__name__)

_CODEBOOKS_FILE = "_codebooks.json"


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, indexed by subspace, code and dimension, in units of 1 / `scale`."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Fingerprint the codebooks by hashing their comma-separated decimal components."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add an `embedding` column reconstructed from each row's `code`."""

        @F.arrow_udf("array<double>")
        def reconstruct(codes: pa.Array) -> pa.Array:
            parts, _, width = self.entries.shape
            vectors = self.entries[
                np.arange(parts), deserialize_rows(codes, np.uint8, parts)
            ]
            offsets = np.arange(len(codes) + 1) * parts * width
            return pa.ListArray.from_arrays(offsets, vectors.ravel() / self.scale)

        return encoded_df.withColumn("embedding", reconstruct("code"))


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on the `embedding` of all rows, and encode each row with them.

    The output has `vec_id`, the `keep` columns, a `code` of one byte per subvector, and `error`:
    the squared distance, in integer units, between the vector and its reconstruction.
    """
    if not (parts > 0 and 0 < entries <= 256 and rounds >= 0 and scale > 0):
        raise ValueError(
            "parts and scale must be positive, and a codebook has 1 to 256 entries"
        )
    if {"code", "error"} & set(map(str.lower, keep)):
        raise ValueError("`code` and `error` name results, so they cannot be kept")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    df = vectors.filter(is_finite).select(
        as_struct(["vec_id", *keep]).alias("kept"), "embedding"
    )
    books, dtype = _init_codebooks(df, parts, entries, scale)

    assignment_schema = (
        StructType([df.schema["kept"]]).add("point", "binary").add("code", "binary")
    )
    assignment_schema.add("error", "long")
    with ExitStack() as stack:
        for _ in range(rounds):
            assigned_df = df.mapInArrow(
                partial(_assign_codes, books, dtype), assignment_schema
            ).drop("error")
            with stack.pop_all():
                df = stack.enter_context(staged_table(assigned_df, "assignments"))
            books = _update_centroids(books, dtype, df)
        encoded_df = df.mapInArrow(
            partial(_assign_codes, books, dtype), assignment_schema
        )
        return (
            materialize_as_parquet(
                encoded_df.select("kept.*", "code", "error"), "codes"
            ),
            books,
        )


def write_codes(vectors: DataFrame, out_dir: str, **options: int) -> str:
    """Compress the vectors, and publish their codes together with the codebooks."""
    spark = vectors.sparkSession
    encoded_df, books = compress_vectors(vectors, **options)
    payload = {
        "scale": books.scale,
        "shape": books.entries.shape,
        "entries": books.entries.tolist(),
    }
    with VersionedFolder(spark, out_dir).publish() as path:
        encoded_df.write.parquet(path)
        write_json(spark, f"{path}/{_CODEBOOKS_FILE}", payload)
    return path


def read_codes(spark: SparkSession, out_dir: str) -> tuple[DataFrame, Codebooks]:
    """Read the latest codes and codebooks published by `write_codes`."""
    path = VersionedFolder(spark, out_dir).latest()
    payload = read_json(spark, f"{path}/{_CODEBOOKS_FILE}")
    entries = np.array(payload["entries"], dtype=np.int64).reshape(payload["shape"])
    return spark.read.parquet(path), Codebooks(entries, payload["scale"])


def nearest_entries(
    points: np.ndarray, entries: np.ndarray, before: np.ndarray
) -> np.ndarray:
    """Return each point's nearest centroid index, given the previous assignments in `before`."""
    nearest = before.copy()
    for members, candidates in group_by_annulus(points, entries, before):
        nearest[members] = candidates[
            _squared_distances(points[members], entries[candidates]).argmin(1)
        ]
    return nearest


def group_by_annulus(
    points: np.ndarray, entries: np.ndarray, before: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of points that may change cluster, each with its sorted candidate indices.

    A cluster's ball extends to its farthest point. A point can only be reassigned to a neighbour,
    that is, a centroid within twice the radius. Points closer to the centroid than half the
    distance to the nearest neighbour form the stable area and are skipped. The rest lie in annuli,
    each of which has twice as many candidate neighbours as the one inside it.
    """
    centroid_distances = _squared_distances(entries, entries)
    # Distances are squared, so a factor of four doubles the radius.
    search_radii = 4 * _squared_norms(points - entries[before])
    order = np.lexsort((search_radii, before))
    for members in np.split(order, run_starts(before[order])[1:]):
        distances = centroid_distances[before[members[0]]]
        member_radii = search_radii[members]
        neighbours = np.flatnonzero(distances <= member_radii[-1])
        neighbours = neighbours[np.argsort(distances[neighbours])]
        n_candidates = np.searchsorted(
            distances[neighbours], member_radii, side="right"
        )
        annulus = np.frexp(n_candidates - 1)[1]
        starts = run_starts(annulus).tolist()
        for start, end in zip(starts, [*starts[1:], len(members)]):
            if annulus[start]:
                yield members[start:end], np.sort(neighbours[: n_candidates[end - 1]])


def _init_codebooks(
    df: DataFrame, parts: int, entries: int, scale: int
) -> tuple[Codebooks, type]:
    """Return the initial codebooks and the narrowest integer type that fits every component."""
    row_max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding")).cast(
        "double"
    )
    n_rows, length, max_abs = df.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(row_max_abs)
    ).first()
    width = max(-(-(length or 0) // parts), 1)
    max_abs = (max_abs or 0) * scale + 1
    if max(max(parts, 4) * width * 4 * max_abs * max_abs, n_rows * max_abs) >= 2**63:
        raise ValueError(
            "the components are too large for 64-bit arithmetic; lower the scale"
        )
    seeds = (
        df.orderBy(F.asc_nulls_last("kept.vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    points = _quantize(seeds["embedding"].combine_chunks(), parts * width, scale)
    books = Codebooks(points.reshape(-1, parts, width).swapaxes(0, 1).copy(), scale)
    return books, np.int16 if max_abs < 2**15 else np.int32


def _update_centroids(
    books: Codebooks, dtype: type, assigned_df: DataFrame
) -> Codebooks:
    """Set the centroid of each non-empty cluster to the floor of the cluster's mean."""
    parts, n_entries, width = books.entries.shape
    shape = (parts * n_entries, width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            points = deserialize_rows(batch["point"], dtype, parts * width).reshape(
                -1, width
            )
            codes = (
                deserialize_rows(batch["code"], np.uint8, parts)
                + np.arange(parts) * n_entries
            )
            order = np.argsort(codes, axis=None)
            used_codes, starts, counts = np.unique(
                codes.ravel()[order], True, return_counts=True
            )
            totals[used_codes, :-1] += np.add.reduceat(
                points[order], starts, dtype=np.int64
            )
            totals[used_codes, -1] += counts
        yield matrix_rows(totals)

    totals = sum_matrices(assigned_df.select("point", "code"), sum_partition, shape)
    sums, counts = np.split(
        totals.reshape(parts, n_entries, width + 1), [width], axis=2
    )
    return replace(
        books, entries=np.where(counts, sums // np.maximum(counts, 1), books.entries)
    )


def _assign_codes(
    books: Codebooks, dtype: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each row. The first pass has no previous assignments, so it searches all centroids.

    Later passes compute the cluster balls per batch. These are no larger than the balls of the
    whole table and need no extra pass over the data.
    """
    parts, _, width = books.entries.shape
    for batch in filter(len, batches):
        if "code" in batch.column_names:
            vectors = deserialize_rows(batch["point"], dtype, parts * width).astype(
                np.int64
            )
            previous_codes = deserialize_rows(batch["code"], np.uint8, parts).T
            codes = list(
                map(
                    nearest_entries,
                    np.hsplit(vectors, parts),
                    books.entries,
                    previous_codes,
                )
            )
        else:
            vectors = _quantize(batch["embedding"], parts * width, books.scale)
            distances = map(
                _squared_distances, np.hsplit(vectors, parts), books.entries
            )
            codes = [
                subspace_distances.argmin(axis=1) for subspace_distances in distances
            ]
        codes = np.column_stack(codes).astype(np.uint8)
        error = _squared_norms(
            vectors - books.entries[np.arange(parts), codes].reshape(vectors.shape)
        )
        columns = [
            batch["kept"],
            serialize_rows(vectors.astype(dtype)),
            serialize_rows(codes),
            error,
        ]
        yield pa.record_batch(columns, ["kept", "point", "code", "error"])


def _quantize(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    points = np.zeros((len(vectors), length), dtype=np.int64)
    has_value = np.arange(length) < pc.list_value_length(vectors).to_numpy()[:, None]
    points[has_value] = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * scale
    )
    return points


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between points and centroids."""
    point_norms = _squared_norms(points)
    centroid_norms = _squared_norms(entries)
    # Doubles multiply much faster, and are exact as long as no sum exceeds 53 bits.
    dtype = (
        np.float64 if max(point_norms.max(), centroid_norms.max()) < 2**53 else np.int64
    )
    dot_products = (points.astype(dtype) @ entries.astype(dtype).T).astype(np.int64)
    return point_norms[:, None] + (centroid_norms - 2 * dot_products)
