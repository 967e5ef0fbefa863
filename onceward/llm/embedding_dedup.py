"""Find near-duplicate vectors by cosine similarity, comparing only within the cells of a spherical k-means index.

Each vector is assigned to a few of its nearest cells, so neighbours across a cell boundary are still compared.
Oversized cells are reclustered, and those that cannot be split, such as large groups of near-duplicates, are tiled.
Centroids are fitted on executors and shuffled to their vectors, so nothing is collected or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onceward.llm.components import UnionFind, with_component_id
from onceward.llm.rows import nest_input_columns, named, unnest_input_columns
from onceward.llm.tiles import TileBatch, compare_in_buckets
from onceward.runtime.scratch import materialize, temporary_tables
from onceward.runtime.sizing import slice_count

_DOT_PRODUCT_BATCH_SIZE = 1 << 21
_ASSIGNMENT_BATCH_SIZE = 1 << 13
_REPLICATION_BATCH_SIZE = 1 << 8


@dataclass(frozen=True)
class CellIndex:
    """Settings for assigning vectors to cells. They affect recall but never introduce false positives."""

    # Target number of rows per cell.
    cell_rows: int = 1024
    # Maximum number of cells a vector is assigned to at each level. Higher values improve recall.
    probes: int = 4
    # Maximum number of centroids per fit, and maximum depth of recursive clustering.
    fan_out: int = 2048
    levels: int = 3
    # Approximate sample size per centroid, so one fit uses at most about ``fan_out`` times this many vectors.
    samples_per_cell: int = 24
    iterations: int = 8
    # Cells larger than this are compared in tiles.
    block_rows: int = 4096


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    index: CellIndex = CellIndex(),
) -> DataFrame:
    """Group near-duplicate vectors, adding ``n_links``, ``component_id`` and ``kept`` to every row.

    Two rows are linked if they share a cell and their double-precision cosine similarity is at least ``min_cosine``.
    Identical vectors are always linked. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    minimum id in the connected component, and ``kept`` flags the rows with that id.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of different
    dimensions are not linked to each other. Duplicate rows and rows that share an id count as separate vectors.
    A null id is the minimum only if the group has no other id. Empty input gives empty output. Other columns are
    preserved unless an output column has the same name. The result does not depend on row order or partitioning.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    rows = nest_input_columns(
        vectors,
        id=named(id_column),
        vector=_valid_vector_or_null(named(vector_column).cast("array<double>")),
    )
    with temporary_tables() as save_result:
        distinct_vectors = rows.where(F.col("vector").isNotNull()).groupBy("vector")
        distinct_vectors = distinct_vectors.agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
        nodes = materialize(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id())
        )

        compare = partial(_compare_tiles, min_cosine=min_cosine)
        members = _assign_cells(nodes, index, min_cosine)
        edges = materialize(
            compare_in_buckets(
                members, compare, "node long, other long, links long", index.block_rows
            )
        )
        components = with_component_id(
            nodes, edges.where("node != other").select("node", "other")
        )
        with_counts = components.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        groups = save_result(
            with_counts.select("vector", n_links.alias("n_links"), "component_id")
        )

    component_id = F.coalesce("component_id", "id")
    return unnest_input_columns(
        rows.join(groups, "vector", "left"),
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("id")),
    )


def spherical_kmeans(
    vectors: np.ndarray, n_cells: int, iterations: int, max_cosine: float
) -> np.ndarray:
    """Fit up to ``n_cells`` unit centroids whose pairwise cosine similarity is at most ``max_cosine``.

    ``vectors`` must be L2-normalized; the first ``n_cells`` are the initial centroids. Centroids above the
    similarity limit are dropped because they would split a group of near-duplicates and lose its links.
    """
    centroids = vectors[:n_cells]
    for _ in range(iterations):
        nearest = np.concatenate(
            [
                (batch @ centroids.T).argmax(axis=1)
                for batch in _parts(vectors, len(centroids))
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        centroids = _l2_normalize(sums[sums.any(axis=1)]) if sums.any() else centroids
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > max_cosine, -1).any(axis=1)
        ]
    return centroids


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _assign_cells(nodes: DataFrame, index: CellIndex, min_cosine: float) -> DataFrame:
    """Return ``node, vector, copies, bucket, earlier``, with one row per vector and assigned cell (``bucket``).

    ``earlier`` lists the vector's other cells that take precedence. A link is counted in a cell only if the
    two vectors' lists are disjoint, so a pair that shares several cells is counted once.
    """
    root_cell = F.size("vector").cast("long").alias("bucket")
    members = nodes.select(
        "node",
        "vector",
        "copies",
        root_cell,
        F.array().cast("array<long>").alias("earlier"),
    )
    for level in range(index.levels):
        # Reclustering multiplies the row count by ``probes``, so it is only worthwhile for very large cells.
        split_threshold = 2 * index.probes**2 * index.cell_rows if level else 0
        oversized = materialize(
            members.groupBy("bucket").count().where(F.col("count") > split_threshold)
        )
        if oversized.isEmpty():
            break
        split = _split_cells(members.join(oversized, "bucket"), index, min_cosine)
        members = materialize(
            split.unionByName(members.join(oversized, "bucket", "left_anti"))
            if level
            else split
        )
    return members


def _split_cells(members: DataFrame, index: CellIndex, min_cosine: float) -> DataFrame:
    """Cluster each cell and reassign its members to child cells. The ``count`` column holds the cell size."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        cell_size = sample["count"][0].as_py()
        n_cells = min(-(-cell_size * index.probes // index.cell_rows), index.fan_out)
        unit_vectors = _to_unit_vectors(sample.sort_by("draw")["vector"])
        # Use the cosine of twice the threshold angle: two vectors this close can share a near-duplicate.
        centroids = spherical_kmeans(
            unit_vectors, n_cells, index.iterations, max(2 * min_cosine**2 - 1, 0.5)
        )
        return pa.table(
            {
                "bucket": sample["bucket"][:1],
                "count": [cell_size],
                "centroids": [centroids.tobytes()],
            }
        )

    def assign_batch(batch: pa.Table, model: pa.Table) -> pa.Table:
        cells = pa.array([], pa.list_(pa.int64()))
        if len(batch):
            unit_vectors = _to_unit_vectors(batch["vector"])
            # A cell with an empty sample has no model and is left unsplit.
            centroids = (
                np.frombuffer(model["centroids"][0].as_py())
                if len(model)
                else unit_vectors[0]
            )
            cells = _nearest_cells(
                unit_vectors,
                centroids.reshape(-1, unit_vectors.shape[1]),
                index.probes,
                min_cosine,
            )
        return batch.drop_columns("part").append_column("cells", cells)

    size = F.col("count")
    row_hash = F.xxhash64("bucket", "vector")
    n_samples = (
        F.least(F.ceil(size * index.probes / index.cell_rows), F.lit(index.fan_out))
        * index.samples_per_cell
    )
    sample = members.where(F.pmod(row_hash, size) < n_samples).select(
        "bucket", "count", "vector", row_hash.alias("draw")
    )
    models = materialize(
        sample.groupBy("bucket").applyInArrow(
            fit_centroids, "bucket long, count long, centroids binary"
        )
    )

    n_batches = F.ceil(size / _ASSIGNMENT_BATCH_SIZE)
    replicas = _replicate_centroids(
        models.withColumn("parts", n_batches), slice_count(members)
    )
    salted = members.withColumn("part", F.pmod(F.xxhash64("node"), n_batches)).drop(
        "count"
    )
    schema = (
        salted.drop("part").withColumn("cells", F.lit(None).cast("array<long>")).schema
    )
    assigned = (
        salted.groupBy("bucket", "part")
        .cogroup(replicas.groupBy("bucket", "part"))
        .applyInArrow(assign_batch, schema)
    )

    children = assigned.withColumn(
        "cells", F.transform("cells", lambda cell: F.xxhash64("bucket", cell))
    )
    exploded = children.drop("bucket").select(
        "*", F.posexplode("cells").alias("rank", "bucket")
    )
    earlier_cells = F.concat("earlier", F.slice("cells", 1, F.col("rank")))
    return exploded.select(
        "node", "vector", "copies", "bucket", earlier_cells.alias("earlier")
    )


def _replicate_centroids(models: DataFrame, n_partitions: int) -> DataFrame:
    """Replicate each cell's centroids per salt (``part``), in two stages so no single task writes every copy."""
    max_salt = F.col("parts") - 1
    ranges = models.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), max_salt, F.lit(_REPLICATION_BATCH_SIZE))),
    )
    salts = F.sequence(
        "first", F.least(F.col("first") + _REPLICATION_BATCH_SIZE - 1, max_salt)
    )
    return ranges.repartition(n_partitions, "bucket", "first").select(
        "bucket", "centroids", F.explode(salts).alias("part")
    )


def _nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, probes: int, min_cosine: float
) -> pa.ListArray:
    """Return each vector's nearest cells in index order, pruning any too distant to be a near-duplicate's nearest."""
    probes = min(probes, len(centroids))
    max_distance = np.sqrt(2 - 2 * min_cosine)
    centroid_distances = np.sqrt((2 - 2 * centroids @ centroids.T).clip(0))
    cells, counts = [], []
    for batch in _parts(unit_vectors, len(centroids)):
        cosines = batch @ centroids.T
        nearest = np.sort(
            np.argpartition(-cosines, probes - 1, axis=1)[:, :probes], axis=1
        )
        cosine_gaps = cosines.max(axis=1, keepdims=True) - np.take_along_axis(
            cosines, nearest, axis=1
        )
        is_candidate = (
            cosine_gaps
            <= max_distance
            * centroid_distances[cosines.argmax(axis=1)[:, None], nearest]
        )
        cells.append(nearest[is_candidate])
        counts.append(is_candidate.sum(axis=1))
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(np.concatenate(counts))], np.concatenate(cells)
    )


def _compare_tiles(tiles: TileBatch, min_cosine: float) -> pa.RecordBatch:
    """Return, for each linked node in a tile, its number of linked rows and a representative of its component."""
    nodes = tiles.rows["node"].to_numpy()
    copies = tiles.rows["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    start = 0
    for stop in np.unique(tiles.stop):
        tile = tiles.rows.slice(start, stop - start)
        unit_vectors = _to_unit_vectors(tile["vector"])
        earlier_cells = _pad_lists(tile["earlier"])
        first_candidate = tiles.first[start:stop] - start
        for queries in _parts(np.flatnonzero(first_candidate < len(tile)), len(tile)):
            offset = first_candidate[queries[0]]
            left, right = np.nonzero(
                unit_vectors[queries] @ unit_vectors[offset:].T >= min_cosine
            )
            left, right = queries[left], right + offset
            is_new_pair = right >= first_candidate[left]
            for cell in earlier_cells:
                is_new_pair &= ~(cell[left] == earlier_cells[:, right]).any(axis=0)
            left = left[is_new_pair] + start
            right = right[is_new_pair] + start
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            union_find.link(left, right)
        start = stop
    linked = n_links > 0
    return pa.record_batch(
        {
            "node": nodes[linked],
            "other": nodes[union_find.roots[linked]],
            "links": n_links[linked],
        }
    )


def _pad_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Encode the lists as an integer matrix with one column per list, each padded with its own unique sentinel."""
    lengths = pc.list_value_length(lists).to_numpy()
    padded = np.repeat(-1 - np.arange(len(lengths))[:, None], lengths.max(), axis=1)
    padded[np.arange(lengths.max()) < lengths[:, None]] = np.unique(
        pc.list_flatten(lists), return_inverse=True
    )[1]
    return padded.T.astype(np.int32)


def _parts(rows: np.ndarray, n_candidates: int) -> list[np.ndarray]:
    """Split ``rows`` into batches to bound the memory used by their dot products with ``n_candidates`` vectors."""
    batch_size = max(_DOT_PRODUCT_BATCH_SIZE // n_candidates, 1)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    return _l2_normalize(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
