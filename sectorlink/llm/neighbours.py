"""Approximate nearest neighbour search by cosine, using a kd-tree over a few Gaussian projections.

Under m such 2-stable projections, the squared distance between two unit vectors is their true
squared distance times a chi-square variable with m degrees of freedom. Candidates are therefore
verified in order of projected distance, until any vector closer than the k-th best would have been
found with the target probability (Sun et al., "SRS: solving c-approximate nearest neighbor queries
in high dimensional Euclidean space with a tiny index", 2014).

The top levels of the tree partition the rows into cells, and the tasks that search a cell build the
lower levels. Each query probes its own cell first, then only the cells within its search radius.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sectorlink.llm.arrays import positions_by_key
from sectorlink.llm.kdtree import KdTree, PointIndex
from sectorlink.llm.tasks import checkpoint, split_into_tiles
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.groups import top_per_key

# Prevents floating-point error from pruning a vector that ties with the k-th best.
_TOLERANCE = 1e-12
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class RandomProjection(NamedTuple):
    """Seeded Gaussian projections. A shorter vector's matrix is a prefix of a longer vector's."""

    n_axes: int
    seed: int

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalize and project vectors of the same dimension."""
        axes = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.n_axes)
        )
        return np.einsum("ij,jk->ik", vectors / _norms(vectors)[:, None], axes)


class VectorIndex(NamedTuple):
    """Indexed ``rows`` (``vec_id``, ``embedding``, ``cell``) and the projection and tree for routing."""

    rows: DataFrame
    projection: RandomProjection
    tree: KdTree
    cell_rows: int


def build_index(
    vectors: DataFrame,
    n_axes: int = 16,
    cell_rows: int = 16_384,
    sample_rows: int = 100_000,
    seed: int = 0,
) -> VectorIndex:
    """Index rows of ``vec_id`` and ``embedding`` into cells of up to about ``cell_rows`` rows.

    Cell boundaries are fitted on the projections of at most ``sample_rows`` rows. A row is dropped
    if its id or vector is null, or if the vector is zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if n_axes < 2 or n_axes % 2:
        raise ValueError("The number of projections must be even")
    projection = RandomProjection(n_axes, seed)
    valid_vectors = checkpoint(_clean_vectors(vectors))
    n_rows = valid_vectors.count()

    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [
                point.tobytes() for point in _project(batch["embedding"], projection)
            ]
            yield pa.record_batch({"vec_id": batch["vec_id"], "point": points})

    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, 1)))
    projected = valid_vectors.where(sample_key < sample_rows).mapInArrow(
        project_batches, "vec_id bigint, point binary"
    )
    sample = (
        projected.orderBy(sample_key, "vec_id")
        .limit(sample_rows)
        .toArrow()["point"]
        .to_pylist()
    )
    points = np.frombuffer(b"".join(sample)).reshape(-1, n_axes)
    tree = KdTree(points, min(n_rows / cell_rows, len(points)))

    @F.arrow_udf("bigint")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_project(embeddings, projection)))

    indexed = checkpoint(valid_vectors.withColumn("cell", assign_cell("embedding")))
    return VectorIndex(indexed, projection, tree, cell_rows)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Find the ``k`` nearest indexed vectors for each query row of ``vec_id`` and ``embedding``.

    Each true neighbour is found with a probability of at least ``recall``. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``; ties
    are broken by the smaller id. A query never matches its own id or vectors of another dimension,
    and returns fewer than ``k`` rows if there are too few candidates. Invalid and duplicate rows
    are handled as in ``build_index``.
    """
    indexed, projection, tree, cell_rows = index
    radius_scale = chi_square_quantile(recall, projection.n_axes)
    build_side = indexed.withColumn("is_host", F.lit(True))

    @F.arrow_udf("array<bigint>")
    def find_cells_within(embeddings: pa.Array, squared_radii: pa.Array) -> pa.Array:
        range_queries = zip(
            _project(embeddings, projection), squared_radii.to_numpy(), strict=True
        )
        return pa.array(
            [tree.leaves_within(*query)[0] for query in range_queries],
            pa.list_(pa.int64()),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, projection, radius_scale, k)

    def search_cells(query_df: DataFrame, cells: Column) -> DataFrame:
        routed = checkpoint(query_df.withColumn("cell", cells))
        probe_side = routed.withColumn("cell", F.explode("cell"))
        combined = union_by_name(
            [build_side, probe_side.withColumn("is_host", F.lit(False))]
        )
        combined = combined.withColumn("length", F.size("embedding"))
        keys = ["cell", "length"]
        tiles = split_into_tiles(
            combined, keys, F.xxhash64("vec_id", "cell"), F.lit(1 / cell_rows)
        )
        return tiles.groupBy(*keys, "tile").applyInArrow(
            search_tile, from_arrow_schema(_RESULT_SCHEMA)
        )

    order = [F.desc("score"), "vec_id"]
    top_k = partial(top_per_key, keys=["query_id"], order=order, limit=k, rank="rank")
    valid_queries = checkpoint(_clean_vectors(queries))
    own_cell = F.slice(find_cells_within("embedding", F.lit(0.0)), 1, 1)
    local_matches = checkpoint(
        top_k(
            search_cells(valid_queries.withColumn("floor", F.lit(-math.inf)), own_cell)
        )
    )
    min_scores = (
        local_matches.where(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    bounded_queries = valid_queries.join(min_scores, "vec_id", "left").fillna(
        -math.inf, "floor"
    )
    candidate_cells = find_cells_within(
        "embedding", _squared_search_radius(F.col("floor"), radius_scale)
    )
    other_matches = search_cells(
        bounded_queries, F.slice(candidate_cells, 2, tree.n_leaves)
    )
    neighbours = top_k(local_matches.drop("rank").unionByName(other_matches))
    return neighbours.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse chi-square CDF for an even number of degrees of freedom."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie between 0 and 1")

    def tail_probability(value: float) -> float:
        log_terms = (
            j * math.log(value / 2) - math.lgamma(j + 1) for j in range(degrees // 2)
        )
        return sum(math.exp(term - value / 2) for term in log_terms)

    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if tail_probability(middle) > 1 - probability
            else (low, middle)
        )
    return high


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = typed.where(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _squared_search_radius(
    cosine: Column | float, radius_scale: float
) -> Column | float:
    """Return the projected squared distance at which the search for a higher cosine can stop."""
    return radius_scale * (2 - 2 * cosine + _TOLERANCE)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors, scaling each by a power of two so squaring cannot overflow."""
    vectors = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _project(embeddings: pa.Array, projection: RandomProjection) -> np.ndarray:
    points = np.empty((len(embeddings), projection.n_axes))
    for _, rows in positions_by_key(embeddings.value_lengths().to_numpy()):
        points[rows] = projection.apply(_to_scaled_matrix(embeddings.take(rows)))
    return points


def _search_tile(
    tile: pa.Table, projection: RandomProjection, radius_scale: float, k: int
) -> pa.Table:
    tile = tile.sort_by([("is_host", "descending"), ("vec_id", "ascending")])
    n_indexed = int(tile["is_host"].to_numpy().sum())
    ids = tile["vec_id"].to_numpy()
    min_scores = tile["floor"].to_numpy()
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = _norms(vectors)
    points = projection.apply(vectors)
    index = PointIndex(points[:n_indexed])

    def find_nearest(query: int) -> Iterator[tuple[int, int, float]]:
        top_rows, scores, min_score = (
            np.empty(0, np.int64),
            np.empty(0),
            min_scores[query],
        )
        for rows in index.nearest_first(
            points[query], lambda: _squared_search_radius(min_score, radius_scale)
        ):
            dot_products = np.einsum(
                "ij,j->i", vectors.take(rows, axis=0), vectors[query]
            )
            cosines = dot_products / (norms[rows] * norms[query])
            is_candidate = (cosines >= min_score) & (ids[rows] != ids[query])
            top_rows, scores = np.append(top_rows, rows[is_candidate]), np.append(
                scores, cosines[is_candidate]
            )
            top_indices = np.lexsort([top_rows, -scores])[:k]
            top_rows, scores = top_rows[top_indices], scores[top_indices]
            min_score = scores[-1] if len(scores) == k else min_score
        return (
            (ids[query], ids[row], score)
            for row, score in zip(top_rows, scores, strict=True)
        )

    matches = [
        row for query in range(n_indexed, len(tile)) for row in find_nearest(query)
    ]
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(_RESULT_SCHEMA)))
