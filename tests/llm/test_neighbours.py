"""Test the kd-tree and nearest-neighbour search against a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sectorlink.llm.kdtree import PointIndex
from sectorlink.llm.neighbours import build_index, chi_square_quantile, search
from tests.llm.corpus import collect_concurrently, with_conflicting_columns

rng = np.random.default_rng(10)
CENTROIDS = rng.standard_normal((12, 24))
VECTORS = CENTROIDS[rng.integers(0, 12, 3_000)] + 0.5 * rng.standard_normal((3_000, 24))
VECTORS[1_000:2_000] = VECTORS[0]

EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (1, [1e300, 1e300]),
    (1, [1e300, 1e300]),
    (2, [-1e-300, 0.0]),
    (3, [0.0, 0.0]),
    (4, None),
    (5, [1.0, None]),
    (6, [1.0, math.nan]),
    (7, [math.inf, 1.0]),
    (8, []),
    (9, [1.0, 0.0, 0.0]),
    (None, [1.0, 0.0]),
]


@pytest.fixture(scope="module")
def result(spark):
    def run_search(rows, query_filter):
        fields = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
        table = pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
        vectors_df = with_conflicting_columns(spark.createDataFrame(table))
        return search(
            build_index(vectors_df, cell_rows=300, sample_rows=500),
            vectors_df.filter(query_filter),
        )

    return collect_concurrently(
        clustered=lambda: run_search(
            list(enumerate(VECTORS.tolist())), "vec_id % 25 = 0"
        ),
        odd=lambda: run_search(EDGE_CASE_ROWS, "vec_id not in (1, 2)"),
        empty=lambda: run_search([], "true"),
    )


def test_recall_is_at_least_90_percent_and_scores_are_exact(result):
    unit_vectors = VECTORS / np.linalg.norm(VECTORS, axis=1, keepdims=True)
    actual = sorted(result("clustered"), key=lambda row: (row["query_id"], row["rank"]))
    assert [row["rank"] for row in actual] == [1, 2, 3, 4, 5] * 120
    hits = []
    for row in actual:
        cosines = unit_vectors @ unit_vectors[row["query_id"]]
        assert row["score"] == pytest.approx(cosines[row["vec_id"]], abs=1e-12)
        if not 1_000 <= row["query_id"] < 2_000:
            hits.append(row["score"] >= np.sort(cosines)[-6] - 1e-12)
    assert np.mean(hits) >= 0.9


def test_breaks_ties_among_many_duplicate_vectors_by_smallest_id(result):
    actual = {
        row["rank"]: row["vec_id"]
        for row in result("clustered")
        if row["query_id"] == 1_000
    }
    assert actual == {1: 0, 2: 1_001, 3: 1_002, 4: 1_003, 5: 1_004}


def test_ignores_invalid_vectors(result):
    actual = sorted(tuple(row.values()) for row in result("odd"))
    assert actual == [(0, 1, 1, pytest.approx(math.sqrt(0.5))), (0, 2, 2, -1.0)]
    assert result("empty") == []


def test_kdtree_yields_all_points_within_radius_nearest_first():
    points = np.random.default_rng(11).standard_normal((2_000, 4))
    query = np.full(4, 0.3)
    distances = ((points - query) ** 2).sum(axis=1)
    batches = list(PointIndex(points, leaf_points=8).nearest_first(query, lambda: 2.0))
    yielded_distances = np.concatenate([np.sort(distances[batch]) for batch in batches])
    assert len(batches) > 2 and list(yielded_distances) == sorted(
        distances[distances <= 2.0]
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.0, abs=1e-3)
