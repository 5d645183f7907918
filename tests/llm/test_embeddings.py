import math

import numpy as np
import pytest

from lanewise.llm.embeddings import find_near_duplicate_vectors
from tests.comparison import sorted_rows
from tests.llm.corpus import find_min_reachable_nodes, table, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(("length", "tile_rows"), [(3, 40), (30, 150)])
def test_near_duplicates_match_brute_force(spark, length, tile_rows):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(40, length)) * np.linspace(2, 0.3, length)
    vectors = centroids[rng.zipf(1.5, 600) % 40] + rng.normal(size=(600, length)) * 0.38
    vectors[::9] = vectors[0]
    labels = rng.choice(3, 600, p=[0.7, 0.2, 0.1])
    rows = list(zip(range(600), vectors.tolist(), labels.tolist()))

    result_df = find_near_duplicate_vectors(
        table(spark, rows, SCHEMA), tile_rows=tile_rows
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = find_min_reachable_nodes(
        range(600), np.argwhere(adjacency).tolist()
    )
    assert sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]


def test_edge_case_vectors_and_similarity_threshold_boundary(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, make_unit_vector(0.93 + 1e-12), 1),
        (None, [1e-300, 0.0], 1),
    ]
    rows += [
        (40, [1.0, 0.0], 2),
        (41, make_unit_vector(0.93 - 1e-12), 2),
        (50, [2.0], 3),
        (50, [2.0], 3),
    ]

    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(table(spark, rows, SCHEMA))
    )

    assert sorted_rows(result_df) == [
        (None, 2, 30, False),
        *expected_singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (40, 0, 40, True),
        (41, 0, 41, True),
        (50, 1, 50, True),
        (50, 1, 50, True),
    ]


def test_empty_table(spark):
    result_df = find_near_duplicate_vectors(table(spark, [], SCHEMA))

    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert result_df.isEmpty()
