import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from costloom.llm import queries
from costloom.llm.embedding_dedup import cluster_embeddings, estimate_required_passes
from costloom.llm.link_counts import count_neighbours
from costloom.llm.neighbours import build_index, find_nearest_neighbours
from costloom.llm.projection_trees import Forest
from tests.event_log import logged_tasks
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    collect_records,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_stored_rows

EMBEDDING_DIM = 24
INVALID_VECTORS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    *(
        [invalid] + [1.0] * (EMBEDDING_DIM - 1)
        for invalid in (None, math.nan, -math.inf)
    ),
]


def is_valid_vector(vector) -> bool:
    return (
        bool(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    )


def reference_groups(rows: list[tuple], threshold: float) -> Counter:
    valid_rows = [row for row in rows if is_valid_vector(row[1]) and row[2] is not None]
    ids, vectors, labels = (np.array(column) for column in zip(*valid_rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    link_counts = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    component_ids = reference_connected_components(
        [row[0] for row in rows], ids[np.argwhere(adjacency)].tolist()
    )
    return Counter(
        (
            vec_id,
            link_counts.get(vec_id, 0),
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id in component_ids
    )


def find_exact_neighbours(vectors: dict[int, list], query_id: int, k: int) -> list[int]:
    distances = (
        (math.dist(vectors[query_id], vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )
    return [vec_id for _, vec_id in sorted(distances)[:k]]


def validate_and_compute_recall(
    results: list[dict], vectors: dict[int, list], query_ids: list[int]
) -> float:
    """Validate the scores, ordering and ranks of the search results and return recall@10."""
    neighbours = defaultdict(list)
    for row in sorted(results, key=lambda row: (row["score"], row["vec_id"])):
        neighbours[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(neighbours[row["query_id"]])
        assert row["score"] == pytest.approx(
            math.dist(vectors[row["query_id"]], vectors[row["vec_id"]]), rel=1e-12
        )
    assert {
        query_id: len(set(ids) - {query_id}) for query_id, ids in neighbours.items()
    } == dict.fromkeys(query_ids, 10)
    return np.mean(
        [
            len(
                set(neighbours[query_id])
                & set(find_exact_neighbours(vectors, query_id, 10))
            )
            / 10
            for query_id in query_ids
        ]
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate random vectors, tight and loose clusters, near-threshold pairs, a chain, duplicates and invalid rows."""
    rng = np.random.default_rng(4)
    random_vectors = rng.normal(size=(500, EMBEDDING_DIM))
    angles = np.arange(12) * 0.3
    parts = [
        random_vectors,
        random_vectors[0] + rng.normal(0, 0.03, (350, EMBEDDING_DIM)),
        random_vectors[1] + rng.normal(0, 0.2, (90, EMBEDDING_DIM)),
        random_vectors[10:70] + rng.normal(0, 0.35, (60, EMBEDDING_DIM)),
        np.pad(
            np.stack([np.cos(angles), np.sin(angles)], axis=1),
            ((0, 0), (0, EMBEDDING_DIM - 2)),
        ),
        np.repeat(random_vectors[1:3], 25, axis=0),
        random_vectors[3:5] * 1e20,
    ]
    vectors = np.concatenate(parts).astype(np.float32).tolist()
    labelled = [(vector, 0) for vector in vectors + INVALID_VECTORS * 2] + [
        (vectors[0], label) for label in (1, None, None)
    ]
    return [
        (vec_id, *row)
        for vec_id, row in zip(rng.permutation(len(labelled)).tolist(), labelled)
    ]


def test_links_and_groups_match_brute_force(spark, rows):
    input_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, [*rows, rows[0], (None, *rows[1][1:])])
    )
    assert to_multiset(
        cluster_embeddings(input_df, 0.93, window=32, block_rows=40)
    ) == reference_groups(rows, 0.93)


def test_finds_links_in_loose_cluster_spanning_many_windows(spark):
    rng = np.random.default_rng(10)
    random_vectors = rng.normal(size=(200, 64))
    centre = 8 * random_vectors[0] / np.linalg.norm(random_vectors[0])
    loose_cluster = centre + rng.normal(0, 0.42, (3000, 64))
    tight_cluster = loose_cluster[0] + rng.normal(0, 0.02, (300, 64))
    vectors = (
        rng.permutation(np.concatenate([random_vectors, loose_cluster, tight_cluster]))
        .astype(np.float32)
        .tolist()
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    rows += [(-vec_id, vector, 1) for vec_id, vector in enumerate(vectors[:200], 1)]
    result_df = cluster_embeddings(
        table(spark, EMBEDDINGS_SCHEMA, rows), 0.93, window=16, block_rows=400
    )
    assert to_multiset(result_df) == reference_groups(rows, 0.93)


def test_near_threshold_pairs_are_compared_using_original_vectors(spark):
    rng, pairs = np.random.default_rng(6), []
    for label, cosine in enumerate(0.93 + np.tile([-1e-3, -1e-11, 1e-11, 1e-3], 10)):
        base, orthogonal = np.linalg.qr(rng.normal(size=(EMBEDDING_DIM, 2))).Q.T
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        pairs += [
            (2 * label, base.tolist(), label),
            (2 * label + 1, rotated.tolist(), label),
        ]
    result_df = cluster_embeddings(
        table(spark, EMBEDDINGS_SCHEMA.replace("float", "double"), pairs), 0.93
    )
    assert [row.n_links for row in result_df.orderBy("vec_id").collect()] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ] * 10


def test_chained_clusters_get_exact_neighbour_counts_without_cross_joining_blocks(
    spark, tmp_path
):
    rng = np.random.default_rng(7)
    angles = np.arange(9) * 0.3
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1),
        ((0, 0), (0, EMBEDDING_DIM - 2)),
    )
    vectors = np.concatenate(
        [
            chain,
            *(chain[i] + rng.normal(0, 0.02, (2000, EMBEDDING_DIM)) for i in (3, 7)),
        ]
    )
    copies = rng.integers(1, 4, len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    members = [
        (vec_id, 0, *member)
        for vec_id, member in enumerate(zip(vectors.tolist(), copies.tolist()))
    ]
    input_df = table(
        spark, "id bigint, key bigint, embedding array<double>, copies bigint", members
    )
    with logged_tasks(spark, tmp_path) as tasks:
        neighbour_counts = {
            row["id"]: row["reached"]
            for row in collect_records(
                count_neighbours(input_df, EMBEDDING_DIM, 0.93, block_rows=50)
            )
        }
    assert neighbour_counts == dict(
        enumerate(((unit_vectors @ unit_vectors.T >= 0.93) @ copies).tolist())
    )
    # Comparing all pairs of blocks would shuffle each vector about 160 times.
    assert sum(task.received for task in tasks) < 10 * len(vectors)


def test_shorter_vectors_are_padded_with_zeros(spark):
    input_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(1, [1.0, 2.0], 0), (2, [1.0, 2.0, 0.1], 0), (3, [1.0, 2.0, 9.0], 0)],
    )
    assert to_multiset(cluster_embeddings(input_df), "n_links", "component_id") == {
        (1, 1): 2,
        (0, 3): 1,
    }


def test_required_passes_increase_with_label_size():
    passes = [
        estimate_required_passes(size, 0.93, 256, 0.999)
        for size in (0, 257, 10**4, 10**8)
    ]
    assert passes[0] == passes[1] == 1 < passes[2] < passes[3]


def test_embedding_duplicates_query_matches_reference(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(sample_dir, "embeddings")]
    assert to_multiset(
        queries.embedding_duplicates(spark, sample_dir)
    ) == reference_groups(rows, 0.93)


def test_walk_starts_at_query_leaves_and_visits_every_leaf_once():
    points = np.random.default_rng(5).normal(size=(256, 3))
    forest = Forest.fit(points, trees=4, depth=5, seed=0)
    visit_order = list(forest.walk(points[7]))
    assert visit_order[:4] == forest.leaves(points)[7].tolist()
    assert sorted(visit_order) == list(range(4 * 32))
    assert set(np.bincount(forest.leaves(points).ravel())) == {8}


def test_deep_trees_fitted_on_small_sample_have_small_leaves_and_return_enough_candidates():
    points = np.random.default_rng(8).normal(5, 1, (20_000, EMBEDDING_DIM))
    forest = Forest.fit(points[:64], trees=3, depth=10, seed=0)
    leaves = forest.leaves(points)
    visit_order = list(forest.walk(points[-1]))
    assert np.median(np.bincount(leaves.ravel())[leaves]) < 3 * len(points) / 2**10
    assert visit_order[:3] == leaves[-1].tolist()
    assert sorted(visit_order) == list(range(forest.leaf_count))
    assert forest.visits_until(points[-1], points[-9:]) == sorted(
        np.argsort(visit_order)[leaves[-9:]].min(axis=1) + 1
    )
    for outlier in 50 * (points[:20] - 5):
        probed_leaves = forest.search(outlier, leaves=1, rows=11)
        assert len(probed_leaves) <= 12
        assert np.isin(leaves[:64, 0], probed_leaves).sum() >= 11


def test_index_fitted_on_fewer_vectors_than_leaves_meets_recall_target(spark):
    rng = np.random.default_rng(9)
    points = np.repeat(rng.normal(size=(100, EMBEDDING_DIM)), 30, axis=0) + rng.normal(
        0, 0.3, (3000, EMBEDDING_DIM)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    input_df = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = build_index(input_df, leaf_rows=16, sample_numbers=60 * EMBEDDING_DIM)
    assert index.forest.leaf_count == 8 * 256
    assert index.leaves_per_query < 100
    results = collect_records(
        find_nearest_neighbours(index, input_df.filter("vec_id % 20 = 0"))
    )
    assert validate_and_compute_recall(results, vectors, list(vectors)[::20]) >= 0.9


def test_probing_few_leaves_meets_recall_target_with_clusters_and_invalid_rows(
    spark, rows
):
    input_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, [*rows, rows[0], (None, *rows[1][1:])])
    )
    index = build_index(
        input_df, leaf_rows=16, sample_numbers=600 * EMBEDDING_DIM, block_rows=12
    )
    vectors = {vec_id: vector for vec_id, vector, _ in rows if is_valid_vector(vector)}
    indexed_ids = to_multiset(index.leaves.rows, "explode(members.id)")
    assert indexed_ids == {(vec_id,): len(index.forest.cuts) for vec_id in vectors}
    assert index.leaves_per_query < index.forest.leaf_count / 4
    results = collect_records(
        find_nearest_neighbours(index, input_df.filter("vec_id % 20 = 0"))
    )
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0]
        )
        >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_smaller_id(spark):
    points = [
        (0, [1.0, 0.0]),
        (9, [1.0, 1.0]),
        (4, [1.0, -1.0]),
        (7, [1.0]),
        *enumerate(INVALID_VECTORS, 100),
    ]
    input_df = table(spark, EMBEDDINGS_SCHEMA, points)
    result_df = find_nearest_neighbours(
        build_index(input_df), input_df.filter("vec_id = 0 OR vec_id >= 100")
    )
    assert sorted(to_multiset(result_df).elements()) == [
        (0, 1, 7, 0.0),
        (0, 2, 4, 1.0),
        (0, 3, 9, 1.0),
    ]


def test_higher_dimensional_queries_preserve_double_precision(spark):
    index = build_index(
        table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    )
    query = [1 + 3e-10, 0.0, 4e-10]
    results = collect_records(
        find_nearest_neighbours(
            index,
            table(spark, EMBEDDINGS_SCHEMA.replace("float", "double"), [(0, query)]),
        )
    )
    expected = {1: math.dist(query, [1, 0, 0]), 2: math.dist(query, [0, 1, 0])}
    assert {row["vec_id"]: row["score"] for row in results} == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_embedding_neighbours_query_meets_recall_target(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(sf_dir, "embeddings")
    }
    results = collect_records(queries.embedding_neighbours(spark, sf_dir))
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_empty_input_returns_no_groups_or_neighbours(spark):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert cluster_embeddings(empty_df).collect() == []
    assert (
        find_nearest_neighbours(
            build_index(empty_df), table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 2.0])])
        ).collect()
        == []
    )
