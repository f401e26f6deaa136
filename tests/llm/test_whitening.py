"""Test whitening against a local singular value decomposition (SVD) of all vectors."""

import numpy as np
import pytest

from appgauge.llm import blocks
from appgauge.llm.queries import whitened_embeddings
from appgauge.llm.whitening import Whitening, apply_whitening, identity_error, whiten
from tests.llm.support import sort_rows, read_rows, with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def generate_correlated_vectors(count, size, offset=0.0):
    rng = np.random.default_rng(count)
    return rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) + offset


def reference_whitening(vectors, components=None):
    """Return the whitened vectors and each component's explained variance ratio."""
    u, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signs = np.sign([direction[np.abs(direction).argmax()] for direction in vt])
    return (u * signs * len(vectors) ** 0.5)[:, :components], (
        singular_values**2 / (singular_values**2).sum()
    )[:components]


def collect_vectors_sorted_by_id(whitened_df):
    return np.array(
        [vector for _, vector in sort_rows(map(tuple, whitened_df.collect()))]
    )


def test_matches_reference_with_many_blocks_and_partitions_and_large_mean(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "SLAB_PARTITIONS", 3)
    monkeypatch.setattr(blocks, "TASK_BLOCKS", 2)
    vectors = generate_correlated_vectors(500, 12, offset=1e7)
    whitened_df, model = whiten(
        table(spark, enumerate(vectors.tolist())), components=9, block_values=14 * 10
    )
    expected, explained_variance_ratio = reference_whitening(vectors, 9)
    assert collect_vectors_sorted_by_id(whitened_df) == pytest.approx(
        expected, abs=1e-6
    )
    assert model.count == 500 and model.explained == pytest.approx(
        explained_variance_ratio, rel=1e-7
    )
    assert identity_error(whitened_df) < 1e-10
    assert max(whitened_df.rdd.glom().map(len).collect()) < 100


def test_drops_invalid_vectors_and_preserves_ids_exactly(spark):
    vectors = generate_correlated_vectors(8, 3)
    ids = [-(2**63), -1, 0, 5, 5, 2**53 + 1, 2**63 - 1, None]
    vectors[4] = vectors[3]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [np.nan, 1.0, 2.0],
        [1.0, np.inf, 2.0],
        [1.0, 2.0, -np.inf],
        [1.0] * 9000,
    ]
    rows = [*zip(ids, vectors.tolist()), *((7, vector) for vector in invalid_vectors)]
    whitened_df, _ = whiten(
        with_conflicting_columns(table(spark, rows)).selectExpr(
            "*", "1 AS whitened", "2 AS `values`"
        )
    )
    assert sort_rows(map(tuple, whitened_df.select("vec_id").collect())) == [
        (vec_id,) for vec_id in ids
    ]
    assert collect_vectors_sorted_by_id(whitened_df) == pytest.approx(
        reference_whitening(vectors)[0], abs=1e-9
    )


def test_drops_zero_variance_components(spark):
    low_rank_vectors = (
        generate_correlated_vectors(40, 2) @ generate_correlated_vectors(2, 5) + 1e6
    )
    whitened_df, model = whiten(
        table(spark, enumerate(low_rank_vectors.tolist())), components=4
    )
    assert collect_vectors_sorted_by_id(whitened_df) == pytest.approx(
        reference_whitening(low_rank_vectors, 2)[0], abs=1e-6
    )
    assert model.explained.sum() == pytest.approx(1)


def test_whitens_components_with_equal_variance(spark):
    unit_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    whitened_df, model = whiten(table(spark, enumerate(unit_vectors)))
    assert (
        model.explained.tolist() == [0.5, 0.5] and identity_error(whitened_df) < 1e-12
    )


@pytest.mark.parametrize("count", [0, 7])
def test_identical_vectors_yield_empty_arrays_and_empty_input_yields_no_rows(
    spark, count
):
    whitened_df, model = whiten(table(spark, enumerate([[0.1, 0.7]] * count)))
    assert sort_rows(map(tuple, whitened_df.collect())) == [
        (vec_id, []) for vec_id in range(count)
    ]
    assert model.count == count and identity_error(whitened_df) == 0


def test_saved_model_projects_new_vectors_into_same_space(spark, output):
    train_vectors = generate_correlated_vectors(200, 6, offset=1e6)
    new_vectors = generate_correlated_vectors(30, 6, offset=1e6 + 3)
    whitened_df, model = whiten(
        table(spark, enumerate(train_vectors.tolist())), components=4
    )
    model.write(spark, output)
    loaded_model = Whitening.read(spark, output)
    assert loaded_model.count == 200 and np.array_equal(
        loaded_model.explained, model.explained
    )

    invalid_vectors = [None, [np.nan] * 6, *[[1.0] * 5] * 300]
    input_df = table(
        spark,
        enumerate([*train_vectors.tolist(), *new_vectors.tolist(), *invalid_vectors]),
    )
    transformed = collect_vectors_sorted_by_id(
        apply_whitening(input_df, loaded_model, block_values=80)
    )
    projection, *_ = np.linalg.lstsq(
        train_vectors - train_vectors.mean(axis=0),
        reference_whitening(train_vectors, 4)[0],
    )
    assert transformed[:200] == pytest.approx(
        collect_vectors_sorted_by_id(whitened_df), abs=1e-12
    )
    assert transformed[200:] == pytest.approx(
        (new_vectors - train_vectors.mean(axis=0)) @ projection, abs=1e-7
    )


def test_model_fitted_on_empty_input_can_be_saved_and_drops_all_rows(spark, output):
    whiten(table(spark, []))[1].write(spark, output)
    assert apply_whitening(
        table(spark, [(1, []), (2, [1.0])]), Whitening.read(spark, output)
    ).isEmpty()


def test_identity_error_is_computed_from_input_covariance(spark):
    vectors = generate_correlated_vectors(30, 3, offset=2.0)
    input_df = table(spark, enumerate(vectors.tolist())).withColumnRenamed(
        "embedding", "whitened"
    )
    assert identity_error(input_df) == pytest.approx(
        np.abs(np.cov(vectors.T, bias=True) - np.eye(3)).max()
    )


def test_query_matches_reference(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert collect_vectors_sorted_by_id(
        whitened_embeddings(spark, sample_dir)
    ) == pytest.approx(reference_whitening(vectors, 32)[0], abs=1e-8)
