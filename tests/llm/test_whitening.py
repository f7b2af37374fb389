"""Test whitening against an exact scatter matrix computed from centred Python integers."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import make_df, collect_sorted
from vacancyflow.llm.queries import whitened_embeddings
from vacancyflow.llm.whitening import Whitening

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def quantize_vector(vector) -> tuple[int, ...]:
    return tuple(math.floor(64 * entry) + 1_000_000 for entry in vector)


def compute_exact_scatter(vectors) -> np.ndarray:
    points = np.array(list({quantize_vector(vector) for vector in vectors}), object)
    centred = len(points) * points - points.sum(axis=0)
    return centred.T.dot(centred) // len(points)


def make_correlated_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


@pytest.mark.parametrize(("scale", "shift"), [(1, 0), (1, 1e13), (1e15, -1e15)])
def test_polarization_identity_gives_exact_covariance_at_any_magnitude(
    spark, scale, shift
):
    vectors = (make_correlated_vectors(1, 300, 7) * scale + shift).tolist()
    model = Whitening.fit(
        make_df(spark, enumerate(vectors), EMBEDDINGS_SCHEMA).repartition(5)
    )
    assert (model.moments.scatter == compute_exact_scatter(vectors)).all()
    assert model.identity_error() < 1e-9


def test_invalid_vectors_are_dropped_and_duplicates_are_fitted_once(spark):
    valid_vectors = make_correlated_vectors(2, 40, 3).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 0, 0],
        [0, -math.inf, 0],
        [1e300, 0, 0],
        [1.0, 2.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        *[(0, valid_vectors[0])] * 30,
        (None, valid_vectors[1]),
        *((99, vector) for vector in invalid_vectors),
    ]
    conflicting_columns_df = make_df(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 AS point", "2 AS whitened", "3 AS count", "4 AS `a.b`"
    )
    model = Whitening.fit(conflicting_columns_df)
    assert (
        model.moments.count == 40
        and (model.moments.scatter == compute_exact_scatter(valid_vectors)).all()
    )
    result = model.transform(conflicting_columns_df).collect()
    assert len(result) == 71 and {(row["count"], row["a.b"]) for row in result} == {
        (3, 4)
    }
    distinct_vectors = np.array(list({tuple(row.whitened) for row in result}))
    assert np.cov(distinct_vectors.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)


def test_drops_zero_variance_components_and_keeps_tied_components(spark):
    corners = [[a, b, a + b, 7.0] for a in (0.0, 1.0) for b in (0.0, 1.0)]
    assert Whitening.fit(
        make_df(spark, enumerate(corners), EMBEDDINGS_SCHEMA)
    ).explained == pytest.approx([0.75, 0.25])
    tied_model = Whitening.fit(
        make_df(spark, enumerate(corner[:2] for corner in corners), EMBEDDINGS_SCHEMA)
    )
    assert (
        tied_model.explained.tolist() == [0.5, 0.5]
        and tied_model.identity_error() < 1e-12
    )


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.5, 0.25]] * 3])
def test_fewer_than_two_distinct_points_yield_no_components(spark, tmp_path, vectors):
    make_df(spark, enumerate(vectors), EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_deviation_is_null_on_int64_overflow(spark):
    df = make_df(spark, enumerate([[-1e9], [0.0], [1e9]]), EMBEDDINGS_SCHEMA)
    assert collect_sorted(Whitening.fit(df).transform(df), "vec_id", "deviation") == [
        (0, None),
        (1, 0),
        (2, None),
    ]


@pytest.mark.parametrize("scale", [1, 1e15])
def test_incremental_update_of_saved_model_matches_full_fit(spark, tmp_path, scale):
    vectors = (make_correlated_vectors(3, 90, 5) * scale).tolist()
    initial_df = make_df(spark, enumerate(vectors[:60]), EMBEDDINGS_SCHEMA)
    incremental_df = make_df(
        spark,
        enumerate([*vectors[40:], *vectors[80:], None, [], [1.0], [math.nan] * 5]),
        EMBEDDINGS_SCHEMA,
    )
    model = Whitening.fit(initial_df)
    model.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(str(tmp_path))
    loaded_model = Whitening.load(spark, str(tmp_path))
    assert np.array_equal(loaded_model.axes, model.axes) and np.array_equal(
        loaded_model.variances, model.variances
    )

    updated_model = loaded_model.extended(
        incremental_df.selectExpr("*", "1 AS point")
    ).extended(incremental_df)
    assert (
        updated_model.moments.count == 90
        and (updated_model.moments.scatter == compute_exact_scatter(vectors)).all()
    )
    assert updated_model.identity_error() < 1e-9


def test_saved_empty_model_preserves_quantization_step(spark, tmp_path):
    Whitening.fit(make_df(spark, [], EMBEDDINGS_SCHEMA), steps_per_unit=2).save(
        str(tmp_path)
    )
    updated_model = Whitening.load(spark, str(tmp_path)).extended(
        make_df(spark, enumerate([[0.0], [3.0]]), EMBEDDINGS_SCHEMA)
    )
    assert updated_model.variances.tolist() == [9.0]


def test_whitened_sample_embeddings_match_numpy_reference(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    points = np.array(
        [quantize_vector(vector) for vector in table["embedding"].to_pylist()]
    )
    distinct_points = np.unique(points, axis=0)
    scaled_deviations = len(distinct_points) * points - distinct_points.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    expected = (scaled_deviations / len(distinct_points) @ axes / np.sqrt(variances))[
        :, :-17:-1
    ]

    result = (
        whitened_embeddings(spark, str(sample_data / "sf0.1"))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    assert result.vec_id.tolist() == np.repeat(table["vec_id"].to_numpy(), 16).tolist()
    assert result.component.tolist() == list(range(1, 17)) * len(points) and set(
        result.n
    ) == {len(distinct_points)}
    assert (
        result.deviation.tolist()
        == (scaled_deviations**2).sum(axis=1).repeat(16).tolist()
    )
    whitened = result.whitened.to_numpy().reshape(-1, 16)
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(axis=0)), abs=1e-7
    )
    assert result.explained[:16].tolist() == pytest.approx(
        variances[:-17:-1] / variances.sum(), rel=1e-9
    )
    assert result.identity_error.nunique() == 1 and result.identity_error.max() < 1e-10
