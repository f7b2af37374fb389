"""Tests for corpus mixing against a reference iterative proportional fitting. All sources and topics are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents, make_text
from vacancyflow.llm.mixing import (
    OTHER,
    TokenDistribution,
    CorpusProfile,
    build_balanced_mixture,
    word_count,
)

AXES = ["source", "lang", "topic"]


def compute_expected_tokens(
    spark, cells: list[tuple], targets: dict, share: float
) -> tuple[list[float], dict]:
    df = make_df(spark, cells, "a string, b string, tokens long")
    mixture = TokenDistribution(
        df, {axis: F.col(axis) for axis in targets}, F.col("tokens")
    ).calibrate(targets, share)
    decisions = mixture.decide(df, identity=["a"]).orderBy("a", "b").collect()
    return [row.tokens * row.probability for row in decisions], mixture.misses


def test_raking_matches_marginals_and_preserves_odds_ratio(spark):
    cells = [("0", "0", 400), ("0", "1", 100), ("1", "0", 200), ("1", "1", 300)]
    (a, b, c, d), misses = compute_expected_tokens(
        spark, cells, {"a": {"0": 1, "1": 3}, "b": {"0": 1, "1": 1}}, 0.2
    )
    assert (a + b, a + c, a + b + c + d, a * d / (b * c)) == pytest.approx(
        (50, 100, 200, 6), rel=1e-5
    )
    assert max(misses.values()) < 1e-6


def test_rare_level_is_fully_sampled_and_conflicting_targets_are_logged(spark, caplog):
    cells = [("x", "x", 10), ("y", "y", 490), ("z", "z", 500)]
    assert compute_expected_tokens(spark, cells, {"a": dict.fromkeys("xyz", 1)}, 0.5)[
        0
    ] == pytest.approx([10, 245, 245])
    assert "missed" not in caplog.text
    expected_tokens, misses = compute_expected_tokens(
        spark, cells, {"a": {"y": 1, "z": 3}, "b": {"y": 3, "z": 1}}, 0.2
    )
    assert expected_tokens == pytest.approx([0, 50, 150]) and misses == pytest.approx(
        {"a": 0, "b": 0.5}
    )
    assert "the b target is missed: 50.00%" in caplog.text


def compute_reference_targets(available: pd.Series, budget: float) -> pd.Series:
    low, high = 0, budget
    for _ in range(200):
        targets = np.minimum(available, available**0.5 * (mid := (low + high) / 2))
        low, high = (mid, high) if targets.sum() < budget else (low, mid)
    return targets


def compute_reference_rates(cells: pd.DataFrame, share: float) -> np.ndarray:
    tokens = cells.tokens.to_numpy()
    rates = np.full(len(cells), share)
    levels = [pd.factorize(cells[axis], use_na_sentinel=False)[0] for axis in AXES]
    targets = [
        compute_reference_targets(
            pd.Series(np.bincount(level, tokens)), share * tokens.sum()
        ).to_numpy()
        for level in levels
    ]
    for _ in range(700):
        for level, target in zip(levels, targets):
            rates *= (target / np.bincount(level, tokens * np.minimum(rates, 1)))[level]
    return np.minimum(rates, 1)


@pytest.mark.parametrize("sources", [500, 1000, 100_000])
def test_raking_long_tail_sources_matches_reference(spark, sources):
    df = spark.range(9 * sources).selectExpr(
        "id",
        f"IF(id < {3 * sources}, 'hot', string(id DIV 6)) AS source",
        "CASE id % 3 WHEN 0 THEN 'en' WHEN 1 THEN 'de' END AS lang",
        "string(id % 2) AS topic",
        "(2 + id % 3) * (3 + id % 2) * (5 + pmod(hash(id), 9)) AS tokens",
    )
    mixture = TokenDistribution(
        df, {axis: F.col(axis) for axis in AXES}, F.col("tokens")
    ).calibrate()
    grouped = mixture.decide(df, identity=["id"]).groupBy(*AXES, "probability")
    cells = grouped.agg(F.sum("tokens").alias("tokens")).toArrow().to_pandas()
    assert (
        np.abs(cells.probability - compute_reference_rates(cells, 0.5)).max() < 1e-4
        and max(mixture.misses.values()) < 1e-6
    )
    expected_tokens = cells.tokens * cells.probability
    assert expected_tokens[
        cells.source == "hot"
    ].sum() / expected_tokens.sum() == pytest.approx(
        1 / (1 + (2 * sources) ** 0.5), rel=0.02
    )


def test_sample_meets_explicit_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(5 + id % 11)) AS text",
        "IF(id % 3 = 0, 'hot', concat('site', id % 1000)) AS source",
        "CASE WHEN id % 7 < 4 THEN 'en' WHEN id % 7 < 6 THEN 'de' END AS lang",
        "5 + id % 11 AS size",
    )
    distribution = TokenDistribution(
        docs,
        {"source": F.col("source"), "lang": F.col("lang")},
        word_count(F.col("text")),
    )
    mixture = distribution.calibrate(
        {"source": {"hot": 1, OTHER: 9}, "lang": {"en": 1, "de": 1}}, share=0.3
    )
    sampled = mixture.sample(docs).toPandas()
    shares = [
        sampled["size"][mask].sum() / sampled["size"].sum()
        for mask in (sampled.source == "hot", sampled.lang == "de")
    ]
    assert shares == pytest.approx([0.1, 0.5], abs=0.02) and sampled.lang.notna().all()
    assert sampled["size"].sum() == pytest.approx(0.3 * 30_000 * 10, rel=0.03)
    assert set(
        mixture.decide(docs.repartition(5)).where("selected").toPandas().doc_id
    ) == set(sampled.doc_id)
    with pytest.raises(ValueError, match="no axis named language"):
        distribution.calibrate({"language": {"en": 1}})


def test_learned_topics_cluster_by_subject_not_language(spark):
    rng = random.Random(0)
    vocabularies = [make_text(seed, 60).split() for seed in range(6)]
    rows = [
        (
            doc_id,
            " ".join(
                rng.choices(vocabularies[doc_id % 3], k=150)
                + rng.choices(vocabularies[3 + doc_id // 60], k=60)
            ),
        )
        for doc_id in range(180)
    ]
    profile = CorpusProfile(documents(spark, rows)).rows.toPandas()
    by_subject, by_language = (
        pd.crosstab(labels, profile.topic)
        for labels in (profile.doc_id // 60, profile.doc_id % 3)
    )
    assert by_subject.max().sum() >= 0.95 * len(
        rows
    ) and by_language.max().sum() <= 0.6 * len(rows)


def test_mixture_handles_edge_cases_and_preserves_columns(spark, little_broadcast_room):
    docs = documents(spark, make_edge_case_documents())
    mixture = build_balanced_mixture(docs)
    decisions = mixture.decide(docs).collect()
    assert len(decisions) == docs.count() and all(
        0 <= row.probability <= 1 and row.p == "kept" for row in decisions
    )
    word_counts = [len(brute_force.split_words(row.text)) for row in decisions]
    assert np.dot(word_counts, [row.probability for row in decisions]) == pytest.approx(
        sum(word_counts) / 2
    )
    assert mixture.sample(docs).dtypes == docs.dtypes
    for small_df in (documents(spark, []), documents(spark, [(1, None)])):
        assert (
            build_balanced_mixture(small_df).decide(small_df).count()
            == small_df.count()
        )
