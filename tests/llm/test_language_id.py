"""Test language identification against exhaustive search and on unseen texts. The languages are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.builders import make_df, collect_sorted
from tests.llm.samples import documents, make_edge_case_documents
from vacancyflow.llm import language_id
from vacancyflow.llm.language_id import UNDETERMINED, LanguageModel, count_ngrams
from vacancyflow.llm.language_mixture import Evidence, fit_proportions, select_languages

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "north": "sk ul th or in ga ven".split(),
    "south": "la mi que ro za in ño".split(),
    "east": "ко ми жа ну ст ёр".split(),
    "far": list("山川日月水火木"),
}


def make_language_text(lang: str, count: int, seed: int = 0) -> str:
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    )
    return ("" if lang == "far" else " ").join(words)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (lang, make_language_text(lang, 900 if lang == "north" else 200, n))
        for lang in SYLLABLES
        for n in range(1, 6)
    ]
    ignored_rows = [
        (None, make_language_text("south", 50)),
        ("silent", None),
        ("silent", ""),
        ("digits", "12 … 34"),
    ]
    return LanguageModel.fit(
        make_df(spark, rows + rows[:1] + ignored_rows, LABELLED_SCHEMA).selectExpr(
            "*", "1 slot", "2 count"
        )
    )


def predict_languages(
    spark, model: LanguageModel, texts: list[str | None], **options
) -> list:
    predictions_df = model.identify(
        make_df(spark, enumerate(texts), "n long, text string"), **options
    ).orderBy("n")
    return [row.language for row in predictions_df.collect()]


def fit_reference_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    proportions = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(2000):
        proportions = proportions * (likelihoods / (proportions @ likelihoods)).mean(
            axis=1
        )
    return proportions, np.log(proportions @ likelihoods).sum()


def test_language_selection_matches_exhaustive_search():
    rng = np.random.default_rng(5)
    doc_likelihoods = []
    for _ in range(25):
        true_langs = rng.choice(4, rng.integers(1, 200), p=rng.dirichlet([0.3] * 4))
        doc_likelihoods.append(
            rng.uniform(0.002, 0.05, (4, len(true_langs)))
            + (np.arange(4)[:, None] == true_langs)
        )
    evidence = Evidence(
        np.hstack(doc_likelihoods),
        np.array([likelihoods.shape[1] for likelihoods in doc_likelihoods]),
    )
    log_likelihoods = fit_proportions(
        evidence, np.ones((4, len(doc_likelihoods)), bool)
    )[1]
    assert log_likelihoods == pytest.approx(
        [fit_reference_proportions(likelihoods)[1] for likelihoods in doc_likelihoods],
        abs=0.1,
    )

    subsets = [
        list(subset) for size in range(1, 5) for subset in combinations(range(4), size)
    ]
    for likelihoods, proportions in zip(
        doc_likelihoods, select_languages(evidence, 2.0).T
    ):
        best_subset = max(
            subsets,
            key=lambda subset: fit_reference_proportions(likelihoods[subset])[1]
            - 2.0 * np.log1p(likelihoods.shape[1]) * len(subset),
        )
        assert np.flatnonzero(proportions).tolist() == best_subset
        assert proportions[best_subset] == pytest.approx(
            fit_reference_proportions(likelihoods[best_subset])[0], abs=0.005
        )


def test_fit_ignores_languages_without_alphabetic_text(model):
    assert model.languages[0] == "north" and set(model.languages) == set(SYLLABLES)


def test_identifies_languages_and_proportions_in_mixed_texts(spark, model):
    mixtures = [
        {"south": 80},
        {"north": 140, "south": 60},
        {"east": 100, "south": 60, "north": 40},
        {"far": 30},
    ]
    texts = [
        " ".join(
            make_language_text(lang, count) for lang, count in mixture.items()
        ).upper()
        for mixture in mixtures
    ]
    for mixture, prediction in zip(mixtures, predict_languages(spark, model, texts)):
        expected_proportions = {
            lang: count / sum(mixture.values()) for lang, count in mixture.items()
        }
        assert [entry.lang for entry in prediction.proportions] == list(
            mixture
        ) and prediction.lang == next(iter(mixture))
        assert dict(prediction.proportions) == pytest.approx(
            expected_proportions, abs=0.03
        )
        assert prediction.score == pytest.approx(
            max(expected_proportions.values()), abs=0.03
        )


def test_penalty_controls_detection_of_secondary_language(spark, model):
    text = f"{make_language_text('north', 200)} {make_language_text('east', 4)}"
    assert len(predict_languages(spark, model, [text])[0].proportions) == 1
    assert [
        entry.lang
        for entry in predict_languages(spark, model, [text], penalty=0.2)[0].proportions
    ] == ["north", "east"]


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        [
            f"{make_language_text('north', 60_000)} {make_language_text('south', 140_000)}"
        ],
    )
    assert dict(prediction.proportions) == pytest.approx(
        {"south": 0.7, "north": 0.3}, abs=0.02
    )


def test_unseen_script_gets_low_score(spark, model):
    (prediction,) = predict_languages(spark, model, ["ωψ"])
    assert prediction.score < 0.5 and prediction.lang in model.languages


def test_identify_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_documents(), (20, "12 345 …—😀"), (21, "a")]
    docs = documents(spark, rows).selectExpr("*", "0 AS language")
    result_df = model.identify(docs)
    assert result_df.columns == docs.columns
    predictions = [(row.text, row.language) for row in result_df.collect()]
    assert len(predictions) == len(rows) and all(
        prediction == dict(predictions)[text] for text, prediction in predictions
    )
    for text, prediction in predictions:
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in model.languages and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == (UNDETERMINED, 0, [])
    assert model.identify(docs.limit(0)).count() == 0


def test_empty_model_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(make_df(spark, [], LABELLED_SCHEMA))
    assert [
        tuple(prediction)
        for prediction in predict_languages(spark, empty_model, ["some words", None])
    ] == [(UNDETERMINED, 0, [])] * 2


def test_fit_is_independent_of_partitioning_and_enforces_size_limit(spark, monkeypatch):
    train_df = make_df(
        spark,
        [(f"dialect{n % 40}", make_language_text("north", 20, n)) for n in range(120)],
        LABELLED_SCHEMA,
    )
    single_partition_model, multi_partition_model = (
        LanguageModel.fit(train_df.repartition(num_partitions), slot_bits=10)
        for num_partitions in (1, 7)
    )
    assert len(single_partition_model.languages) == 40 and np.array_equal(
        single_partition_model.log_likelihoods, multi_partition_model.log_likelihoods
    )
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 39 * 4 * 2**10)
    with pytest.raises(ValueError, match="lower slot_bits"):
        LanguageModel.fit(train_df, slot_bits=10)


def test_model_from_incremental_counts_matches_full_fit(spark, tmp_path):
    first_batch_df = make_df(
        spark,
        [
            ("north", make_language_text("north", 90)),
            ("south", make_language_text("south", 40)),
            ("east", None),
        ],
        LABELLED_SCHEMA,
    )
    second_batch_df = make_df(
        spark,
        [
            ("south", make_language_text("south", 80, 1)),
            ("east", make_language_text("east", 30)),
            (None, "words"),
        ],
        LABELLED_SCHEMA,
    )
    for batch_df in (first_batch_df, second_batch_df, second_batch_df.limit(0)):
        count_ngrams(batch_df, slot_bits=10).write.mode("append").parquet(str(tmp_path))
    counts_df = spark.read.parquet(str(tmp_path))
    incremental_model = LanguageModel.from_counts(counts_df, 10)
    full_model = LanguageModel.fit(first_batch_df.union(second_batch_df), slot_bits=10)
    assert incremental_model.languages == full_model.languages and np.array_equal(
        incremental_model.log_likelihoods, full_model.log_likelihoods
    )
    with pytest.raises(PySparkException, match="slot_bits=12"):
        LanguageModel.from_counts(counts_df, 12)


def test_accuracy_reports_counts_precision_and_recall_per_language(spark, model):
    north_text = make_language_text("north", 50)
    south_text = make_language_text("south", 50)
    rows = [
        ("north", north_text),
        ("north", north_text),
        ("north", south_text),
        ("south", south_text),
        ("south", None),
        (None, north_text),
    ]
    docs = make_df(spark, rows, LABELLED_SCHEMA).selectExpr(
        "*", "1 AS label", "2 AS language", "3 AS n"
    )
    expected = [
        ("north", 3, 2, 2, 1.0, 2 / 3),
        ("south", 2, 2, 1, 0.5, 0.5),
        (UNDETERMINED, 0, 1, 0, 0.0, None),
    ]
    assert collect_sorted(model.accuracy(docs)) == expected
    assert model.accuracy(docs.limit(0)).isEmpty()
