"""Test queries with no SQL equivalent against brute-force results or holdout accuracy."""

import json
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import (
    MONDAY,
    make_df,
    make_salary,
    make_raw_df,
    run_concurrently,
    collect_sorted,
    make_vacancy,
)
from tests.comparison import assert_same_rows, read_documented_columns, run_sql
from vacancyflow.functions.text import SKILLS
from vacancyflow.jobs.incremental import ActiveEmployers
from vacancyflow.models import effects, forecast, professions, roles, salary, similar
from vacancyflow.models.training import load_model
from vacancyflow.plans.catalog import QUERIES, load_sql_definitions
from vacancyflow.reports import sketches

SQL = load_sql_definitions()
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - SQL.keys(), reverse=True)

# Synthetic job profiles: (titles, required skills, role ID, base salary).
JOB_PROFILES = [
    (["Тестировщик", "QA Engineer"], ["Selenium", "Git", "REST"], "350", 90_000),
    (["Аналитик данных", "Data Analyst"], ["SQL", "BI", "R"], "343", 140_000),
    (
        ["Python-разработчик", "Python Developer"],
        ["Python", "Django", "SQL"],
        "308",
        220_000,
    ),
    (["Программист Java", "Java Developer"], ["Java", "Spring", "SQL"], "308", 260_000),
]
SENIORITY_MULTIPLIERS = {"": 1.0, "Junior ": 0.6, "Старший ": 1.5}
CITY_MULTIPLIERS = {"1": 1.4, "2": 1.0, "3": 0.7}


def make_market_records(count: int = 1600) -> list[dict]:
    rng, records = random.Random(7), []
    for i in range(count):
        titles, skills, role, base_salary = rng.choice(JOB_PROFILES)
        seniority = rng.choice(list(SENIORITY_MULTIPLIERS))
        city = rng.choice(list(CITY_MULTIPLIERS))
        amount = (
            base_salary
            * SENIORITY_MULTIPLIERS[seniority]
            * CITY_MULTIPLIERS[city]
            * rng.lognormvariate(0, 0.08)
            / rng.choice([1] * 40 + [160])
        )
        suffix = rng.choice(["", "", "", " (офис)", f" в команду «К{i}»"])
        phrases = rng.sample(skills, 2) + rng.sample(
            ["Пишет тесты", "Любит схемы", "Читает код", "Дежурит"], 1
        )
        record = make_vacancy(
            id=str(i),
            name=seniority + rng.choice(titles) + suffix,
            area={"id": city, "name": f"Город {city}"},
            employer={"id": str(rng.randrange(30)), "name": "Фирма"},
            salary=rng.choice(
                [None, make_salary(amount, amount), make_salary(amount, amount)]
            ),
            snippet={"requirement": ", ".join(phrases)},
            professional_roles=rng.choice(
                [[{"id": role}]] * 30 + [[], None, [{"id": "308"}]]
            ),
        )
        records.append(record)
    return [*records, {"id": "nothing known"}, {"id": None}, {"id": ""}]


@pytest.fixture(scope="module")
def frames(spark, awkward_dir):
    return run_concurrently(
        lambda name: QUERIES[name](spark, awkward_dir), QUERIES_WITHOUT_SQL
    )


@pytest.fixture(scope="module")
def results(frames):
    return run_concurrently(
        lambda name: collect_sorted(frames[name].result()), QUERIES_WITHOUT_SQL
    )


@pytest.fixture(scope="module")
def cleaned_rows(awkward_dir):
    return run_sql(awkward_dir, SQL["clean_vacancies"]).to_pylist()


@pytest.fixture(scope="module")
def paid_rows(cleaned_rows):
    return [row for row in cleaned_rows if 0 < row["average_salary"] < math.inf]


def field(row: dict, path: str):
    for name in path.split("."):
        row = (row or {}).get(name)
    return row


def mean_salary(rows: list[dict]) -> float:
    return sum(row["average_salary"] for row in rows) / len(rows)


def assert_close_counts(estimates: dict, exact: dict):
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 3)
        for key, count in exact.items()
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_columns_match_documentation(name, frames):
    assert frames[name].result().columns == read_documented_columns()[name]


def test_normalized_title_mart(results, cleaned_rows):
    groups = defaultdict(list)
    for row in cleaned_rows:
        normalized = (
            unicodedata.normalize("NFKC", row["vacancy_name"]).lower().replace("ё", "е")
        )
        profession = re.sub(
            r"[ \t\r\n]+", " ", re.sub(r"\([^)]*\)", " ", normalized)
        ).strip(" ")
        groups[profession, row["region_name"]].append(row)
    expected = []
    for key, rows in groups.items():
        title_counts = Counter(row["vacancy_name"] for row in rows)
        most_common_title = max(sorted(title_counts), key=title_counts.get)
        expected.append(
            (*key, len(rows), len(title_counts), mean_salary(rows), most_common_title)
        )
    assert_same_rows(results["normalized_title_mart"].result(), expected)


def test_approx_distinct_counts(results):
    for column_index, path in enumerate(["id", "employer.id"], 2):
        distinct_ids = defaultdict(set)
        for row in awkward.make_raw_rows():
            region = field(row, "area.name")
            month = row["dump_date"].replace(day=1)
            for key in (
                [(region, month), (region, None), (None, month), (None, None)]
                if region is not None
                else []
            ):
                distinct_ids[key] |= {field(row, path)} - {None, ""}
        estimates = {
            row[:2]: row[column_index]
            for row in results["approx_distinct_vacancies"].result()
        }
        assert_close_counts(
            estimates, {key: len(values) for key, values in distinct_ids.items()}
        )


def test_active_employers(results):
    rows = [
        (field(row, "area.name"), row["dump_date"], field(row, "employer.id"))
        for row in awkward.make_raw_rows()
    ]
    rows = {row for row in rows if all(row)}
    exact = {
        (region, day): len(
            {
                employer_id
                for row_region, dump_date, employer_id in rows
                if row_region == region and 0 <= (day - dump_date).days < 30
            }
        )
        for region, day, _ in rows
    }
    assert_close_counts(
        {row[:2]: row[2] for row in results["approx_active_employers"].result()}, exact
    )


def test_incremental_sketches_with_high_cardinality(spark, tmp_path):
    raw_df = spark.range(90_000).selectExpr(
        f"DATE'{MONDAY}' + int(id DIV 30000) * 15 AS dump_date",
        "string(id) AS id",
        "CASE WHEN id % 90 = 0 THEN 'common' WHEN id % 210 = 1 THEN 'rare' ELSE string(id) END AS name",
        "named_struct('id', string(id), 'name', string(NULL)) AS employer",
        "named_struct('name', 'Москва') AS area",
    )
    employers = ActiveEmployers(spark, str(tmp_path))
    for day_offset in (0, 15, 15, 30):
        employers.add(
            raw_df.where(F.col("dump_date") == MONDAY + timedelta(day_offset))
        )
    exact = {
        MONDAY + timedelta(day_offset): count
        for day_offset, count in [(0, 30_000), (15, 60_000), (30, 60_000)]
    }
    assert_close_counts(
        dict(collect_sorted(employers.estimates(), "dump_date", "employer_estimate")),
        exact,
    )
    last_day = max(exact)
    latest = collect_sorted(
        employers.estimates(since=last_day), "dump_date", "employer_estimate"
    )
    assert_close_counts(dict(latest), {last_day: exact[last_day]})
    heavy_hitters = {
        row[:2]: row[2] for row in collect_sorted(sketches.find_heavy_hitters(raw_df))
    }
    assert heavy_hitters == {
        ("name", "common"): pytest.approx(1000, abs=450),
        ("area.name", "Москва"): 90_000,
    }


def test_dominant_keys(results):
    rows = awkward.make_raw_rows()
    counts = Counter(
        (path, field(row, path))
        for row in rows
        for path in ("name", "employer.name", "area.name")
    )
    estimates = {row[:2]: row[2] for row in results["approx_dominant_keys"].result()}
    assert {
        key
        for key, count in counts.items()
        if key[1] is not None and count >= 0.01 * len(rows)
    } <= estimates.keys()
    assert all(
        key[1] is not None and counts[key] >= 0.005 * len(rows) for key in estimates
    )
    assert all(
        abs(estimate - counts[key]) <= 0.005 * len(rows)
        for key, estimate in estimates.items()
    )


def test_salary_quantiles(results, paid_rows):
    quantiles = results["approx_salary_quantiles"].result()
    assert len(quantiles) == 4 * len({row["vacancy_name"] for row in paid_rows})
    for title, percentile, count, amount in quantiles:
        amounts = [
            row["average_salary"] for row in paid_rows if row["vacancy_name"] == title
        ]
        assert count == len(amounts) and amount in amounts
        assert sum(x < amount for x in amounts) <= (percentile / 100 + 0.01) * count + 1
        assert (
            sum(x <= amount for x in amounts) >= (percentile / 100 - 0.01) * count - 1
        )


def test_skill_premiums(results, awkward_dir):
    valid_filter = "id != '' AND average_salary > 0 AND isfinite(average_salary)"
    salary_query = f"SELECT id, ln(max(average_salary)) AS y FROM ({SQL['normalize_salary']}) WHERE {valid_filter} GROUP BY id"
    observed = run_sql(awkward_dir, salary_query)
    mentions = {
        (row["id"], row["skill"])
        for row in run_sql(awkward_dir, SQL["skill_mentions"]).to_pylist()
    }
    design_matrix = np.array(
        [
            [1] + [(id_, skill) in mentions for skill in SKILLS]
            for id_ in observed["id"].to_pylist()
        ]
    )
    coefficients = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(17)[1:]]),
        np.append(observed["y"].to_numpy(), np.zeros(16)),
    )[0]
    expected = list(
        zip(
            ["intercept", *SKILLS],
            design_matrix.sum(axis=0).tolist(),
            np.exp(coefficients).tolist(),
        )
    )
    assert_same_rows(results["skill_salary_premiums"].result(), expected)


def compute_reference_effects(rows: list[dict]) -> list[tuple]:
    labels_per_row = [
        {("title", row["vacancy_name"]), ("region", row["region_name"])} for row in rows
    ]
    labels = sorted(set.union(*labels_per_row))
    design_matrix = np.array(
        [[label in row_labels for label in labels] for row_labels in labels_per_row],
        dtype=float,
    )
    y = np.log([row["average_salary"] for row in rows])
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(len(labels)),
        design_matrix.T @ (y - y.mean()),
    )
    return [
        (*label, int(n), math.exp(effect))
        for label, n, effect in zip(labels, design_matrix.sum(axis=0), coefficients)
    ]


def test_title_and_region_effects(results, paid_rows):
    assert_same_rows(
        results["title_region_pay_effects"].result(),
        compute_reference_effects(paid_rows),
        tolerance=5e-4,
    )


def test_effects_converge_on_sparsely_connected_regions(spark):
    rng = random.Random(3)
    records = [
        {
            "vacancy_name": f"title {n}",
            "region_name": f"town {n + offset}",
            "average_salary": rng.uniform(2e4, 2e5),
        }
        for n in range(35)
        for offset in (0, 1)
    ] * 200
    cleaned_df = make_df(
        spark, records, "vacancy_name string, region_name string, average_salary double"
    )
    assert_same_rows(
        collect_sorted(effects.fit_title_and_region_effects(cleaned_df)),
        compute_reference_effects(records),
        tolerance=5e-4,
    )


def test_models_handle_edge_case_records(results):
    ids = sorted({row.get("id") for row in awkward.make_raw_rows()} - {None, ""})
    predicted_salaries = results["predict_missing_salary"].result()
    predicted_roles = results["classify_professional_role"].result()
    assert (
        sorted(row[0] for row in predicted_salaries)
        == sorted(row[0] for row in predicted_roles)
        == ids
    )
    assert all(0 < row[3] < math.inf for row in predicted_salaries)
    assert {row[3] for row in predicted_roles} <= {"301", "308"}
    assert all(
        0 <= row[3] < math.inf for row in results["forecast_regional_demand"].result()
    )
    titles = [row[0] for row in results["cluster_professions"].result()]
    assert sorted(titles) == sorted(
        {row.get("name") for row in awkward.make_raw_rows()} - {None}
    )
    assert all(row[0] != row[2] for row in results["similar_vacancies"].result())


@pytest.fixture(scope="module")
def learned(spark, rates, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("models")
    records = make_market_records()

    def with_test_labels(**labels):
        return make_raw_df(
            spark,
            (
                row | labels if (row["id"] or "").endswith(("0", "5")) else row
                for row in records
            ),
        )

    raw_df = make_raw_df(spark, records)
    mislabeled_salary_df = with_test_labels(salary=make_salary(1, 1))
    mislabeled_role_df = with_test_labels(professional_roles=[{"id": "999"}])
    runs = {
        "salary": lambda: salary.train_and_score(
            raw_df, rates, str(model_dir / "salary")
        ),
        "misled salary": lambda: salary.train_and_score(
            mislabeled_salary_df, rates, str(model_dir / "misled salary")
        ),
        "role": lambda: roles.train_and_score(raw_df, str(model_dir / "role")),
        "misled role": lambda: roles.train_and_score(
            mislabeled_role_df, str(model_dir / "misled role")
        ),
        "similar": lambda: similar.recommend_vacancies(raw_df, rates),
        "professions": lambda: professions.cluster_titles(raw_df),
    }
    return (
        model_dir,
        raw_df,
        run_concurrently(lambda name: collect_sorted(runs[name]()), runs),
    )


def read_metrics(metrics_dir) -> dict:
    return json.loads(next(metrics_dir.glob("part-*")).read_text())


def extract_predictions(rows: list[tuple]) -> list[tuple]:
    return [(row[0], row[3]) for row in rows]


def test_salary_model_beats_median_baseline_on_holdout(spark, rates, learned):
    model_dir, raw_df, runs = learned
    rows = runs["salary"].result()
    train_median = median(row[2] for row in rows if row[1] == "train")
    error = median(abs(math.log(row[3] / row[2])) for row in rows if row[1] == "test")
    assert error < 0.3 * median(
        abs(math.log(train_median / row[2])) for row in rows if row[1] == "test"
    )
    assert read_metrics(model_dir / "salary" / "metrics")["error"] == pytest.approx(
        error, rel=0.05
    )
    assert_same_rows(
        extract_predictions(runs["misled salary"].result()),
        extract_predictions(rows),
        tolerance=1e-6,
    )
    assert_same_rows(
        collect_sorted(
            salary.score(
                load_model(str(model_dir / "salary")),
                salary.build_salary_examples(raw_df, rates),
            )
        ),
        rows,
    )


def test_role_model_beats_majority_class_baseline_on_holdout(learned):
    model_dir, raw_df, runs = learned
    rows = runs["role"].result()
    error = fmean(row[2] != row[3] for row in rows if row[1] == "test")
    metrics = read_metrics(model_dir / "role" / "metrics")
    assert metrics["error"] == pytest.approx(error)
    assert error < 0.1 * metrics["baseline_error"]
    assert extract_predictions(runs["misled role"].result()) == extract_predictions(
        rows
    )
    assert (
        collect_sorted(
            roles.score(
                load_model(str(model_dir / "role")), roles.build_role_examples(raw_df)
            )
        )
        == rows
    )


def test_predictions_are_null_without_training_data(spark, rates, tmp_path):
    raw_df = make_raw_df(
        spark, [make_vacancy(id="5", professional_roles=[{"id": "1"}])]
    )
    assert collect_sorted(salary.train_and_score(raw_df, rates, str(tmp_path))) == [
        ("5", "test", 150_000, None)
    ]
    assert collect_sorted(roles.train_and_score(raw_df, str(tmp_path))) == [
        ("5", "test", "1", None)
    ]


def test_models_train_on_single_example_without_text(spark, rates, tmp_path):
    minimal_record = {
        "id": "1",
        "salary": make_salary(70, 70),
        "professional_roles": [{"id": ""}],
    }
    raw_df = make_raw_df(spark, [minimal_record, make_vacancy(id="2", salary=None)])
    salaries = collect_sorted(
        salary.train_and_score(raw_df, rates, str(tmp_path / "salary"))
    )
    assert_same_rows(extract_predictions(salaries), [("1", 70.0), ("2", 70.0)])
    assert extract_predictions(
        collect_sorted(roles.train_and_score(raw_df, str(tmp_path / "role")))
    ) == [("1", ""), ("2", "")]


def test_salary_by_profession(results, cleaned_rows):
    profession_by_title = {
        row[0]: row[3] for row in results["cluster_professions"].result()
    }
    groups = defaultdict(list)
    for row in cleaned_rows:
        groups[profession_by_title[row["vacancy_name"]], row["region_name"]].append(row)
    expected = [
        (*key, len({row["vacancy_name"] for row in rows}), len(rows), mean_salary(rows))
        for key, rows in groups.items()
    ]
    assert_same_rows(results["salary_by_profession"].result(), expected)


def test_clusters_equivalent_titles_across_languages(learned):
    professions_by_profile = defaultdict(set)
    for title, _, _, profession, _ in learned[2]["professions"].result():
        (profile_index,) = (
            i
            for i, (titles, *_) in enumerate(JOB_PROFILES)
            if any(name in title for name in titles)
        )
        professions_by_profile[profile_index].add(profession)
    assert all(len(names) == 1 for names in professions_by_profile.values())
    assert len(set.union(*professions_by_profile.values())) == len(JOB_PROFILES)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, tmp_path):
    rng, counts = np.random.default_rng(3), {}
    for day_offset in range(42):
        for region, base_rate in enumerate([12, 5, 2, 1]):
            mean = base_rate * (0.3 if day_offset % 7 > 4 else 1)
            counts[f"Город {region}", MONDAY + timedelta(day_offset)] = (
                int(rng.poisson(mean)) + 1
            )
    records = [
        {"id": f"{day}/{i}", "area": {"name": region}, "dump_date": day}
        for (region, day), count in counts.items()
        for i in range(count)
    ]
    rows = collect_sorted(
        forecast.backtest(make_raw_df(spark, records + records[:50]), str(tmp_path))
    )
    assert len(rows) == 28 and all(
        actual == counts[region, day] for region, day, actual, _ in rows
    )
    error = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    assert read_metrics(tmp_path)["error"] == pytest.approx(error)
    assert error < 0.9 * sum(
        (actual - counts[region, day - timedelta(7)]) ** 2
        for region, day, actual, _ in rows
    )

    test_day = MONDAY + timedelta(38)
    spike_records = [
        {"id": str(n), "area": {"name": f"Город {n % 6}"}, "dump_date": test_day}
        for n in range(300)
    ]
    rows_with_spike = collect_sorted(
        forecast.backtest(make_raw_df(spark, records + spike_records), str(tmp_path))
    )
    assert [(row[:2], row[3]) for row in rows_with_spike] == [
        (row[:2], row[3]) for row in rows
    ]


@pytest.mark.parametrize("most_words", [0, 6])
def test_similar_vacancies_match_brute_force(spark, monkeypatch, most_words):
    monkeypatch.setattr(similar, "_TILE_SIDE", 16, raising=False)
    rng = random.Random(11)
    vacancies = [
        {
            "id": f"{i:03}",
            "employer": rng.choice(["giant"] * 12 + list("abcdefghijkl")),
            "title": rng.choice(["qa"] * 6 + ["analyst", "rare", None]),
            "needs": rng.choice([None, 1, 1, 3, 4 + i]),
            "specialty": rng.choice([None, "django", "selenium"]),
            "place": rng.choice(["Москва"] * 3 + ["Алматы", None]),
            "pay_step": rng.choice([120, 120, 121, 123, rng.randrange(90, 160)]),
        }
        for i in range(160)
    ]
    for vacancy in vacancies:
        vacancy["words"] = (
            sorted(rng.sample(range(12), rng.randint(0, most_words))) or None
        )
    candidates = defaultdict(list)
    for a, b in combinations(vacancies, 2):
        matching_fields = {
            name for name in a if a[name] == b[name] and a[name] is not None
        }
        tiers = [
            tier
            for tier, fields in enumerate(similar.MATCH_TIERS)
            if matching_fields >= set(fields)
        ]
        words_a = set(a["words"] or ())
        words_b = set(b["words"] or ())
        jaccard = len(words_a & words_b) / max(len(words_a | words_b), 1)
        tiers += [len(similar.MATCH_TIERS)] if jaccard else []
        if tiers and a["employer"] != b["employer"]:
            distance = (
                1
                - jaccard
                + abs(a["pay_step"] - b["pay_step"]) * math.log(similar.PAY_STEP)
            )
            for source, neighbor in ((a, b), (b, a)):
                candidates[source["id"]].append(
                    (tiers[0], distance, neighbor["id"], neighbor["employer"])
                )
    expected = []
    for source, neighbors in candidates.items():
        best_by_employer = {
            employer: neighbor
            for *_, neighbor, employer in sorted(neighbors, reverse=True)
        }
        ranked_ids = [
            neighbor
            for *_, neighbor, employer in sorted(neighbors)
            if best_by_employer[employer] == neighbor
        ]
        expected += [
            (source, rank, neighbor) for rank, neighbor in enumerate(ranked_ids[:3], 1)
        ]
    schema = "id string, employer string, title string, needs int, specialty string, place string, pay_step int"
    features_df = make_df(spark, vacancies, f"{schema}, words array<long>")
    assert_same_rows(
        collect_sorted(
            similar.find_nearest_vacancies(features_df, 3),
            "id",
            "position",
            "similar_id",
        ),
        expected,
    )


def test_recommendations_have_same_job_and_similar_salary(learned):
    def get_profile_titles(record):
        return next(
            titles
            for titles, *_ in JOB_PROFILES
            if any(name in record["name"] for name in titles)
        )

    records = make_market_records()
    recommendations = learned[2]["similar"].result()
    pairs = [(records[int(row[0])], records[int(row[2])]) for row in recommendations]
    assert (
        len(pairs) == 5 * 1600
        and fmean(get_profile_titles(a) == get_profile_titles(b) for a, b in pairs)
        > 0.99
    )
    ratios = [
        a["salary"]["to"] / b["salary"]["to"]
        for a, b in pairs
        if a["salary"] and b["salary"]
    ]
    assert median(abs(math.log(ratio)) for ratio in ratios) < 0.3


def test_any_requirement_word_affects_recommendations(spark, rates):
    requirements = [
        "Знание Selenium",
        "Знание Django",
        "Опыт Django",
        "Опыт Selenium",
        "Знание, опыт",
        "Опыт, знание",
    ]
    records = [
        make_vacancy(id=str(n), employer={"id": str(n)}, snippet={"requirement": x})
        for n, x in enumerate(requirements)
    ]
    recommendations_df = similar.recommend_vacancies(
        make_raw_df(spark, records), rates, count=1
    )
    assert [
        similar_id
        for _, similar_id in collect_sorted(recommendations_df, "id", "similar_id")
    ] == list("321054")


def test_requirements_differing_only_in_rarest_word_outrank_unrelated_ones(
    spark, rates
):
    requirements = [
        "Excel Word",
        "SQL Python Git Airflow",
        "SQL Python Git Kafka",
        "Airflow",
        "Kafka",
        "Git SQL Python Go",
    ]
    records = [
        make_vacancy(id=str(n), employer={"id": str(n)}, snippet={"requirement": x})
        for n, x in enumerate(requirements)
    ]
    records.append(
        make_vacancy(
            id="6",
            name="Повар",
            employer={"id": "6"},
            snippet={"requirement": "Excel Go Word"},
        )
    )
    recommendations = collect_sorted(
        similar.recommend_vacancies(make_raw_df(spark, records), rates, count=2),
        "id",
        "position",
        "similar_id",
        "shared",
    )
    assert [row[2:] for row in recommendations if row[0] == "1"] == [
        ("3", "title,specialty,place"),
        ("2", "title,place"),
    ]
    assert [row[2:] for row in recommendations if row[0] == "6"] == [
        ("0", "specialty"),
        ("5", "words"),
    ]


def test_rare_employer_affects_salary_prediction(spark, rates, tmp_path):
    common_records = [
        make_vacancy(id=f"{n}-{suffix}", employer={"id": str(n)})
        for n in range(1100)
        for suffix in "abcd"
    ]
    rare_records = [
        make_vacancy(
            id=f"r{n}",
            employer={"id": "rare"},
            salary=make_salary(0, 250_000) if n < 3 else None,
        )
        for n in (1, 2, 3)
    ]
    predicted = dict(
        extract_predictions(
            collect_sorted(
                salary.train_and_score(
                    make_raw_df(spark, common_records + rare_records),
                    rates,
                    str(tmp_path),
                )
            )
        )
    )
    assert predicted["r3"] > 1.1 * predicted["0-a"]


def test_finds_small_clusters_among_many_professions(spark):
    def make_vacancies_df(scale_factor):
        titles_df = spark.range(1100).selectExpr(
            "id AS job", "explode(array('dev', 'разработчик')) AS word"
        )
        return titles_df.selectExpr(
            "*", f"explode(sequence(1, {scale_factor} * (3 + job % 4))) AS ad"
        ).selectExpr(
            "concat(word, job, ' ', job, IF(ad % (3 + job % 4) = 0, ' срочно', '')) AS name",
            "concat_ws('-', job, word, ad) AS id",
            "struct(concat('tool', job, ', skill', job, ' и опыт') AS requirement) AS snippet",
            "array(named_struct('id', '1')) AS professional_roles",
        )

    clustered_rows = collect_sorted(professions.cluster_titles(make_vacancies_df(1)))
    assert len({row[2] for row in clustered_rows}) > 2000
    assert (
        len({(row[0].split()[1], row[3]) for row in clustered_rows})
        == len({row[3] for row in clustered_rows})
        == 1100
    )
    counts_df = (
        make_vacancies_df(100)
        .groupBy(F.col("name").alias("vacancy_name"))
        .agg(F.count("*").alias("vacancy_count"))
    )
    assert collect_sorted(
        professions.add_core_title(counts_df), "vacancy_name", "core_title"
    ) == [(row[0], row[2]) for row in clustered_rows]


@pytest.mark.parametrize("block_cores", [150, 1000])
def test_nearest_leaders_match_brute_force_with_high_term_overlap(
    spark, monkeypatch, block_cores
):
    monkeypatch.setattr(professions, "_BLOCK_CORES", block_cores, raising=False)
    monkeypatch.setattr(professions, "_TERMS_AT_ONCE", 16, raising=False)
    rng = np.random.default_rng(5)
    base_vectors = rng.random((400, 40)) ** 3 * (rng.random((400, 40)) < 0.8)
    unit_vectors = base_vectors.repeat(2, axis=0) * rng.lognormal(0, 0.4, (800, 40))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    core_titles = [
        (size, f"job {i}") for i, size in enumerate(rng.integers(5, 200, 800).tolist())
    ]
    expected = []
    for (size, title), similarities in zip(
        core_titles, (unit_vectors @ unit_vectors.T).round(9).tolist()
    ):
        candidates = [
            (similarity, other[1])
            for other, similarity in zip(core_titles, similarities)
            if other > (size, title)
            and similarity
            >= 0.85 * math.sqrt(size / (size + 1) * other[0] / (other[0] + 1))
        ]
        expected += [(title, *max(candidates))] if candidates else []
    rows = [
        (
            *core_titles[title_index],
            f"term{term_index}",
            float(unit_vectors[title_index, term_index]),
        )
        for title_index, term_index in zip(*unit_vectors.nonzero())
    ]
    vectors_df = make_df(
        spark, rows, "core_size long, core_title string, term string, unit double"
    )
    actual = collect_sorted(professions._find_nearest_leaders(vectors_df))
    assert len(actual) == len(expected) > 300
    assert_same_rows(actual, expected)


def test_comparisons_scale_linearly_with_core_title_count(spark, monkeypatch):
    monkeypatch.setattr(professions, "_BLOCK_CORES", 50)

    def count_candidate_pairs(num_titles: int) -> int:
        terms_expr = "stack(3, concat('tool', id DIV 4), 0.7D, concat('skill', id DIV 2), 0.65D, 'опыт', sqrt(0.0875))"
        vectors_df = spark.range(num_titles).selectExpr(
            "string(id) core_title", "9 core_size", f"{terms_expr} AS (term, unit)"
        )
        tile_sizes_df = (
            professions._tiles(vectors_df).groupBy("bucket", "low", "high").count()
        )
        return tile_sizes_df.selectExpr("sum(count * (count - 1) DIV 2)").first()[0]

    assert count_candidate_pairs(10_000) < 12 * count_candidate_pairs(1000)


def test_core_title_keeps_long_titles_and_strips_rare_suffixes(spark):
    long_title = "инженер по охране труда и технике безопасности на производстве"
    counts = [
        ("инженер", 50),
        (long_title, 40),
        (f"Старший {long_title} в цех", 1),
        ("инженер в цех", 4),
    ]
    core_titles_df = professions.add_core_title(
        make_df(spark, counts, "vacancy_name string, vacancy_count bigint")
    )
    assert dict(collect_sorted(core_titles_df, "vacancy_count", "core_title")) == {
        50: "инженер",
        40: long_title,
        1: long_title,
        4: "инженер",
    }


def test_forecasts_region_without_recent_data(spark, tmp_path):
    region_days = [("Старый", 1), *(("Новый", day) for day in range(200))]
    records = [
        {"id": str(day), "area": {"name": name}, "dump_date": MONDAY + timedelta(day)}
        for name, day in region_days
    ]
    predicted = dict(
        extract_predictions(
            collect_sorted(
                forecast.backtest(make_raw_df(spark, records), str(tmp_path))
            )
        )
    )
    assert 0 < predicted["Старый"] < 0.01 < predicted["Новый"]


def test_models_meet_accuracy_targets_on_sample_data(spark, sample_data):
    names = [
        "predict_missing_salary",
        "classify_professional_role",
        "forecast_regional_demand",
    ]
    runs = run_concurrently(
        lambda name: collect_sorted(QUERIES[name](spark, str(sample_data / "sf0.01"))),
        names,
    )
    salary_rows, role_rows, forecast_rows = (runs[name].result() for name in names)
    train_median, test_rows = median(
        row[2] for row in salary_rows if row[1] == "train"
    ), [row for row in salary_rows if row[1] == "test"]
    error = median(abs(math.log(row[3] / row[2])) for row in test_rows)
    assert error <= 0.6 * median(
        abs(math.log(train_median / row[2])) for row in test_rows
    )
    ((majority_role, _),) = Counter(
        row[2] for row in role_rows if row[1] == "train"
    ).most_common(1)
    test_rows = [row for row in role_rows if row[1] == "test"]
    assert sum(row[2] != row[3] for row in test_rows) <= 0.25 * sum(
        row[2] != majority_role for row in test_rows
    )
    counts_df = forecast.count_new_vacancies(
        spark.read.parquet(str(sample_data / "sf0.01" / "raw_vacancies.parquet"))
    )
    previous_week_counts = {
        (region, day + timedelta(7)): count
        for region, day, count in collect_sorted(counts_df)
    }
    error = sum((row[2] - row[3]) ** 2 for row in forecast_rows)
    assert error <= 0.9 * sum(
        (row[2] - previous_week_counts.get(row[:2], 0)) ** 2 for row in forecast_rows
    )
