"""Test canonical JSON against Python's parser and `Decimal`, and its use for deduplication during cleaning."""

import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_json
from tests.builders import (
    MONDAY,
    RATE_DATE,
    RATES_XML,
    as_json,
    make_dump_file,
    make_df,
    make_search_page,
    make_salary,
    make_vacancy,
    write_parquet,
)
from vacancyflow import schemas
from vacancyflow.functions.canonical_json import canonical_json, plain_number
from vacancyflow.functions.json_text import json_fingerprint, render_record, split_array
from vacancyflow.jobs.cleaning import clean_json_files
from vacancyflow.plans.catalog import QUERIES
from vacancyflow.sources.files import read_cleaned

DIGITS = st.text("0019573", min_size=1, max_size=45)
NUMBERS = st.tuples(
    st.sampled_from(["", "-"]),
    DIGITS.map(lambda digits: digits.lstrip("0") or "0"),
    st.just("") | DIGITS.map(".{}".format),
    st.just("") | st.from_regex(r"[eE][+-]?0?[0-3]?[0-9]{1,2}", fullmatch=True),
).map("".join)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    'ab"\\/{}[],: \n\x00\x0b\x1f\x7fЖ �￿😀'
) | st.sampled_from([":null", "1e5"])
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=3).map(
    "".join
)
STRINGS = st.builds(json.dumps, TEXTS, ensure_ascii=st.booleans()) | TEXTS.map(
    lambda text: json.dumps(text).replace("/", "\\/")
)
COMMAS = st.sampled_from([",", " ,\n\t"])


def containers(values):
    members = st.builds(
        "{} :{}".format, STRINGS | st.sampled_from(['"a"', '"\\u0061"', '"a "']), values
    )
    arrays = st.builds(
        lambda comma, items: f"[{comma.join(items)} ]",
        COMMAS,
        st.lists(values, max_size=4),
    )
    return arrays | st.builds(
        lambda comma, items: f"{{ {comma.join(items)}}}",
        COMMAS,
        st.lists(members, max_size=4),
    )


SCALARS = st.sampled_from(["null", "true", "false", "1.50", "-0"]) | NUMBERS | STRINGS
DOCUMENTS = containers(st.recursive(SCALARS, containers, max_leaves=8))


def draw_examples(strategy, count: int) -> list:
    """Generate Hypothesis examples up front so a single Spark job can check them all."""
    examples = []

    @settings(
        max_examples=count,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
        deadline=None,
    )
    @given(strategy)
    def collect_examples(example):
        examples.append(example)

    collect_examples()
    return examples


def apply_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    return [
        row[0]
        for row in make_df(spark, zip(values), f"x {data_type}")
        .select(function(F.col("x")))
        .collect()
    ]


def test_numbers_are_normalized_to_plain_decimal_notation(spark):
    numbers = [
        "1.2E7",
        "12000000.0",
        "-0",
        "-0.0e5",
        "0.00010000000000000",
        "2e23",
        "1e999",
        *draw_examples(NUMBERS, 1500),
    ]
    assert apply_column_function(spark, plain_number, numbers) == [
        plain_json.number(Decimal(number)) for number in numbers
    ]


def test_numbers_with_extreme_exponents_preserve_their_value(spark):
    cases = {
        "1e1000": "1e1000",
        "10.0E+999": "1e1000",
        "-0.0250e-99999999999999999999": "-25e-100000000000000000002",
    }
    cases |= {f"0e{'9' * 40}": "0", f"1e{'9' * 40}": f"1e{'9' * 40}"}
    assert apply_column_function(spark, plain_number, list(cases)) == list(
        cases.values()
    )


def test_canonical_json_matches_python_reference(spark):
    documents = [
        '{"b": 1, "a": {"x": null}, "b": [null, {"c": 1, "c": null}]}',
        '{"😀": 1, "\\uffff": 2, "\\n": 3, "": 4, "Z": 5}',
        '["\\ud800", "\\uD83D\\uDE00", "\\\\u001F", "\\u001F\\u000A\\u0022\\u005C"]',
        f'{{"a": {"[" * 200}1e0{"]" * 200}}}',
        json.dumps({"long": 'a "quoted" 😀,\n' * 30_000, "n": 1e22}),
        *draw_examples(DOCUMENTS, 1500),
    ]
    expected = list(map(plain_json.canonical, documents))
    assert apply_column_function(spark, canonical_json, documents) == expected
    assert apply_column_function(spark, canonical_json, expected) == expected
    # Splitting a dump into records must also preserve values.
    dumps = [f'[{{"value": {document}}}]' for document in documents]
    records = apply_column_function(spark, lambda dump: split_array(dump)[0], dumps)
    assert [
        plain_json.written(plain_json.load(record)["value"]) for record in records
    ] == expected


def test_doubles_serialize_in_plain_notation_and_round_trip(spark):
    doubles = [
        1.2e7,
        1e-4,
        5e-324,
        *draw_examples(st.floats(allow_nan=False, allow_infinity=False), 300),
    ]
    serialized = apply_column_function(
        spark,
        lambda x: render_record(F.struct(x, F.lit("1.0E7").alias("t"))),
        doubles,
        "double",
    )
    assert serialized[:2] == ['{"x":12000000,"t":"1.0E7"}', '{"x":0.0001,"t":"1.0E7"}']
    assert [
        json.loads(record, parse_int=float)["x"] for record in serialized
    ] == doubles


def test_fingerprint_treats_integers_as_strings_only_when_enabled(spark):
    records = [
        '{"n": 41}',
        '{"n": 4.1e1}',
        '{"n": "41"}',
        '{"n": "41.0"}',
        '{"n": "041"}',
    ]
    for integers_as_text, expected_groups in (
        (False, [0, 0, 2, 3, 4]),
        (True, [0, 0, 0, 3, 4]),
    ):
        digests = apply_column_function(
            spark, lambda record: json_fingerprint(record, integers_as_text), records
        )
        assert [digests.index(digest) for digest in digests] == expected_groups


# The literals in each inner list represent the same numeric value.
EQUIVALENT_LITERALS = [
    ["12000000", "12000000.0", "1.2E7", "120e+5"],
    ["0.0001", "0.00010000000000000", "1e-4"],
    ["2e23", "200000000000000000000000"],
    ["0", "-0", "-0.0"],
    ["0.1"],
    ["0.1000000000000000000000000000000000000000001"],
]


@pytest.mark.parametrize(
    "job", ["json_files", "clean_dump_files", "daily_run", "clean_merged_history"]
)
def test_deduplicates_records_with_equivalent_numeric_literals(
    spark, rates, tmp_path, job
):
    template = as_json(
        make_vacancy(
            name="TITLE",
            employment={"name": "N"},
            salary=make_salary("N", 5),
            unknown=[{"views": "N"}],
        )
    )
    variants = (
        (template.replace("TITLE", literals[0]), literal)
        for literals in EQUIVALENT_LITERALS
        for literal in literals
    )
    dumps = [
        f"[{record.replace(as_json('N'), literal)}]" for record, literal in variants
    ]
    if job == "json_files":
        (tmp_path / "all.json").write_text("\n".join(dumps), encoding="utf-8")
        result_df = read_cleaned(
            spark,
            clean_json_files(
                spark, f"{tmp_path}/all.json", rates, f"{tmp_path}/out", MONDAY
            ),
        )
    else:
        files = [
            make_dump_file(f"{n}/{MONDAY}_vacancies.json", dump)
            for n, dump in enumerate(dumps)
        ]
        pages = [
            make_search_page(n, 0, 0, body=f'{{"pages": 0, "items": {dump}}}')
            for n, dump in enumerate(dumps)
        ]
        write_parquet(files, schemas.DUMP_FILES, tmp_path / "dump_files.parquet")
        write_parquet(pages, schemas.SEARCH_PAGES, tmp_path / "search_pages.parquet")
        rate_documents = [{"rate_date": RATE_DATE, "body": RATES_XML}]
        write_parquet(
            rate_documents, schemas.RATE_DOCUMENTS, tmp_path / "rate_documents.parquet"
        )
        result_df = QUERIES[job](spark, str(tmp_path))
    title_counts = sorted(
        (row.vacancy_name, row.asDict().get("demand_count", 1))
        for row in result_df.collect()
    )
    assert title_counts == sorted((literals[0], 1) for literals in EQUIVALENT_LITERALS)
