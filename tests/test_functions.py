import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from vacancyflow.functions import hashing, json_text, money, paths, text, times

NAN = float("nan")


def evaluate(spark, function, inputs, schema="x string"):
    """Apply a column function to each input and return the results in input order."""
    df = make_df(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
        schema,
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_function_outputs(spark, function, cases: dict, schema="x string"):
    assert dict(zip(cases, evaluate(spark, function, cases, schema))) == cases


def test_parse_iso_timestamp(spark):
    expected_epoch = datetime(2023, 10, 2, 9, tzinfo=UTC).timestamp()
    valid_inputs = [
        "2023-10-02T12:00:00+0300",
        "2023-10-02T12:00:00+03:00",
        "2023-10-02T05:00:00-0400",
    ]
    valid_inputs += [
        "2023-10-02T09:00:00Z",
        "2023-10-02T09:00:00",
        " 2023-10-02 09:00:00 ",
    ]
    invalid_inputs = [
        None,
        "",
        "вчера",
        "now",
        "2023",
        "2023-10",
        "14.10.2023 09:15",
        "2023-11-31T10:00:00Z",
    ]
    invalid_inputs += [
        "2023-10-09T25:10:00Z",
        "2023-10-02T09:00:00 Europe/Moscow",
        "2023-10-02T09:00:00Z\n",
    ]
    cases = dict.fromkeys(valid_inputs, expected_epoch) | dict.fromkeys(invalid_inputs)
    cases |= {
        "2023-10-02": expected_epoch - 9 * 3600,
        "2023-10-02T09:00:00.5Z": expected_epoch + 0.5,
    }
    assert_function_outputs(
        spark, lambda x: times.parse_iso_timestamp(x).cast("double"), cases
    )


def test_calendar_parts_respect_time_zone_and_dst(spark):
    def extract_parts(published, zone):
        return F.array(
            *times.calendar_parts(times.parse_iso_timestamp(published), zone)
        )

    cases = {
        ("2023-10-01T01:30:00+0300", "UTC"): [2, 22, 30, 9, 2023],
        ("2023-10-29T00:30:00Z", "Europe/Berlin"): [1, 2, 29, 10, 2023],
        ("2023-10-29T01:30:00Z", "Europe/Berlin"): [1, 2, 29, 10, 2023],
        ("2023-11-05T06:30:00Z", "Europe/Moscow"): [5, 9, 5, 11, 2023],
        ("2023-12-31T21:00:00Z", "Europe/Moscow"): [1, 0, 1, 1, 2024],
        ("1969-12-31T23:59:59.5Z", "UTC"): [3, 23, 31, 12, 1969],
    }
    assert_function_outputs(
        spark, extract_parts, cases, "published string, zone string"
    )


@pytest.mark.parametrize(
    ("one_sided", "expected"),
    [
        ("drop", [15, 10, 20, 0, None, None, None, None, 0]),
        ("use", [15, 10, 20, 0, 10, 20, 20, None, 0]),
    ],
)
def test_salary_midpoint(spark, one_sided, expected):
    ranges = [
        (10, 20),
        (10, 0),
        (0, 20),
        (0, 0),
        (10, None),
        (None, 20),
        (NAN, 20),
        (NAN, None),
        (-5, 5),
    ]
    midpoints = evaluate(
        spark,
        lambda a, b: money.salary_midpoint(a, b, one_sided),
        ranges,
        "a double, b double",
    )
    assert midpoints == expected


def test_salary_midpoint_rejects_unknown_mode():
    with pytest.raises(ValueError, match="one_sided"):
        money.salary_midpoint("a", "b", "guess")


def test_unit_rate(spark):
    cases = {
        ("96,5000", "1"): 96.5,
        ("25.0", "100"): 0.25,
        (" 7 ", "02"): 3.5,
        ("1,2,3", "1"): None,
    }
    cases |= {
        ("NaN", "1"): None,
        ("1d", "1"): None,
        ("5", "0"): None,
        ("5", "1,0"): None,
        (None, "1"): None,
    }
    assert_function_outputs(
        spark, money.unit_rate, cases, "value string, nominal string"
    )


def test_vacancy_id(spark):
    cases = {"3000000001": 3_000_000_001, " 007 ": 7, "-5": -5, "+5": 5}
    assert_function_outputs(
        spark,
        text.vacancy_id,
        cases | dict.fromkeys([None, "", "12.7", "1e3", "x14", "9" * 30]),
    )


def test_experience_years(spark):
    cases = {
        "Нет опыта": "0",
        "От 1 года до 3 лет": "1",
        "От 03 до 06 лет": "03",
        "Более 6 лет": "6",
    }
    cases |= {"Более шести лет": ""} | dict.fromkeys(
        [None, "", "Нет опыта ", "от 1 до 3", "От 5 лет"]
    )
    assert_function_outputs(spark, text.experience_years, cases)


def test_normalized_title(spark):
    cases = {
        " Стажёр Java (Kotlin)\n(офис) ": "стажер java",
        "СТАЖЁР": "стажер",
        "ＱＡ（web）": "qa",
        "a (b (c) d) e": "a d) e",
        "a (b": "a (b",
        "(x\ny)": "",
        None: None,
    }
    assert_function_outputs(spark, text.normalized_title, cases)


def test_skills_match_whole_words_only(spark):
    cases = {
        "JavaScript, NoSQL": [],
        "C/C++ и C#": ["c", "c++", "c#"],
        "С++": [],
        "r,r;sql": ["sql", "r"],
        "<hl>Data</hl> Engineer": ["data engineer"],
        "data  engineer": [],
        "python3 яjava \U0001d400rust": [],
        "😀kotlin": ["kotlin"],
        None: [],
    }
    assert_function_outputs(
        spark, lambda x: text.decode_skill_mask(text.skill_mask(x)), cases
    )


def test_snapshot_date(spark):
    cases = dict.fromkeys(
        ["2023-10-02_vacancies.json", "a/b/2023-10-02_vacancies.json"],
        date(2023, 10, 2),
    )
    invalid_paths = [
        "2023-10-02_vacancies.json.bak",
        "2023-02-30_vacancies.json",
        "x2023-10-02_vacancies.json",
        "",
    ]
    assert_function_outputs(
        spark, paths.snapshot_date, cases | dict.fromkeys(invalid_paths)
    )


def test_count_objects_requires_single_well_formed_object_array(spark):
    # The malformed documents are synthetic.
    cases = {
        "[]": 0,
        '[{"a": 1},\n {"a": 1, "a": [2]}]\n': 2,
        '[{"_": {"deep": 1}}]': 1,
    }
    malformed = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "[{},]",
        "[{}, 1]",
        "[{}, null]",
    ]
    malformed += [
        '["{}"]',
        "[[{}]]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": "\n"}]',
        "[{}]]}",
    ]

    def parse_and_count(document):
        return json_text.count_objects(
            json_text.parse_json_strict(document, f"array<{json_text.ANY_OBJECT_TYPE}>")
        )

    assert_function_outputs(spark, parse_and_count, cases | dict.fromkeys(malformed))


def test_json_fingerprint_ignores_only_key_order_formatting_and_null_fields(spark):
    groups = [
        [
            '{"a": 1, "b": {"c": "x"}}',
            '{"b":{"d":null,"c":"\\u0078"},"a":1.0}',
            '{"0":null,"a":1,"b":{"c":"x"}}',
        ],
        ['{"a": "1", "b": {"c": "x"}}'],
        ["{}", '{"a": null}'],
        ['{"a": {}}', '{"a": {"b": null}}'],
        ['{"a": [1, 2]}'],
        ['{"a": [2, 1]}'],
        ['{"a": [12]}'],
        ['{"a": [1, 2, null]}'],
        ['{"a": ["x,", ":null"]}'],
        ['{"a": ["x"]}'],
        ['{"a": "\\"b\\":null"}'],
        ['{"a": ""}'],
        [json.dumps({"a": 'long "quoted"\n' * 50_000})],
    ]
    digests = iter(
        evaluate(spark, lambda x: F.hex(json_text.json_fingerprint(x)), sum(groups, []))
    )
    digests_per_group = [{next(digests) for _ in group} for group in groups]
    assert all(len(group_digests) == 1 for group_digests in digests_per_group)
    assert len(set.union(*digests_per_group)) == len(groups)


def test_row_fingerprint_distinguishes_nulls_at_every_nesting_level(spark):
    structs = [
        None,
        {},
        {"a": "x"},
        {"b": "x"},
        {"a": ""},
        {"a": "x", "b": ""},
        {"a": "", "b": "x"},
    ]
    arrays = [
        None,
        [],
        [None],
        [{}],
        [{"a": "x"}],
        [None, {"a": "x"}],
        [{"a": "x"}, None],
    ]
    rows = [
        (struct, array, number)
        for struct in structs
        for array in arrays
        for number in (None, 0.0, -0.0, NAN)
    ]
    df = make_df(
        spark,
        rows,
        "s struct<a: string, b: string>, l array<struct<a: string>>, n double",
    )
    fingerprinted_df = df.withColumn(
        "fingerprint", hashing.row_fingerprint(df.schema.fields)
    )
    counts = [
        fingerprinted_df.select(columns).distinct().count()
        for columns in (["fingerprint"], fingerprinted_df.columns)
    ]
    assert counts == [len(structs) * len(arrays) * 3] * 2


def test_record_json_round_trip(spark):
    record = '{"id":"1","name":"Стажёр 😀","area":null}'
    schema = "id string, name string, area struct<name: string>"
    assert evaluate(
        spark,
        lambda x: json_text.render_record(json_text.parse_record(x, schema)),
        [record],
    ) == [record]
