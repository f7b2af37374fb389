"""Generate a small edge-case dataset. All data is synthetic, including the malformed JSON and XML.

Values are sampled from short lists so that duplicates, ties and conflicts are common.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    RATE_DATE,
    RATES_XML,
    as_json,
    make_dump_file,
    make_rate_entry,
    make_search_page,
    make_salary,
    make_rates_xml,
    write_parquet,
)
from vacancyflow import schemas

START_DATE = date(2023, 9, 25)
DUMP_DAYS = [
    START_DATE + timedelta(days)
    for days in (0, 1, 2, 4, 5, 8, 15, 16, 29, 30, 36, 44, 60, 67, 68)
]
NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_IDS = [None, "", " 7 ", "007", "-5", "+8", "12.7", "x1", "9" * 30]
TITLES = ["Python-разработчик", "Data Engineer", "C/C++ Developer"]
EDGE_CASE_TITLES = [
    None,
    "",
    " Data Engineer",
    "data engineer (SQL)",
    'Аналитик "R", C#\\',
    "JavaScript\r\nудалённо",
    "Стажёр 😀",
    "Стажёр  😀 (офис",
    "\\N",
    "Ｊava",
]
REQUIREMENTS = [
    None,
    "",
    "SQL, Python",
    "<hl>sql</hl>, python",
    "ja<hl>va</hl>/Kotlin",
    "С++ и Rust2",
]
REQUIREMENTS += ["ios developer; R."]
EXPERIENCE_LABELS = ["Нет опыта", "От 1 года до 3 лет", "От 3 до 6 лет"]
EDGE_CASE_EXPERIENCE_LABELS = [
    None,
    "",
    "Нет опыта ",
    "Более 6 лет",
    "Более шести",
    "От 03 до 06",
    "от 1 до 3",
    "От 5 лет",
]
AREAS = [("3", "Москва"), ("4", "Алматы")]
EDGE_CASE_AREAS = [
    (None, None),
    ("", ""),
    ("5", "Москва"),
    ("7", "Кольцо"),
    ("8", None),
    ("10", "москва"),
    ("99", "Нигде"),
]
EDGE_CASE_SALARY_BOUNDS = [None, 0.0, NAN, INFINITY, -50_000.0, 0.25, 300.0, 9e6]
EDGE_CASE_CURRENCIES = [None, "", "USD", "usd", "USD ", "KZT", "BAD", "RUB"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "вчера",
    "14.10.2023 09:15",
    "2023-11-31T10:00:00+0300",
    "2023-10-09T25:10:00+0300",
]
EDGE_CASE_TIMESTAMPS += ["2023", "2023-10"]
TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%S" + zone
    for zone in ("+0300", "+03:00", "Z", "", "-0400", ".250Z")
]
TIMESTAMP_FORMATS += [" %Y-%m-%d %H:%M:%S+0300 ", "%Y-%m-%d"]
UNKNOWN_FIELDS = [
    {"responses": 3},
    {"responses": "3"},
    {"schedule": None},
    {"a.b": 1, "a": {"b": 2, "C": {"d": [{}]}}},
]

# A chain of depth five, a cycle with a descendant, a self-loop, and a missing parent.
AREA_PARENTS = {
    "1": None,
    "2": "1",
    "3": "2",
    "4": "1",
    "5": "3",
    "11": "5",
    "6": "7",
    "7": "8",
    "8": "6",
    "9": "8",
}
AREA_PARENTS |= {"10": "10", "12": "404"}


class _RecordGenerator(random.Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.12
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def struct(self, **fields) -> dict | None:
        return self.mostly([fields], [None, dict.fromkeys(fields)], 0.04)

    def salary(self, bounds: list = EDGE_CASE_SALARY_BOUNDS) -> dict | None:
        low = self.mostly([50_000.0, 75_000.0, 100_000.0, 100_001.0], bounds)
        high = self.mostly([100_000.0, 125_000.0, 150_000.0], bounds)
        currency = self.mostly(["RUR"], EDGE_CASE_CURRENCIES, 0.25)
        return self.struct(
            **make_salary(low, high, currency), gross=self.choice([None, True, False])
        )

    def record(
        self, record_index: int, day: date, bounds: list = EDGE_CASE_SALARY_BOUNDS
    ) -> dict:
        employer_id = self.mostly([1], range(2, 30), 0.6)
        # An employer id may share its name with the next id, transitively linking up to nine ids.
        name_suffix = employer_id + self.choice([0, employer_id % 9 != 0])
        employer_name = self.mostly(
            [f"Фирма {name_suffix}"], [None, "", " ", f" ФИРМА {name_suffix} "]
        )
        area_id, area_name = self.mostly(AREAS, EDGE_CASE_AREAS, 0.2)
        age = timedelta(
            days=self.mostly([0, 1], [-2, 30, 31, 45]),
            minutes=self.choice([0, 30, 31, 60, 90, 700]),
        )
        published_at = datetime(day.year, day.month, day.day, 2) - age
        role = {"id": self.mostly(["301", "308"], [None]), "name": "Роль"}
        return {
            "id": self.mostly([str(3_000_000_000 + record_index)], EDGE_CASE_IDS, 0.06),
            "name": self.mostly(TITLES, EDGE_CASE_TITLES, 0.2),
            "employer": self.struct(
                id=self.mostly([str(employer_id)], [None, ""], 0.05), name=employer_name
            ),
            "area": self.struct(id=area_id, name=area_name),
            "salary": self.salary(bounds),
            "experience": self.struct(
                name=self.mostly(EXPERIENCE_LABELS, EDGE_CASE_EXPERIENCE_LABELS)
            ),
            "employment": self.struct(
                name=self.mostly(["Полная занятость"], ["", "Стажировка"])
            ),
            "published_at": self.mostly(
                [published_at.strftime(self.choice(TIMESTAMP_FORMATS))],
                EDGE_CASE_TIMESTAMPS,
                0.06,
            ),
            "snippet": self.struct(
                requirement=self.choice(REQUIREMENTS), responsibility=None
            ),
            "professional_roles": self.mostly(
                [[role]], [None, [], [None], [role, role]]
            ),
        }

    def json_records(self, count: int) -> list[dict]:
        """Generate records, including duplicates that differ in key order, omitted nulls or unknown fields."""
        records = []
        for _ in range(count):
            record = _RecordGenerator(record_index := self.randrange(25)).record(
                record_index, START_DATE, [None, 0.0, -5.0]
            )
            if self.random() < 0.3:
                record = {
                    key: value
                    for key, value in reversed(record.items())
                    if value is not None
                }
            records.append(record | self.mostly([{}], UNKNOWN_FIELDS, 0.3))
        return records


def make_raw_rows() -> list[dict]:
    rng, rows = _RecordGenerator(1), []
    for record_index in range(320):
        start = rng.randrange(len(DUMP_DAYS))
        record = rng.record(record_index, DUMP_DAYS[start])
        for day in DUMP_DAYS[start : start + rng.randint(1, 6)]:
            for _ in range(rng.choice([0, 1, 1, 2])):
                if rng.random() < 0.25:
                    field = rng.choice(list(record))
                    record = record | {field: rng.record(record_index, day)[field]}
                rows.append({"dump_date": day} | record)
    # The last dump has no non-null ids.
    rows.append({"dump_date": DUMP_DAYS[-1] + timedelta(1)})
    rng.shuffle(rows)
    return rows


def search_pages() -> list[dict]:
    rng, rows = _RecordGenerator(2), []
    faults = [
        {"status": 500},
        {"status": None},
        {"body": None},
        {"body": "<html>Сервис занят</html>"},
        {"body": '{"items": [{"id": "1"}], "pages": 9'},
        {"body": '{"items": [], "pages": 9} trailing'},
        {"body": '{"pages": 9}'},
        {"body": '{"items": [], "pages": "9"}'},
        {"body": '{"items": [7], "pages": 9}'},
        {"body": '{"items": [null], "pages": 9}'},
        {"body": '[{"items": [], "pages": 9}]'},
        {"body": '{"items": [{}], "pages": 0, "found": "many"}'},
    ]
    for search_id in range(60):
        total_pages = rng.randrange(5)
        day = rng.choice(DUMP_DAYS[:4])
        metadata = {"run_date": day, "tag": rng.choice(["sql", "R", "c++", "java"])}
        for page_number in range(
            rng.mostly([0], [-1, 1]), total_pages + rng.choice([0, 1, 1, 3])
        ):
            fetched_at = datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
                minutes=5 * rng.randrange(8)
            )
            row = make_search_page(
                search_id,
                page_number,
                total_pages,
                rng.json_records(rng.randrange(4)),
                fetched_at=fetched_at,
                **metadata,
            )
            rows += [row | rng.mostly([{}], faults)] * rng.mostly([1], [0, 2, 3], 0.2)
    rows += [make_search_page(100 + i, 0, 1) | fault for i, fault in enumerate(faults)]
    rows += [
        make_search_page(200, -1, -1),
        make_search_page(200, 0, 0),
        make_search_page(201, -3, 2),
    ]
    rng.shuffle(rows)
    return rows


def dump_files() -> list[dict]:
    rng, rows = _RecordGenerator(3), []
    bad_payloads = [
        "",
        " ",
        "[]",
        "[ ]\n",
        '{"errors": []}',
        '[{"id": "1"}, {"id"',
        '[{"id": "1"}] []',
    ]
    bad_payloads += ["[{}, 3]", '["{}"]', "[null]"]
    for folder in ("", "north/", "north/old/", "юг 2/"):
        for day in rng.sample(DUMP_DAYS[:8], 6):
            content = as_json(
                rng.json_records(rng.randint(1, 12)), indent=rng.choice([None, 2])
            )
            modified_at = datetime(
                day.year, day.month, day.day, 23, 30, tzinfo=UTC
            ) + timedelta(rng.choice([-1, 0, 60]))
            rows.append(
                make_dump_file(
                    f"{folder}{day}_vacancies.json",
                    rng.mostly([content], bad_payloads, 0.2),
                    modified_at,
                )
            )
    rows += [
        make_dump_file(f"broken/2023-10-{2 * day + 1:02}_vacancies.json", text)
        for day, text in enumerate(bad_payloads)
    ]
    invalid_names = [
        "2023-10-02_vacancies.json.bak",
        "raw_vacancies.json",
        "2023-02-30_vacancies.json",
    ]
    invalid_names += [
        "x2023-10-02_vacancies.json",
        "2023-10-02_Vacancies.json",
        "2023-10-02_vacancies.json/notes.txt",
    ]
    return rows + [
        make_dump_file(f"north/{name}", rng.json_records(2)) for name in invalid_names
    ]


def make_rate_documents() -> list[dict]:
    bodies_by_date = {
        date(2023, 9, 27): make_rates_xml(
            make_rate_entry("USD", "1", "90.5"),
            make_rate_entry("", "1", "3,0"),
            make_rate_entry("KZT", "0", "20,0"),
        ),
        RATE_DATE: RATES_XML,
        date(2023, 10, 5): make_rates_xml(
            make_rate_entry("USD", "1,0", "97,0"), make_rate_entry("BAD", "10", "15")
        ),
        date(2023, 10, 9): make_rates_xml(
            make_rate_entry("USD", "1", "98,0"), make_rate_entry("KZT", "1", "0,3")
        )[:-30],
        date(2023, 10, 20): make_rates_xml(
            f"<Group>{make_rate_entry('USD', '10', '990,0')}</Group>"
        ),
        date(2023, 10, 21): "Сервис недоступен".encode("cp1251"),
    }
    return [{"rate_date": day, "body": body} for day, body in bodies_by_date.items()]


def write_data_folder(data_dir: Path) -> str:
    areas = [
        {"area_id": area_id, "parent_id": parent_id, "name": "Место"}
        for area_id, parent_id in AREA_PARENTS.items()
    ]
    rows = make_raw_rows()
    for part in range(2):
        write_parquet(
            rows[part::2],
            schemas.RAW_VACANCIES,
            data_dir / "raw_vacancies.parquet" / f"{part}.parquet",
        )
    write_parquet(
        search_pages(), schemas.SEARCH_PAGES, data_dir / "search_pages.parquet"
    )
    write_parquet(dump_files(), schemas.DUMP_FILES, data_dir / "dump_files.parquet")
    write_parquet(
        make_rate_documents(),
        schemas.RATE_DOCUMENTS,
        data_dir / "rate_documents.parquet",
    )
    write_parquet(areas, schemas.AREA_DIRECTORY, data_dir / "area_directory.parquet")
    return str(data_dir)
