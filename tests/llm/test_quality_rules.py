import random
import re

from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents, make_text
from vacancyflow.llm.quality_rules import QualityRule, assess_quality, filter_by_quality

SIGNAL_COLUMNS = [
    f"quality.signals.{name}"
    for name in "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
]


def broken(spark, texts, **options) -> list[list[str]]:
    assessed_df = assess_quality(documents(spark, enumerate(texts)), **options)
    return [
        row[1]
        for row in sorted(collect_sorted(assessed_df, "doc_id", "quality.broken"))
    ]


def test_signals_match_brute_force_on_edge_cases(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "a b", " ", " ", "\n", "\r\n", "#", "😀", "\u00a0"]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(100, 400)
    ]
    actual = collect_sorted(
        assess_quality(documents(spark, rows)), "doc_id", *SIGNAL_COLUMNS
    )
    assert actual == sorted(
        ((doc_id, *brute_force.compute_quality_signals(text)) for doc_id, text in rows),
        key=repr,
    )


def test_failed_rules_are_reported_by_name(spark):
    lines = [make_text(seed, 20) for seed in range(5)]
    cases = {
        make_text(1, 50): [],
        make_text(1, 49): ["too_short"],
        f"{make_text(1, 25)} {make_text(2, 50)} {make_text(1, 25)}": [],
        f"{make_text(1, 25)} {make_text(2, 49)} {make_text(1, 25)}": [
            "repeated_phrases"
        ],
        " ".join(
            word * 4 if len(word) > 3 else word for word in make_text(1, 60).split()
        ): ["word_length"],
        make_text(1, 60) + "#" * 7: ["symbols"],
        make_text(1, 60).replace(" ", "x "): ["few_stop_words"],
        make_text(1, 60) + "\nmenu" * 4: ["duplicate_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["trailing_off_lines"],
    }
    assert broken(spark, cases) == list(cases.values())


def test_stop_word_rule_applies_only_to_supported_languages(spark):
    latin = make_text(1, 60).replace(" ", "x ")
    cyrillic = latin.translate(
        str.maketrans("abcdefghilmnoprstuéx", "абцдефгхилмнопрстуёя")
    )
    rows = [
        (cyrillic, "en"),
        (cyrillic, None),
        (latin, "pl"),
        (latin, "en-GB"),
        (latin, None),
    ]
    docs = make_df(spark, rows, "text string, lang string")
    assert collect_sorted(filter_by_quality(docs)) == sorted(rows[:3], key=repr)
    assert filter_by_quality(docs, stop_words=["абцдефгхилмнопрстуёя"]).isEmpty()


def test_custom_rules_replace_defaults(spark):
    assert broken(
        spark, ["a b", "a b c", None], rules=[QualityRule("long", "n_words", most=2)]
    ) == [[], ["long"], []]
    assert broken(spark, [None], rules=[]) == [[]]


def test_filter_preserves_schema_and_avoids_python_udfs_and_shuffles(spark, capsys):
    docs = documents(spark, make_edge_case_documents())
    filtered_df = filter_by_quality(docs)
    assert filtered_df.schema == docs.schema
    assert [row.doc_id for row in filtered_df.collect()] == [
        5,
        5,
        6,
        7,
        8,
        8,
        None,
        None,
        -9,
        2**62,
    ]
    assert filter_by_quality(documents(spark, [])).isEmpty()
    filtered_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
