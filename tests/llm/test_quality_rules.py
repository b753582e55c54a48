import re
from collections import Counter

from pyspark.sql import functions as F

from starsift.definitions import SqlDefinitions
from starsift.llm import queries
from starsift.llm.quality_rules import (
    BASE_METRICS,
    Rule,
    add_quality_metrics,
    filter_by_quality,
    order_rules_by_efficiency,
    plan_cascade,
)
from tests.compare import assert_same_rows, connect_duckdb, fetch_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    make_random_text,
    with_extra_columns,
)
from tests.rows import values

VALID_TEXT = make_random_text(120, 1)
# Synthetic texts, each designed to fail one rule.
INVALID_TEXTS = [
    make_random_text(49, 2),
    f"{make_random_text(40, 3)} {make_random_text(40, 3)}",
    " ".join(word * 5 for word in VALID_TEXT.split()),
    VALID_TEXT.replace(" ", "# "),
    "".join(f"{word}\nmenu\nmenu\n" for word in VALID_TEXT.split()),
    VALID_TEXT.upper(),
    " ".join(map(str, range(1000, 1100))),
]


def compute_text_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *INVALID_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \n \nx\nx \n",
        make_random_text(200_000, 4),
        "ab " * 50_000,
    ]
    actual = values(
        add_quality_metrics(documents(spark, texts)), "doc_id", *BASE_METRICS
    )
    assert actual == [
        (doc_id, *compute_text_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_report_matches_sql_without_python_udfs_or_shuffles(spark, sample_dir, capsys):
    report_df = queries.quality_rule_report(spark, sample_dir)
    assert_same_rows(
        report_df,
        fetch_records(
            connect_duckdb(sample_dir), SqlDefinitions().sql("quality_rule_report")
        ),
    )
    report_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_filter_rejects_invalid_texts_and_preserves_duplicates_and_null_ids(spark):
    rows = [
        *enumerate([*INVALID_TEXTS, None, ""]),
        (20, VALID_TEXT),
        (20, VALID_TEXT),
        (None, make_random_text(50, 5)),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "kept", "n_words", "words"
    )
    valid_df = filter_by_quality(docs_df)
    assert valid_df.columns == docs_df.columns and values(
        valid_df, "doc_id", "kept"
    ) == [(None, "x"), (20, "x"), (20, "x")]
    report_df = add_quality_metrics(docs_df)
    assert values(report_df.filter("kept"), "doc_id") == [None, 20, 20]
    assert values(report_df.filter("base_failed"), "doc_id") == [0, 1, 7, 8]


def test_empty_input(spark):
    assert (
        filter_by_quality(documents(spark, [])).isEmpty()
        and add_quality_metrics(documents(spark, [])).isEmpty()
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcome_counts = {
        (True, True, False, False): 60,
        (False, False, True, False): 10,
        (False,) * 4: 30,
    }
    assert order_rules_by_efficiency(outcome_counts, [3.0, 2.0, 1.0, 0.5]) == [
        1,
        2,
        3,
        0,
    ]


def test_plan_cascade_orders_selective_rule_first(spark):
    noop_rule = Rule("idle", lambda metric: metric("n_repeat_words") < 0)
    selective_rule = Rule("busy", lambda metric: metric("n_words") < 50)
    assert plan_cascade(
        documents(spark, ["short", VALID_TEXT]), [noop_rule, selective_rule]
    ) == [selective_rule, noop_rule]


def test_cascade_short_circuits_after_rejection(spark, monkeypatch):
    monkeypatch.setattr(
        "starsift.llm.quality_rules.plan_cascade", lambda docs, rules, text: rules
    )
    assertion_rule = Rule(
        "trap", lambda metric: F.assert_true(metric("n_words") >= 50).isNotNull()
    )
    rules = [Rule("short", lambda metric: metric("n_words") < 50), assertion_rule]
    assert values(
        filter_by_quality(documents(spark, ["short", VALID_TEXT]), rules), "doc_id"
    ) == [1]
