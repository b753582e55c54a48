import hashlib
import json
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from starsift.functions import hashing, numbers, text, times
from starsift.sources.frames import create_local_dataframe
from tests.compare import records


def evaluate_expression(spark, expression, texts):
    df = create_local_dataframe(
        spark, [(value,) for value in texts], "text string"
    ).withColumn("result", expression)
    return {row["text"]: row["result"] for row in records(df)}


def assert_evaluates_to(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_parses_timestamps_strictly_as_utc(spark):
    invalid_inputs = [
        None,
        "",
        "2021-02-30",
        "2021-2-3",
        "2021-01-01 24:00:00",
        "2021-01-01 10:00",
        "2021-01-01\n",
        "2021",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        " 2020-02-29 ": datetime(2020, 2, 29, tzinfo=UTC),
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30, tzinfo=UTC),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    assert_evaluates_to(spark, times.parse_time("text"), expected)


def test_parses_numbers_strictly(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "4,5", "1e0", "3.", ".5", "NaN", "5d", "4\n"]
    )
    assert_evaluates_to(
        spark,
        numbers.parse_number("text"),
        invalid_cases | {" +4.50 ": 4.5, "-1": -1.0},
    )
    assert_evaluates_to(
        spark,
        numbers.parse_integer("text"),
        invalid_cases | {" +4 ": 4, "1.0": None, str(2**63): None},
    )


def test_ratio_rounds_exact_value_half_away_from_zero(spark):
    pairs = [
        (amount, count)
        for amount in (-29, -1, 0, 1, 29, 201, 10**13 + 5)
        for count in (3, 8, 200, 1000)
    ]
    df = create_local_dataframe(spark, [*pairs, (1, 0)], "amount bigint, count bigint")
    actual = {
        (a, n): ratio
        for a, n, ratio in df.select("*", numbers.ratio("amount", "count", 2)).collect()
    }
    expected = {
        (a, n): float((Decimal(a) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, n in pairs
    }
    assert actual == expected | {(1, 0): None}


def test_exact_mean_rounds_half_up_despite_floating_point_error(spark):
    df = create_local_dataframe(spark, [(1.0,), (1.01,), (None,)], "value double")
    assert df.select(numbers.exact_mean("value", 2, 2)).first()[0] == 1.01


def test_text_normalization_changes_only_case_and_whitespace(spark):
    expected = {
        " A  b\t\vC ": "a b c",
        "\nÉ\r\n": " é ",
        "a b": "a b",
        "ΟΔΟΣ": "οδος",
        "  ": "",
        None: None,
    }
    assert_evaluates_to(spark, text.normalized("text"), expected)


def test_sql_literal_round_trips_special_characters(spark):
    for value in ["it's", "back\\slash\\", '"{braces}"', "line\nbreak", "100\\%"]:
        assert spark.range(1).selectExpr(text.literal(value)).first()[0] == value


def test_checksum_distinguishes_null_from_empty_string(spark):
    texts = [None, "", 'é/"\\\n']
    json_records = [
        json.dumps({"text": value}, ensure_ascii=False, separators=(",", ":"))
        for value in texts
    ]
    expected = {
        value: hashlib.sha256(record.encode()).hexdigest()
        for value, record in zip(texts, json_records)
    }
    assert_evaluates_to(spark, hashing.record_checksum(["text"]), expected)


def test_secret_changes_pseudonyms(spark):
    unsalted, salted = (
        evaluate_expression(spark, hashing.pseudonymize("text", secret), ["u1", None])
        for secret in ("", "made up")
    )
    assert unsalted == {"u1": "u_" + hashlib.sha256(b"u1").hexdigest()[:10], None: None}
    assert salted["u1"] != unsalted["u1"] and salted[None] is None
