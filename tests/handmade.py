"""Small synthetic source tables covering edge cases and skewed keys.

One user, one business and one review text each account for about a third of the reviews, and one review ID
has hundreds of duplicates. Timestamps cluster around the trailing window boundaries.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starsift.quality.starter import build_default_rules
from starsift.signals.starter import build_default_catalog
from starsift.sources.schemas import BUSINESS, CHECKIN, REVIEW, TIP, USER
from tests.rows import NOON, make_control_df, make_raw_df

BUSINESS_IDS = [f"b{i}" for i in range(12)]
USER_IDS = [f"u{i}" for i in range(40)]

EDGE_CASE_STARS = [
    None,
    "",
    "five",
    "4,5",
    "6.0",
    "0.99",
    "-1",
    " 4 ",
    "+2",
    "3.",
    ".5",
    "1e0",
    "4\n",
    "٣",
    "NaN",
    "3.125",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2021-02-30",
    "2021-02-28 24:00:00",
    "2021-02-28 23:59:60",
    "31/12/2020",
    "2021-2-3",
    "0000-01-01",
    "2021-03-14 02:30:00",
    " 2020-02-29 ",
    "2021-06-01T08:00:00",
    "2021-06-01 08:00:00Z",
    "2021-06-01 08:00",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\n",
    " Good\tFOOD ",
    "good  food",
    "good food\n",
    "good food",
    "good\x0b\x0cfood",
    '"quoted" \\ / \x01\x1f\x7f',
    "Crème BRÛLÉE 🌶",
    "𝒜good goodness, bad_menu 4price",
    "rude staff " * 500,
]
EDGE_CASE_VOTES = [
    None,
    "",
    "-1",
    "+3",
    " 7 ",
    "n/a",
    "1.0",
    "9223372036854775807",
    "9223372036854775808",
]
EDGE_CASE_LISTS = [None, "", "  ", "None", "a, b,,a", "a,\t b ,", " 2019"]
WORDS = (
    "the food was good bad and the service rude lovely price music item visit".split()
)
DUPLICATE_REVIEW_TEXT = "An excellent place, I tell everyone to go there at once"


def write_tables(spark: SparkSession, data_dir: Path) -> None:
    rng = random.Random(7)
    rules_df, versions_df = build_default_catalog(spark, NOON)
    # These raw tables bypass ingestion, so they have only three of the lineage columns the rules require.
    entity_sql = r"regexp_extract(predicate_sql, r'source_entity = \S+', 0)"
    lineage_sql = (
        f"'source_file IS NOT NULL AND ingested_at IS NOT NULL AND ' || {entity_sql}"
    )
    predicate = F.expr(
        f"if(dq_dimension = 'trazabilidad', {lineage_sql}, predicate_sql)"
    )
    quality_rules_df = build_default_rules(spark).withColumn("predicate_sql", predicate)
    tables = {
        "raw_reviews": make_raw_df(spark, REVIEW, _reviews(rng)),
        "raw_businesses": make_raw_df(spark, BUSINESS, _make_businesses(rng)),
        "raw_users": make_raw_df(spark, USER, _make_users(rng)),
        "raw_tips": make_raw_df(spark, TIP, _make_tips(rng)),
        "raw_checkins": make_raw_df(spark, CHECKIN, _make_checkins()),
        "signal_rules": rules_df.union(
            make_control_df(
                spark, "signal_rules", [{"rule_id": "R008", "active_flag": False}]
            )
        ),
        "signal_rule_versions": versions_df.union(
            make_control_df(
                spark, "signal_rule_versions", _make_edge_case_rule_versions()
            )
        ),
        "dq_rules": quality_rules_df.union(
            make_control_df(spark, "dq_rules", _make_edge_case_quality_rules())
        ),
        "dq_results": make_control_df(
            spark, "dq_results", _make_quality_results(rng, quality_rules_df.collect())
        ),
        "evaluation_runs": make_control_df(
            spark, "evaluation_runs", _make_evaluation_runs(rng)
        ),
        "data_dictionary": make_control_df(
            spark, "data_dictionary", _make_data_dictionary(rng)
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")


def _reviews(rng: random.Random) -> list[dict]:
    def sample_skewed(hot_value: str, other_values: list) -> str:
        return hot_value if rng.random() < 0.36 else rng.choice(other_values)

    reviews = []
    for i in range(900):
        day = datetime(rng.choice([2018, 2019, 2021, 2022]), 3, 1) + timedelta(
            days=rng.choice([0, 0, 0, *range(9)])
        )
        posted_at = day + timedelta(
            seconds=rng.choice([0, 0, 1, 1799, 1800, 1801, 3600, 3601, 84600, 86399])
        )
        reviews.append(
            {
                "review_id": f"r{i}",
                "user_id": sample_skewed("u0", [*USER_IDS, "stranger", None]),
                "business_id": sample_skewed("b0", BUSINESS_IDS),
                "stars": rng.choice(["1", "2.0", "4.5", "5.0"]),
                "review_text": sample_skewed(
                    DUPLICATE_REVIEW_TEXT, [" ".join(rng.choices(WORDS, k=6))]
                ),
                "posted_at": str(posted_at),
                "useful": rng.choice(EDGE_CASE_VOTES),
                "funny": "0",
                "ingested_at": NOON - timedelta(days=rng.choice([0, 400])),
            }
        )
    edge_cases = {
        "stars": EDGE_CASE_STARS,
        "posted_at": EDGE_CASE_TIMESTAMPS,
        "review_text": EDGE_CASE_TEXTS * 2,
    }
    edge_cases |= {
        "review_id": [None, None, "", "R1"],
        "business_id": [None, "gone", "B0"],
        "user_id": ["", "U0"],
    }
    for column, values in edge_cases.items():
        for value in values:
            reviews.append(
                rng.choice(reviews[:900])
                | {"review_id": f"odd{len(reviews)}", column: value}
            )
    reviews += [reviews[0] | {"source_file": f"file-{i % 2}"} for i in range(260)]
    reviews += [
        reviews[revision % 12]
        | {"stars": rng.choice(["3", "zero"]), "cool": str(revision)}
        for revision in range(40)
    ]
    rng.shuffle(reviews)
    return reviews


def _make_businesses(rng: random.Random) -> list[dict]:
    attributes = [None, {}, {"wifi": "free"}, {"accepts_cards": "True"}]
    businesses = [
        {
            "business_id": business_id,
            "business_name": rng.choice(
                [" Café Uno ", "CAFÉ DOS", "Cafe Tres", "", None]
            ),
            "city": rng.choice(
                ["Port Veldrana", " PORT veldrana ", "o'hare  on-sea", "éze", "", None]
            ),
            "state_code": rng.choice([" zk", "ZK", "qa", None]),
            "stars": rng.choice([None, 0.0, 1.5, 4.5, 5.0, 7.5]),
            "review_count": rng.choice([None, -1, 3]),
            "is_open": rng.choice([None, 0, 1, 2]),
            "categories": rng.choice(EDGE_CASE_LISTS),
        }
        for business_id in [*BUSINESS_IDS, *BUSINESS_IDS[:6], "unreviewed", None, None]
    ]
    businesses += [
        row | {"business_attributes": value}
        for row in businesses[4:9]
        for value in attributes[:2]
    ]
    return businesses + [
        businesses[9] | {"business_attributes": value} for value in attributes
    ]


def _make_users(rng: random.Random) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "user_name": rng.choice([None, "", " ", " Ana ", "émile", "𝒜da"]),
            "member_since": rng.choice(
                ["2019-02-01 23:59:59", "2021-03-02", rng.choice(EDGE_CASE_TIMESTAMPS)]
            ),
            "review_count": rng.choice([None, 1, 2]),
            "fans": rng.choice([None, 4]),
            "elite": rng.choice(EDGE_CASE_LISTS),
            "friends": rng.choice(EDGE_CASE_LISTS),
        }
        for user_id in [*USER_IDS[:-3], *USER_IDS[:10], *["u0"] * 20, "silent", None]
    ]


def _make_tips(rng: random.Random) -> list[dict]:
    tips = [
        {
            "user_id": rng.choice(["u1", "", None]),
            "business_id": rng.choice(["b0", "b0", "gone", None]),
            "tip_text": rng.choice(["go", " go", "", None]),
            "posted_at": rng.choice(EDGE_CASE_TIMESTAMPS),
            "compliment_count": rng.choice([None, 0, 2]),
        }
        for _ in range(200)
    ]
    return [*tips, tips[0] | {"source_entity": "review"}]


def _make_checkins() -> list[dict]:
    bulk_timestamps = ", ".join(
        str(datetime(2020, 1, 1) + timedelta(minutes=7 * i)) for i in range(4_100)
    )
    timestamp_lists = [
        None,
        "",
        "2020-01-01 00:00:00,2020-01-01 00:00:00,",
        ",\t".join(filter(None, EDGE_CASE_TIMESTAMPS)),
    ]
    edge_case_rows = [
        {"business_id": business_id, "checkin_times": times}
        for business_id in ["b0", "gone", None]
        for times in timestamp_lists
    ]
    return [{"business_id": "b0", "checkin_times": bulk_timestamps}, *edge_case_rows]


def _make_edge_case_rule_versions() -> list[dict]:
    json_strings = [
        None,
        "",
        " ",
        "[1]",
        "7",
        '{"a": 1} and more',
        '{"a":',
        "{'a': 1}",
        "null",
        '\n{"a": {"b": 2}}\t',
    ]
    return [
        {
            "rule_version_id": f"draft-{i}",
            "rule_id": "R001" if i else "R999",
            "parameters_json": parameters_json,
            "weight": 0.5,
            "version_status": "DRAFT",
        }
        for i, parameters_json in enumerate(json_strings)
    ]


def _make_edge_case_quality_rules() -> list[dict]:
    gold_defaults = {
        "layer": " Gold",
        "dq_dimension": "VALIDEZ ",
        "criticality": "Alta ",
        "threshold_pct": 0.0,
    }
    return [
        {"rule_id": "DQ-001"},
        gold_defaults
        | {"rule_id": "DQ-GD-001\n", "rule_type": " uniqueness", "target_column": "*"},
        gold_defaults
        | {
            "rule_id": "DQ-GD-002",
            "rule_type": "Condition",
            "predicate_sql": "  ",
            "threshold_pct": 100.5,
        },
    ]


def _make_quality_results(rng: random.Random, rules: list) -> list[dict]:
    results = []
    for i in range(14):
        layer = ["bronze", "silver"][i % 2]
        rule_ids = [rule.rule_id for rule in rules if rule.layer == layer]
        for rule_id in rng.choice(
            [rule_ids, rule_ids, rule_ids[:5], [*rule_ids, "DQ-XX-001"], rule_ids * 2]
        ):
            results.append(
                {
                    "execution_id": f"e{i // 2}",
                    "executed_at": NOON
                    + timedelta(days=6 * (i // 4), seconds=rng.choice([0, 0, 5])),
                    "rule_id": rule_id,
                    "layer": rng.choice([layer, layer.upper()]),
                    "dq_dimension": rng.choice(["validez", "Validez", None]),
                    "criticality": rng.choice(["ALTA", "media", "baja", None]),
                    "total_rows": 9,
                    "ok_rows": 9,
                    "error_rows": rng.choice([0, 0, 1]),
                    "compliance_pct": rng.choice([100.0, 99.99, 93.31, 0.01]),
                    "passed": rng.random() > 0.05,
                }
            )
    return [*results, results[0] | {"layer": "gold"}]


def _make_evaluation_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "evaluation_run_id": f"earlier-{i}",
            "job_name": "signal_evaluation",
            "job_version": "3.0.0",
            "started_at": NOON
            + timedelta(
                days=rng.choice([-1, 0, 0, 3, 6, 12]), seconds=rng.choice([4, 5, 6])
            ),
            "execution_status": rng.choice(
                ["SUCCESS", "SUCCESS", "SUCCESS", "success", "FAILED", "RUNNING"]
            ),
        }
        for i in range(40)
    ]


def _make_data_dictionary(rng: random.Random) -> list[dict]:
    physical_names = [
        f"lake.bronze.raw_reviews.{column}"
        for column in ("user_id", "review_text", "stars", "Stars", "gone")
    ]
    physical_names += [
        "lake.bronze.raw_businesses.opening_hours",
        "lake.gov.dq_rules.layer",
        "stars",
        None,
    ]
    return [
        {
            "physical_name": rng.choice(physical_names),
            "business_term": rng.choice(
                [None, "Review", "review", "Checkin count", "Author"]
            ),
            "business_description": rng.choice(
                [None, " \n", 'The sender\'s "own" text \\ 100%', "Änother\nline"]
            ),
            "data_domain": rng.choice([None, "content", "identity"]),
            "quality_rules": rng.choice(
                [
                    None,
                    "DQ-SL-001, again DQ-SL-001",
                    "xDQ-0071 dq-sl-002 DQ-S-003 DQ-001",
                ]
            ),
            "related_terms": rng.choice([None, "Review"]),
            "data_owner": rng.choice([None, "someone"]),
            "sensitivity": rng.choice(
                [None, "\t", " Restricted (personal)", "CONFIDENTIAL", "internal\tuse"]
            ),
            "updated_on": rng.choice([None, date(2024, 1, 1), date(2024, 2, 1)]),
        }
        for _ in range(50)
    ]
