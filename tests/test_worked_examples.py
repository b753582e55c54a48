"""Tests with hand-calculated expected results, to catch logic errors that the code shares with the SQL."""

import hashlib
from datetime import UTC, date, datetime, timedelta

from starsift.bronze.checks import report_duplicate_keys
from starsift.gold import kpis, star
from starsift.quality import history, profiling
from starsift.risk import reports
from starsift.risk.scoring import classify_risk
from starsift.serving import access, rankings, trends
from starsift.signals.drafts import detect_cross_business_text
from starsift.silver import entities
from starsift.sources.frames import create_local_dataframe
from starsift.sources.schemas import BUSINESS, CHECKIN, REVIEW, TIP, USER
from tests.rows import NOON, make_control_df, make_raw_df, values


def collect_rows(df):
    return values(df, *df.columns)


def risk(spark, *groups):
    """Build a risk DataFrame from (business ID, date, review count, triggered rules) tuples, scoring 0.2 per rule."""
    reviews = [
        (business_id, date.fromisoformat(day), rules.split())
        for business_id, day, count, rules in groups
        for _ in range(count)
    ]
    rows = [
        (
            f"r{index:03d}",
            *review,
            len(review[2]),
            round(0.2 * len(review[2]), 1),
            index % 3,
        )
        for index, review in enumerate(reviews)
    ]
    base_schema = "review_id string, business_id string, review_date date, signal_rules array<string>"
    return classify_risk(
        create_local_dataframe(
            spark,
            rows,
            f"{base_schema}, signal_count int, weighted_risk_score double, user_reviews_30m int",
        )
    )


def at(offset_hours):
    return NOON + timedelta(hours=offset_hours)


def make_quality_results(spark, *results):
    """Build dq_results from (execution ID, hour offset, layer, rule ID, criticality, errors per 100 rows, passed)."""
    columns = (
        "execution_id",
        "executed_at",
        "layer",
        "rule_id",
        "criticality",
        "error_rows",
        "passed",
    )
    rows = (
        dict(zip(columns, result))
        | {"executed_at": at(result[1]), "compliance_pct": 100.0 - result[5]}
        for result in results
    )
    return make_control_df(
        spark,
        "dq_results",
        ({"total_rows": 100, "threshold_pct": 95.0} | row for row in rows),
    )


def test_certify_runs_covers_all_statuses_and_execution_fallback(spark):
    results_df = make_quality_results(
        spark,
        ("b1", 1, "Bronze", "x", "alta", 0, True),
        ("s1", 2, "silver", "x", "alta", 3, True),
        ("b2", 4, "bronze", "x", "alta", 9, False),
        ("s2", 6, "silver", "x", "media", 9, False),
        ("s3", 6, "SILVER", "x", "Alta", 9, False),
    )
    run_specs = [
        (1, "SUCCESS"),
        (2, "SUCCESS"),
        (3, "FAILED"),
        (5, "SUCCESS"),
        (7, "SUCCESS"),
    ]
    runs = [
        {
            "evaluation_run_id": str(hour),
            "started_at": at(hour),
            "execution_status": status,
        }
        for hour, status in run_specs
    ]
    assert collect_rows(
        history.certify_runs(
            make_control_df(spark, "evaluation_runs", runs), results_df
        )
    ) == [
        ("1", "b1", "s3", False, 1, 0, "NO_VERIFICABLE"),
        ("2", "b1", "s1", True, 0, 0, "CERTIFICADA"),
        ("3", "b1", "s1", True, 0, 0, "NO_CERTIFICADA"),
        ("5", "b2", "s1", True, 0, 1, "CON_OBSERVACIONES"),
        ("7", "b2", "s3", True, 1, 1, "NO_CERTIFICADA"),
    ]


def test_reports_open_findings_and_rule_history(spark):
    results_df = make_quality_results(
        spark,
        ("old", 1, "silver", "a", "alta", 50, False),
        ("old", 1, "silver", "b", "baja", 0, True),
        ("new", 2, "Silver", "a", "ALTA", 10, False),
        ("new", 2, "silver", "b", "baja", 20, False),
        ("new", 2, "silver", "c", "alta", 1, True),
        ("new", 2, "silver", "d", "alta", 0, True),
    )
    findings_df = history.get_open_findings(
        results_df,
        make_control_df(spark, "dq_rules", [{"rule_id": "a", "description": "first"}]),
    )
    assert values(findings_df, "rule_id", "description", "dq_state", "urgency") == [
        ("a", "first", "FAIL", 1),
        ("b", None, "FAIL", 2),
        ("c", None, "WARNING", 3),
    ]
    assert collect_rows(history.summarize_rule_history(results_df))[:2] == [
        ("silver", "a", 2, 2, 100, 50, "new", 90, 95),
        ("silver", "b", 2, 1, 50, 80, "new", 80, 95),
    ]


def test_year_change_skips_low_volume_years_and_includes_latest_year_from_december(
    spark,
):
    base_groups = [
        ("a", "2019-05-01", 9, ""),
        ("a", "2019-05-01", 1, "R1"),
        ("a", "2020-05-01", 9, "R1"),
    ]
    base_groups += [
        ("a", "2022-05-01", 8, ""),
        ("a", "2022-05-01", 4, "R1"),
        ("a", "2023-01-01", 10, "R1"),
    ]
    assert collect_rows(
        trends.compute_business_year_change(
            risk(spark, *base_groups, ("b", "2023-11-30", 1, ""))
        )
    ) == [("a", 2022, 2019, 33.33, 10, 23.33)]
    assert collect_rows(
        trends.compute_business_year_change(
            risk(spark, *base_groups, ("b", "2023-12-01", 1, ""))
        )
    ) == [("a", 2023, 2022, 100, 33.33, 66.67)]


def test_business_trend_includes_all_platform_years(spark):
    risk_df = risk(
        spark,
        ("b", "2019-01-01", 2, ""),
        ("a", "2020-01-01", 1, "R1 R2"),
        ("b", "2020-01-01", 2, ""),
        ("b", "2022-01-01", 1, "R1"),
    )
    assert collect_rows(
        trends.business_year_trend(
            risk_df, risk_df.filter("business_id = 'a'"), kpis.by_day(risk_df)
        )
    ) == [
        ("a", 2019, 0, 0, 0, None, 0, False),
        ("a", 2020, 1, 1, 1, 100, 33.33, True),
        ("a", 2021, 0, 0, 0, None, None, True),
        ("a", 2022, 0, 0, 0, None, 100, True),
    ]


def test_monthly_rollup_weights_by_review_count_and_recent_days_fill_gaps(spark):
    daily_df = kpis.by_day(
        risk(
            spark,
            ("a", "2023-12-31", 1, "R1"),
            ("a", "2024-02-27", 31, ""),
            ("a", "2024-02-29", 1, "R1 R2 R3"),
        )
    )
    assert collect_rows(trends.roll_up_monthly(daily_df)) == [
        ("2023-12", 1, 1, 0, 0, 100, 0, 0.2, 2),
        ("2024-02", 32, 1, 1, 1, 3.13, 3.13, 0.0188, 1),
    ]
    assert values(
        trends.get_recent_days(daily_df, 3),
        "review_date",
        "reviews_evaluated",
        "signal_rate_pct",
    ) == [
        (date(2024, 2, 27), 31, 0),
        (date(2024, 2, 28), 0, None),
        (date(2024, 2, 29), 1, 100),
    ]


def test_rankings_break_ties_by_lowest_id_and_kpis_aggregate_by_state(spark):
    groups = [
        ("b", 1, "R1 R2"),
        ("a", 1, "R1 R2"),
        ("Z", 1, "R1 R2"),
        ("c", 3, "R1"),
        ("d", 4, "R1"),
        ("e", 3, "R1"),
    ]
    business_rows = [
        (name, name, None, "NV" if name in "abc" else None) for name, *_ in groups
    ]
    businesses_df = create_local_dataframe(
        spark,
        business_rows,
        "business_id string, business_name string, city string, state_code string",
    )
    kpis_df = kpis.by_business(
        risk(spark, *((name, "2024-01-01", *rest) for name, *rest in groups)),
        businesses_df,
    )
    assert values(
        rankings.top_businesses(kpis_df, 2, 3),
        "business_id",
        "investigation_rank",
        "rate_rank",
    ) == [
        ("Z", 1, None),
        ("a", 2, None),
        ("c", None, 2),
        ("d", None, 1),
    ]
    assert values(
        rankings.rank_businesses_by_metric(kpis_df, "signal_rate_pct", 4, 3),
        "metric_rank",
        "business_id",
    ) == list(enumerate("cdeZ", 1))
    assert collect_rows(kpis.by_state(kpis_df)) == [
        (None, 8, 8, 1, 100, 12.5),
        ("NV", 5, 5, 2, 100, 40),
    ]


def test_reports_rule_overlap_risk_distribution_and_evidence_samples(spark):
    risk_df = risk(
        spark,
        *(
            ("a", "2024-01-01", *group)
            for group in [(1, "R2"), (2, "R1 R2"), (1, "R1 R2 R3"), (2, "")]
        ),
    )
    assert collect_rows(
        rankings.rule_cooccurrence(risk_df).filter("rule_a != rule_b")
    ) == [
        ("R1", "R2", 3, 100, 75, 0.75),
        ("R1", "R3", 1, 33.33, 100, 0.3333),
        ("R2", "R3", 1, 25, 100, 0.25),
    ]
    assert collect_rows(rankings.rule_combinations(risk_df, 2)) == [
        ("R1 + R2", 1, 2, 2, 2),
        ("R1 + R2 + R3", 2, 3, 1, 1),
    ]
    assert collect_rows(
        reports.compute_risk_distribution(risk_df)
        .filter("breakdown = 'signal_level'")
        .drop("breakdown")
    ) == [
        ("HIGH", 1, 1, 0.6),
        ("LOW", 3, 1, 0.2),
        ("MEDIUM", 2, 2, 0.4),
        ("NONE", 4, 2, 0),
    ]
    samples = values(
        reports.select_evidence_samples(risk_df, 2),
        "sample_name",
        "sample_rank",
        "review_id",
    )
    assert [review_id for *_, review_id in samples] == [
        "r002",
        "r005",
        "r003",
        "r001",
        "r003",
        "r001",
        "r001",
        "r002",
    ]


def test_search_is_accent_sensitive_case_insensitive_and_public_queue_hashes_user_ids(
    spark,
):
    name_expr = "array('Café Uno', 'CAFE DOS', NULL, 'Gran CAFÉ 100%')[int(right(review_id, 1))] AS business_name"
    extra_exprs = (
        name_expr,
        "'R001' AS signal_rules_csv",
        "'u' AS user_id",
        "'c' AS city",
        "1D AS stars",
    )
    text_expr = "repeat('🙂', 201) AS review_text"
    queue_df = risk(
        spark, ("a", "2024-01-01", 3, "R1 R2"), ("a", "2024-01-01", 1, "R1 R2 R3")
    ).selectExpr("*", *extra_exprs, text_expr)

    def search(*args):
        return values(
            access.search_queue(queue_df, *args),
            "result_rank",
            "review_id",
            "total_matches",
        )

    assert search(" CAFÉ ") == [(1, "r003", 2), (2, "r000", 2)] and search(
        "café", "P2"
    ) == [(1, "r000", 1)]
    assert search("%") == [(1, "r003", 1)] and search("r001", None, 2) == [
        (1, "r003", 4),
        (2, "r000", 4),
    ]
    expected_user_hash = "u_" + hashlib.sha256(b"u").hexdigest()[:10]
    assert values(
        access.public_queue(queue_df, 1), "review_id", "user_hash", "text_preview"
    ) == [("r003", expected_user_hash, "🙂" * 200)]


def test_date_dimension_and_monthly_ratings_use_utc_dates(spark):
    feb_28_ts = datetime(2024, 2, 28, 23, 59, tzinfo=UTC)
    mar_1_ts = datetime(2024, 3, 1, tzinfo=UTC)
    review_rows = [
        ("a", "u", 5.0, feb_28_ts),
        ("a", "u", 4.0, feb_28_ts),
        ("a", None, 4.0, feb_28_ts),
        ("b", "v", 1.0, feb_28_ts),
        ("a", "v", 2.0, mar_1_ts),
    ]
    reviews_df = create_local_dataframe(
        spark,
        review_rows,
        "business_id string, user_id string, stars double, review_ts timestamp",
    )
    assert collect_rows(star.dim_date(reviews_df)) == [
        (date(2024, 2, 28), 2024, 1, 2, 28, 4),
        (date(2024, 2, 29), 2024, 1, 2, 29, 5),
        (date(2024, 3, 1), 2024, 1, 3, 1, 6),
    ]
    monthly_df = kpis.by_business_month(reviews_df, make_raw_df(spark, BUSINESS, []))
    assert values(
        monthly_df, "business_id", "reviews", "avg_stars", "distinct_users"
    ) == [("a", 1, 2, 1), ("a", 3, 4.33, 1), ("b", 1, 1, 1)]
    assert collect_rows(kpis.rating_by_month(monthly_df)) == [
        (date(2024, 2, 1), 2, 4, 2.67),
        (date(2024, 3, 1), 1, 1, 2),
    ]


def test_tips_deduplicate_only_exact_matches_and_checkins_explode_to_events(spark):
    tip = {"user_id": "u", "tip_text": "go", "posted_at": "2024-10-01T12:00:00"}
    tips_df = entities.tips(
        make_raw_df(
            spark,
            TIP,
            [
                tip,
                tip | {"compliment_count": 2},
                tip | {"tip_text": " go", "posted_at": "soon"},
            ],
        )
    )
    assert values(tips_df, "tip_ts", "tip_text", "compliment_count", "tip_id") == [
        (None, "go", None, hashlib.sha256(b"u||||soon|| go").hexdigest()),
        (
            NOON.astimezone().replace(tzinfo=None),
            "go",
            2,
            hashlib.sha256(b"u||||2024-10-01T12:00:00||go").hexdigest(),
        ),
    ]
    checkin_times = {"a": "1970-01-02,  1970-01-02, 1970-02-30,", "b": "", "c": None}
    checkins_df = entities.checkin_events(
        make_raw_df(
            spark,
            CHECKIN,
            (
                {"business_id": business_id, "checkin_times": times}
                for business_id, times in checkin_times.items()
            ),
        )
    )
    assert collect_rows(
        checkins_df.selectExpr("business_id", "unix_seconds(checkin_ts) AS at")
    ) == [
        ("a", None),
        ("a", None),
        ("a", 86_400),
        ("a", 86_400),
        ("b", None),
    ]


def test_profiling_counts_nulls_and_duplicates(spark):
    rows = [("a", ""), ("a", ""), ("a", None), ("A", None), (None, None), (None, "x")]
    tables = {"t": create_local_dataframe(spark, rows, "own_id string, note string")}
    assert collect_rows(profiling.profile_nulls(tables)) == [
        ("t", "note", False, 3, 50, 50, "CRÍTICO", 1),
        ("t", "own_id", True, 2, 33.33, 66.67, "ALTO", 2),
    ]
    assert collect_rows(profiling.profile_duplicates(tables)) == [
        ("t", 6, 2, 1, 3, 16.67, 58.34)
    ]


def test_duplicate_key_report_distinguishes_identical_and_conflicting_records(spark):
    reviews = [
        {"review_id": "r"},
        {"review_id": "r", "source_file": "later"},
        {"review_id": "R"},
        {},
        {},
    ]
    users = [{"user_id": "u", "fans": fans} for fans in (1, 1, None)]
    tables = {
        entity.table: make_raw_df(spark, entity, rows)
        for entity, rows in ((REVIEW, reviews), (USER, users), (BUSINESS, []))
    }
    assert collect_rows(report_duplicate_keys(tables)) == [
        ("raw_reviews", "r", 2, 1),
        ("raw_users", "u", 3, 2),
    ]


def test_cross_business_rule_requires_same_user_and_text_across_two_businesses(spark):
    rows = [
        ("1", "u", "a", "x"),
        ("2", "u", "b", "x"),
        ("3", "v", "a", "x"),
        ("4", "v", "a", "x"),
        ("5", None, "b", "x"),
    ]
    reviews_df = create_local_dataframe(
        spark,
        rows,
        "review_id string, user_id string, business_id string, normalized_text_hash string",
    )
    assert collect_rows(detect_cross_business_text(reviews_df)) == [
        ("1", 2, 2, "SIGNAL"),
        ("2", 2, 2, "SIGNAL"),
        ("3", 2, 1, "NO_SIGNAL"),
        ("4", 2, 1, "NO_SIGNAL"),
        ("5", None, None, "NOT_EVALUABLE"),
    ]
