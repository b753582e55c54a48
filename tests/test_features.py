import pytest

from starsift.features import behaviour
from starsift.operators.skew import MIN_ROWS_SETTING, NO_HOT_KEYS, HotKeys
from starsift.sources.frames import create_local_dataframe
from starsift.sources.scratch import materialize
from tests.rows import settings, values


@pytest.mark.parametrize(("min_rows", "is_hot"), [("20", True), ("250", False)])
def test_spike_and_text_features_match_standalone_transforms(spark, min_rows, is_hot):
    reviews = spark.range(90).selectExpr(
        "string(id) AS review_id",
        "string(id % 30) AS user_id",
        "3D AS stars",
        "if(id < 45, 'busy', string(id % 5)) AS business_id",
        "timestamp_seconds(id * id % 7 * 86400) AS review_ts",
        "CASE WHEN id > 9 THEN string(id) WHEN id > 0 THEN string(id % 4) END AS review_text",
    )
    base_df = materialize(behaviour.keyed(reviews.select("*", *behaviour.wording())))
    users = create_local_dataframe(spark, [], "user_id string, member_since timestamp")
    businesses = create_local_dataframe(
        spark, [("busy", 4.0)], "business_id string, stars double"
    )
    with settings(spark, {MIN_ROWS_SETTING: min_rows}):
        hot_keys = HotKeys.find(base_df, behaviour.FEATURE_KEYS, "review_id")
    assert (behaviour.BY_BUSINESS in hot_keys) == is_hot

    daily_stats_df = behaviour.compute_business_daily_stats(base_df)
    columns = ("review_id", *behaviour.TEXT_FEATURES, *behaviour.SPIKE_FEATURES)
    expected_df = behaviour.with_text_repeats(base_df, NO_HOT_KEYS).join(
        daily_stats_df, list(behaviour.BY_BUSINESS_DAY)
    )
    assert values(
        behaviour.review_features(base_df, users, businesses, hot_keys), *columns
    ) == values(expected_df, *columns)
