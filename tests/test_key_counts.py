"""Test that key uniqueness is verified with short fingerprints, falling back to an exact count of the keys."""

import pytest
from starsift.operators.duplicates import count_keys, require_unique_key
from starsift.sources.frames import create_local_dataframe
from tests.traffic import shuffles


@pytest.mark.parametrize(
    ("ids", "keys", "is_doubtful"),
    [("", 0, False), ("abc", 3, False), ("aab", 2, True), (["a", None], 1, True)],
)
def test_shuffles_keys_only_when_fingerprints_are_inconclusive(
    spark, ids, keys, is_doubtful
):
    with shuffles(spark) as shuffled_columns:
        assert count_keys(
            create_local_dataframe(spark, zip(ids), "id string"), "id"
        ) == (len(ids), keys)
    assert ({"id"} in shuffled_columns) == is_doubtful


def test_verifies_uniqueness_without_shuffling_keys(spark):
    with shuffles(spark) as shuffled_columns:
        assert (
            require_unique_key(
                "rows", create_local_dataframe(spark, zip("abc"), "id string"), "id"
            )
            == 3
        )
    assert shuffled_columns == [{"fingerprint", "count"}, {"count"}]
