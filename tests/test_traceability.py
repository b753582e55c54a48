import pytest

from starsift.gold.traceability import _count_distinct_facts
from starsift.sources.frames import create_local_dataframe


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], 0),
        (
            [
                ("a", "R1"),
                ("a", "R1"),
                ("a", "R'2"),
                ("b", "R1"),
                (None, "R1"),
                ("c", None),
            ],
            3,
        ),
        ([("a", f"R{i}") for i in range(130)] * 2, 130),
    ],
)
def test_bitmap_distinct_fact_count_is_exact(spark, pairs, expected):
    assert (
        _count_distinct_facts(
            create_local_dataframe(spark, pairs, "review_id string, rule_id string")
        )
        == expected
    )
