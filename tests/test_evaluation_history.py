"""Test the evaluation table, which is shared by runs that persist evaluation IDs and runs that compute them on read."""

from hashlib import sha256

import pytest
from starsift.signals.evaluation import EVALUATION_TABLE, evaluate_run
from starsift.signals.rules import Rule
from tests.rows import FIRST_RUN, SECOND_RUN, features, values
from tests.traffic import read_parquet_column_names

RULES = [Rule("R002", "v1", 1.0, 3)]


def test_evaluation_ids_are_computed_per_run_and_not_persisted(spark, lake):
    def fail(stored_df):
        raise RuntimeError("broken")

    evaluate_run(lake, features(spark, one={}), RULES, FIRST_RUN)
    with pytest.raises(RuntimeError, match="broken"):
        evaluate_run(lake, features(spark, one={}), RULES, SECOND_RUN, fail)
    table = lake.silver(EVALUATION_TABLE)
    assert values(table.read(), "evaluation_run_id", "evaluation_id") == [
        (run_id, sha256(f"one||v1||{run_id}".encode()).hexdigest())
        for run_id in ("first", "second")
    ]
    assert "evaluation_id" not in read_parquet_column_names(table)
