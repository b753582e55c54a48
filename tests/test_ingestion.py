"""Tests for batch and stream ingestion. All input records, including malformed ones, are synthetic."""

import json
import os

import pytest

from starsift.bronze import checks
from starsift.errors import GateClosed
from starsift.silver.reviews import checksum
from starsift.sources.lakehouse import Table
from starsift.sources.schemas import REVIEW, TIP
from tests.compare import index_by_key, connect_duckdb, records
from tests.rows import make_raw_df, values


def test_bronze_gate_fails_on_missing_tables_and_lineage(spark):
    tables = {
        "raw_reviews": make_raw_df(spark, REVIEW, [{}]),
        "raw_tips": make_raw_df(spark, TIP, [{}]).drop("source_file"),
    }
    report = checks.layer_report(spark, tables)
    results_by_table = index_by_key(report, "table_name")
    assert [
        name for name, row in results_by_table.items() if row["check_status"] == "PASS"
    ] == ["raw_reviews"]
    assert (
        results_by_table["raw_tips"]["has_lineage"],
        results_by_table["raw_tips"]["inconsistent_records"],
    ) == (False, 0)
    with pytest.raises(GateClosed):
        checks.require_valid_layer(report)
