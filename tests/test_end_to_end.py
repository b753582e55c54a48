"""End-to-end tests of the platform through its CLI. The extra review records are synthetic."""

import shutil

import pytest

from starsift.cli import main
from starsift.governance.tags import REGISTRY_TABLE
from starsift.plans.end_to_end import STAGES
from starsift.sources.frames import read_table
from starsift.sources.lakehouse import LAYERS
from tests.compare import connect_duckdb
from tests.rows import values


def test_cli_runs_query_by_name(spark, sample_dir, capsys):
    assert main(["query", "--name", "active_signal_rules", "--tables", sample_dir]) == 0
    assert "R006" in capsys.readouterr().out
    assert main(["query", "--name", "no_such_query", "--tables", sample_dir]) == 1
