import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from starsift.errors import InvalidCatalogError, MissingInput, SchemaMismatchError
from starsift.signals.ledger import RunLedger
from starsift.sources.frames import (
    MAX_CATALOG_ROWS,
    collect_catalog_rows,
    create_local_dataframe,
)
from starsift.sources.json_export import JsonExport
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.scratch import CHECKPOINT_DIR_KEY, materialize, get_checkpoint_dir
from tests.rows import FIRST_RUN, NOON, SECOND_RUN, make_control_df, values


def test_staged_write_is_invisible_until_published(spark, lake):
    table = lake.silver("numbers")
    table.replace(spark.range(2))
    staged_write = table.draft(table.read().selectExpr("id + 10 AS id"))
    assert values(table.read(), "id") == [0, 1]
    staged_write.publish()
    assert values(Lakehouse(spark, lake.root).silver("numbers").read(), "id") == [
        10,
        11,
    ]


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.silver("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            ["id"],
        )
    assert values(table.read(), "id") == [0, 1]


def test_appending_existing_partition_overwrites_it(spark, lake):
    table = lake.gov("log")
    for partition, df in [
        ("a", spark.range(1)),
        ("b", spark.range(5, 6)),
        ("b", spark.range(6, 8)),
    ]:
        table.append(df, partition)
    assert values(table.read(), "id") == [0, 6, 7]
    assert values(table.read(part="b"), "id") == [6, 7]
    assert table.read(part="c").isEmpty()


@pytest.mark.parametrize(
    "columns", [["string(id) AS id"], ["id", "1 AS more"], ["id AS other"]]
)
def test_append_rejects_schema_mismatch(spark, lake, columns):
    lake.gov("log").append(spark.range(1), "a")
    with pytest.raises(SchemaMismatchError):
        lake.gov("log").append(spark.range(1).selectExpr(*columns), "b")


def test_external_files_are_never_modified_or_marked_superseded(spark, lake, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "numbers.parquet"))
    table = lake.attach("gov", tmp_path, ["numbers"]).gov("numbers")
    table.upsert(spark.range(2, 5), ["id"])
    assert (
        values(table.read(), "id") == [0, 1, 2, 3, 4] and not lake.superseded_folders()
    )
    managed_dirs = list(table.parts().values())
    table.drop()
    assert lake.superseded_folders() == managed_dirs
    assert spark.read.parquet(str(tmp_path / "numbers.parquet")).count() == 3


def test_status_update_writes_only_affected_run(spark, lake):
    existing_runs = [
        {"evaluation_run_id": run_id, "execution_status": "RUNNING"}
        for run_id in ("old", "second")
    ]
    table = lake.gov("evaluation_runs")
    ledger = RunLedger(lake)
    existing_files = table.replace(
        make_control_df(spark, "evaluation_runs", existing_runs)
    ).inputFiles()
    for status in ("RUNNING", "SUCCESS"):
        ledger.record(FIRST_RUN, status)
    assert (
        set(existing_files) < set(table.read().inputFiles())
        and table.read("first").count() == 1
    )
    ledger.record(SECOND_RUN, "FAILED")
    statuses = values(ledger.runs(), "evaluation_run_id", "execution_status")
    assert statuses == [("first", "SUCCESS"), ("old", "RUNNING"), ("second", "FAILED")]


def test_error_lists_all_missing_tables(lake):
    with pytest.raises(MissingInput, match="one, two"):
        lake.read_all("gold", ["one", "two"])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    def mock_cluster_session(conf):
        context = Mock(master="yarn", getCheckpointDir=lambda: None)
        return Mock(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(MissingInput, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_cluster_session({}))


def test_oversized_catalog_raises_instead_of_truncating(spark):
    with pytest.raises(InvalidCatalogError):
        collect_catalog_rows("rules", spark.range(MAX_CATALOG_ROWS + 1))


def test_json_export_has_iso_dates_all_keys_and_only_finite_numbers(spark, tmp_path):
    row = ("é", None, date(2024, 2, 29), NOON, float("nan"), float("-inf"), 1.5)
    schema = "text string, gap int, day date, at timestamp, nan double, infinite double, fine double"
    export = JsonExport(spark, tmp_path)
    export.replace({"product": create_local_dataframe(spark, [row], schema)})
    (line,) = [
        line
        for file in Path(export.folders()["product"]).glob("*.json")
        for line in file.open("rb")
    ]
    assert json.loads(line) == {
        "text": "é",
        "gap": None,
        "day": "2024-02-29",
        "at": "2024-10-01T12:00:00Z",
        "nan": None,
        "infinite": None,
        "fine": 1.5,
    }


def test_new_export_fully_replaces_previous_export(spark, tmp_path):
    export = JsonExport(spark, tmp_path)
    export.replace(
        dict.fromkeys(["kept", "emptied", "failed", "stale"], spark.range(3))
    )
    export.replace({"kept": spark.range(2), "emptied": spark.range(0), "failed": None})
    assert values(
        export.inventory(), "product", "is_written", "records", "field_names"
    ) == [
        ("emptied", False, 0, []),
        ("failed", False, 0, []),
        ("kept", True, 2, ["id"]),
    ]
    (previous_dir,) = export.superseded_folders()
    assert Path(previous_dir, "stale").exists()


def test_export_tolerates_runtime_failures_only_for_optional_products(spark, tmp_path):
    export = JsonExport(spark, tmp_path)
    failing_df = spark.range(3).selectExpr("1 div (id - 2) AS id")
    export.replace({"needed": spark.range(2), "extra": failing_df}, optional=["extra"])
    with pytest.raises(PySparkException):
        export.replace({"needed": failing_df}, optional=["extra"])
    assert values(export.inventory(), "product", "records") == [
        ("extra", 0),
        ("needed", 2),
    ]
