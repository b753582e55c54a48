from decimal import ROUND_HALF_UP, Decimal

import pytest
from starsift.errors import InvalidCatalogError, SchemaMismatchError
from starsift.quality import catalog, queries
from tests.compare import connect_duckdb, fetch_records
from tests.rows import make_control_df, values

BASE_RULE = {
    "layer": "bronze",
    "target_table": "things",
    "dq_dimension": "validez",
    "rule_type": "CONDITION",
    "predicate_sql": "true",
    "criticality": "media",
    "threshold_pct": 100.0,
}


def rules(spark, *overrides):
    return make_control_df(
        spark,
        "dq_rules",
        (
            BASE_RULE | {"rule_id": f"DQ-BR-{i:03d}"} | override
            for i, override in enumerate(overrides)
        ),
    )


def run_rules_in_duckdb(connection, layer):
    """Run each of the layer's rules separately in DuckDB and yield its result."""
    for rule in fetch_records(connection, f"FROM dq_rules WHERE layer = '{layer}'"):
        key = (
            rule["target_column"] if layer == "bronze" else f"[{rule['target_column']}]"
        )
        ok_count_exprs = {
            "CONDITION": f"count(*) FILTER ({rule['predicate_sql']})",
            "UNIQUENESS": f"count(DISTINCT {key})",
        }
        aggregates = f"count(*), {ok_count_exprs.get(rule['rule_type'], 'count(*)')}"
        ((total_rows, ok_rows),) = connection.sql(
            f"SELECT {aggregates} FROM {rule['target_table']}"
        ).fetchall()
        compliance_pct = float(
            (Decimal(100 * ok_rows) / total_rows).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        is_below_threshold = compliance_pct < rule["threshold_pct"]
        yield {
            "rule_id": rule["rule_id"],
            "target_table": rule["target_table"],
            "total_rows": total_rows,
            "ok_rows": ok_rows,
            "error_rows": total_rows - ok_rows,
            "compliance_pct": compliance_pct,
            "dq_state": (
                "FAIL"
                if is_below_threshold
                else "WARNING" if ok_rows < total_rows else "PASS"
            ),
            "blocks": is_below_threshold and rule["criticality"] == "alta",
        }


def test_publish_release_upserts_rules_idempotently(spark, lake):
    table = lake.gov("dq_rules")
    before_df = table.replace(rules(spark, {}, {}))
    release_df = rules(spark, {"threshold_pct": 90.0}, {"rule_id": "DQ-SL-001"})
    for _ in range(2):
        catalog.publish_release(table, release_df)
    assert values(
        catalog.build_change_log(before_df, table.read(), release_df),
        "rule_id",
        "threshold_pct",
        "publish_action",
    ) == [
        ("DQ-BR-000", 90.0, "UPDATED"),
        ("DQ-BR-001", 100.0, "KEPT"),
        ("DQ-SL-001", 100.0, "INSERTED"),
    ]


@pytest.mark.parametrize(
    "second_rule", [{"threshold_pct": 101.0}, {"rule_id": "DQ-BR-000"}]
)
def test_invalid_or_duplicate_rule_aborts_entire_release(spark, lake, second_rule):
    with pytest.raises(InvalidCatalogError):
        catalog.publish_release(lake.gov("dq_rules"), rules(spark, {}, second_rule))
    assert not lake.gov("dq_rules").exists()


def test_rejects_catalog_table_with_outdated_schema(spark, lake):
    lake.gov("dq_rules").replace(rules(spark, {}).drop("layer"))
    with pytest.raises(SchemaMismatchError, match="layer"):
        catalog.publish_release(lake.gov("dq_rules"), rules(spark, {}))
