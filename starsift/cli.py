"""CLI with one subcommand per job, for use with a scheduler or ``spark-submit``. Exits with status 1 if a job fails."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import starsift
from starsift.bronze.checks import landing_report
from starsift.errors import GateClosed, JobError, MissingInput
from starsift.plans import operations
from starsift.plans.end_to_end import STAGES, run_pipeline
from starsift.plans.refresh import refresh
from starsift.plans.reset import reset
from starsift.run import Run
from starsift.session import start_session
from starsift.signals.ledger import FAILED, RunLedger
from starsift.sources.frames import create_local_dataframe
from starsift.sources.json_export import JsonExport
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.landing import Landing

log = logging.getLogger("starsift")

Query = Callable[[SparkSession, str], DataFrame]

SECRET_VARIABLE = "STARSIFT_ALIAS_SECRET"
SHOWN_ROWS = 60
QUERY_PACKAGES = (
    "bronze",
    "silver",
    "features",
    "quality",
    "signals",
    "risk",
    "gold",
    "serving",
    "anomalies",
    "enrichment",
    "governance",
)

# Each command's options are derived from its handler's parameter names.
_OPTIONS = {
    "landing": {"required": True, "help": "folder into which deliveries land"},
    "lake": {"required": True, "help": "folder of the lakehouse"},
    "tables": {
        "required": True,
        "help": "folder of Parquet tables, each named <table>.parquet",
    },
    "out": {"required": True, "help": "folder for JSON exports"},
    "prefix": {
        "required": True,
        "help": "start of the database names in Spark's catalog, as in <prefix>_gold",
    },
    "name": {
        "required": True,
        "help": "name of the query, such as investigation_queue",
    },
    "run_id": {
        "help": "name of the run; that of an unfinished run continues it (default: a fresh one)"
    },
    "stop_after": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "last stage to carry out",
    },
    "save": {
        "help": "new folder in which to store the whole result as Parquet, instead of showing its head"
    },
}
_FOLDER_TYPES = {"landing": Landing, "lake": Lakehouse}


def _install(landing: Landing, lake: Lakehouse) -> DataFrame:
    """Create or upgrade a lakehouse and seed empty rule catalogs with the default rules."""
    steps = operations.install(landing, lake, Run.start())
    if failure := steps.filter(f"step_status = '{FAILED}'").first():
        raise GateClosed(
            f"the installation failed in step {failure.step}: {failure.error}"
        )
    return steps.drop("error")


def _release(tables: str, lake: Lakehouse) -> DataFrame:
    """Publish the rule catalogs, data dictionary, glossary and responsibility matrix from a directory of tables."""
    return _values_to_df(lake, "published_table", operations.release(lake, tables))


def _check_landing(landing: Landing) -> DataFrame:
    """Show the delivery count, record count and fields for each entity in the landing zone."""
    return landing_report(landing)


def _run(
    landing: Landing, lake: Lakehouse, run_id: str | None, stop_after: str
) -> DataFrame:
    """Run the pipeline end to end, from landed files to validated gold tables."""
    stage_log = run_pipeline(
        landing, lake, _find_or_start_run(lake, run_id), stop_after
    )
    if failure := stage_log.filter(f"stage_status = '{FAILED}'").first():
        raise GateClosed(
            f"run {failure.run_id} failed in stage {failure.stage}: {failure.error}"
        )
    return stage_log.drop("error").orderBy("stage_no")


def _refresh(landing: Landing, lake: Lakehouse, run_id: str | None) -> DataFrame:
    """Ingest new reviews, refresh all downstream layers and show a before/after comparison of each."""
    return refresh(landing, lake, _find_or_start_run(lake, run_id))


def _audit(lake: Lakehouse) -> DataFrame:
    """Run all acceptance and traceability checks on the published run."""
    return operations.audit(lake)


def _accept(lake: Lakehouse) -> DataFrame:
    """Validate every stage of the published run, including tags. A rejected run can't be exported."""
    return operations.accept(lake)


def _marts(lake: Lakehouse) -> DataFrame:
    """Publish the calendar, daily check-in and monthly business data marts."""
    return _values_to_df(lake, "published_table", operations.publish_marts(lake))


def _export(lake: Lakehouse, out: str) -> DataFrame:
    """Export the dashboard datasets as JSON. STARSIFT_ALIAS_SECRET, if set, salts the author pseudonyms."""
    return operations.export(
        lake,
        JsonExport(lake.spark, f"{out}/dashboard"),
        os.environ.get(SECRET_VARIABLE, ""),
    )


def _certify(lake: Lakehouse, out: str) -> DataFrame:
    """Export the published run's acceptance status, data quality results and build IDs as JSON."""
    return operations.certify(lake, JsonExport(lake.spark, f"{out}/certification"))


def _cluster(lake: Lakehouse) -> DataFrame:
    """Score the published reviews with k-means and describe the clusters."""
    return operations.cluster(lake, Run.start()).drop("centre")


def _isolate(lake: Lakehouse, out: str) -> DataFrame:
    """Score the published reviews with an isolation forest, export its summary and compare with the rules."""
    return operations.isolate(
        lake, Run.start(), JsonExport(lake.spark, f"{out}/anomalies")
    )


def _label(lake: Lakehouse) -> DataFrame:
    """Label a fixed sample of the published reviews with sentiment and topic."""
    return operations.label(lake, Run.start())


def _govern(lake: Lakehouse) -> DataFrame:
    """Apply ownership and classification tags, and show whether the required classifications are present."""
    return operations.govern(lake)


def _register(lake: Lakehouse, prefix: str) -> DataFrame:
    """Register all four layers in the Spark catalog with data dictionary comments. Later jobs keep the entries in sync."""
    return operations.register(lake, prefix)


def _reset(lake: Lakehouse) -> DataFrame:
    """Drop all derived tables and run logs, preserving landed files, catalogs, the data dictionary and tags."""
    return _values_to_df(lake, "dropped_table", reset(lake))


def _superseded(lake: Lakehouse) -> DataFrame:
    """List directories no longer referenced by any table, for cleanup by a retention job."""
    return _values_to_df(lake, "folder", lake.superseded_folders())


def _query(name: str, tables: str) -> DataFrame:
    """Run a named query directly against a directory of source tables."""
    if name not in (queries := discover_queries()):
        raise MissingInput(
            f"there is no query {name}; there are: {', '.join(sorted(queries))}"
        )
    return queries[name](SparkSession.active(), tables)


COMMANDS = {
    "install": _install,
    "release": _release,
    "check-landing": _check_landing,
    "run": _run,
    "refresh": _refresh,
    "audit": _audit,
    "accept": _accept,
    "marts": _marts,
    "export": _export,
    "certify": _certify,
    "cluster": _cluster,
    "isolate": _isolate,
    "label": _label,
    "govern": _govern,
    "register": _register,
    "reset": _reset,
    "superseded": _superseded,
    "query": _query,
}


def _find_or_start_run(lake: Lakehouse, run_id: str | None) -> Run:
    return (run_id and RunLedger(lake).find(run_id)) or Run.start(run_id)


def _values_to_df(lake: Lakehouse, column: str, values: Iterable[str]) -> DataFrame:
    return create_local_dataframe(
        lake.spark, [(value,) for value in values], f"{column} string"
    )


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules in :data:`QUERY_PACKAGES`, keyed by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        queries |= get_public_functions(import_module(f"starsift.{package}.queries"))
    return queries


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starsift", description=starsift.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*inspect.signature(handler).parameters, "save"):
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    handler = COMMANDS[options.pop("command")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session()
    options |= {
        name: storage_cls(spark, options[name])
        for name, storage_cls in _FOLDER_TYPES.items()
        if name in options
    }
    try:
        result = handler(**options)
    except JobError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(SHOWN_ROWS, truncate=False)
    return 0
