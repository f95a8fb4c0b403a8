"""Command-line interface: `python -m costloom <command> --help`.

Exit codes: 0 on success, 1 if a job's input or output fails validation, 2 on a usage error, and 3 if a price
master is out of sync, either in a pre-run check or after the run.
"""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from costloom.errors import CostloomError, OutOfSyncError, RejectedRowsError
from costloom.operators.masters import ASP
from costloom.operators.reconcile import trace_prices
from costloom.plans import (
    cost_update,
    diagnosis,
    feedback,
    loading,
    nightly,
    recovery,
    repair,
    runbook,
    training,
)
from costloom.plans.verification import check_sync
from costloom.queries.catalog import QUERIES
from costloom.session import build_session
from costloom.sources.store import TableStore, Version
from costloom.sources.tables import open_source, read_all_declared
from costloom.streaming import prices, workload
from costloom.streaming.feed import Feed

EXIT_ERROR = 1
EXIT_OUT_OF_SYNC = 3

PIPELINES = {
    "nightly": nightly.scheduled_cost_update,
    "recover": recovery.recover_prices,
    "runbook": runbook.gated_cost_update,
}
JOBS = {
    "load": loading.load_cost_tables,
    "merge-baseline": loading.merge_snapshot_changes,
    "update-additive": cost_update.additive_update,
    "update-weighted": cost_update.weighted_update,
    "update-incremental": cost_update.incremental_additive_update,
    "recalculate": cost_update.additive_recovery,
    "sync-additive": cost_update.sync_additive_master,
    "sync-weighted": cost_update.sync_weighted_masters,
    "reprice-items": cost_update.reprice_items,
    "queue-repairs": repair.queue_repairs,
    "repair": repair.repair_batches,
    "override": repair.override_prices,
    "override-one": repair.override_price,
    "propagate": feedback.propagate_master_prices,
    "rebuild-bom": feedback.rebuild_bill_of_materials,
    "explode-bom": feedback.explode_bill_of_materials,
    "converge": feedback.converge_cost_feedback,
    "diagnose-quantities": diagnosis.report_zero_quantities,
    "diagnose-material-cost": diagnosis.diagnose_material_cost,
    "diagnose-snapshots": diagnosis.diagnose_snapshots,
    "diagnose-fanout": diagnosis.diagnose_fanout,
    "diagnose-workload": diagnosis.diagnose_workload,
    "learn-categories": training.learn_line_category,
    "learn-prices": training.learn_unit_price,
    "learn-long-runners": training.learn_long_runner_risk,
}
STREAMS = {
    "watch-sync": prices.start_sync_alerts,
    "watch-sheet-totals": prices.start_sheet_totals,
    "watch-overrides": prices.start_price_overrides,
    "watch-waits": workload.start_wait_windows,
    "watch-bad-plans": workload.start_bad_plan_alerts,
    "watch-idle-blockers": workload.start_idle_blockers,
}
LIVE_TABLES = {
    table.name: table for table in (*prices.LIVE_TABLES, *workload.LIVE_TABLES)
}


def _parse_positive_int(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _price(text: str) -> Decimal | None:
    if not re.fullmatch(r"null|-?[0-9]{1,12}(\.[0-9]{1,6})?", text):
        raise argparse.ArgumentTypeError(
            "must be null, or a number of up to 12 digits and 6 decimals"
        )
    return None if text == "null" else Decimal(text)


# Each command exposes only the options that match a parameter of its function.
OPTIONS: dict[str, dict[str, Any]] = {
    "run_id": {"help": "names the run; give it again to resume"},
    "strict": {
        "action": "store_true",
        "help": "stop before writing if any price is ambiguous",
    },
    "gated": {
        "action": "store_true",
        "help": "refuse to run unless both masters are in sync",
    },
    "material": {"help": "the material number of the key"},
    "assembly": {"help": "the assembly number of the key"},
    "price": {"type": _price, "help": "the new price, or null to erase it"},
    "table": {"choices": ["asp", "aspnum"], "help": "the price master to sync"},
    "batch_size": {"type": _parse_positive_int, "help": "repairs per batch"},
    "max_batches": {
        "type": _parse_positive_int,
        "help": "stop after this many batches",
    },
    "since": {"type": date.fromisoformat, "help": "count lines dated after this day"},
    "day": {"type": date.fromisoformat, "help": "the day to look at"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time of the report; by default this moment",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "learn from the rows before this day",
    },
    "reuse_model": {
        "action": "store_true",
        "help": "score with the stored model instead of training",
    },
    "database": {"help": "the name of the cost database in the samples"},
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("costloom").setLevel(logging.INFO)
    settings = dict(setting.partition("=")[::2] for setting in arguments.conf)
    try:
        return arguments.handler(
            SparkSession.getActiveSession() or build_session(settings=settings),
            arguments,
        )
    except CostloomError as error:
        print(f"refused: {error}", file=sys.stderr)
        if isinstance(error, RejectedRowsError):
            error.rows.show(truncate=False)
        return EXIT_OUT_OF_SYNC if isinstance(error, OutOfSyncError) else EXIT_ERROR


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="costloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for group, handler in (
        (PIPELINES, _run_pipeline),
        (JOBS, _run_job),
        (STREAMS, _run_stream),
    ):
        for name, function in group.items():
            subparser = subparsers.add_parser(
                name,
                help=_get_docstring_summary(function),
                description=inspect.getdoc(function),
            )
            subparser.set_defaults(handler=handler, function=function)
            subparser.add_argument(
                "--input",
                required=group is STREAMS,
                help="where to read; by default the output",
            )
            subparser.add_argument(
                "--output", required=True, help="the store to publish to"
            )
            if group is STREAMS:
                subparser.add_argument(
                    "--interval",
                    help='keep running and look this often, e.g. "1 minute"',
                )
                subparser.add_argument(
                    "--static-input",
                    help="where the tables that aren't streamed are, if elsewhere",
                )
            for parameter in inspect.signature(function).parameters.values():
                if parameter.name in OPTIONS:
                    _add_option(
                        subparser,
                        parameter.name,
                        required=parameter.default is parameter.empty,
                    )

    check_parser = subparsers.add_parser(
        "check-sync", help="Alert unless both masters reflect the additive costs."
    )
    check_parser.set_defaults(handler=_check_sync)
    check_parser.add_argument("--input", required=True, help="where to read")

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.set_defaults(handler=_run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    for option in ("since", "day", "now", "cutoff"):
        _add_option(query_parser, option)

    show_parser = subparsers.add_parser(
        "show", help="Show or export a table that a job has published."
    )
    show_parser.set_defaults(handler=_show_table)
    show_parser.add_argument("name")
    show_parser.add_argument("--version", type=int, help="by default the latest")

    trace_parser = subparsers.add_parser(
        "trace",
        help="Show the prices that the lines and both masters hold for one key.",
    )
    trace_parser.set_defaults(handler=_run_price_trace)
    for option in ("material", "assembly"):
        _add_option(trace_parser, option, required=True)

    for subparser in (query_parser, show_parser, trace_parser):
        subparser.add_argument("--input", required=True, help="where to read")
        subparser.add_argument(
            "--output",
            help="a new folder for all rows; without it, the first ones are shown",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, required: bool = False
) -> None:
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
    )


def _get_docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _extract_options(arguments: argparse.Namespace) -> dict[str, Any]:
    return {name: value for name, value in vars(arguments).items() if name in OPTIONS}


def _run_pipeline(spark: SparkSession, arguments: argparse.Namespace) -> int:
    source = open_source(spark, arguments.input or arguments.output)
    result = arguments.function(
        source, TableStore(spark, arguments.output), **_extract_options(arguments)
    )
    _print_new_tables(result.version)
    return 0 if result.in_sync else EXIT_OUT_OF_SYNC


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    source = open_source(spark, arguments.input or arguments.output)
    _print_new_tables(
        TableStore(spark, arguments.output).run(
            arguments.function, source, **_extract_options(arguments)
        )
    )
    return 0


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    store = TableStore(spark, arguments.output)
    feed = Feed(
        arguments.input,
        store,
        arguments.interval,
        static_location=arguments.static_input,
    )
    arguments.function(feed, **_extract_options(arguments)).awaitTermination()
    _print_new_tables(store.latest())
    return 0


def _check_sync(spark: SparkSession, arguments: argparse.Namespace) -> int:
    status = check_sync(open_source(spark, arguments.input))
    status.rows.show()
    return EXIT_OUT_OF_SYNC if status.tallies["alerts"] else 0


def _run_price_trace(spark: SparkSession, arguments: argparse.Namespace) -> int:
    pri, asp, aspnum = read_all_declared(spark, arguments.input, "pri", "asp", "aspnum")
    key = ASP.single_key(spark, arguments.material, arguments.assembly)
    return _output_result(
        trace_prices(key, pri, asp=asp, aspnum=aspnum).orderBy("src", "price"),
        arguments,
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    query = QUERIES[arguments.name]
    options = _extract_options(arguments)
    unsupported_options = options.keys() - inspect.signature(query).parameters.keys()
    if unsupported_options:
        raise CostloomError(f"{arguments.name} takes no --{min(unsupported_options)}")
    return _output_result(query(spark, arguments.input, **options), arguments)


def _show_table(spark: SparkSession, arguments: argparse.Namespace) -> int:
    store = TableStore(spark, arguments.input)
    name = arguments.name
    version = (
        store.latest()
        if arguments.version is None
        else store.version(arguments.version)
    )
    return _output_result(
        LIVE_TABLES[name].read(version) if name in LIVE_TABLES else version.table(name),
        arguments,
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.output:
        result.write.format(arguments.format).option("header", True).save(
            arguments.output
        )
    else:
        result.show(truncate=40)
    return 0


def _print_new_tables(version: Version) -> None:
    """Print the tables that are new in a version."""
    previous_paths = {
        table.path
        for table in version.store.version(max(version.number - 1, 0)).tables.values()
    }
    print(f"version {version.number} of {version.store.folder.root}")
    for name, table in sorted(version.tables.items()):
        if table.path not in previous_paths:
            print(
                f"  {name:28}"
                + " ".join(
                    f"{metric}={value}" for metric, value in table.tallies.items()
                )
            )
