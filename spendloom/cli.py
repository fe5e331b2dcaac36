"""The command line, for running the jobs from a scheduler. The exit status is 1 if checks fail."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.catalog import QUERIES
from spendloom.session import build_session
from spendloom.sources.extracts import Sources, verify_sources
from spendloom.sources.scratch import temporary_stages
from spendloom.sources.seeds import load_seed
from spendloom.streaming import counters, star
from spendloom.streaming.arrivals import (
    FILES_PER_BATCH,
    AVAILABLE_NOW_TRIGGER,
    read_source_stream,
)
from spendloom.warehouse import reports, runs
from spendloom.warehouse.audit import audit_keys
from spendloom.warehouse.data_tests import run_data_tests
from spendloom.warehouse.dimensions import DIMENSIONS, VENDOR, publish_masked
from spendloom.warehouse.facts import FACTS
from spendloom.warehouse.ingest import ingest
from spendloom.warehouse.loads import repair_unknown_keys
from spendloom.warehouse.reconciliation import reconcile
from spendloom.warehouse.source_checks import check_sources
from spendloom.warehouse.tables import Run, Warehouse

MAX_DISPLAY_ROWS = 100

_FILTERED_REPORTS = ("report_delivery_variance", "report_requisition_to_orders")

# Each stream's source, and the function that starts it from store, rows, static sources and trigger.
_STREAMS = {
    "invoice_fact": ("invoices", star.follow_invoices),
    "vendor_history": (
        VENDOR.master,
        lambda store, rows, _, trigger: star.start_history_stream(
            store, "vendor_history", rows, VENDOR, trigger
        ),
    ),
    "receipt_progress": ("goods_receipt_lines", counters.follow_receipt_progress),
    "daily_order_checks": ("purchase_orders", counters.follow_daily_order_checks),
}


class _Command:
    """The commands, one method each, over the parsed options. A method returns true if checks failed."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    @property
    def sources(self) -> Sources:
        return Sources.from_folder(self.spark, self.options.sources)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def run(self) -> Run:
        return Run(self.options.run_id, self.options.run_time)

    def ingest(self) -> None:
        """Stage the extracts and quarantine rows with broken links."""
        self._emit(ingest(self.warehouse, self.options.sources))

    def check_sources(self) -> bool:
        """Grade the sources, and store the rows that fail."""
        result = check_sources(self.sources, self.warehouse)
        self._emit(result.summary)
        return bool(result.errors)

    def full_load(self) -> None:
        """Load all dimensions and facts, and run the data tests."""
        options = self.options
        self._emit(
            runs.full_load(
                self.spark,
                options.sources,
                options.warehouse,
                options.run_time,
                options.run_id,
            )
        )

    def incremental(self) -> None:
        """Apply what has arrived since the last run. Repeat the run id to resume a stopped run."""
        options = self.options
        verify_sources(self.spark, options.sources, runs.WAREHOUSE_SOURCES)
        runs.incremental_run(
            self.warehouse,
            self.sources,
            self.run,
            options.cutoff,
            full_refresh=options.full_refresh,
        )
        control = runs.read_control_table(self.warehouse)
        self._emit(control.filter(control.run_id == options.run_id))

    def repair(self) -> None:
        """Let the dimensions catch up, and fill in the facts' unknown keys."""
        runs.load_star(
            self.warehouse, self.sources, self.run, FACTS, load_fact=repair_unknown_keys
        )

    def test(self) -> bool:
        """Run the data tests against the stored tables."""
        return self._emit_failures(run_data_tests(self.warehouse))

    def audit(self) -> bool:
        """Audit the stored tables' keys and version ranges."""
        return self._emit_failures(audit_keys(self.warehouse))

    def reconcile(self) -> bool:
        """Account for every source line, and store those that the facts lack with the reason."""
        result = reconcile(self.warehouse, self.sources)
        self._emit(result.summary)
        return bool(result.faults)

    def mask(self) -> None:
        """Publish copies of the dimensions with their personal columns masked."""
        for dimension in DIMENSIONS:
            if dimension.personal:
                print(publish_masked(self.warehouse, dimension))

    def report(self) -> None:
        """Read a standing report."""
        number = [] if self.options.number is None else [self.options.number]
        self._emit(reports.REPORTS[self.options.name](self.warehouse.table, *number))

    def stream(self) -> None:
        """Keep a table from a source's arriving files."""
        options = self.options
        table, follow = _STREAMS[options.name]
        rows = read_source_stream(
            self.spark, options.sources, table, options.files_per_batch
        )
        trigger = (
            {"processingTime": options.every}
            if options.every
            else AVAILABLE_NOW_TRIGGER
        )
        follow(self.warehouse, rows, self.sources, trigger).awaitTermination()

    def seed(self) -> None:
        """Load CSV files into a table."""
        options = self.options
        line_ending = "\r\n" if options.crlf else "\n"
        infer_others = options.infer_others or not options.schema
        loaded = load_seed(
            self.warehouse,
            options.table,
            options.files,
            options.schema,
            line_ending,
            infer_others,
        )
        print(loaded.row_count)

    def unused(self) -> None:
        """List the data folders that no current table reads."""
        print(*self.warehouse.unused_folders(), sep="\n")

    def query(self) -> None:
        """Run one of the ready-made queries straight from the sources."""
        self._emit(QUERIES[self.options.name](self.spark, self.options.sources))

    def _emit(self, rows: DataFrame) -> None:
        if self.options.output:
            rows.write.parquet(self.options.output)
        else:
            rows.show(MAX_DISPLAY_ROWS, truncate=False)

    def _emit_failures(self, results: DataFrame) -> bool:
        self._emit(results)
        return not results.filter("failures > 0").isEmpty()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands and their options."""
    parser = argparse.ArgumentParser(prog="spendloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    sources, warehouse, run, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    sources.add_argument(
        "--sources", required=True, help="folder with a <table>.parquet per source"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    run.add_argument("--run-id", default=Run().run_id)
    run.add_argument("--run-time", default=Run().time, type=datetime.fromisoformat)
    output.add_argument(
        "--output",
        help=f"new folder for the result; without it {MAX_DISPLAY_ROWS} rows are shown",
    )

    def add(
        method: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__, parents=shared
        )
        command.set_defaults(method=method)
        return command

    add(_Command.ingest, sources, warehouse, output)
    add(_Command.check_sources, sources, warehouse, output)
    add(_Command.full_load, sources, warehouse, run, output)
    incremental = add(_Command.incremental, sources, warehouse, run, output)
    incremental.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="ignore rows that arrived later"
    )
    incremental.add_argument(
        "--full-refresh", action="store_true", help="rebuild the facts from scratch"
    )
    add(_Command.repair, sources, warehouse, run)
    add(_Command.test, warehouse, output)
    add(_Command.audit, warehouse, output)
    add(_Command.reconcile, sources, warehouse, output)
    add(_Command.mask, warehouse)
    report = add(_Command.report, warehouse, output)
    report.add_argument("name", choices=reports.REPORTS)
    report.add_argument(
        "--number",
        help=f"one order's or requisition's number, for {' or '.join(_FILTERED_REPORTS)}",
    )
    stream = add(_Command.stream, sources, warehouse)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    seed = add(_Command.seed, warehouse)
    seed.add_argument("table")
    seed.add_argument("--files", required=True)
    seed.add_argument(
        "--schema",
        default="",
        help="such as 'id bigint, name string'; inferred if left out",
    )
    seed.add_argument(
        "--infer-others",
        action="store_true",
        help="the schema lists only some of the columns",
    )
    seed.add_argument(
        "--crlf",
        action="store_true",
        help="lines end in a carriage return and a line feed",
    )
    add(_Command.unused, warehouse)
    query = add(_Command.query, sources, output)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:30}{function.__doc__}" for name, function in QUERIES.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if (
        options.method is _Command.report
        and options.number is not None
        and options.name not in _FILTERED_REPORTS
    ):
        parser.error(f"{options.name} takes no --number")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    with temporary_stages():
        failed = options.method(_Command(build_session(), options))
    return 1 if failed else 0
