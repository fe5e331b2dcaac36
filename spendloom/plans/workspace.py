"""Helpers for building scratch warehouses with only the tables a query needs."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import scratch_folder, temporary_stages
from spendloom.warehouse.facts import Fact
from spendloom.warehouse.keys import KeyResolver
from spendloom.warehouse.loads import build_fact_view
from spendloom.warehouse.runs import DIMENSION_TABLES, load_star, lookup_tables
from spendloom.warehouse.tables import Run, TableReader, Warehouse

# Incremental loads are replayed as three runs: two with period-close cutoffs and a final one with no cutoff.
YEAR_CLOSE = datetime(2025, 1, 1)
HALF_YEAR_CLOSE = datetime(2025, 7, 1)
RUN_CUTOFFS = (YEAR_CLOSE, HALF_YEAR_CLOSE, None)


def iter_replay_runs() -> Iterator[tuple[Run, datetime | None]]:
    """Yield each numbered replay run with its cutoff. The run time is the cutoff, or now if there is none."""
    for run_number, cutoff in enumerate(RUN_CUTOFFS, start=1):
        yield Run(str(run_number), cutoff or datetime.now(timezone.utc)), cutoff


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


@temporary_stages()
def stored_star(
    spark: SparkSession,
    source_dir: str,
    facts: Sequence[Fact] = (),
    dimensions: Sequence[str] = (),
) -> Warehouse:
    """Load the given facts, their lookup dimensions and any extra ``dimensions`` into a scratch warehouse."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.from_folder(spark, source_dir)
    load_star(warehouse, sources, Run(), facts, [*lookup_tables(facts), *dimensions])
    return warehouse


def build_star_views(
    spark: SparkSession,
    source_dir: str,
    facts: Sequence[Fact],
    dimensions: Sequence[str] = (),
) -> TableReader:
    """Build the same tables as :func:`stored_star` with facts as views, for queries that read a few columns once."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.from_folder(spark, source_dir)
    views = load_star(
        warehouse,
        sources,
        Run(),
        facts,
        [*lookup_tables(facts), *dimensions],
        _load_as_view,
    )
    return cache(
        lambda name: warehouse.table(name) if name in DIMENSION_TABLES else views[name]
    )


def _load_as_view(
    warehouse: Warehouse,
    fact: Fact,
    sources: Sources,
    _: Run,
    key_resolver: KeyResolver,
) -> DataFrame:
    return build_fact_view(warehouse, fact, sources, key_resolver)
