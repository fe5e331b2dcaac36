"""Test that loads produce the same rows, keys and counts despite repeated loss of shuffle output and cached blocks."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from spendloom.plans import analytics, analytics_sql, facts_sql
from spendloom.sources.extracts import Sources
from spendloom.warehouse.facts import RECEIPT
from spendloom.warehouse.loads import merge_fact
from spendloom.warehouse.runs import load_star
from spendloom.warehouse.tables import AUDIT_COLUMNS, Run
from tests.comparing import assert_matches_sql

SECONDS_BETWEEN_LOSSES = 1.5


@contextmanager
def losing_executors(spark):
    """Simulate repeated executor loss by dropping shuffle output and cached blocks from a background thread."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def inject_failures():
        delay_seconds = SECONDS_BETWEEN_LOSSES
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd in spark._jsc.getPersistentRDDs().values():
                rdd.unpersist()
            delay_seconds *= 1.3

    injector_thread = Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.fixture
def source_dir(data_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return str(data_dir / "sf0.01")


def test_scd2_history_and_running_totals_tolerate_executor_loss(
    spark, warehouse, source_dir
):
    with losing_executors(spark):
        reports = load_star(
            warehouse,
            Sources.from_folder(spark, source_dir),
            Run(),
            [RECEIPT],
            load_fact=merge_fact,
        )
    assert_matches_sql(
        warehouse.table(RECEIPT.name).drop(*AUDIT_COLUMNS),
        facts_sql.FACT_RECEIPT_LOAD,
        source_dir,
    )
    assert all(
        report.inserted == warehouse.table(table).count()
        for table, report in reports.items()
    )


def test_iterative_jobs_tolerate_executor_loss(spark, source_dir):
    with losing_executors(spark):
        rollup_df = analytics.manager_spend_rollup(spark, source_dir)
    assert_matches_sql(rollup_df, analytics_sql.MANAGER_SPEND_ROLLUP, source_dir)
